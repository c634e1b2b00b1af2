"""DuckDB reference queries for the audits."""

from gridloom.common_sql import MEASURES, WITH_CASE, decimal_comma, union_all_kinds

SERIES_GAPS = WITH_CASE + union_all_kinds(
    """
SELECT '{kind}' AS kind, hydro, id, count(row_no) AS n_rows,
       t - count(DISTINCT time) FILTER (time BETWEEN 1 AND t) AS missing_blocks,
       count(*) FILTER (time BETWEEN 1 AND t) - count(DISTINCT time) FILTER (time BETWEEN 1 AND t) AS repeated_rows,
       count(row_no) FILTER (time IS NULL OR time < 1 OR time > t) AS outside_rows,
       count(*) FILTER (time < highest_so_far) AS late_rows
FROM (FROM scenarios, horizon, (SELECT DISTINCT id FROM {kind}_rows WHERE id IS NOT NULL))
LEFT JOIN (SELECT *, max(time) OVER (PARTITION BY hydro, id ORDER BY row_no) AS highest_so_far FROM {kind}_rows)
    USING (hydro, id)
GROUP BY hydro, id, t HAVING missing_blocks + repeated_rows + outside_rows + late_rows > 0"""
)

NAME_MATCHES = WITH_CASE + union_all_kinds("""
SELECT '{kind}' AS kind, name, coalesce(r, 0) AS result_rows, coalesce(c, 0) AS catalog_rows,
       CASE WHEN c IS NULL THEN 'unmatched' WHEN r IS NULL THEN 'unused' WHEN c > 1 THEN 'multiplied' ELSE 'matched' END
           AS status
FROM (SELECT name, count(*) AS r FROM {kind}_rows GROUP BY name)
FULL JOIN (SELECT name, count(*) AS c FROM {kind}_dimension GROUP BY name) USING (name)
WHERE name IS NOT NULL""")

LINE_ENDS = f"""{WITH_CASE},
    entries AS (SELECT * FROM line_entries QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_no DESC) = 1),
    buses AS (SELECT DISTINCT id FROM bus_rows)
SELECT r.id, name, r.bus_a, r.bus_b, e.id AS catalog_id,
       CASE WHEN e.row_no IS NULL THEN 'not_in_catalog' WHEN e.id IS DISTINCT FROM r.id THEN 'other_id'
            WHEN (r.bus_a IN (FROM buses) AND r.bus_b IN (FROM buses) AND e.bus_a IN (FROM buses)
                  AND e.bus_b IN (FROM buses)) IS NOT TRUE THEN 'unknown_bus'
            WHEN (r.bus_a, r.bus_b) = (e.bus_a, e.bus_b) THEN 'same'
            WHEN (r.bus_a, r.bus_b) = (e.bus_b, e.bus_a) THEN 'reversed' ELSE 'different' END AS status
FROM (SELECT DISTINCT id, name, bus_a, bus_b FROM line_rows WHERE id IS NOT NULL AND name IS NOT NULL) r
LEFT JOIN entries e USING (name)"""

MEASURE_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{kind}' AS kind, replace(hidro, ' ', '') AS hydro, measure, count(*) AS n_rows,
       count(*) FILTER (v IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(v)) AS n_not_finite, count(*) FILTER (v = 0) AS n_zero,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
       avg(abs(v)) FILTER (isfinite(v)) AS mean_abs
FROM {kind}_results UNPIVOT INCLUDE NULLS (v FOR measure IN ({", ".join(measures)})) GROUP BY ALL"""
    for kind, measures in MEASURES.items()
)

LIMIT_VIOLATIONS = f"""{WITH_CASE},
    limits AS (
        SELECT id, {decimal_comma("min_power")} AS low, {decimal_comma("max_power")} AS high FROM plant_info
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1),
    judged AS (
        SELECT *, cenpgen > high AS above, cenpgen > 0 AND cenpgen < low AS below
        FROM plant_current JOIN limits USING (id))
SELECT hydro, id, count(*) FILTER (above) AS n_above, count(*) FILTER (below) AS n_below, min(time) AS first_time,
       max(cenpgen - high) FILTER (above) AS max_excess
FROM judged WHERE above OR below GROUP BY hydro, id"""

POWER_BALANCE = f"""{WITH_CASE},
    generated AS (
        SELECT hydro, time, bus_id AS id, sum(cenpgen) AS g FROM plant_current WHERE bus_id <> 0 GROUP BY ALL),
    arriving AS (
        SELECT hydro, time, if(linflup > 0, bus_b, bus_a) AS id, sum(abs(linflup)) AS i FROM line_current GROUP BY ALL),
    leaving AS (
        SELECT hydro, time, if(linflup > 0, bus_a, bus_b) AS id, sum(abs(linflup)) AS o FROM line_current GROUP BY ALL)
SELECT hydro, id, time, round(coalesce(g, 0), 4) AS generation, coalesce(i, 0) AS inflow, coalesce(o, 0) AS outflow,
       dembarp AS demand, round(coalesce(g, 0) + inflow - outflow - dembarp, 4) AS imbalance
FROM bus_current LEFT JOIN generated USING (hydro, time, id) LEFT JOIN arriving USING (hydro, time, id)
LEFT JOIN leaving USING (hydro, time, id)"""

HEAVY_KEYS = f"""{WITH_CASE},
    keys(kind, key_column, key) AS (
        {union_all_kinds("SELECT '{kind}', 'name', name FROM {kind}_rows")}
        UNION ALL SELECT 'plant', 'bus_id', bus_id::VARCHAR FROM plant_rows
        UNION ALL SELECT 'line', 'bus_a', bus_a::VARCHAR FROM line_rows
        UNION ALL SELECT 'line', 'bus_b', bus_b::VARCHAR FROM line_rows)
SELECT kind, key_column, key, count(*) AS n_rows FROM keys GROUP BY kind, key_column, key
QUALIFY key IS NOT NULL AND 100 * count(*) >= sum(count(*)) OVER (PARTITION BY kind, key_column)"""
