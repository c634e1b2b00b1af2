"""DuckDB reference queries for the transmission reports."""

from gridloom.analytics.prices_sql import WITH_PRICES
from gridloom.common_sql import WITH_CASE, finite_or_null, great_circle_km

_WITH_LOADINGS = f"""{WITH_CASE},
    loadings AS (
        SELECT *, CASE WHEN capacity > 0 THEN abs(linflup) / capacity END AS loading,
               capacity > 0 AND abs(linflup) >= capacity AS congested
        FROM line_current)"""

LINE_LOADING = f"""{_WITH_LOADINGS}
SELECT id, count(loading) AS n_measured, count(*) FILTER (congested) AS n_congested,
       count(DISTINCT hydro) FILTER (congested) AS congested_scenarios,
       count(loading) FILTER (linflup < 0) AS n_reverse,
       count(*) FILTER (capacity = 0) AS n_outage, avg(loading) AS mean_loading, max(loading) AS max_loading
FROM loadings GROUP BY id"""

CONGESTION_EPISODES = f"""{_WITH_LOADINGS},
    marked AS (
        SELECT *, lag(time) OVER (PARTITION BY hydro, id ORDER BY time) IS DISTINCT FROM time::BIGINT - 1 AS opens
        FROM loadings WHERE congested),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hydro, id ORDER BY time) AS episode FROM marked)
SELECT hydro, id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_blocks, max(loading) AS peak_loading
FROM numbered GROUP BY hydro, id, episode"""

CONGESTION_RENT = f"""{WITH_PRICES}
SELECT hydro, l.id, count(*) AS n_blocks, round(sum(linflue * (b.price - a.price)), 4) AS rent,
       avg(abs(b.price - a.price)) AS mean_spread, count(*) FILTER (linflue * (b.price - a.price) < 0) AS n_adverse
FROM line_current l JOIN (SELECT *, id AS bus_a FROM prices) a USING (hydro, time, bus_a)
JOIN (SELECT *, id AS bus_b FROM prices) b USING (hydro, time, bus_b)
WHERE linflue IS NOT NULL GROUP BY ALL"""

LOSSES_BY_VOLTAGE = f"""{WITH_CASE},
    voltages AS (
        SELECT name, {finite_or_null("voltage")} AS voltage FROM line_entries
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_no DESC) = 1)
SELECT hydro, voltage, count(DISTINCT id) AS n_lines, sum(abs(linflue)) AS energy_carried, sum(linpere) AS energy_lost,
       energy_lost / nullif(energy_carried, 0) AS loss_share
FROM line_current LEFT JOIN voltages USING (name)
WHERE linflue IS NOT NULL AND linpere IS NOT NULL GROUP BY hydro, voltage"""

INTERCONNECTION_CANDIDATES = f"""{WITH_CASE},
    buses AS (SELECT id, lat, lon, avg(cmgbar) AS mean_price FROM places JOIN bus_rows USING (id) GROUP BY ALL)
SELECT a.id AS bus_a, b.id AS bus_b, {great_circle_km("a", "b")} AS distance_km, a.mean_price AS mean_price_a,
       b.mean_price AS mean_price_b
FROM buses a JOIN buses b ON a.id < b.id AND b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
WHERE distance_km <= 10
  AND NOT EXISTS (FROM line_info l WHERE l.bus_a = a.id AND l.bus_b = b.id)
  AND NOT EXISTS (FROM line_info l WHERE l.bus_a = b.id AND l.bus_b = a.id)"""
