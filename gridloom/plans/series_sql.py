"""DuckDB reference queries for the series jobs."""

from gridloom.common_sql import WITH_CASE, union_all_kinds

WITH_ENTITIES = f"""{WITH_CASE},
    bus_entities AS (
        SELECT id, name FROM bus_rows WHERE id IS NOT NULL GROUP BY id, name
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY min(row_no) DESC) = 1),
    bus_places AS (SELECT name, row_number() OVER (ORDER BY min(row_no)) AS place FROM bus_rows GROUP BY id, name),
    plant_entities AS (
        SELECT id, name, bus_id FROM plant_rows WHERE id IS NOT NULL AND bus_id <> 0 GROUP BY id, name, bus_id
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY min(row_no) DESC) = 1),
    line_entities AS (
        SELECT id, bus_a, bus_b FROM reported_entries
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1),
    present_plants AS (SELECT DISTINCT hydro, id, true AS present FROM plant_rows)"""

BUS_SERIES = f"""{WITH_ENTITIES}
SELECT scenario, id, time, grid.name, cmgbar AS marginal_cost, cmgbar AS value, dembare, dembarp, barretp,
       row_no IS NULL AS is_gap
FROM (FROM scenarios, bus_entities, blocks) grid LEFT JOIN bus_current USING (hydro, id, time)"""

PLANT_SERIES = f"""{WITH_ENTITIES}
SELECT scenario, id, time, grid.bus_id, grid.name, if(present, r.cenpgen, 0) AS cenpgen,
       if(present, r.cenpgen, 0) AS value,
       if(present, r.cencvar, 0) AS cencvar, if(present, r.cenqgen, 0) AS cenqgen,
       CASE WHEN row_no IS NOT NULL THEN 'row' WHEN present THEN 'gap' ELSE 'absent' END AS origin
FROM (FROM scenarios, plant_entities, blocks) grid
LEFT JOIN plant_current r USING (hydro, id, time) LEFT JOIN present_plants USING (hydro, id)"""

LINE_SERIES = f"""{WITH_ENTITIES}
SELECT scenario, grid.id, time, a.name || '->' || b.name AS name, grid.bus_a, grid.bus_b,
       linflup AS flow, linflup AS value, capacity, row_no IS NULL AS is_gap
FROM (FROM scenarios, line_entities, blocks) grid LEFT JOIN line_current USING (hydro, id, time)
LEFT JOIN bus_entities a ON a.id = grid.bus_a LEFT JOIN bus_entities b ON b.id = grid.bus_b"""

SERIES_AS_LISTS = WITH_CASE + union_all_kinds("""
SELECT '{kind}' AS kind, hydro, id, count(*) AS n_records, list(time ORDER BY time) AS times,
       list({value} ORDER BY time) AS readings
FROM {kind}_current GROUP BY hydro, id""")

ROW_POSITIONS = WITH_CASE + union_all_kinds(
    """
SELECT '{kind}' AS kind, scenario, id, row_number() OVER (PARTITION BY hydro, id ORDER BY row_no)::INT AS block,
       row_no, time, time IS DISTINCT FROM block AS is_shifted
FROM {kind}_rows JOIN scenarios USING (hydro) WHERE id IS NOT NULL QUALIFY block <= (SELECT t FROM horizon)"""
)
