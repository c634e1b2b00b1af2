"""DuckDB reference queries for the relational model jobs."""

from gridloom.common_sql import WITH_CASE, union_all_kinds

BUS_FACTS = f"""{WITH_CASE}
SELECT entity_id AS bar_id, hydro, time, cmgbar AS marginal_cost, dembare, dembarp, barretp
FROM bus_rows JOIN bus_dimension USING (name)"""

PLANT_FACTS = f"""{WITH_CASE}
SELECT entity_id AS cen_id, hydro, time, cenpgen, cencvar, cenqgen FROM plant_rows JOIN plant_dimension USING (name)"""

LINE_FACTS = f"""{WITH_CASE}
SELECT entity_id AS lin_id, hydro, time, linflup, capacity FROM line_rows JOIN line_dimension USING (name)"""

_PAIRS = union_all_kinds("""
SELECT '{kind}' AS kind, entity_id, hydro, time, {value} AS value
FROM {kind}_rows JOIN {kind}_dimension USING (name)""")

FACT_SUMMARY = f"""{WITH_CASE}
SELECT CASE kind WHEN 'bus' THEN 'bar_dynamic' WHEN 'plant' THEN 'cen_dynamic' ELSE 'lin_dynamic' END AS fact,
       entity_id, hydro, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
       min(value) AS min_value, max(value) AS max_value
FROM ({_PAIRS}) GROUP BY ALL"""

SCENARIO_OVERVIEW = f"""{WITH_CASE}
SELECT kind, hydro, count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities, max(value) AS peak
FROM ({_PAIRS}) GROUP BY ALL"""

PUBLISHED_ROW_COUNTS = f"""{WITH_CASE}
SELECT 'barras' AS table_name, count(*) AS n_rows FROM bus_locations
UNION ALL SELECT 'centrales', count(*) FROM plant_dim
UNION ALL SELECT 'lineas', count(*) FROM line_dim
UNION ALL SELECT 'bar_dynamic', count(*) FROM bus_rows JOIN bus_dimension USING (name)
UNION ALL SELECT 'cen_dynamic', count(*) FROM plant_rows JOIN plant_dimension USING (name)
UNION ALL SELECT 'lin_dynamic', count(*) FROM line_rows JOIN line_dimension USING (name)"""
