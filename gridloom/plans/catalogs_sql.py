"""DuckDB reference queries for the catalogue and extract jobs."""

from gridloom.common_sql import (
    WITH_CASE,
    decimal_comma,
    union_all_kinds,
    finite_or_null,
)
from gridloom.plans.series_sql import WITH_ENTITIES

ENTITY_INDEXES = f"""{WITH_CASE},
    variants AS (
        SELECT 'bus' AS kind, id, name, min(row_no) AS first_row FROM bus_rows GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'plant' AS kind, id, name, 'otros' AS tipo, bus_id, min(row_no) AS first_row FROM plant_rows GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'line' AS kind, id, name, bus_a, bus_b, min(row_no) AS first_row FROM line_rows GROUP BY ALL)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY first_row) - 1 AS position, id, name, tipo, bus_id,
       bus_a, bus_b, count(*) OVER (PARTITION BY kind, id) AS n_variants
FROM variants"""

CONNECTED_PLANTS = f"{WITH_ENTITIES} SELECT id, bus_id, name FROM plant_entities"

LINE_LABELS = f"""{WITH_ENTITIES}
SELECT e.id, bus_a, bus_b, a.name || '->' || b.name AS name, at_a.name || '->' || at_b.name AS name_by_position
FROM line_entities e LEFT JOIN bus_entities a ON a.id = bus_a LEFT JOIN bus_entities b ON b.id = bus_b
LEFT JOIN bus_places at_a ON at_a.place = bus_a LEFT JOIN bus_places at_b ON at_b.place = bus_b"""

LINE_CATALOG = f"""{WITH_CASE}
SELECT name AS linname, e.id, e.bus_a, e.bus_b, {decimal_comma("max_flow_a_b")} AS max_flow_a_b,
       {decimal_comma("max_flow_b_a")} AS max_flow_b_a, {finite_or_null("voltage")} AS voltage, {decimal_comma("r")} AS r,
       {decimal_comma("x")} AS x, segments
FROM (SELECT DISTINCT id, name, bus_a, bus_b FROM line_rows) JOIN line_entries e USING (name)"""

CASE_COUNTS = f"""{WITH_CASE}
SELECT (SELECT count(*) FROM scenarios) AS nscenarios,
       (SELECT max(time) FROM line_rows) AS horizon,
       (SELECT max(time) FROM bus_rows) AS bus_horizon,
       (SELECT count(*) FROM (SELECT DISTINCT id, name FROM bus_rows)) AS nbus,
       (SELECT count(*) FROM (SELECT DISTINCT id, name, bus_id FROM plant_rows)) AS ngen,
       (SELECT count(*) FROM (SELECT DISTINCT id, name, bus_a, bus_b FROM line_rows)) AS nlin"""

PLANTS_WITH_DECIMAL_POINTS = """
SELECT row_no, id, replace(cenname, ' ', '') AS cenname,
       replace(COLUMNS('^(cvar|effinciency|m.._power|vemb.*|cotaminima)$'), ',', '.')
FROM plant_info"""

SCENARIO_EXTRACT = WITH_CASE + union_all_kinds(
    "SELECT '{kind}' AS kind, row_no, id, time, name, {value} AS value FROM {kind}_rows WHERE hydro = 'Sim2'"
)

BUS_EXTRACT = f"""{WITH_CASE},
    chosen AS (SELECT min(id) AS bus FROM bus_rows WHERE id > 0)
SELECT 'bus' AS kind, row_no, hydro, id, time, name, cmgbar AS value FROM bus_rows JOIN chosen ON id = bus
UNION ALL SELECT 'plant', row_no, hydro, id, time, name, cenpgen FROM plant_rows JOIN chosen ON bus_id = bus
UNION ALL SELECT 'line', row_no, hydro, id, time, name, linflup FROM line_rows JOIN chosen ON bus IN (bus_a, bus_b)"""
