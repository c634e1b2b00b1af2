"""DuckDB reference queries for the results of the document exports."""

from gridloom.common_sql import WITH_CASE
from gridloom.plans.series_sql import WITH_ENTITIES

_NUMBERED = "SELECT * REPLACE (row_number() OVER (PARTITION BY hydro, id ORDER BY row_no)::INT AS time)"

_WITH_DOCUMENTS = f"""{WITH_ENTITIES},
    bus_files AS (
        SELECT *, format('Scenarios/{{}}/Bus/bus_{{}}.json', scenario, id) AS path FROM scenarios, bus_entities),
    plant_files AS (
        SELECT *, format('Scenarios/{{}}/Centrals/central_{{}}.json', scenario, id) AS path
        FROM scenarios, plant_entities),
    line_files AS (
        SELECT scenarios.*, e.*, a.name || '->' || b.name AS name,
               format('Scenarios/{{}}/Lines/line_{{}}.json', scenario, id) AS path
        FROM scenarios, line_entities e LEFT JOIN bus_places a ON a.place = bus_a
        LEFT JOIN bus_places b ON b.place = bus_b),
    bus_records AS (
        SELECT path, scenario, id, time, grid.name, cmgbar AS marginal_cost, cmgbar AS value, dembare, dembarp, barretp
        FROM (FROM bus_files, blocks) grid LEFT JOIN ({_NUMBERED} FROM bus_rows) USING (hydro, id, time)),
    plant_records AS (
        SELECT path, scenario, id, time, grid.bus_id, grid.name, if(present, r.cenpgen, 0) AS cenpgen,
               if(present, r.cenpgen, 0) AS value, if(present, r.cencvar, 0) AS cencvar,
               if(present, r.cenqgen, 0) AS cenqgen
        FROM (FROM plant_files, blocks) grid LEFT JOIN ({_NUMBERED} FROM plant_rows) r USING (hydro, id, time)
        LEFT JOIN present_plants USING (hydro, id)),
    line_records AS (
        SELECT path, scenario, id, time, grid.name, grid.bus_a, grid.bus_b, linflup AS flow, linflup AS value, capacity
        FROM (FROM line_files, blocks) grid LEFT JOIN ({_NUMBERED} FROM line_rows) USING (hydro, id, time))"""

BUS_DOCUMENT_RECORDS = f"{_WITH_DOCUMENTS} SELECT * FROM bus_records"
PLANT_DOCUMENT_RECORDS = f"{_WITH_DOCUMENTS} SELECT * FROM plant_records"
LINE_DOCUMENT_RECORDS = f"{_WITH_DOCUMENTS} SELECT * FROM line_records"

_FILES = """
SELECT scenario, hydro, 'bus' AS kind, id, name, path FROM bus_files
UNION ALL SELECT scenario, hydro, 'plant', id, name, path FROM plant_files
UNION ALL SELECT scenario, hydro, 'line', id, name, path FROM line_files"""

DOCUMENT_LAYOUT = _WITH_DOCUMENTS + _FILES

DOCUMENT_SUMMARY = f"""{_WITH_DOCUMENTS},
    records AS (
        SELECT path, value FROM bus_records UNION ALL SELECT path, value FROM plant_records
        UNION ALL SELECT path, value FROM line_records)
SELECT path, (SELECT t FROM horizon)::BIGINT AS n_records, count(value) AS n_values, max(value) AS max_value
FROM ({_FILES}) LEFT JOIN records USING (path) GROUP BY path
UNION ALL SELECT 'Scenarios/hydrologies.json', count(*), NULL, NULL FROM scenarios"""

SCENARIO_NUMBERS = f"{WITH_CASE} SELECT * FROM scenarios"
