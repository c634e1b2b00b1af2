"""DuckDB reference queries for the multi-case jobs, run against a `case_lines` table."""

from gridloom.sources import loaders_sql
from gridloom.sources.inspection_sql import FILE_STATUS

_WITH_RESULTS = f"""
WITH buses AS ({loaders_sql.LOADED_BUS_RESULTS}),
    plants AS ({loaders_sql.LOADED_PLANT_RESULTS}),
    lines AS ({loaders_sql.LOADED_LINE_RESULTS})"""

FACTS_OF_ALL_CASES = f"""{_WITH_RESULTS},
    dimensions AS ({loaders_sql.LOADED_DIMENSIONS})
SELECT case_id, 'bar_dynamic' AS fact, d.id AS entity_id, hidro AS hydro, time, cmgbar AS value
FROM buses JOIN ({loaders_sql.LOADED_BUS_LOCATIONS}) d USING (case_id, barname)
UNION ALL SELECT case_id, 'cen_dynamic', d.id, hidro, time, cenpgen
FROM plants JOIN dimensions d USING (case_id) WHERE kind = 'plant' AND name = cenname
UNION ALL SELECT case_id, 'lin_dynamic', d.id, hidro, time, linflup
FROM lines JOIN dimensions d USING (case_id) WHERE kind = 'line' AND name = linname"""

_WITH_DOCUMENTS = f"""{_WITH_RESULTS},
    ready AS (
        SELECT case_id FROM ({FILE_STATUS})
        WHERE file_name IN ('plpbar.csv', 'plpcen.csv', 'plplin.csv', 'linesinfo.csv')
        GROUP BY case_id HAVING bool_and(status NOT IN ('missing', 'bad_header'))),
    horizons AS (
        SELECT case_id, greatest(coalesce(max(time), 0), 0)::BIGINT AS t
        FROM ready LEFT JOIN lines USING (case_id) GROUP BY ALL),
    scenarios AS (
        SELECT case_id, hidro, row_number() OVER (PARTITION BY case_id ORDER BY min(line_no)) AS scenario
        FROM buses WHERE hidro IS NOT NULL GROUP BY case_id, hidro),
    entities AS (
        SELECT case_id, 'Bus/bus' AS stem, id FROM buses
        UNION SELECT case_id, 'Centrals/central', id FROM plants WHERE bus_id <> 0
        UNION SELECT case_id, 'Lines/line', e.id
        FROM ({loaders_sql.LOADED_LINE_INFO}) e JOIN lines USING (case_id, linname)),
    readings AS (
        SELECT *, row_number() OVER (PARTITION BY case_id, stem, hidro, id ORDER BY line_no) AS place
        FROM (SELECT case_id, 'Bus/bus' AS stem, hidro, id, line_no, cmgbar AS value FROM buses
              UNION ALL SELECT case_id, 'Centrals/central', hidro, id, line_no, cenpgen FROM plants
              UNION ALL SELECT case_id, 'Lines/line', hidro, id, line_no, linflup FROM lines)),
    documents AS (
        SELECT case_id, format('Scenarios/{{}}/{{}}_{{}}.json', scenario, stem, id) AS path, t,
               stem = 'Centrals/central' AND count(place) = 0 AND t > 0 AS is_absent,
               count(value) FILTER (place <= t) AS n_values, max(value) FILTER (place <= t) AS max_value
        FROM horizons JOIN scenarios USING (case_id) JOIN entities USING (case_id)
        LEFT JOIN readings USING (case_id, stem, hidro, id)
        WHERE id IS NOT NULL GROUP BY case_id, scenario, stem, id, t)"""

DOCUMENTS_OF_ALL_CASES = f"""{_WITH_DOCUMENTS}
SELECT case_id, path, t AS n_records, if(is_absent, t, n_values) AS n_values, if(is_absent, 0, max_value) AS max_value
FROM documents
UNION ALL SELECT case_id, 'Scenarios/hydrologies.json', count(scenario), NULL, NULL
FROM ready LEFT JOIN scenarios USING (case_id) GROUP BY case_id"""

FOLDERS_OF_ALL_CASES = f"""{_WITH_DOCUMENTS},
    folders AS (
        SELECT case_id, format('Scenarios/{{}}/{{}}', scenario, kind) AS path, scenario::INT AS scenario, hidro AS hydro
        FROM ready JOIN scenarios USING (case_id), (VALUES ('Bus'), ('Centrals'), ('Lines')) kinds (kind))
SELECT f.*, count(d.path) AS n_documents
FROM folders f LEFT JOIN documents d ON d.case_id = f.case_id AND starts_with(d.path, f.path || '/') GROUP BY ALL
UNION ALL SELECT case_id, path, NULL, NULL, n
FROM ready, (VALUES ('Topology/Electric', 0), ('Topology/Hydric', 0), ('Scenarios', 1)) fixed (path, n)"""
