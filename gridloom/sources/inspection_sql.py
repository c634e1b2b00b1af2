"""DuckDB SQL equivalents of the file inspections, run against a `case_lines` table."""

from gridloom.common_sql import DECIMAL_PATTERN
from gridloom.sources.loaders_sql import split_line_sql

_WITH_CELLS = f"""
WITH separated AS (
        SELECT *, if(file_name IN ('ubibar.csv', 'centralesinfo.csv', 'linesinfo.csv'), ';', ',') AS sep
        FROM case_lines),
    split AS (SELECT *, {split_line_sql("sep")} AS cells FROM separated WHERE file_name LIKE '%.csv'),
    headers AS (SELECT case_id, file_name, cells AS names FROM split WHERE line_no = 1)"""

FILE_STATUS = f"""{_WITH_CELLS},
    expected(file_name, width, needed) AS (VALUES
        ('plpbar.csv', 12, NULL), ('plpcen.csv', 17, NULL), ('plplin.csv', 17, NULL), ('ubibar.csv', 4, NULL),
        ('centralesinfo.csv', 15, NULL), ('linesinfo.csv', 10, NULL),
        ('centrales.csv', NULL, ['cen_id', 'cen_name']), ('lineas.csv', NULL, ['lin_id', 'linname'])),
    files AS (
        SELECT case_id, file_name, names, count(*) FILTER (line_no > 1) AS n_data,
               count(*) FILTER (line_no > 1 AND len(cells) <> len(names)) AS n_ragged
        FROM split LEFT JOIN headers USING (case_id, file_name) GROUP BY ALL)
SELECT case_id, file_name,
       CASE WHEN n_data IS NULL THEN 'missing'
            WHEN names IS NULL OR len(names) <> width
              OR list_sort([lower(n) FOR n IN names IF list_contains(needed, lower(n))]) <> needed THEN 'bad_header'
            WHEN n_data = 0 THEN 'empty' WHEN n_ragged > 0 THEN 'ragged' ELSE 'ok' END AS status,
       len(names)::INT AS header_cells, coalesce(n_data, 0) AS data_lines, coalesce(n_ragged, 0) AS ragged_lines
FROM (FROM (SELECT DISTINCT case_id FROM case_lines), expected) LEFT JOIN files USING (case_id, file_name)"""

INFERRED_COLUMNS = f"""{_WITH_CELLS},
    columns AS (SELECT *, unnest(range(1, len(names) + 1))::INT AS column_no FROM headers),
    examined AS (
        SELECT c.case_id, c.file_name, column_no, names[column_no] AS header, trim(cells[column_no], ' ') AS cell,
               CASE WHEN cell NOT IN ('', 'NA', 'NaN') THEN cell END AS value
        FROM columns c LEFT JOIN split s
          ON s.case_id = c.case_id AND s.file_name = c.file_name AND line_no > 1 AND len(cells) = len(names))
SELECT case_id, file_name, column_no, header,
       CASE WHEN count(value) = 0 THEN 'empty' WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(cell) - count(value) AS n_missing
FROM examined GROUP BY case_id, file_name, column_no, header"""
