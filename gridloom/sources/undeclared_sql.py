"""DuckDB reference queries for reading `large_case_lines` with type inference."""

from gridloom.common_sql import parse_decimal_sql
from gridloom.sources.loaders_sql import split_line_sql

_WITH_TYPES = f"""
WITH separated AS (
        SELECT *, if(file_name IN ('ubibar.csv', 'centralesinfo.csv', 'linesinfo.csv'), ';', ',') AS sep
        FROM large_case_lines WHERE file_name LIKE '%.csv'),
    split AS (SELECT *, {split_line_sql("sep")} AS cells FROM separated),
    headers AS (
        SELECT file_name, arg_min(line_text, row_no) AS first_line, arg_min(cells, row_no) AS names
        FROM split GROUP BY file_name),
    cells AS (
        SELECT file_name, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
        FROM split JOIN headers USING (file_name)
        WHERE line_text NOT IN ('', first_line) AND len(cells) = len(names)),
    judged AS (
        SELECT *, trim(cell, ' ') AS bare,
               CASE WHEN bare IN ('', 'NA', 'NaN', '*********') THEN NULL
                    WHEN regexp_full_match(bare, '[+-]?[0-9]+') AND try_cast(bare AS BIGINT) IS NOT NULL THEN 1
                    WHEN {parse_decimal_sql("bare")} IS NOT NULL THEN 2 ELSE 3 END AS own_width
        FROM cells),
    typed AS (SELECT *, coalesce(max(own_width) OVER (PARTITION BY file_name, column_no), 3) AS width FROM judged)"""

ROWS_BY_INFERRED_TYPE = f"""{_WITH_TYPES}
SELECT file_name, row_no,
       coalesce(list(try_cast(bare AS BIGINT) ORDER BY column_no) FILTER (width = 1), []) AS integers,
       coalesce(list({parse_decimal_sql("bare")} ORDER BY column_no) FILTER (width = 2), []) AS doubles,
       coalesce(list(nullif(cell, '') ORDER BY column_no) FILTER (width = 3), []) AS texts
FROM typed GROUP BY file_name, row_no"""

TYPE_INFERENCE_EVIDENCE = f"""{_WITH_TYPES},
    columns AS (SELECT file_name, unnest(names) AS header, generate_subscripts(names, 1) AS column_no FROM headers)
SELECT file_name, column_no::INT AS column_no, header,
       ['integer', 'double', 'text'][coalesce(max(width), 3)] AS inferred_type,
       count(own_width) AS n_values, count(cell) - count(own_width) AS n_missing,
       count(*) FILTER (own_width = width) AS n_deciding, min(row_no) FILTER (own_width = width) AS decided_at
FROM columns LEFT JOIN typed USING (file_name, column_no) GROUP BY ALL"""
