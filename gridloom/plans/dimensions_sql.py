"""DuckDB reference queries for the dimension jobs."""

from gridloom.common_sql import WITH_CASE, union_all_kinds
from gridloom.sources.layouts import LINE, PLANT, EntityKind
from gridloom.sources.loaders_sql import split_line_sql, load_rows_sql

EXTENDED_DIMENSIONS = WITH_CASE + union_all_kinds(
    """
SELECT '{kind}' AS kind, id, name, is_new, (SELECT count(*) FROM {kind}_rows r WHERE r.name = e.name) AS result_rows
FROM (SELECT entity_id AS id, name, false AS is_new FROM {kind}_dimension
      UNION ALL
      SELECT (SELECT greatest(coalesce(max(entity_id), 0), 0) FROM {kind}_dimension)
             + row_number() OVER (ORDER BY min(row_no)), name, true
      FROM {kind}_rows ANTI JOIN {kind}_dimension USING (name) WHERE name IS NOT NULL GROUP BY name) e"""
)


def _totals(kind: EntityKind, amount_expr: str) -> str:
    id_column, name_column = (field.name for field in kind.dimension.fields)
    return f"""
SELECT '{kind.name}' AS kind, c.column_no, h.cell AS attribute, c.cell AS label, hidro AS hydro, time,
       count(*) AS n_rows, count(DISTINCT d.{id_column}) AS n_entities, coalesce(sum({amount_expr}), 0) AS total
FROM ({load_rows_sql(kind.results)}) r JOIN ({load_rows_sql(kind.dimension)}) d ON r.{kind.name_column} = d.{name_column}
JOIN dimension_cells c ON c.file_name = '{kind.dimension.file_name}' AND c.line_no = d.line_no
JOIN dimension_cells h ON h.file_name = c.file_name AND h.line_no = 1 AND h.column_no = c.column_no
WHERE coalesce(lower(h.cell), '') NOT IN ('{id_column}', '{name_column}') GROUP BY ALL"""


TOTALS_BY_ATTRIBUTE = f"""
WITH case_lines AS (
        SELECT 0 AS case_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS line_no, line_text
        FROM large_case_lines),
    dimension_cells AS (
        SELECT file_name, line_no, generate_subscripts(cells, 1)::INT AS column_no,
               unnest([nullif(cell, '') FOR cell IN cells]) AS cell
        FROM (SELECT *, {split_line_sql("','")} AS cells FROM case_lines
              WHERE file_name IN ('centrales.csv', 'lineas.csv')))
{_totals(PLANT, "if(cenpgen > 0, cenpgen, NULL)")} UNION ALL {_totals(LINE, "abs(linflup)")}"""
