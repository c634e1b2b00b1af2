"""DuckDB SQL equivalents of the loaders, reading from a `case_lines` table."""

from gridloom.common_sql import parse_decimal_sql, decimal_comma
from gridloom.sources import layouts
from gridloom.sources.layouts import Field, Layout


def split_line_sql(separator: str) -> str:
    """Build SQL that splits `line_text` into unquoted cells. `separator` is a SQL expression."""
    pattern = f"""{separator} || '("(?:[^"]|"")*"|[^' || {separator} || ']*)'"""
    unquoted = """if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)"""
    return f"[{unquoted} FOR cell IN regexp_extract_all({separator} || line_text, {pattern}, 1)]"


def _cast_cell_sql(layout: Layout, field: Field, cell: str) -> str:
    if field.type == "STRING":
        return (
            f"replace(nullif({cell}, ''), ' ', '')"
            if field.name in layout.unspaced
            else f"nullif({cell}, '')"
        )
    if field.type == "DOUBLE":
        return (
            decimal_comma(cell)
            if field.name in layout.decimal_comma
            else parse_decimal_sql(cell)
        )
    return f"""(CASE WHEN regexp_full_match({cell}, ' *[+-]?[0-9]+ *') THEN try_cast({cell} AS {field.type})
                     ELSE try_cast(trunc({parse_decimal_sql(cell)}) AS {field.type}) END)"""


def load_rows_sql(layout: Layout) -> str:
    """Build a query that returns the valid, typed rows of the layout's file for every case."""
    if layout.by_header:
        cell_exprs = {
            field: f"l.cells[list_position(names, '{field.name}')]"
            for field in layout.fields
        }
        header_valid = " AND ".join(
            f"len([n FOR n IN names IF n = '{field.name}']) = 1"
            for field in layout.fields
        )
    else:
        cell_exprs = {
            field: f"l.cells[{position}]"
            for position, field in enumerate(layout.fields, 1)
        }
        header_valid = f"len(names) = {len(layout.fields)}"
    cast_exprs = {
        field: _cast_cell_sql(layout, field, cell_exprs[field])
        for field in layout.loaded_fields
    }
    numbers_valid = " AND ".join(
        f"({expr} IS NOT NULL OR trim({cell_exprs[field]}, ' ') IN ('', 'NA', 'NaN'))"
        for field, expr in cast_exprs.items()
        if field.type != "STRING"
    )
    return f"""
WITH split AS (
        SELECT *, {split_line_sql(repr(layout.separator))} AS cells
        FROM case_lines WHERE file_name = '{layout.file_name}'),
     headers AS (SELECT case_id, [lower(cell) FOR cell IN cells] AS names FROM split WHERE line_no = 1)
SELECT case_id, line_no, {", ".join(f"{expr} AS {field.name}" for field, expr in cast_exprs.items())}
FROM split l JOIN headers USING (case_id)
WHERE {header_valid} AND line_no > 1 AND len(l.cells) = len(names) AND {numbers_valid}"""


LOADED_BUS_RESULTS = load_rows_sql(layouts.BUS_RESULTS)
LOADED_PLANT_RESULTS = load_rows_sql(layouts.PLANT_RESULTS)
LOADED_LINE_RESULTS = load_rows_sql(layouts.LINE_RESULTS)
LOADED_BUS_LOCATIONS = load_rows_sql(layouts.BUS_LOCATIONS)
LOADED_PLANT_INFO = load_rows_sql(layouts.PLANT_INFO)
LOADED_LINE_INFO = load_rows_sql(layouts.LINE_INFO)

LOADED_DIMENSIONS = f"""
SELECT case_id, 'plant' AS kind, line_no, cen_id AS id, cen_name AS name FROM ({load_rows_sql(layouts.PLANT_DIM)})
UNION ALL SELECT case_id, 'line', line_no, lin_id, linname FROM ({load_rows_sql(layouts.LINE_DIM)})"""
