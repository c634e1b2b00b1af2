"""Parse CSV lines into typed rows, recording a reason for every rejected file or line."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, size

from gridloom.functions.cells import cell_count, split_cells
from gridloom.functions.numbers import (
    is_missing,
    parse_decimal,
    parse_decimal_comma,
    parse_integer,
)
from gridloom.operators.joins import skew_safe_join
from gridloom.session import with_setting
from gridloom.sources.layouts import Field, Layout
from gridloom.sources.lines import CaseLines
from gridloom.storage import materialize

BLANK_LINE = "blank line"
_MALFORMED = "malformed"

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing one file type across all cases.

    `rows` has `case_id`, `line_no` and the typed columns; `refused` has the rejected raw lines with a `reason`;
    `accepted_cases` lists the cases whose file has a valid header, even if it has no data rows.
    """

    rows: DataFrame
    refused: DataFrame
    accepted_cases: DataFrame


def header_error(layout: Layout, cells_expr: str) -> Column:
    """Return an error message if the array of header cells does not match the layout, otherwise null."""
    if not layout.by_header:
        expected = len(layout.fields)
        message = (
            f"concat('header has ', size({cells_expr}), ' cells, expected {expected}')"
        )
        return expr(f"if(size({cells_expr}) = {expected}, NULL, {message})")
    checks = (
        f"WHEN size(filter({cells_expr}, cell -> translate(cell, {_ASCII_LOWER}) = '{field.name}')) <> 1"
        f" THEN 'header must have {field.label} exactly once'"
        for field in layout.fields
    )
    return expr(f"CASE {' '.join(checks)} END")


def header_metadata_columns(layout: Layout) -> list[Column]:
    """Return the header metadata columns required by `validate_lines`, derived from the header's `cells`."""
    names = f"transform(cells, cell -> translate(cell, {_ASCII_LOWER}))"
    positions = [
        f"int(array_position({names}, '{field.name}')) - 1 AS {field.name}_at"
        for field in layout.fields
    ]
    structure_cols = size("cells").alias("header_cells"), header_error(
        layout, "cells"
    ).alias("header_fault")
    return [*structure_cols, *map(expr, positions if layout.by_header else ())]


def _with_cells(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add a `cell` struct with the raw text of each declared column. Empty cells become null."""
    if layout.by_header:
        fields_sql = ", ".join(
            f"nullif(get(cells, {field.name}_at), '') AS {field.name}"
            for field in layout.fields
        )
        split_df = lines_df.withColumn(
            "cells", split_cells("line_text", layout.separator)
        )
        return split_df.withColumn("cell", expr(f"struct({fields_sql})"))
    schema = ", ".join(f"{field.name} STRING" for field in layout.fields)
    well_formed_text = expr("if(shape_fault IS NULL, line_text, NULL)")
    return lines_df.withColumn(
        "cell",
        from_csv(well_formed_text, schema, {"sep": layout.separator, "escape": '"'}),
    )


def _value(layout: Layout, field: Field) -> Column:
    cell = f"cell.{field.name}"
    if field.type == "STRING":
        return expr(cell)
    if field.type != "DOUBLE":
        return parse_integer(cell, field.type)
    return (
        parse_decimal_comma(cell)
        if field.name in layout.decimal_comma
        else parse_decimal(cell)
    )


def _with_structure_error(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add `shape_fault`, the error message for a missing or invalid header, a blank line or a wrong cell count."""
    error_sql = f"""
        CASE WHEN header_cells IS NULL THEN 'file refused: no header'
             WHEN header_fault IS NOT NULL THEN concat('file refused: ', header_fault)
             WHEN n_cells = header_cells THEN NULL
             WHEN trim(line_text) = '' THEN '{BLANK_LINE}'
             ELSE concat('line has ', n_cells, ' cells, expected ', header_cells)
        END"""
    counted_df = lines_df.withColumn(
        "n_cells", cell_count("line_text", layout.separator)
    )
    return counted_df.withColumn("shape_fault", expr(error_sql))


def _with_typed_columns(
    lines_df: DataFrame, layout: Layout, fields: Sequence[Field]
) -> DataFrame:
    """Add a typed column per field and a rejection `reason`, which is null for valid lines."""
    numeric_cols = [
        field.name
        for field in fields
        if field.type != "STRING" and field.name not in layout.optional
    ]
    typed_cols = {field.name: _value(layout, field) for field in fields}
    missing_flags = {
        f"{name}_missing": is_missing(f"cell.{name}") for name in numeric_cols
    }
    checks = " ".join(
        f"WHEN {name} IS NULL AND NOT {name}_missing THEN '{_MALFORMED} {name}'"
        for name in numeric_cols
    )
    reason_sql = f"coalesce(shape_fault, CASE {checks} END)"
    return lines_df.withColumns(typed_cols | missing_flags).withColumn(
        "reason", expr(reason_sql)
    )


def validate_lines(
    lines_df: DataFrame, layout: Layout, fields: Sequence[Field]
) -> DataFrame:
    """Add a typed column per field and a rejection `reason` to lines that have the `header_metadata_columns`.

    An invalid header rejects the entire file. A line is rejected if its cell count differs from the header's or it
    contains a malformed number.
    """
    return _with_typed_columns(
        _with_cells(_with_structure_error(lines_df, layout), layout), layout, fields
    )


def parsing_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the method size for whole-stage code generation.

    When fused into one method, the cell checks exceed the JVM's JIT compilation limit and run at half speed.
    """
    return with_setting(spark, "spark.sql.codegen.hugeMethodLimit", 8000)


def materialize_validated(validated_df: DataFrame) -> DataFrame:
    """Materialize validated lines to a scratch table so they are parsed only once."""
    with parsing_settings(validated_df.sparkSession):
        return materialize(validated_df)


def parse_files(lines: CaseLines, layout: Layout) -> ParsedFiles:
    """Parse the loaded columns of all files named by the layout into one scratch table, in the tasks that read them."""
    files = lines.where(col("file_name") == layout.file_name)
    cols = [field.name for field in layout.loaded_fields]
    headers_df = files.headers().withColumn(
        "cells", split_cells("line_text", layout.separator)
    )
    headers_df = materialize(
        headers_df.select("case_id", *header_metadata_columns(layout))
    )
    joined_df = files.by_file(
        lambda df: skew_safe_join(df, headers_df, ["case_id"], "left")
    ).read()
    parsed_df = materialize_validated(
        validate_lines(joined_df, layout, layout.loaded_fields).selectExpr(
            "case_id",
            "file_name",
            "line_no",
            "nvl2(reason, line_text, NULL) AS line_text",
            "reason",
            *cols,
        )
    )
    return ParsedFiles(
        rows=parsed_df.where("reason IS NULL AND line_no > 1").select(
            "case_id", "line_no", *cols
        ),
        refused=parsed_df.where(
            f"reason IS NOT NULL AND (line_no > 1 OR reason NOT LIKE '{_MALFORMED}%')"
        ).drop(*cols),
        accepted_cases=headers_df.where("header_fault IS NULL").select("case_id"),
    )
