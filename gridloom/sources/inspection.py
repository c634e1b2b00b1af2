"""Inspect raw case files before conversion."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, lit, size, when

from gridloom.functions.cells import cell_count, split_cells
from gridloom.functions.numbers import is_decimal, is_integer, is_missing
from gridloom.operators.joins import skew_safe_join
from gridloom.sinks.tables import replace_table
from gridloom.sources.layouts import LAYOUTS, SEMICOLON_FILES
from gridloom.sources.lines import LineSource, list_case_files, open_case_lines
from gridloom.sources.parsing import header_error
from gridloom.storage import output_folder

_FILE = ["case_id", "file_name"]
_EXPECTED_FILES = [layout.file_name for layout in LAYOUTS]


def _apply_with_separator(function: Callable[[str, str], Column]) -> Column:
    uses_semicolon = col("file_name").isin(SEMICOLON_FILES)
    return when(uses_semicolon, function("line_text", ";")).otherwise(
        function("line_text", ",")
    )


def inventory_case_folders(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write an archive's `inventory` table, listing each case's files with their `n_parts` and `n_bytes`.

    The files are not opened. A case with no files gets one row with a null `file_name`.
    """
    cases_df, parts_df = list_case_files(spark, str(source))
    files_df = parts_df.groupBy(*_FILE).agg(
        expr("count(*) AS n_parts"), expr("sum(size) AS n_bytes")
    )
    inventory_df = skew_safe_join(cases_df, files_df, ["case_id"], "left").fillna(0)
    return replace_table(inventory_df, output_folder(spark, output_dir), "inventory")


def validate_case_files(spark: SparkSession, source: LineSource) -> DataFrame:
    """Check that every case has all eight files with the expected structure.

    `status` is the first match among missing, bad_header, empty, ragged and ok. Line counts are pre-aggregated
    map-side by cell count, so only a few rows per file are shuffled.
    """
    case_lines = open_case_lines(spark, source, _EXPECTED_FILES)
    expected_df = case_lines.cases.withColumn(
        "file_name", explode(lit(_EXPECTED_FILES))
    )
    expected_file_lines = case_lines.where(col("file_name").isin(_EXPECTED_FILES))
    header_errors = (
        when(expr(f"file_name = '{layout.file_name}'"), header_error(layout, "cells"))
        for layout in LAYOUTS
    )
    headers_df = (
        expected_file_lines.headers()
        .withColumn("cells", _apply_with_separator(split_cells))
        .withColumn("fault", coalesce(*header_errors))
        .selectExpr(
            *_FILE, "size(cells) AS header_cells", "fault IS NULL AS header_fits"
        )
    )
    line_counts_df = (
        expected_file_lines.read()
        .withColumn("n_cells", _apply_with_separator(cell_count))
        .groupBy(*_FILE, "n_cells")
        .agg(expr("count_if(line_no > 1) AS n_lines"))
    )
    status_expr = """
        CASE WHEN NOT present THEN 'missing'
             WHEN header_fits IS NOT TRUE THEN 'bad_header'
             WHEN data_lines = 0 THEN 'empty'
             WHEN ragged_lines > 0 THEN 'ragged'
             ELSE 'ok'
        END"""
    return (
        expected_df.join(headers_df, _FILE, "left")
        .join(line_counts_df, _FILE, "left")
        .groupBy(*_FILE, "header_cells", "header_fits")
        .agg(
            expr("count(n_cells) > 0 AS present"),
            expr("sum(coalesce(n_lines, 0)) AS data_lines"),
            expr("sum(if(n_cells <> header_cells, n_lines, 0)) AS ragged_lines"),
        )
        .selectExpr(
            *_FILE,
            f"{status_expr} AS status",
            "header_cells",
            "data_lines",
            "ragged_lines",
        )
    )


def infer_csv_schemas(spark: SparkSession, source: LineSource) -> DataFrame:
    """Infer the column names and types of every CSV file from its content, to reveal schema drift between cases.

    The inferred type is empty, integer, double or string. Only lines with as many cells as the header are used.
    Other lines are filtered out after aggregation, which avoids joining every line to its header.
    """

    def explode_cells(lines_df: DataFrame) -> DataFrame:
        split_df = lines_df.withColumn(
            "cells", _apply_with_separator(split_cells)
        ).withColumn("n_cells", size("cells"))
        return split_df.selectExpr(
            *_FILE, "n_cells", "posexplode(cells) AS (position, cell)"
        )

    csv_lines = open_case_lines(spark, source).where("endswith(file_name, '.csv')")
    column_keys = [*_FILE, "n_cells", "position"]
    type_rank = (
        when(is_missing("cell"), 0)
        .when(is_integer("cell"), 1)
        .when(is_decimal("cell"), 2)
        .otherwise(3)
    )
    column_stats_df = (
        explode_cells(csv_lines.read().where("line_no > 1"))
        .withColumn("generality", type_rank)
        .groupBy(*column_keys)
        .agg(
            expr("max(generality) AS widest"),
            expr("count_if(generality > 0) AS n_values"),
            expr("count_if(generality = 0) AS n_missing"),
        )
    )
    return (
        explode_cells(csv_lines.headers())
        .join(column_stats_df, column_keys, "left")
        .selectExpr(
            *_FILE,
            "position + 1 AS column_no",
            "cell AS header",
            "array('empty', 'integer', 'double', 'string')[coalesce(widest, 0)] AS inferred_type",
            "coalesce(n_values, 0) AS n_values",
            "coalesce(n_missing, 0) AS n_missing",
        )
    )
