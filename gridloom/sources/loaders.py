"""Load one file type across multiple cases, quarantining invalid files and lines.

Each loader takes a folder of case folders, or their lines as a DataFrame, and returns typed, cleaned rows
keyed by `case_id` and `line_no`. Rejected lines are written, with the rejection reason, to
`<output_dir>/quarantine/<table>`.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.text import remove_spaces
from gridloom.session import run_concurrently
from gridloom.sinks.tables import replace_table
from gridloom.sources import layouts
from gridloom.sources.layouts import Layout
from gridloom.sources.lines import LineSource, open_case_lines
from gridloom.sources.parsing import ParsedFiles, parse_files
from gridloom.storage import output_folder


def load_files(
    spark: SparkSession, source: LineSource, wanted: Sequence[Layout]
) -> dict[Layout, ParsedFiles]:
    """Parse and clean the requested files for every case, scanning the folders once."""
    lines = open_case_lines(spark, source, [layout.file_name for layout in wanted])

    def parse_and_clean(layout: Layout) -> ParsedFiles:
        parsed = parse_files(lines, layout)
        return replace(
            parsed,
            rows=parsed.rows.withColumns(
                {name: remove_spaces(name) for name in layout.unspaced}
            ),
        )

    return dict(zip(wanted, run_concurrently(spark, parse_and_clean, wanted)))


def _load(
    spark: SparkSession, source: LineSource, output_dir: str | None, *wanted: Layout
) -> list[DataFrame]:
    parsed = load_files(spark, source, wanted)
    quarantine_dir = f"{output_folder(spark, output_dir)}/quarantine"
    run_concurrently(
        spark,
        lambda layout: replace_table(
            parsed[layout].refused, quarantine_dir, layout.table
        ),
        wanted,
    )
    return [parsed[layout].rows for layout in wanted]


def load_bus_results(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load bus marginal costs and demand for every case."""
    return _load(spark, source, output_dir, layouts.BUS_RESULTS)[0]


def load_plant_results(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load plant output, water flow and variable cost for every case, including unconnected plants."""
    return _load(spark, source, output_dir, layouts.PLANT_RESULTS)[0]


def load_line_results(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load transmission line flows, capacities and losses for every case."""
    return _load(spark, source, output_dir, layouts.LINE_RESULTS)[0]


def load_bus_locations(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load bus coordinates for every case, without range validation."""
    return _load(spark, source, output_dir, layouts.BUS_LOCATIONS)[0]


def load_plant_info(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load plant and reservoir parameters for every case."""
    return _load(spark, source, output_dir, layouts.PLANT_INFO)[0]


def load_line_info(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load transmission line endpoints, limits and electrical parameters for every case."""
    return _load(spark, source, output_dir, layouts.LINE_INFO)[0]


def load_dimensions(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Load plant and line ids for every case, resolving columns by each file's header."""
    plant_df, line_df = _load(
        spark, source, output_dir, layouts.PLANT_DIM, layouts.LINE_DIM
    )
    return plant_df.selectExpr(
        "case_id", "'plant' AS kind", "line_no", "cen_id AS id", "cen_name AS name"
    ).unionByName(
        line_df.selectExpr(
            "case_id", "'line' AS kind", "line_no", "lin_id AS id", "linname AS name"
        )
    )
