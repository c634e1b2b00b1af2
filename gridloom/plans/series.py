"""Time series tables, aligned by block number so that late-arriving rows and reruns map to the correct block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gridloom.functions.text import hash_partition_label
from gridloom.operators.axes import compute_axes
from gridloom.operators.series import (
    Alignment,
    align_result_rows,
    build_series,
    explode_series,
)
from gridloom.operators.versions import get_latest_series
from gridloom.sinks.tables import replace_table
from gridloom.sources.case import CaseSource, open_case
from gridloom.sources.layouts import BUS, LINE, PLANT, EntityKind
from gridloom.storage import literal, output_folder


def _assert_condition(
    series: DataFrame, kind: EntityKind, condition: str, error_detail: str
) -> DataFrame:
    # Assert in a filter, since a column would be pruned when the caller only counts or selects.
    message = (
        f"concat('{kind.name} ', id, ' in scenario ', scenario, ' {error_detail}')"
    )
    return series.where(f"assert_true({condition}, {message}) IS NULL")


def _series(
    spark: SparkSession, source: CaseSource, kind: EntityKind, strict: bool
) -> DataFrame:
    case = open_case(spark, source)
    series = build_series(case, compute_axes(case), kind, Alignment.LATEST)
    return (
        _assert_condition(series, kind, "n_gaps = 0", "has gaps") if strict else series
    )


def bus_series(
    spark: SparkSession, source: CaseSource, strict: bool = False
) -> DataFrame:
    """Return marginal cost and demand per bus, scenario and block; `strict` fails on a gap."""
    return explode_series(
        _series(spark, source, BUS, strict), BUS, "block.is_gap AS is_gap"
    )


def plant_series(
    spark: SparkSession, source: CaseSource, strict: bool = False
) -> DataFrame:
    """Return generation per connected plant, scenario and block; `strict` fails on a gap.

    `origin` is 'row' for a source result, 'absent' for a plant missing from the scenario (zero-filled) and
    'gap' for a missing block (null-filled).
    """
    origin = "CASE WHEN is_absent THEN 'absent' WHEN block.is_gap THEN 'gap' ELSE 'row' END AS origin"
    return explode_series(_series(spark, source, PLANT, strict), PLANT, origin)


def line_series(
    spark: SparkSession, source: CaseSource, strict: bool = False
) -> DataFrame:
    """Return flow and capacity per catalogued line, scenario and block, labelled by the line's endpoint buses.

    `strict` fails on a gap or on an endpoint that is not a known bus.
    """
    series = _series(spark, source, LINE, strict)
    if strict:
        series = _assert_condition(series, LINE, "ends_known", "ends at an unknown bus")
    return explode_series(series, LINE, "block.is_gap AS is_gap")


def number_blocks(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Map each record of the position-aligned documents to its source result row.

    `block` is assigned by position and `time` is the row's own block number; `is_shifted` flags a mismatch.
    """
    case = open_case(spark, source)
    axes = compute_axes(case)
    columns = [
        "scenario",
        "id",
        "block",
        "row_no",
        "time",
        "NOT time <=> block AS is_shifted",
    ]
    return case.per_kind(
        lambda kind: align_result_rows(case, axes, kind, Alignment.POSITION).selectExpr(
            *columns
        )
    )


def collect_series(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Write the latest readings as one row of arrays per entity and scenario, to serve charts from one table.

    The table is partitioned by kind and scenario for `read_series`. Series are neither gap-filled nor truncated at
    the horizon.
    """
    case = open_case(spark, source)

    def collect_readings(kind: EntityKind) -> DataFrame:
        return (
            get_latest_series(case, kind, kind.value)
            .groupBy("hydro", "id")
            .agg(
                expr("count(*) AS n_records"),
                expr(
                    f"sort_array(collect_list(struct(time, {kind.value} AS reading))) AS points"
                ),
            )
            .selectExpr(
                "hydro",
                "id",
                "n_records",
                "points.time AS times",
                "points.reading AS readings",
            )
        )

    series = case.per_kind(collect_readings).withColumn(
        "scenario_key", hash_partition_label("hydro")
    )
    partition_columns = ["kind", "scenario_key"]
    sorted_df = series.sortWithinPartitions(*partition_columns, "id")
    return replace_table(
        sorted_df, output_folder(spark, output_dir), "series", partition_columns
    ).drop("scenario_key")


def read_series(
    spark: SparkSession, folder: str, kind: EntityKind, scenario: str
) -> DataFrame:
    """Read one kind and scenario from the `collect_series` table in `folder`, pruning all other partitions."""
    partition_filter = (col("kind") == kind.name) & (
        col("scenario_key") == hash_partition_label(lit(scenario.replace(" ", "")))
    )
    return (
        spark.read.parquet(literal(f"{folder}/series"))
        .where(partition_filter)
        .drop("kind", "scenario_key")
    )
