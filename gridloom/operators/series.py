"""Complete time series: one per scenario and entity, with exactly one record for each block of the horizon."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, expr, isnull, lit, when

from gridloom.functions.arrays import sequence_from_one
from gridloom.functions.text import to_json_with_nulls
from gridloom.operators.axes import Axes
from gridloom.operators.entities import (
    get_connected_plants,
    get_labelled_lines,
    get_named_buses,
)
from gridloom.operators.versions import (
    top_n_per_key,
    has_hot_entity,
    get_latest_in_groups,
)
from gridloom.sources.case import Case
from gridloom.sources.layouts import BUS, LINE, PLANT, EntityKind


class Alignment(Enum):
    """Strategy for selecting the result row for block n of a series."""

    POSITION = "position"
    """Use the series' n-th row in file order, regardless of its block number."""
    LATEST = "latest"
    """Use the last row with block number n, so late-arriving rows and reruns map to the correct block."""
    ORIGINAL = "original"
    """Use the first row with block number n, ignoring later reruns."""


@dataclass(frozen=True)
class RecordSchema:
    """Fields of a series record after `id` and `time`: entity attributes, then measures mapped to result columns."""

    attributes: tuple[str, ...]
    measures: dict[str, str]

    @property
    def sources(self) -> list[str]:
        """The distinct source columns of the measures."""
        return list(dict.fromkeys(self.measures.values()))


# Field names and order must match what downstream consumers of the documents expect.
RECORD_SCHEMAS = {
    BUS: RecordSchema(
        ("name",),
        dict(
            marginal_cost="cmgbar",
            value="cmgbar",
            DemBarE="dembare",
            DemBarP="dembarp",
            BarRetP="barretp",
        ),
    ),
    PLANT: RecordSchema(
        ("bus_id", "name"),
        dict(CenPgen="cenpgen", value="cenpgen", CenCVar="cencvar", CenQgen="cenqgen"),
    ),
    LINE: RecordSchema(
        ("name", "bus_a", "bus_b"),
        dict(flow="linflup", value="linflup", capacity="capacity"),
    ),
}


def get_series_entities(
    case: Case, kind: EntityKind, alignment: Alignment = Alignment.LATEST
) -> DataFrame:
    """Return the entities of `kind` to build series for, with their record attributes."""
    if kind is LINE:
        return get_labelled_lines(case, by_position=alignment is Alignment.POSITION)
    return get_connected_plants(case) if kind is PLANT else get_named_buses(case)


def align_result_rows(
    case: Case, axes: Axes, kind: EntityKind, alignment: Alignment
) -> DataFrame:
    """Assign result rows to blocks, keeping at most one row per series and `block`.

    When aligning by block number, one row outside the horizon is retained as block 0, so that a series
    with only out-of-range rows is not treated as absent.
    """
    series_key = ["id", "scenario", *case.scope]
    source_columns = RECORD_SCHEMAS[kind].sources
    results_df = axes.locate(case.results(kind).where("id IS NOT NULL"))
    if alignment is Alignment.POSITION:
        return top_n_per_key(
            results_df, series_key, ["row_no"], axes.longest_horizon, "block"
        ).where("block <= horizon")
    aligned_df = results_df.withColumn(
        "block", expr("if(time BETWEEN 1 AND horizon, time, 0)")
    )
    order = "row_no" if alignment is Alignment.LATEST else "~row_no"
    return get_latest_in_groups(
        aligned_df,
        series_key,
        ["block"],
        source_columns,
        order,
        has_hot_entity(case, kind),
    )


def build_series(
    case: Case, axes: Axes, kind: EntityKind, alignment: Alignment
) -> DataFrame:
    """Build one row per scenario and entity, with a sorted `blocks` array covering 1..horizon.

    Each block is a struct of `time`, `is_gap` and the kind's measures. Blocks with no result row are gaps with
    null measures, counted in `n_gaps`. The exception is a plant with no rows at all in a scenario
    (`is_absent`): it did not run, so its measures are zero-filled. Array size is bounded by the horizon,
    regardless of the number of input rows.
    """
    series_key = ["id", "scenario", *case.scope]
    source_columns = RECORD_SCHEMAS[kind].sources
    block_expr = f"struct(block AS time, false AS is_gap, {', '.join(source_columns)})"
    blocks_df = (
        align_result_rows(case, axes, kind, alignment)
        .groupBy(*series_key)
        .agg(expr(f"collect_list(if(block > 0, {block_expr}, NULL)) AS found"))
    )
    default_measures = ", ".join(
        f"if(is_absent, 0D, NULL) AS {name}" for name in source_columns
    )
    fill_expr = f"transform(unfilled, time -> struct(time AS time, NOT is_absent AS is_gap, {default_measures}))"
    missing_blocks = when(
        expr("size(found) < horizon"),
        array_except(sequence_from_one("horizon"), "found.time"),
    )
    return (
        axes.spread(get_series_entities(case, kind, alignment))
        .join(blocks_df.hint("merge"), series_key, "left")
        .withColumn("is_absent", isnull("found") if kind is PLANT else lit(False))
        .withColumn("found", expr("coalesce(found, array())"))
        .withColumn("unfilled", missing_blocks.otherwise(array()))
        .selectExpr(
            "* EXCEPT (found, unfilled)",
            "if(is_absent, 0, size(unfilled)) AS n_gaps",
            f"sort_array(concat(found, {fill_expr})) AS blocks",
        )
    )


def record_columns(kind: EntityKind) -> list[str]:
    """Return a SQL expression per record field. Expects the series columns and a `block` struct to be in scope."""
    schema = RECORD_SCHEMAS[kind]
    measure_exprs = (
        f"block.{source} AS {alias}" for alias, source in schema.measures.items()
    )
    return ["id", "block.time AS time", *schema.attributes, *measure_exprs]


def explode_series(
    series_df: DataFrame, kind: EntityKind, *extra_exprs: str
) -> DataFrame:
    """Explode series into one row per block, with `scenario`, the lowercased record fields and `extra_exprs`."""
    columns = [column.lower() for column in record_columns(kind)]
    # A plain explode makes Spark infer a filter on the array, which would build every array twice.
    blocks_df = series_df.selectExpr("*", "explode_outer(blocks) AS block").where(
        "horizon > 0"
    )
    return blocks_df.selectExpr("scenario", *columns, *extra_exprs)


def document_path(kind: EntityKind) -> Column:
    """Build a series' path within the case's output tree from its `scenario` and `id` columns."""
    return expr(
        f"concat('Scenarios/', scenario, '/{kind.folder}/{kind.file_prefix}_', id, '.json')"
    )


def with_document(series_df: DataFrame, kind: EntityKind) -> DataFrame:
    """Add each series' `path` and its `text`, a JSON array of its records in time order."""
    records_expr = (
        f"transform(blocks, block -> struct({', '.join(record_columns(kind))}))"
    )
    return series_df.withColumns(
        {"path": document_path(kind), "text": to_json_with_nulls(records_expr)}
    )
