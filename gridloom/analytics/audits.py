"""Data quality checks to run on a case before publishing it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lower, xxhash64

from gridloom.functions.numbers import finite
from gridloom.functions.text import remove_spaces
from gridloom.operators.axes import compute_axes
from gridloom.operators.entities import (
    get_bus_ids,
    build_entity_index,
    get_line_entries,
    join_line_endpoints,
)
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.salting import heavy_keys
from gridloom.operators.similarity import find_closest_matches
from gridloom.operators.versions import (
    HAS_RESULT_KEY,
    RESULT_KEY,
    get_latest_results,
    get_latest_series,
    has_hot_entity,
    latest,
)
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, LINE, PLANT, PLANT_INFO, EntityKind
from gridloom.storage import materialize

_SERIES = ["id", "scenario"]


def _with_late_flag(rows: DataFrame, hot: bool) -> DataFrame:
    """Add `is_late`, which flags rows that appear after a row with a higher block in the same series.

    Uses a running maximum by default. If a series is too large to sort in one task (`hot`), first aggregates each
    block to its minimum row number, which is the cutoff after which rows of lower blocks are late.
    """
    partition_clause = f"PARTITION BY {', '.join(_SERIES)}"
    if not hot:
        running_max = f"max(time) OVER ({partition_clause} ORDER BY row_no ROWS UNBOUNDED PRECEDING)"
        return rows.withColumn("is_late", expr(f"time < {running_max}"))
    higher_blocks_window = f"{partition_clause} ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cutoffs = (
        rows.groupBy(*_SERIES, "time")
        .agg(expr("min(row_no) AS first_row_no"))
        .selectExpr(
            *_SERIES,
            "time",
            f"min(first_row_no) OVER ({higher_blocks_window}) AS deadline",
        )
    )
    rows_with_cutoff = skew_safe_join(
        rows, cutoffs.hint("merge"), [*_SERIES, "time"], "left"
    )
    return rows_with_cutoff.withColumn("is_late", expr("row_no > deadline"))


def series_gap_audit(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Find series with missing, duplicate, out-of-range or out-of-order blocks that would break or misalign an export.

    Every entity is expected in every scenario of the bus results.
    """
    case = open_case(spark, source)
    axes = compute_axes(case)

    def compute_series_counts(kind: EntityKind) -> DataFrame:
        results = case.results(kind).where("id IS NOT NULL")
        counts = (
            _with_late_flag(axes.locate(results), has_hot_entity(case, kind))
            .withColumn("block", expr("if(time BETWEEN 1 AND horizon, time, NULL)"))
            .groupBy(*_SERIES)
            .agg(
                expr("count(*) AS n_rows"),
                expr("count(block) AS inside_rows"),
                expr("bigint(size(collect_set(block))) AS inside_blocks"),
                expr("count_if(is_late) AS late_rows"),
            )
        )
        return (
            axes.spread(results.select("id").distinct())
            .join(counts.hint("merge"), _SERIES, "left")
            .fillna(0)
        )

    return (
        axes.scenarios.label(case.per_kind(compute_series_counts))
        .selectExpr(
            "kind",
            "hydro",
            "id",
            "n_rows",
            "horizon - inside_blocks AS missing_blocks",
            "inside_rows - inside_blocks AS repeated_rows",
            "n_rows - inside_rows AS outside_rows",
            "late_rows",
        )
        .where("greatest(missing_blocks, repeated_rows, outside_rows, late_rows) > 0")
    )


def _name_counts(case: Case) -> DataFrame:
    def count_by_name(kind: EntityKind) -> DataFrame:
        result_names = (
            case.results(kind)
            .where(f"{kind.name_column} IS NOT NULL")
            .selectExpr("name", "true AS is_result")
        )
        catalog_names = (
            case.dimension(kind)
            .where("name IS NOT NULL")
            .selectExpr("name", "false AS is_result")
        )
        return (
            union_by_name([result_names, catalog_names])
            .groupBy("name")
            .agg(
                expr("count_if(is_result) AS result_rows"),
                expr("count_if(NOT is_result) AS catalog_rows"),
            )
        )

    return case.per_kind(count_by_name)


def dimension_match_audit(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Report, for each name, how many rows the relational model's joins keep, drop or fan out."""
    status = """
        CASE WHEN catalog_rows = 0 THEN 'unmatched'
             WHEN result_rows = 0 THEN 'unused'
             WHEN catalog_rows > 1 THEN 'multiplied'
             ELSE 'matched'
        END"""
    return _name_counts(open_case(spark, source)).withColumn("status", expr(status))


def suggest_dimension_matches(
    spark: SparkSession, source: CaseSource, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest unused catalog name for each result name without a catalog entry.

    Names are compared by edit distance, ignoring spaces and case. The suggestion is null if no name is within
    `max_distance`.
    """
    mismatches = _name_counts(open_case(spark, source)).where(
        "least(result_rows, catalog_rows) = 0"
    )
    names = materialize(mismatches.withColumn("word", lower(remove_spaces("name"))))
    unmatched = names.where("catalog_rows = 0")
    unused = names.where("result_rows = 0").withColumnRenamed("name", "label")
    closest_matches = find_closest_matches(unmatched, unused, ["kind"], max_distance)
    return skew_safe_join(
        unmatched, closest_matches, ["word", "kind"], "left"
    ).selectExpr("kind", "name", "label AS suggestion", "distance")


def line_endpoint_audit(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Validate each line's id and endpoints against its latest catalog row. Swapped endpoints invert flow direction.

    `status` is the first match among not_in_catalog, other_id, unknown_bus, same, reversed and different.
    """
    case = open_case(spark, source)
    buses = get_bus_ids(case).withColumn("known", lit(True))
    result_lines = join_line_endpoints(
        build_entity_index(case, LINE).where("id IS NOT NULL AND name IS NOT NULL"),
        buses,
        "left",
    )
    catalog_lines = join_line_endpoints(
        latest(get_line_entries(case), ["name"], ["id", "bus_a", "bus_b"]),
        buses,
        "left",
    )
    catalog_lines = catalog_lines.selectExpr(
        "name", "struct(id, bus_a, bus_b, known_a, known_b) AS entry"
    )
    status = """
        CASE WHEN entry IS NULL THEN 'not_in_catalog'
             WHEN NOT entry.id <=> id THEN 'other_id'
             WHEN (known_a AND known_b AND entry.known_a AND entry.known_b) IS NOT TRUE THEN 'unknown_bus'
             WHEN bus_a = entry.bus_a AND bus_b = entry.bus_b THEN 'same'
             WHEN bus_a = entry.bus_b AND bus_b = entry.bus_a THEN 'reversed'
             ELSE 'different'
        END"""
    return skew_safe_join(result_lines, catalog_lines, ["name"], "left").selectExpr(
        "id", "name", "bus_a", "bus_b", "entry.id AS catalog_id", f"{status} AS status"
    )


def measure_profile(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Profile every measure by scenario, over all rows, to detect empty or corrupt output. Each table is read once."""
    case = open_case(spark, source)

    def profile_measures(kind: EntityKind) -> DataFrame:
        measures = kind.results.measures
        statistics = ", ".join(f"""struct(
                '{name}' AS measure,
                count(*) AS n_rows,
                count(*) - count({name}) AS n_null,
                count({name}) - count(finite_{name}) AS n_not_finite,
                count_if({name} = 0) AS n_zero,
                min(finite_{name}) AS min_value,
                max(finite_{name}) AS max_value,
                avg(abs(finite_{name})) AS mean_abs)""" for name in measures)
        return (
            case.table(kind.results)
            .withColumns(
                {"hydro": remove_spaces("hidro")}
                | {f"finite_{name}": finite(name) for name in measures}
            )
            .groupBy("hydro")
            .agg(expr(f"array({statistics}) AS profiles"))
            .selectExpr("hydro", "inline(profiles)")
        )

    return case.per_kind(profile_measures)


def plant_limit_violations(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Find plants dispatched above their catalog maximum or running below their minimum in each scenario."""
    case = open_case(spark, source)
    limits = latest(case.cleaned(PLANT_INFO), ["id"], ["min_power", "max_power"])
    above_max = "cenpgen > max_power"
    below_min = "cenpgen > 0 AND cenpgen < min_power"
    return (
        get_latest_series(case, PLANT, "cenpgen", by=["id"])
        .join(limits, "id")
        .where(f"{above_max} OR {below_min}")
        .groupBy("hydro", "id")
        .agg(
            expr(f"count_if({above_max}) AS n_above"),
            expr(f"count_if({below_min}) AS n_below"),
            expr("min(time) AS first_time"),
            expr(f"max(cenpgen - max_power) FILTER (WHERE {above_max}) AS max_excess"),
        )
    )


def bus_power_balance(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Reconcile generation, line flows and demand at every bus in every scenario and block, ignoring losses.

    Plant, line endpoint and bus rows are unioned and aggregated. This avoids a join and lets map-side aggregation
    combine the rows of highly connected buses before the shuffle.
    """
    case = open_case(spark, source)
    buses = (
        case.results(BUS).where(HAS_RESULT_KEY).select(*RESULT_KEY, "row_no", "dembarp")
    )
    plants = get_latest_results(case, PLANT, "bus_id", "cenpgen").where("bus_id <> 0")
    endpoint_flows = get_latest_results(
        case, LINE, "bus_a", "bus_b", "linflup"
    ).selectExpr(
        "time", "hydro", "stack(2, bus_a, -linflup, bus_b, linflup) AS (id, arriving)"
    )
    return (
        union_by_name(
            [
                buses,
                plants.selectExpr("bus_id AS id", "time", "hydro", "cenpgen"),
                endpoint_flows,
            ]
        )
        .groupBy(*RESULT_KEY)
        .agg(
            expr("count(row_no) > 0 AS is_reported"),
            expr("max_by(dembarp, row_no) AS demand"),
            expr("coalesce(sum(cenpgen), 0) AS generated"),
            expr("sum(greatest(arriving, 0)) AS inflow"),
            expr("sum(greatest(-arriving, 0)) AS outflow"),
        )
        .where("is_reported")
        .selectExpr(
            "hydro",
            "id",
            "time",
            "round(generated, 4) AS generation",
            "inflow",
            "outflow",
            "demand",
            "round(generated + inflow - outflow - demand, 4) AS imbalance",
        )
    )


def heavy_hitters(
    spark: SparkSession, source: CaseSource, min_percent: int = 1
) -> DataFrame:
    """Return exact row counts for the names and buses that account for at least `min_percent` of a result table.

    These hot keys cause join skew, and a frequent name is often a placeholder shared by many entities. A sketch
    selects the candidate keys and only their rows are counted, which avoids aggregating over all keys.
    """
    case = open_case(spark, source)

    def count_hot_keys(kind: EntityKind, column: str) -> DataFrame:
        keys = case.results(kind).selectExpr(f"string({column}) AS key")
        # Halve the threshold; the sketch's error is smaller than this margin.
        candidates = heavy_keys(keys, ["key"], least_share=min_percent / 200)
        counts = (
            keys.where(xxhash64("key").isin(list(candidates))).groupBy("key").count()
        )
        hot_keys = counts.where(
            f"key IS NOT NULL AND 100 * count >= {min_percent * keys.count()}"
        )
        return hot_keys.selectExpr(
            f"'{column}' AS key_column", "key", "count AS n_rows"
        )

    return case.per_kind(
        lambda kind: union_by_name(
            count_hot_keys(kind, column) for column in ("name", *kind.links)
        )
    )
