"""Deduplicate and rank rows by key.

Results contain duplicates and reruns, and catalogue updates are appended. These operators reduce a hot
key's rows before the shuffle, so a key with a third of the table costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType

from gridloom.sources.case import Case
from gridloom.sources.layouts import EntityKind

# Composite key of a result. The id comes first because it is the most selective column to sort and hash by.
RESULT_KEY = ("id", "time", "hydro")
HAS_RESULT_KEY = "hidro IS NOT NULL AND id IS NOT NULL AND time IS NOT NULL"

# A group is hot if its size exceeds this multiple of the average, this fraction of all rows, or this row count.
HOT_FACTOR = 8
HOT_SHARE = 0.1
HOT_ROWS = 2_000_000


def latest(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return `columns` of the row with the highest `order` per key, including nulls. Tied rows must be equal."""
    return _pick("max_by", rows, keys, columns, order)


def earliest(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return `columns` of the row with the lowest `order` per key, including nulls. Tied rows must be equal."""
    return _pick("min_by", rows, keys, columns, order)


def _pick(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str,
) -> DataFrame:
    # Numeric and boolean columns use codegen hash aggregation. Other types need a sort, where one struct is cheaper.
    if all(
        isinstance(rows.schema[name].dataType, (NumericType, BooleanType))
        for name in columns
    ):
        return rows.groupBy(*keys).agg(
            *(expr(f"{agg_func}({name}, {order}) AS {name}") for name in columns)
        )
    agg_expr = expr(f"{agg_func}(struct({', '.join(columns)}), {order}) AS picked")
    return rows.groupBy(*keys).agg(agg_expr).select(*keys, "picked.*")


def deduplicate_results(results_df: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of the latest result per scenario, entity and block. Rows with a null key are dropped."""
    return latest(results_df.where(HAS_RESULT_KEY), RESULT_KEY, columns)


def get_latest_results(case: Case, kind: EntityKind, *columns: str) -> DataFrame:
    """Apply `deduplicate_results` to the case's result table for `kind`."""
    return deduplicate_results(case.results(kind), *columns)


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is too large to shuffle without pre-aggregation. Only the key columns are read."""
    threshold = (
        f"least({HOT_FACTOR} * avg(count), {HOT_SHARE} * sum(count), {HOT_ROWS})"
    )
    return bool(
        rows.groupBy(*keys).count().selectExpr(f"max(count) > {threshold}").first()[0]
    )


def has_hot_entity(case: Case, kind: EntityKind) -> bool:
    """Check the result table for `kind` for entity skew using `has_hot_group`. The result is cached per case."""
    if kind not in case.hot_kinds:
        case.hot_kinds[kind] = has_hot_group(
            case.table(kind.results).where("id IS NOT NULL"), ["id", *case.scope]
        )
    return case.hot_kinds[kind]


def get_latest_in_groups(
    rows: DataFrame,
    group: Sequence[str],
    sort_keys: Sequence[str],
    columns: Sequence[str],
    order: str,
    hot: bool,
) -> DataFrame:
    """Return the latest row per `group` and non-null `sort_keys`, partitioned by `group` and sorted by `sort_keys`.

    If no group is `hot`, a single shuffle both deduplicates and partitions: each group is sorted and a row is kept
    when the next row has different sort keys. Otherwise the rows are deduplicated first and then repartitioned.
    """
    if hot:
        return (
            latest(rows, [*group, *sort_keys], columns, order)
            .repartition(*group)
            .sortWithinPartitions(*group, *sort_keys)
        )
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(sort_keys)}, {order}"
    is_superseded = " AND ".join(
        f"lead({name}) OVER ({window}) <=> {name}" for name in sort_keys
    )
    return (
        rows.selectExpr(*group, *sort_keys, *columns, f"{is_superseded} AS replaced")
        .where("NOT replaced")
        .drop("replaced")
    )


def get_latest_series(
    case: Case, kind: EntityKind, *columns: str, by: Sequence[str] = ("id", "hydro")
) -> DataFrame:
    """Like `get_latest_results`, but partitioned `by` series (default) or entity to avoid a downstream shuffle.

    A hot entity is never moved into a single partition, so callers must avoid per-entity windows in that case.
    """
    sort_keys = [name for name in ("hydro", "time") if name not in by]
    is_skewed = has_hot_entity(case, kind)
    if is_skewed and "hydro" in sort_keys:
        return get_latest_results(case, kind, *columns)
    return get_latest_in_groups(
        case.results(kind).where(HAS_RESULT_KEY),
        by,
        sort_keys,
        columns,
        "row_no",
        is_skewed,
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key in the given total order, numbered from 1 in `rank_column`.

    Up to `windowGroupLimitThreshold`, Spark applies the per-group limit before the shuffle. Above it, keys are
    salted and the limit is applied to each salted group first. Either way, no task sorts all rows of a hot key.
    """

    def rank_and_limit(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        row_number = expr(
            f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order)})"
        )
        return df.withColumn(rank_column, row_number).where(f"{rank_column} <= {limit}")

    conf = rows.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        sort_columns = ", ".join(sort_expr.split()[0] for sort_expr in order)
        salt = f"pmod(xxhash64({sort_columns}), {int(conf.get('spark.sql.shuffle.partitions'))})"
        rows = rank_and_limit(rows, [*keys, salt])
    return rank_and_limit(rows, keys)
