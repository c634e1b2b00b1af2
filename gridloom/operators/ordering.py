"""Ordered window functions for groups that may be too large for one task.

Rows are range-partitioned into slices of similar size, so a large group spans many slices. The window
function runs within each slice and is combined with a carry-over aggregate of the preceding slices. Group
columns must not be null, and `order_col` must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridloom.operators.joins import skew_safe_join
from gridloom.storage import materialize

_HELPER_COLUMNS = ("_everything", "_slice", "_carried")


def _split_into_slices(
    df: DataFrame, group: Sequence[str], order_col: str, agg_expr: str, merge_func: str
) -> tuple[DataFrame, str]:
    """Return the rows with `_carried` (their group's aggregate over preceding slices) and the per-slice window spec."""
    slices = df.repartitionByRange(*group, order_col).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    if not group:
        slices = slices.selectExpr("*", "0 AS _everything")
        group = ["_everything"]
    slices = materialize(slices)

    keys = ", ".join(group)
    preceding_window = f"PARTITION BY {keys} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_over = (
        slices.groupBy(*group, "_slice")
        .agg(expr(f"{agg_expr} AS _summary"))
        .selectExpr(
            *group,
            "_slice",
            f"{merge_func}(_summary) OVER ({preceding_window}) AS _carried",
        )
        .where("_carried IS NOT NULL")
    )
    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one row per slice.
    joined = slices.join(broadcast(carry_over), [*group, "_slice"], "left")
    return joined, f"PARTITION BY {keys}, _slice ORDER BY {order_col}"


def with_running_sum(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of the non-null `value_expr` within each group, including the current row."""
    sliced, window = _split_into_slices(
        df, group, order_col, f"sum({value_expr})", "sum"
    )
    running_sum = f"coalesce(_carried, 0) + sum({value_expr}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return sliced.withColumn(output_col, expr(running_sum)).drop(*_HELPER_COLUMNS)


def with_row_number(
    df: DataFrame, group: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a consecutive BIGINT row number within each group, starting at 1."""
    return with_running_sum(df, group, order_col, "1", output_col)


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of `columns` from the previous row in the group (lag), or null for the first row."""
    struct_expr = f"struct({', '.join(columns)})"
    sliced, window = _split_into_slices(
        df, group, order_col, f"max_by({struct_expr}, {order_col})", "last"
    )
    return sliced.withColumn(
        output_col, expr(f"coalesce(lag({struct_expr}) OVER ({window}), _carried)")
    ).drop(*_HELPER_COLUMNS)


def with_median(
    df: DataFrame, group: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add the exact median of the non-null SQL expression `value_expr` over each row's group."""
    counts = materialize(df.groupBy(*group, expr(f"{value_expr} AS level")).count())
    totals = counts.groupBy(*group).agg(expr("sum(count) AS total"))
    cumulative_counts = skew_safe_join(
        with_running_sum(counts, group, "level", "count", "reached"), totals, group
    )
    middle_values = cumulative_counts.where(
        "total BETWEEN 2 * (reached - count) AND 2 * reached"
    )
    return skew_safe_join(
        df,
        middle_values.groupBy(*group).agg(
            expr(f"min(level) / 2 + max(level) / 2 AS {output_col}")
        ),
        group,
    )
