"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark only splits a skewed join partition when both sides come directly from a shuffle and the next
    operator does not rely on the join's partitioning. That fails in the most common case, a lookup table that
    was just aggregated by the join key. Adding a hash of the keys to the join forces a new shuffle on both
    sides. Spark still broadcasts a side that is small enough.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the join keys {mismatched_keys} have different types on the two sides and would hash differently"
        )
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
