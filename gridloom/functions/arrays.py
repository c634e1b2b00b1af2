"""Sequences and order statistics of array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sequence_from_one(count: str) -> Column:
    """Return the integers 1..count, or an empty array if count < 1 (where `sequence` would descend)."""
    return expr(f"if({count} >= 1, sequence(1, {count}), CAST(array() AS ARRAY<INT>))")


def quantile(sorted_values: str, fraction: float) -> Column:
    """Compute the exact quantile of a non-empty sorted array using linear interpolation."""
    position = f"({fraction}D * (size({sorted_values}) - 1))"
    lower = f"{sorted_values}[int(floor({position}))]"
    upper = f"{sorted_values}[int(ceil({position}))]"
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
