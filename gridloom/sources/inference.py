"""Infer the types of string columns from a full scan of their values.

Types widen in the order integer < double < text, and a column gets the narrowest type that fits all of its values.
This is a max aggregation, so each task pre-aggregates its own cells and only a few rows per column are merged. There
is no sampling: a decimal on the last line widens a column just as one on the first line does.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnull,
    lit,
    nullif,
    nvl2,
    replace,
    trim,
    when,
)

from gridloom.functions.cells import quoted
from gridloom.functions.numbers import finite, is_decimal, is_integer

# The Spark SQL type for each inferred type, ordered from narrowest to widest.
SQL_TYPES = {"integer": "BIGINT", "double": "DOUBLE", "text": "STRING"}

# Missing-value markers written by the study's tools. Asterisks mean that a number overflowed its field width.
MISSING_TOKENS = ("", "NA", "NaN", "*********")


@dataclass(frozen=True)
class NumberFormat:
    """A file's number format: its `missing` markers, matched after trimming, and whether it uses a decimal comma."""

    missing: Sequence[str] = MISSING_TOKENS
    decimal_comma: bool = False

    def number(self, cell: Column) -> Column:
        """Normalize a cell for casting to a numeric type. Missing values become null."""
        value = when(~trim(cell).isin(list(self.missing)), trim(cell))
        return replace(value, lit(","), lit(".")) if self.decimal_comma else value

    def typed(self, cell: Column, column_type: str) -> Column:
        """Cast a cell to its column's known type. Text is not trimmed, and becomes null only if empty."""
        return (
            nullif(cell, lit(""))
            if column_type == "text"
            else self.number(cell).cast(SQL_TYPES[column_type])
        )


class InferredColumn(NamedTuple):
    """A column's inferred type and statistics. `decided_at` is the first row whose value fits no narrower type."""

    type: str = "text"
    n_values: int = 0
    n_missing: int = 0
    n_deciding: int = 0
    decided_at: int | None = None


def infer_columns(
    df: DataFrame, n_columns: int, number_format: NumberFormat
) -> list[InferredColumn]:
    """Infer the type of each position in the `cells` array column in one pass. `df` must also have a `row_no`.

    Integers are ASCII digits with an optional sign that fit in 64 bits. Doubles are finite decimals with an optional
    exponent. Anything else is text, as is a column with no values.
    """
    type_rank = (
        when(isnull("number"), None)
        .when(~is_decimal("number"), 2)
        .when(is_integer("number") & expr("try_cast(number AS BIGINT) IS NOT NULL"), 0)
        .otherwise(nvl2(finite("double(number)"), lit(1), lit(2)))
    )
    type_counts_df = (
        df.selectExpr("row_no", "posexplode(cells) AS (place, cell)")
        .withColumn("number", number_format.number(col("cell")))
        .groupBy("place", type_rank.alias("width"))
        .agg(count("*"), F.min("row_no"))
    )
    columns = [InferredColumn()] * n_columns
    for index, type_rank, n_cells, first_row_no in sorted(
        type_counts_df.collect(), key=lambda row: row.width or 0
    ):
        current = columns[index]
        if type_rank is None:
            columns[index] = current._replace(n_missing=n_cells)
        else:
            widened_type = list(SQL_TYPES)[type_rank]
            columns[index] = InferredColumn(
                widened_type,
                current.n_values + n_cells,
                current.n_missing,
                n_cells,
                first_row_no,
            )
    return columns


def with_inferred_types(
    df: DataFrame,
    column_names: Sequence[str],
    number_format: NumberFormat = NumberFormat(),
) -> DataFrame:
    """Cast each named string column that contains only numbers to its inferred numeric type."""
    if not column_names:
        return df
    cells = [col(quoted(name)) for name in column_names]
    cells_df = df.select(lit(0).alias("row_no"), array(*cells).alias("cells"))
    inferred = zip(
        column_names, cells, infer_columns(cells_df, len(cells), number_format)
    )
    return df.withColumns(
        {
            name: number_format.typed(cell, column.type)
            for name, cell, column in inferred
        }
    )
