"""Helpers for appending result columns to a document DataFrame with an arbitrary schema.

Operators append their output columns to their input. Input columns with the same name as an output column are
replaced; all others pass through unchanged.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    substring,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridloom.llm.arrays import slices

# Texts are processed in chunks whose working arrays fit in the CPU cache. An oversized text gets its own chunk.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 256


def quoted_col(column: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def text_or_empty(column: str) -> Column:
    """Cast `column` to string, replacing null with the empty string."""
    return coalesce(quoted_col(column).cast("string"), lit(""))


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a string or binary value, truncated to 16 bytes."""
    # Keep the result non-nullable, or Spark would recompute it for a null check before every join.
    return coalesce(unhex(substring(sha2(value, 256), 1, 32)), lit(b""))


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a row key. Including the id prevents skew from duplicate texts."""
    return digest(
        concat(to_json(array(quoted_col(id_column))), text_or_empty(text_column))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise Spark re-evaluates the expression at every reference, and for every element when it is used inside a
    higher-order array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over an array of non-null numbers.

    Appending to an array copies it, so the result is built in log n passes, doubling the stride each time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(numbers: Column) -> Column:
        exponents = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return when(size(numbers) < 2, numbers).otherwise(
            aggregate(exponents, numbers, scan_step)
        )

    return let(values.cast("array<long>"), scan)


def pack_original_columns(df: DataFrame, text_column: str) -> DataFrame:
    """Select `text_column` as `text` and pack all input columns into a struct so operators cannot overwrite them."""
    positional_fields = [
        quoted_col(column).alias(f"_{i}") for i, column in enumerate(df.columns)
    ]
    return df.select(
        quoted_col(text_column).alias("text"),
        F.struct(*positional_fields).alias("aside"),
    )


def restore_original_columns(
    df: DataFrame, original_df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse `pack_original_columns` for `original_df`, using the new column values in `overrides`."""
    columns = {
        column: col("aside")[f"_{i}"] for i, column in enumerate(original_df.columns)
    }
    return df.select(
        *(
            value.alias(column)
            for column, value in {**columns, **(overrides or {})}.items()
        )
    )


def append_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns."""
    temp_column = unique_column_name(df, "record")
    extended = df.withColumn(temp_column, struct)
    return (
        extended.drop(*extended.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def annotate(
    df: DataFrame,
    text_column: str,
    schema_ddl: str,
    compute_columns: Callable[[list[bytes]], dict],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns declared in `schema_ddl` by calling `compute_columns` on each chunk of UTF-8 texts.

    Only the text column is sent to Python, in Arrow batches, and no shuffle is needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                values = compute_columns(texts)
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter on its result.
    annotate_udf = arrow_udf(annotate_batches, schema).asNondeterministic()
    return append_struct_fields(df, annotate_udf(text_or_empty(text_column)))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, values) chunks from a string or binary array that has no nulls."""
    texts = texts.view(
        pa.large_binary()
        if texts.type in (pa.large_string(), pa.large_binary())
        else pa.binary()
    )
    sizes = np.asarray(pc.binary_length(texts))
    for row_slice in slices(
        sizes, chunk_bytes, CHUNK_ROWS * chunk_bytes // CHUNK_BYTES
    ):
        yield row_slice, texts[row_slice].to_pylist()
