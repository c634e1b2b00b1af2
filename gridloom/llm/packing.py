"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into maximum-length chunks, and the remainder by its binary representation: 2,600 tokens
become 2,048 + 512 + 32 + 8. Each chunk is its own training sequence, and sequences of equal length form a bucket
from which batches are sampled. No padding is needed, and attention never crosses document boundaries.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.types import StructType

from gridloom.llm.arrays import expand_runs, sizes_to_offsets
from gridloom.llm.columns import quoted_col
from gridloom.llm.scratch import stored, materialize_with_metric

# Broadcast up to this many (partition, length) rows of three numbers each; use a shuffle join beyond that.
_MAX_BROADCAST_RUNS = 2_000_000
_ROWS_PER_BATCH = 1024
_SEQUENCE_SCHEMA = "start long, length long, doc_tokens long, tokens binary, ids_crc32 long, part int, serial long"


def decompose(n_tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, in document and token order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = (n_tokens[:, None] & lengths > 0).astype(np.int64)
    counts[:, 0] = n_tokens // max_length
    flat_indices, _ = expand_runs(counts.ravel())
    return flat_indices // len(lengths), lengths[flat_indices % len(lengths)]


def _pieces(
    batches: Iterator[pa.RecordBatch], max_length: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into chunks, numbering the chunks of each length from 0 in `serial`."""
    partition_id = TaskContext.get().partitionId()
    next_serial = {}
    for batch in (
        rows[offset : offset + _ROWS_PER_BATCH]
        for rows in batches
        for offset in range(0, len(rows), _ROWS_PER_BATCH)
    ):
        token_ids = np.asarray(batch["token_ids"].flatten())
        if (
            len(token_ids)
            and not 0 <= token_ids.min() <= token_ids.max() <= np.iinfo(dtype).max
        ):
            raise ValueError(f"token ids must be present and fit into {dtype.name}")
        n_tokens = np.asarray(batch["token_ids"].value_lengths().fill_null(0)).astype(
            np.int64
        )
        doc_indices, lengths = decompose(n_tokens, max_length)
        offsets = sizes_to_offsets(lengths)
        serials = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            bucket_indices = np.flatnonzero(lengths == length)
            serials[bucket_indices] = next_serial.get(length, 0) + np.arange(
                len(bucket_indices)
            )
            next_serial[length] = serials[bucket_indices[-1]] + 1

        ids_uint32, bounds = memoryview(token_ids.astype("<u4")), offsets.tolist()
        buffers = [
            None,
            pa.py_buffer((offsets * dtype.itemsize).astype(np.int32)),
            pa.py_buffer(token_ids.astype(dtype)),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": offsets[:-1] - sizes_to_offsets(n_tokens)[doc_indices],
                "length": lengths,
                "doc_tokens": n_tokens[doc_indices],
                "tokens": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                "ids_crc32": pa.array(
                    [
                        zlib.crc32(ids_uint32[start:end])
                        for start, end in zip(bounds, bounds[1:])
                    ],
                    pa.int64(),
                ),
                "part": np.full(len(lengths), partition_id, np.int32),
                "serial": serials,
            }
        )


def pack_sequences(
    tokenized: DataFrame,
    max_length: int = 2048,
    *,
    token_type: str = "uint32",
    layout_only: bool = False,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Split documents into sequences with power-of-two lengths up to `max_length`, returning one row per sequence.

    The output columns are `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `tokens`
    (token ids as little-endian `token_type`), `ids_crc32` (their checksum as 32-bit ids) and `sequence_id`.
    Sequence ids are consecutive from 0, longest bucket first, so each bucket is a contiguous range. They are derived
    from per-partition counts, which avoids sorting the tokens but makes them depend on the input partitioning.
    With `layout_only`, the `tokens` column is neither stored nor returned.

    Every token belongs to exactly one sequence, regardless of document length. Null or empty token lists produce
    no sequences. Rows with null or duplicate ids are packed like any other, other input columns are dropped, and
    empty input gives empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    dtype = np.dtype(token_type).newbyteorder("<")
    documents = tokenized.select(
        quoted_col(id_column).alias("doc_id"),
        quoted_col(tokens_column).alias("token_ids"),
    )
    schema = StructType(
        [documents.schema["doc_id"], *StructType.fromDDL(_SEQUENCE_SCHEMA)]
    )
    sequences = documents.mapInArrow(
        lambda batches: _pieces(batches, max_length, dtype), schema
    )
    sequences = stored(sequences.drop("tokens") if layout_only else sequences)

    partition_counts, n_count_rows = materialize_with_metric(
        sequences.groupBy("length", "part").count(), "count(*)"
    )
    bucket_start, total = lit(0).cast("long"), 0
    for length, size in sorted(
        partition_counts.groupBy("length").sum("count").collect(), reverse=True
    ):
        bucket_start = when(col("length") == length, total).otherwise(bucket_start)
        total = total + size
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    first_ids = partition_counts.select(
        "length", "part", (bucket_start + offset_in_bucket).alias("first_id")
    )
    joined = sequences.join(
        broadcast(first_ids) if n_count_rows <= _MAX_BROADCAST_RUNS else first_ids,
        ["length", "part"],
    )
    return joined.selectExpr(
        *sequences.drop("part", "serial").columns, "first_id + serial AS sequence_id"
    )
