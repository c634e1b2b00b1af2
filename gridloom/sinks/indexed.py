"""Large text files with a byte-range index, so that consecutive lines can be fetched with one range read."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, lit, split

from gridloom.sinks.files import use_small_batches, write_partition
from gridloom.storage import qualify_path, materialize, open_filesystem

# Maximum bytes per read; longer ranges are split into several reads.
READ_BYTES = 4 << 20
_RANGE = ("path", "offset", "length")


def _merge_index_entries(entries: pa.Table) -> pa.Table:
    keys = entries.column_names[:-3]
    aggregations = [("offset", "min"), ("length", "sum"), ("n_lines", "sum")]
    merged = entries.group_by(keys, use_threads=False).aggregate(aggregations)
    return merged.select(
        [*keys, "offset_min", "length_sum", "n_lines_sum"]
    ).rename_columns(entries.column_names)


def _track_offsets(
    batches: Iterable[pa.RecordBatch], entries: list[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches unchanged, appending the output byte ranges of their lines to `entries`."""
    last_path, last_size = None, 0
    for batch in filter(len, batches):
        lengths = np.asarray(pc.binary_length(batch["text"]), np.int64)
        path_runs = pc.run_end_encode(batch["path"])
        row_bounds = np.append(0, path_runs.run_ends)
        batch_offsets = np.cumsum(lengths) - lengths
        file_starts = batch_offsets[row_bounds[:-1]]
        file_starts[0] -= last_size if path_runs.values[0].as_py() == last_path else 0
        offsets = batch_offsets - np.repeat(file_starts, np.diff(row_bounds))
        keys = batch.drop_columns(["text"])
        columns = [*keys.columns, offsets, lengths, np.ones_like(lengths)]
        entries.append(
            _merge_index_entries(
                pa.table(columns, [*keys.column_names, "offset", "length", "n_lines"])
            )
        )
        last_path = path_runs.values[-1].as_py()
        last_size = offsets[-1] + lengths[-1]
        yield batch


def _write_indexed(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = []
    if list(write_partition(uri, 1, _track_offsets(batches, entries))):
        yield from _merge_index_entries(pa.concat_tables(entries)).to_batches()


def write_indexed_files(lines: DataFrame, root: str) -> DataFrame:
    """Write files as `write_files` does, with one line of `text` per row, and return an index instead of receipts.

    Rows that match on all other columns must be adjacent. The index has one row per such group: those columns, plus
    the `offset`, `length` and `n_lines` of the group's lines in the file at `path`.
    """
    schema = (
        lines.drop("text")
        .selectExpr("*", "0L AS offset", "0L AS length", "0L AS n_lines")
        .schema
    )
    terminated_lines = lines.withColumn("text", concat("text", lit("\n")))
    with use_small_batches(lines.sparkSession):
        return materialize(
            terminated_lines.mapInArrow(
                partial(_write_indexed, qualify_path(lines.sparkSession, root)), schema
            )
        )


def _read_line_blocks(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    """Yield a byte range as bounded blocks of complete lines, each without its trailing newline."""
    remainder = b""
    for start in range(offset, offset + length, READ_BYTES):
        lines, newline, remainder = (
            remainder + file.read_at(min(READ_BYTES, offset + length - start), start)
        ).rpartition(b"\n")
        if newline:
            yield lines


def _read_byte_ranges(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(uri)
    for batch in batches:
        row_indices = []
        texts = []
        buffered_bytes = 0
        keys = batch.drop_columns(_RANGE)
        for path, ranges in groupby(
            enumerate(batch.select(_RANGE).to_pylist()),
            key=lambda entry: entry[1]["path"],
        ):
            with filesystem.open_input_file(f"{root}/{path}") as file:
                for row_index, entry in ranges:
                    for text in _read_line_blocks(
                        file, entry["offset"], entry["length"]
                    ):
                        row_indices.append(row_index)
                        texts.append(text)
                        buffered_bytes += len(text)
                        if buffered_bytes >= READ_BYTES:
                            yield keys.take(row_indices).append_column(
                                "text", pa.array(texts, pa.string())
                            )
                            row_indices, texts, buffered_bytes = [], [], 0
        if row_indices:
            yield keys.take(row_indices).append_column(
                "text", pa.array(texts, pa.string())
            )


def read_indexed_lines(index: DataFrame, root: str) -> DataFrame:
    """Read only the byte ranges in `index`, returning one row per line with its `text` and the non-range columns."""
    schema = index.drop(*_RANGE).selectExpr("*", "'' AS text").schema
    read_fn = partial(_read_byte_ranges, qualify_path(index.sparkSession, root))
    blocks = index.sortWithinPartitions("path", "offset").mapInArrow(read_fn, schema)
    return blocks.withColumn("text", explode(split("text", "\n")))
