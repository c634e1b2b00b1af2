"""Write text files with names derived from the data, which Spark's built-in writers cannot do.

Tasks write through pyarrow's file systems (a shared mount, HDFS, S3, GCS or Azure). Each file is written to a hidden
temporary file in its target folder and renamed on completion, so readers never see a partial file. Temporary names
derive from the final name, so a restart reuses the temporary files of a killed run instead of orphaning them.
"""

import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, suppress
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from gridloom.session import get_task_count, with_setting
from gridloom.sinks.tables import replace_table
from gridloom.storage import (
    claim_output_path,
    exists,
    qualify_path,
    literal,
    materialize,
    materialize_measuring,
    open_filesystem,
)

# Files staged for a job commit are hidden by a leading dot and have this suffix. Their temporary names are unaffected.
WAITING_SUFFIX = ".ready"
GZIP_SUFFIX = ".gz"
_MAX_CONCURRENT_WRITES = 16


def get_write_concurrency(uri: str) -> int:
    """Return the number of concurrent file operations per task; only remote stores have enough latency to benefit."""
    return 1 if uri.startswith("file:") else _MAX_CONCURRENT_WRITES


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit the Arrow batch size to reduce memory use and let a task write while Spark prepares the next batch."""
    return with_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def write_files(
    chunks: DataFrame,
    root: str,
    writes_in_flight: int | None = None,
    compress: bool = False,
) -> DataFrame:
    """Write each row's `text` to its `path` under `root`, overwriting any existing file.

    A file may span many rows if they are adjacent in one partition; it is streamed, not held in memory. A path with a
    trailing slash creates an empty folder. Each task writes up to `writes_in_flight` files concurrently, by default
    only on remote stores. With `compress`, `.gz` files are gzipped as they are written. Returns one write receipt
    per path: its first row, without `text`.
    """
    uri = qualify_path(chunks.sparkSession, root)
    write_fn = partial(
        write_partition,
        uri,
        writes_in_flight or get_write_concurrency(uri),
        compress=compress,
    )
    with use_small_batches(chunks.sparkSession):
        return materialize(chunks.mapInArrow(write_fn, chunks.drop("text").schema))


def archive_stale_files(
    written_df: DataFrame, root: str, in_scope: Column, depths: Sequence[int]
) -> None:
    """Record the paths of `written_df` in `reports/files`, and archive files that only previous runs wrote.

    `in_scope` selects the recorded paths that this run is responsible for. Nothing is deleted: stale files move to a
    new folder under `superseded/`, as whole folders at the given `depths` if those contain nothing else. Untracked
    files are never touched.
    """
    spark = written_df.sparkSession
    paths = written_df.select("path")
    receipts_path = claim_output_path(spark, f"{root}/reports", "files")
    if exists(spark, receipts_path):
        previous_df = (
            spark.read.schema(paths.schema)
            .parquet(literal(receipts_path))
            .join(paths, "path", "left_anti")
        )
        previous_df, n_stale = materialize_measuring(
            previous_df.withColumn("is_stale", in_scope), "count_if(is_stale)"
        )
        archive_fn = partial(
            _archive_paths, qualify_path(spark, root), f"superseded/{uuid4().hex}"
        )
        for depth in depths if n_stale else ():
            prefix = substring_index("path", "/", depth).alias("unit")
            checksum = expr("sum(if(endswith(path, '/'), 0, crc32(path))) AS checksum")
            prefixes = previous_df.where("is_stale").groupBy(prefix).agg(checksum)
            prefixes = prefixes.join(
                paths.select(prefix).distinct(), "unit", "left_anti"
            )
            archived_df = prefixes.repartition(
                get_task_count(spark), "unit"
            ).mapInArrow(archive_fn, prefixes.schema)
            archived_df.write.format("noop").mode("append").save()
        paths = paths.union(previous_df.where("NOT is_stale").select("path"))
    replace_table(paths, f"{root}/reports", "files")


def _archive_paths(
    uri: str, shelf: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each file or folder to the archive folder `shelf` if the checksum of its file paths matches the receipts."""
    filesystem, folder = open_filesystem(uri)
    for batch in batches:
        for prefix, checksum in zip(*batch.to_pydict().values()):
            entries = [filesystem.get_file_info(f"{folder}/{prefix}")]
            if entries[0].type == fs.FileType.Directory and filesystem.type_name in (
                "local",
                "hdfs",
            ):
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{folder}/{prefix}", recursive=True)
                )
            elif not entries[0].is_file:
                continue
            names = (
                entry.path.removeprefix(f"{folder}/")
                for entry in entries
                if entry.is_file
            )
            if checksum == sum(zlib.crc32(name.encode()) for name in names):
                target = f"{folder}/{shelf}/{prefix}".rstrip("/")
                filesystem.create_dir(target.rpartition("/")[0])
                filesystem.move(f"{folder}/{prefix}", target)
        yield batch


def _write_file(
    filesystem: fs.FileSystem,
    parent: str,
    name: str,
    attempt: int,
    contents: Iterable[pa.Buffer],
) -> None:
    """Write one file. Task attempts may overlap, so each uses its own temporary file and deletes earlier ones."""
    stem = name.removesuffix(WAITING_SUFFIX) if name.startswith(".") else f".{name}"
    *cleanup_paths, temp_path = (
        f"{parent}/{stem}.draft{attempt_no}" for attempt_no in range(attempt + 1)
    )
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in contents:
                stream.write(chunk)
        filesystem.move(temp_path, f"{parent}/{name}")
    except BaseException:
        cleanup_paths.append(temp_path)
        raise
    finally:
        for path in cleanup_paths:
            with suppress(OSError):
                filesystem.delete_file(path)


def _gzip_chunks(contents: Iterable[pa.Buffer]) -> Iterator[bytes]:
    """Yield a single gzip stream, one chunk per input chunk. It has no timestamp, so reruns are byte-identical."""
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    pending = []
    for chunk in contents:
        yield from pending
        pending = [compressor.compress(chunk)]
    yield b"".join([*pending, compressor.flush()])


def write_partition(
    uri: str, at_once: int, batches: Iterable[pa.RecordBatch], compress: bool = False
) -> Iterator[pa.RecordBatch]:
    """Write one partition for `write_files`, with up to `at_once` concurrent writes, and yield the receipts."""
    filesystem, folder = open_filesystem(uri)
    make_folder = lru_cache(maxsize=1024)(filesystem.create_dir)
    attempt = TaskContext.get().attemptNumber()
    receipts, in_flight = [], deque()
    with ThreadPoolExecutor(at_once) as pool:
        for path, chunks in groupby(
            _iter_file_chunks(batches, receipts), key=itemgetter(0)
        ):
            if ".." in path.split("/"):
                raise ValueError(f"{path} leaves the output folder")
            parent, _, name = f"{folder}/{path}".rpartition("/")
            make_folder(parent)
            contents = map(itemgetter(1), chunks)
            if compress and name.removesuffix(WAITING_SUFFIX).endswith(GZIP_SUFFIX):
                contents = _gzip_chunks(contents)
            head = list(islice(contents, 2))
            if name and at_once > 1 and len(head) == 1:
                in_flight.append(
                    pool.submit(_write_file, filesystem, parent, name, attempt, head)
                )
            elif name:
                _write_file(filesystem, parent, name, attempt, chain(head, contents))
            if len(in_flight) >= at_once:
                in_flight.popleft().result()
            yield from receipts
            receipts.clear()
        for future in in_flight:
            future.result()


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch], receipts: list[pa.RecordBatch]
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (path, concatenated text) per run of same-path rows in a batch; add each file's first row to `receipts`."""
    last_path = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path_runs = pc.run_end_encode(batch["path"])
        paths = path_runs.values.to_pylist()
        row_bounds = np.r_[0, path_runs.run_ends.to_numpy()]
        first_rows = row_bounds[1:-1] if paths[0] == last_path else row_bounds[:-1]
        receipts.append(batch.drop_columns(["text"]).take(first_rows))
        last_path = paths[-1]

        text = batch["text"].cast(pa.large_binary())
        _, offsets, data = text.buffers()
        byte_bounds = np.frombuffer(offsets, np.int64)[
            row_bounds + text.offset
        ].tolist()
        for path, start, end in zip(paths, byte_bounds, byte_bounds[1:]):
            yield path, data.slice(start, end - start)
