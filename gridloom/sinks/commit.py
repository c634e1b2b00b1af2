"""Job-level commit protocol for custom-named files, so that readers never consume the output of a failed job.

1. *Prepare.* Tasks write each staged file under a hidden name next to its final path, and record a write receipt.
2. *Commit data.* Once all tasks have succeeded, other tasks rename the files listed in the receipts.
3. *Commit metadata.* The files that readers use to discover the output, such as a manifest, are renamed last.

The first phase does all the writing, and a failure there leaves the visible output unchanged. The other two only rename
and are idempotent. Staging names derive from the final names, so a rerun overwrites the leftovers of a failed run.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, when

from gridloom.session import get_task_count
from gridloom.sinks.files import WAITING_SUFFIX, write_files, get_write_concurrency
from gridloom.storage import qualify_path, open_filesystem

FileOperation = Callable[[fs.FileSystem, str, str], None]


def _publish(filesystem: fs.FileSystem, waiting: str, final: str) -> None:
    try:
        filesystem.move(waiting, final)
    except OSError:
        staged_info, final_info = filesystem.get_file_info([waiting, final])
        # A previous task attempt may have moved the file already.
        if staged_info.is_file or not final_info.is_file:
            raise


def _discard(filesystem: fs.FileSystem, waiting: str, final: str) -> None:
    with suppress(FileNotFoundError):
        filesystem.delete_file(waiting)


def _for_each_file(
    uri: str, step: FileOperation, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, folder), concurrency = open_filesystem(uri), get_write_concurrency(uri)
    with ThreadPoolExecutor(concurrency) as pool:
        for batch in batches:
            paths = (
                [f"{folder}/{path}" for path in column.to_pylist()]
                for column in batch.columns
            )
            list(
                (pool.map if concurrency > 1 else map)(
                    partial(step, filesystem), *paths
                )
            )
            yield batch.slice(0, 0)


class PreparedFiles:
    """Files written from `chunks` by `write_files` but not yet committed. `receipts` lists them by final path.

    `is_metadata` is a predicate on `path`. Matching files are always staged. The others are staged only with
    `hold_all`, which costs one extra rename per file and is unnecessary when there is no previous output to protect.
    """

    def __init__(
        self,
        chunks: DataFrame,
        root: str,
        is_metadata: Column,
        hold_all: bool,
        compress: bool = False,
    ):
        self._uri = qualify_path(chunks.sparkSession, root)
        self._announces = is_metadata
        self._hold_all = hold_all
        staging_path = regexp_replace(
            "path", r"(?<![^/])[^/]++\z", f".$0{WAITING_SUFFIX}"
        )
        write_path = when(is_metadata | lit(hold_all), staging_path).otherwise(
            col("path")
        )
        output_df = chunks.withColumns({"_final": col("path"), "path": write_path})
        written_df = write_files(output_df, root, compress=compress)
        self._written = written_df.withColumnRenamed(
            "path", "_waiting"
        ).withColumnRenamed("_final", "path")
        self.receipts = self._written.drop("_waiting")

    def commit(self) -> None:
        """Rename the staged files to their final paths, metadata files last."""
        if self._hold_all:
            self._apply(
                _publish,
                self._waiting(~self._announces).repartition(
                    get_task_count(self._written.sparkSession)
                ),
            )
        self._apply(_publish, self._waiting(self._announces))

    def abort(self) -> None:
        """Delete the staged files."""
        self._apply(_discard, self._waiting(lit(True)))

    def _waiting(self, condition: Column) -> DataFrame:
        return (
            self._written.where(condition)
            .where("_waiting <> path")
            .select("_waiting", "path")
        )

    def _apply(self, step: FileOperation, files: DataFrame) -> None:
        result_df = files.mapInArrow(
            partial(_for_each_file, self._uri, step), files.schema
        )
        result_df.write.format("noop").mode("append").save()
