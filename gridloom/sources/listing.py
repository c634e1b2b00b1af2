"""Distributed listing of folder trees as DataFrames.

Spark's readers keep the full list of input files on the driver, which does not scale to an archive of millions of
cases. Here, tasks list the tree breadth-first: each level is materialized and its folders are repartitioned across the
tasks that list the next level. Only the count of pending folders is returned to the driver.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gridloom.errors import InputError
from gridloom.operators.joins import union_by_name
from gridloom.session import get_task_count
from gridloom.storage import (
    exists,
    qualify_path,
    materialize_measuring,
    open_filesystem,
)

# Matches checksum, marker and temporary files, which are never input data.
IS_HIDDEN = "left(name, 1) IN ('_', '.')"

_ENTRY_TYPE = pa.struct(
    dict(
        folder=pa.string(),
        name=pa.string(),
        is_folder=pa.bool_(),
        size=pa.int64(),
        modified=pa.int64(),
    )
)
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 64


def _iter_entries(filesystem: fs.FileSystem, root: str, folder: str) -> Iterator[tuple]:
    """Yield a folder's direct children. Local listings are streamed; other filesystems return them all at once."""
    folder_path = f"{root}/{folder}" if folder else root
    if filesystem.type_name != "local":
        for info in filesystem.get_file_info(fs.FileSelector(folder_path)):
            yield folder, info.base_name, not info.is_file, info.size, (
                info.mtime_ns if info.is_file else None
            )
        return
    with os.scandir(folder_path) as entries:
        for entry in entries:
            if entry.is_dir():
                yield folder, entry.name, True, None, None
            elif entry.is_file():
                yield folder, entry.name, False, entry.stat().st_size, entry.stat().st_mtime_ns


def _list_entry_batches(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(uri)
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    entries = (
        entry for folder in folders for entry in _iter_entries(filesystem, root, folder)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List the direct children of each `path` in `folders_df` (relative to `root`, and empty for `root` itself).

    Each entry has `folder`, `name`, `path` (the two joined) and `is_folder`. Files also have a `size` and a
    `modified` timestamp in nanoseconds.
    """
    list_batches = partial(
        _list_entry_batches, qualify_path(folders_df.sparkSession, root)
    )
    entries_df = folders_df.select("path").mapInArrow(
        list_batches, from_arrow_schema(pa.schema(_ENTRY_TYPE))
    )
    return entries_df.selectExpr(
        "*", "concat_ws('/', nullif(folder, ''), name) AS path"
    )


def list_tree(spark: SparkSession, root: str, descend: str = "true") -> DataFrame:
    """Recursively list `root` with `list_folders` and return a materialized snapshot, including hidden entries.

    A folder is traversed only if its entry satisfies the SQL predicate `descend`.
    """
    if not exists(spark, root):
        raise InputError(f"{root} does not exist")
    level_dfs = []
    is_pending = f"is_folder AND ({descend})"
    pending_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    while True:
        level_df, n_pending = materialize_measuring(
            list_folders(pending_df, root), f"count_if({is_pending})"
        )
        level_dfs.append(level_df)
        if not n_pending:
            return union_by_name(level_dfs)
        n_tasks = min(-(-n_pending // _FOLDERS_PER_TASK), get_task_count(spark))
        pending_df = level_df.where(is_pending).select("path").repartition(n_tasks)
