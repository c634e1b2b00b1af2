"""Utilities for shared storage paths, scratch space, and lineage truncation that survives executor loss."""

import re
import tempfile
from functools import cache
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from gridloom.errors import GridloomError, OutputExistsError

# Maps Hadoop URI schemes to their pyarrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and authority that Spark would use to read it."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow filesystem and path for a URI from `qualify_path`. Used in tasks, which have no session."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create `path` and its parents if they are missing."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark's readers do not treat it as a pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


@cache
def _path_lister(spark: SparkSession):
    """Return a function that converts a FileStatus array to paths in two JVM calls, regardless of its length."""
    to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    to_string = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString

    def extract_paths(statuses) -> list[str]:
        joined_paths = to_string(to_paths(statuses))[1:-1]
        scheme = joined_paths[: joined_paths.find("/") + 1]
        return [
            scheme + suffix
            for suffix in f",{joined_paths}".split(f",{scheme}")
            if suffix
        ]

    return extract_paths


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths inside `folder` that match a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    return _path_lister(spark)(filesystem.globStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at `path`."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder to a `target` that does not exist yet."""
    filesystem, hadoop_path = _resolve(spark, path)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, _resolve(spark, target)[1]
    ):
        raise OutputExistsError(f"{path} could not be moved to {target}")


class StagingFolder:
    """A hidden, per-run staging folder inside `folder`, from which completed output is renamed into place."""

    pattern = "_staging-*"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.name = spark, self.pattern.replace("*", uuid4().hex)
        self.path = f"{folder}/{self.name}"

    def remove(self) -> None:
        """Delete the staging folder and any remaining contents."""
        filesystem, hadoop_path = _resolve(self._spark, self.path)
        filesystem.delete(hadoop_path, True)


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of output `name` inside `folder`, after checking that it is safe to overwrite.

    An ownership marker next to the output records that a gridloom job created it. If files exist without
    a marker, raise `OutputExistsError` to avoid overwriting another writer's data.
    """
    filesystem, marker = _resolve(spark, f"{folder}/.gridloom-{name}")
    if not filesystem.exists(marker):
        if find(spark, f"{folder}/{name}", "*"):
            raise OutputExistsError(
                f"{folder}/{name} holds files that gridloom did not write"
            )
        filesystem.createNewFile(marker)
    return f"{folder}/{name}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise GridloomError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return sc.getCheckpointDir()


@cache
def _scratch_root(spark: SparkSession, shared_folder: str) -> str:
    root = f"{shared_folder.rstrip('/')}/gridloom-{uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, root)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this application's own folder under `spark.checkpoint.dir`, which lasts until it exits."""
    return f"{_scratch_root(spark, _get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a scratch path for a trial run."""
    return str(output_dir) if output_dir else scratch_path(spark, "output")


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def _write_with_metric(
    rows: DataFrame, path: str, agg_expr: str
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = _store(
        rows.observe(observation, expr(f"{agg_expr} AS measured")), path
    )
    return materialized_df, observation.get["measured"]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a scratch table and return a DataFrame that reads it.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a later join broadcasts
    the table if it is below the session's broadcast threshold and shuffles it otherwise.
    """
    return _store(rows, scratch_path(rows.sparkSession, "table"))


def materialize_measuring(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return the value of a SQL aggregate observed during the write."""
    return _write_with_metric(rows, scratch_path(rows.sparkSession, "table"), agg_expr)


def release(rows: DataFrame) -> None:
    """Delete the tables backing `rows` that `materialize` created in this application, making `rows` unusable."""
    spark = rows.sparkSession
    root = _scratch_root(spark, _get_checkpoint_dir(spark))
    table_pattern = re.compile(rf"/{root.rpartition('/')[2]}/(table-[0-9a-f]{{32}})/")
    for name in {
        match[1] for match in map(table_pattern.search, rows.inputFiles()) if match
    }:
        filesystem, hadoop_path = _resolve(spark, f"{root}/{name}")
        filesystem.delete(hadoop_path, True)


class LoopCheckpoint:
    """Checkpoints an iterative computation to scratch space, retaining only the latest iteration."""

    def __init__(self):
        self._path: str | None = None

    def advance(self, rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Checkpoint `rows` as in `materialize_measuring`, then delete the previous checkpoint."""
        path = scratch_path(rows.sparkSession, "pass")
        result = _write_with_metric(rows, path, agg_expr)
        if self._path:
            filesystem, hadoop_path = _resolve(rows.sparkSession, self._path)
            filesystem.delete(hadoop_path, True)
        self._path = path
        return result
