"""Parquet table sinks: full overwrite, bucket-level upsert and incremental batch append."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gridloom.operators.joins import skew_safe_join
from gridloom.session import limit_listing_parallelism
from gridloom.sinks.swap import replace_outputs
from gridloom.storage import claim_output_path, exists, find, literal

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

MergeFn = Callable[[DataFrame], DataFrame]


def replace_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write the named `tables` under `folder` and return DataFrames that read them back.

    Existing tables are replaced only after all the new ones are written; see `replace_outputs`.
    """
    writers = {
        name: df.write.mode("append").partitionBy(*partition_by).parquet
        for name, df in tables.items()
    }
    replace_outputs(spark, folder, writers)
    return {
        name: spark.read.schema(df.schema)
        .parquet(literal(f"{folder}/{name}"))
        .to(df.schema.toNullable())
        for name, df in tables.items()
    }


def replace_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the single table `name`; see `replace_tables`."""
    return replace_tables(rows.sparkSession, {name: rows}, folder, partition_by)[name]


def _floor_power_of_two(at_most: int) -> int:
    return 1 << at_most.bit_length() - 1


def _compute_bucket_id(keys: Sequence[str], n_buckets: int) -> Column:
    """Hash `keys` to a bucket id. Ids start at `n_buckets`, a power of two, so each id encodes the bucket count."""
    return (
        (n_buckets + pmod(xxhash64(*keys), lit(n_buckets))).cast("int").alias("bucket")
    )


def _list_buckets(spark: SparkSession, folder: str) -> list[int]:
    return [int(path.rpartition("=")[2]) for path in find(spark, folder, "bucket=*")]


def _bucket_writer(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Return a writer that partitions by `bucket` and sorts by `keys`. Large buckets are split across tasks."""
    return (
        bucketed_df.hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", *keys)
        .write.partitionBy("bucket")
    )


def upsert_by_keys(
    rows: DataFrame, keys: DataFrame, folder: str, name: str, n_buckets: int
) -> DataFrame:
    """Replace all rows matching `keys` in the table `name` with `rows`, and return the full table.

    The table is plain Parquet, partitioned into roughly `n_buckets` buckets on creation. Only the buckets of the
    given keys are rewritten. Their new content is first written to a write-ahead journal, so the next run can
    complete an interrupted upsert and rows with other keys are never lost.
    """
    spark = rows.sparkSession
    path = claim_output_path(rows.sparkSession, folder, name)
    journal_path = f"{folder}/journal/{name}"

    def read_table() -> DataFrame:
        return spark.read.schema(rows.selectExpr("*", "0 AS bucket").schema).parquet(
            literal(path)
        )

    def apply_journal() -> None:
        journal_df = spark.read.parquet(
            literal(claim_output_path(spark, f"{folder}/journal", name))
        )
        merged_df = journal_df.where("is_row").select(*rows.columns, "bucket")
        writer = _bucket_writer(merged_df, keys.columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite")
        for bucket_id, has_rows in (
            journal_df.groupBy("bucket").agg(F.max("is_row")).collect()
        ):
            if not has_rows:
                rows.limit(0).write.parquet(
                    f"{path}/bucket={bucket_id}", mode="overwrite"
                )
        rows.limit(0).write.option(_MARK_SUCCESS, "false").parquet(
            journal_path, mode="overwrite"
        )

    if exists(spark, f"{journal_path}/_SUCCESS"):
        apply_journal()
    existing_buckets = _list_buckets(spark, path)
    bucket_col = _compute_bucket_id(
        keys.columns, _floor_power_of_two(max(existing_buckets, default=n_buckets))
    )
    if not existing_buckets:
        _bucket_writer(rows.select("*", bucket_col), keys.columns).parquet(
            path, mode="overwrite"
        )
        if not _list_buckets(spark, path):
            rows.limit(0).write.parquet(
                f"{path}/bucket={_floor_power_of_two(n_buckets)}"
            )
        return read_table().drop("bucket")

    affected_buckets_df = keys.select(bucket_col).distinct()
    existing_df = read_table().where(
        col("bucket").isin(
            [bucket_id for (bucket_id,) in affected_buckets_df.collect()]
        )
    )
    merged_df = skew_safe_join(
        existing_df, keys, keys.columns, "left_anti"
    ).unionByName(rows.select("*", bucket_col))
    journal_df = merged_df.withColumn("is_row", lit(True)).unionByName(
        affected_buckets_df, allowMissingColumns=True
    )
    journal_df.write.option(_MARK_SUCCESS, "true").parquet(
        claim_output_path(spark, f"{folder}/journal", name), mode="overwrite"
    )
    apply_journal()
    return read_table().drop("bucket")


class _Commit(NamedTuple):
    batch_id: int
    is_snapshot: bool
    path: str

    @classmethod
    def at(cls, path: str) -> "_Commit":
        commit_type, batch_id, _ = path.rsplit("/", 1)[1].split("-", 2)
        return cls(int(batch_id), commit_type == "snapshot", path)


def _next_batch_id(commits: Sequence[_Commit]) -> int:
    return max((commit.batch_id + 1 for commit in commits), default=0)


class BatchTable:
    """A single-writer table that commits numbered batches atomically and exactly once.

    Each batch is a Parquet folder that is committed once Spark writes its `_SUCCESS` marker. An interrupted write
    leaves the previous state readable, and the cost of a write scales with the batch rather than the table.

    `merge` combines the rows of several batches into the table's content, for example by keeping the latest
    row per key, and must accept its own output. It is applied on read, and its result is saved as a snapshot every
    `snapshot_every` batches so that readers can skip older folders. Without it, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: MergeFn | None = None,
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._snapshot_every = snapshot_every

    def next_batch_id(self) -> int:
        """Return the lowest id that `add` accepts as a new batch."""
        return _next_batch_id(self._commits())

    def add(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Commit a batch, using the next batch id by default, and return its stored rows.

        Replaying a committed `batch_id` writes nothing. The rows are still computed, because a stateful
        stream only advances its state when its batch is consumed.
        """
        active_commits = self._commits()
        batch_id = _next_batch_id(active_commits) if batch_id is None else batch_id
        if batch_id < _next_batch_id(active_commits):
            rows.write.format("noop").mode("append").save()
            return self._scan(self._batch_folders(batch_id))
        batch_path = self._commit(rows, "batch", batch_id)
        if self._merge and len(active_commits) >= self._snapshot_every:
            self._commit(
                self._merge(
                    self._scan(
                        [*(commit.path for commit in active_commits), batch_path]
                    )
                ),
                "snapshot",
                batch_id,
            )
        return self._scan([batch_path])

    def read(self) -> DataFrame:
        """Return the table's current content."""
        df = self.unmerged()
        return self._merge(df) if self._merge else df

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the stored rows without applying `merge`, optionally as they were prior to the batch id `before`."""
        return self._scan([commit.path for commit in self._commits(before)])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _commit(self, rows: DataFrame, commit_type: str, batch_id: int) -> str:
        path = f"{self._path}/{commit_type}-{batch_id:08d}-{uuid4().hex}"
        self._writer(rows).option(_MARK_SUCCESS, "true").parquet(path)
        return path

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List the latest snapshot and the batches committed after it. Older folders are not inspected."""
        active_commits = []
        for commit in sorted(
            map(_Commit.at, find(self._spark, self._path, "{batch,snapshot}-*-*")),
            reverse=True,
        ):
            if (before is None or commit.batch_id < before) and exists(
                self._spark, f"{commit.path}/_SUCCESS"
            ):
                active_commits.append(commit)
                if commit.is_snapshot:
                    break
        return active_commits

    def _batch_folders(self, batch_id: int) -> list[str]:
        markers = find(self._spark, self._path, f"batch-{batch_id:08d}-*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        with limit_listing_parallelism(self._spark):
            return self._spark.read.schema(self._schema).parquet(
                *map(literal, folders), recursiveFileLookup=True
            )


class BucketedBatchTable(BatchTable):
    """A `BatchTable` partitioned by hash bucket of `keys`, for looking up earlier rows that may match a new batch.

    The bucket count is roughly the cluster's core count, clamped to between 8 and 256, and may vary between batches.
    Files within a bucket are sorted by `clustered_by`, so a filter on those columns can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: MergeFn,
        clustered_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, merge)
        self._order = [*clustered_by, *keys]
        self._keys = keys
        self.n_buckets = _floor_power_of_two(
            min(max(spark.sparkContext.defaultParallelism, 8), 256)
        )

    def history_of(self, batch_id: int) -> DataFrame:
        """Return earlier rows from the buckets that overlap those of a committed batch. No other files are opened."""
        batch_buckets = [
            bucket
            for folder in self._batch_folders(batch_id)
            for bucket in _list_buckets(self._spark, folder)
        ]
        return self._scan(
            [
                f"{commit.path}/bucket={prior_bucket}"
                for commit in self._commits(before=batch_id)
                for prior_bucket in _list_buckets(self._spark, commit.path)
                if any(
                    (prior_bucket - bucket)
                    % _floor_power_of_two(min(prior_bucket, bucket))
                    == 0
                    for bucket in batch_buckets
                )
            ]
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return _bucket_writer(
            rows.select("*", _compute_bucket_id(self._keys, self.n_buckets)),
            self._order,
        )
