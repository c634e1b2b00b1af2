"""Per-shard models built on the executors, for tables that are too large for a single model."""

import pickle
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from gridloom.llm.scratch import stored
from gridloom.storage import release

# Parquet is written and read thousands of rows at a time, so each model is stored in small chunks, one per row.
_PIECE_BYTES = 1 << 14


class _PickledModel:
    """Wraps a serialized model and unpickles as that model, so the driver never has to deserialize it."""

    def __init__(self, data: bytes):
        self._data = data

    def __reduce__(self):
        return pickle.loads, (self._data,)


class ShardedModels:
    """One model per shard, created by `build_model` and stored in the shared checkpoint directory.

    Rows are hash-partitioned on all columns into `n_shards` shards. Empty shards have no model.
    """

    def __init__(
        self, rows: DataFrame, n_shards: int, build_model: Callable[[pa.Table], object]
    ):
        def build_model_chunks(shard: pa.Table) -> pa.Table:
            data = cloudpickle.dumps(build_model(shard.drop_columns("_shard")))
            starts = range(0, len(data), _PIECE_BYTES)
            return pa.table(
                {
                    "shard": pa.repeat(shard["_shard"][0], len(starts)),
                    "start": pa.array(starts, pa.int64()),
                    "data": [data[start : start + _PIECE_BYTES] for start in starts],
                }
            )

        sharded = rows.withColumn(
            "_shard", pmod(xxhash64("*"), lit(n_shards))
        ).repartition(n_shards, "_shard")
        self._pieces = stored(
            sharded.groupBy("_shard").applyInArrow(
                build_model_chunks, "shard long, start long, data binary"
            )
        )

    def loads(self, max_bytes: int) -> list[list[int]]:
        """Group shard ids into one or more batches of at most `max_bytes`. An oversized model gets its own batch."""
        batches, batch_bytes = [[]], 0
        for shard, size in sorted(
            self._pieces.groupBy("shard").agg(F.sum(length("data"))).collect()
        ):
            if batch_bytes and batch_bytes + size > max_bytes:
                batches.append([])
                batch_bytes = 0
            batches[-1].append(shard)
            batch_bytes += size
        return batches

    def broadcast(self, shards: list[int]) -> Broadcast:
        """Broadcast the list of models for one batch of shards returned by `loads`."""
        chunks = sorted(self._pieces.where(col("shard").isin(shards)).collect())
        models = [
            _PickledModel(b"".join(chunk.data for chunk in shard_chunks))
            for _, shard_chunks in groupby(chunks, itemgetter(0))
        ]
        return self._pieces.sparkSession.sparkContext.broadcast(models)

    def release(self) -> None:
        """Release the stored models. Existing broadcasts remain usable."""
        release(self._pieces)
