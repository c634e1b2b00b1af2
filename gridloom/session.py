"""Recommended Spark session settings and a helper for running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance; every job returns the same rows without them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OVERRIDES: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("gridloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session tuning setting. If contexts overlap, the last to exit restores the original."""
    with _OVERRIDES_LOCK:
        original, ref_count = _OVERRIDES.get((spark, key), (spark.conf.get(key), 0))
        _OVERRIDES[spark, key] = original, ref_count + 1
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            original, ref_count = _OVERRIDES.pop((spark, key))
            if ref_count > 1:
                _OVERRIDES[spark, key] = original, ref_count - 1
            else:
                spark.conf.set(key, original)


def get_byte_setting(spark: SparkSession, key: str) -> int:
    """Return a session size setting, such as `128m`, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) << 10 * " kmgtp".index(unit)


def fits_within(df: DataFrame, key: str) -> bool:
    """Return whether Spark's size estimate for `df` is within the size setting `key`; False if the size is unknown."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= get_byte_setting(df.sparkSession, key)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage that is expensive relative to its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism. Spark's default of one task per folder costs far more than the listing itself."""
    return with_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_task_count(spark),
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on a small number of items in a thread pool, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
