"""Intermediate results of corpus jobs: materialized tables, which survive executor loss, and broadcast models."""

import pickle
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gridloom.session import with_setting
from gridloom.storage import materialize, materialize_measuring

# Force AQE skew join handling regardless of session defaults, and clean up shuffle files once a step is materialized.
_STEP_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the Spark settings used to materialize a step."""
    with ExitStack() as stack:
        for key in _STEP_SETTINGS:
            stack.enter_context(with_setting(spark, key, "true"))
        yield


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared checkpoint directory."""
    with step_settings(df.sparkSession):
        return materialize(df)


def materialize_with_metric(df: DataFrame, aggregate: str) -> tuple[DataFrame, Any]:
    """Materialize `df` like `stored`, and also return the value of a SQL aggregate computed during the write."""
    with step_settings(df.sparkSession):
        return materialize_measuring(df, aggregate)


class _CodeShippingWrapper:
    """Unpickles as the wrapped value, using cloudpickle to ship this package's classes as it does for task functions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker receives it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(model))
