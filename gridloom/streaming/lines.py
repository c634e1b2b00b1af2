"""Streaming jobs on line results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from gridloom.analytics.transmission import CONGESTED, LOADING
from gridloom.sinks.tables import BatchTable
from gridloom.sources.case import clean_results
from gridloom.sources.layouts import LINE
from gridloom.streaming.base import StreamingJob

_WINDOW_KEYS = ("hydro", "id", "window_start")


class CongestionAlerts(StreamingJob):
    """Emits an alert for a line that is congested in at least `min_blocks` blocks of a tumbling window.

    Duplicates have no effect, and a rerun never retracts an alert.
    """

    _SCHEMA = "hydro STRING, id BIGINT, window_start INT, n_blocks BIGINT, peak_loading DOUBLE"

    def __init__(
        self,
        line_results: DataFrame,
        folder: str,
        window_blocks: int = 4,
        min_blocks: int = 3,
    ):
        if not 1 <= window_blocks <= 64:
            raise ValueError("a window has 1 to 64 blocks")
        super().__init__(line_results.sparkSession, folder)
        self._results = clean_results(line_results, LINE)
        self._window_blocks = window_blocks
        self._min_blocks = min_blocks
        self._alerts = BatchTable(
            self.spark, f"{folder}/alerts", self._SCHEMA, self._strongest
        )

    def writer(self) -> DataStreamWriter:
        alerts = (
            self._results.where(
                f"hidro IS NOT NULL AND id IS NOT NULL AND time >= 1 AND {CONGESTED}"
            )
            .withColumn("place", expr(f"(time - 1) % {self._window_blocks}"))
            .withColumn("window_start", expr("time - place"))
            .groupBy(*_WINDOW_KEYS)
            .agg(
                expr("bigint(bit_count(bit_or(shiftleft(1L, place)))) AS n_blocks"),
                expr(f"max({LOADING}) AS peak_loading"),
            )
            .where(f"n_blocks >= {self._min_blocks}")
        )
        return alerts.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.add(batch_df, batch_id)

    @staticmethod
    def _strongest(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*_WINDOW_KEYS).agg(
            *(F.max(name).alias(name) for name in ("n_blocks", "peak_loading"))
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
