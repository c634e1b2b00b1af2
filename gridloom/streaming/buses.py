"""Streaming jobs on bus results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from gridloom.operators.joins import skew_safe_join
from gridloom.operators.versions import latest
from gridloom.sinks.tables import BatchTable
from gridloom.sources.case import Case, clean_results
from gridloom.sources.layouts import BUS, BUS_LOCATIONS
from gridloom.streaming.base import StreamingJob

_BLOCKS_PER_MASK = 60


class BusFacts(StreamingJob):
    """Appends bus results to the fact table, looking up bus ids in the case's static location catalogue."""

    _SCHEMA = """row_no BIGINT, location_row_no BIGINT, bar_id BIGINT, hydro STRING, time INT, marginal_cost DOUBLE,
        dembare DOUBLE, dembarp DOUBLE, barretp DOUBLE"""

    def __init__(self, bus_results: DataFrame, case: Case, folder: str):
        super().__init__(bus_results.sparkSession, folder)
        self._results = clean_results(bus_results, BUS).selectExpr(
            "row_no",
            "name",
            "hydro",
            "time",
            "cmgbar AS marginal_cost",
            "dembare",
            "dembarp",
            "barretp",
        )
        self._locations = case.cleaned(BUS_LOCATIONS).selectExpr(
            "row_no AS location_row_no", "id AS bar_id", "barname AS name"
        )
        self._facts = BatchTable(self.spark, f"{folder}/bar_dynamic", self._SCHEMA)

    def writer(self) -> DataStreamWriter:
        return self._results.writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._facts.add(
            skew_safe_join(batch_df, self._locations, ["name"]).drop("name"), batch_id
        )

    def read(self) -> DataFrame:
        return self._facts.read()


class SeriesCompletion(StreamingJob):
    """Tracks which bus series have all their blocks and are ready for export.

    The state per series is a row count and one bit per block, so duplicates do not increase its size.
    """

    def __init__(self, bus_results: DataFrame, folder: str, horizon: int):
        super().__init__(bus_results.sparkSession, folder)
        self._results = clean_results(bus_results, BUS)
        self._horizon = horizon
        self._progress = BatchTable(
            self.spark,
            f"{folder}/series",
            "hydro STRING, id BIGINT, n_rows BIGINT, n_blocks BIGINT, first_missing INT",
            lambda df: latest(
                df, ["id", "hydro"], ["n_rows", "n_blocks", "first_missing"], "n_rows"
            ),
        )
        self._announced = BatchTable(
            self.spark,
            f"{folder}/announcements",
            "hydro STRING, id BIGINT, batch_id BIGINT",
        )

    def writer(self) -> DataStreamWriter:
        mask_starts = range(1, self._horizon + 1, _BLOCKS_PER_MASK)
        mask_exprs = (
            f"bit_or(if(time - {start} BETWEEN 0 AND {_BLOCKS_PER_MASK - 1}, shiftleft(1L, time - {start}), 0))"
            f" AS seen_{start}"
            for start in mask_starts
        )
        # x ^ (x + 1) has one more bit set than x has trailing ones.
        first_missing_exprs = (
            f"{start} + nullif(bit_count(seen_{start} ^ (seen_{start} + 1)) - 1, {_BLOCKS_PER_MASK})"
            for start in mask_starts
        )
        progress = (
            self._results.where(
                f"hidro IS NOT NULL AND id IS NOT NULL AND time BETWEEN 1 AND {self._horizon}"
            )
            .groupBy("hydro", "id")
            .agg(expr("count(*) AS n_rows"), *map(expr, mask_exprs))
            .selectExpr(
                "hydro",
                "id",
                "n_rows",
                f"bigint({' + '.join(f'bit_count(seen_{start})' for start in mask_starts)}) AS n_blocks",
                f"nullif(coalesce({', '.join(first_missing_exprs)}), {self._horizon + 1}) AS first_missing",
            )
        )
        return progress.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        completed = self._progress.add(batch_df, batch_id).where(
            "first_missing IS NULL"
        )
        newly_completed = completed.join(
            self._announced.read(), ["id", "hydro"], "left_anti"
        )
        self._announced.add(
            newly_completed.selectExpr("hydro", "id", f"{batch_id}L AS batch_id"),
            batch_id,
        )

    def announcements(self) -> DataFrame:
        """Return one row per completed series, with the id of the batch that completed it."""
        return self._announced.read()

    def read(self) -> DataFrame:
        return self._progress.read().selectExpr(
            "hydro",
            "id",
            "n_blocks",
            "n_rows - n_blocks AS n_repeats",
            "first_missing",
            "first_missing IS NULL AS is_complete",
        )
