"""Streaming jobs on plant results.

Both jobs must retain every input row. State is stored in Parquet tables rather than in the state store, where it
would live on the executors and a hot bus's rows could not be split across tasks. Joins and aggregations stay within
a scenario and block, so the tables are bucketed by those columns and a batch reads only the affected buckets.
A batch of full time series affects every bucket, so files are also sorted by entity to allow Parquet page skipping.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from gridloom.operators.entities import IS_CONNECTED
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.versions import HAS_RESULT_KEY, RESULT_KEY, latest
from gridloom.session import fits_within
from gridloom.sinks.tables import BatchTable, BucketedBatchTable
from gridloom.sources.case import clean_results
from gridloom.sources.layouts import BUS, PLANT
from gridloom.streaming.base import StreamingJob

_BLOCK = ["time", "hydro"]
_BUS_BLOCK = ["bus_id", *_BLOCK]

# Maximum number of ids to push down to a history scan; above this, the scan is not filtered.
MAX_SOUGHT_IDS = 100_000


def _seeking(history: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Prune `history` to the `column` ids in `wanted`. May return a superset, e.g. if `history` fits in one task."""
    if fits_within(history, "spark.sql.files.maxPartitionBytes"):
        return history
    ids = [
        str(value)
        for (value,) in wanted.select(column)
        .dropna()
        .distinct()
        .limit(MAX_SOUGHT_IDS + 1)
        .collect()
    ]
    return (
        history
        if len(ids) > MAX_SOUGHT_IDS
        else history.where(f"{column} IN ({', '.join(ids) or 'NULL'})")
    )


class BusGeneration(StreamingJob):
    """Maintains total generation per bus, retracting values superseded by a rerun.

    Each batch recomputes totals from the latest rows for every bus its plants are or were connected to. Nothing is
    subtracted, so a superseded value leaves no floating-point error, however large it was.
    """

    _TOTALS = "bus_id BIGINT, time INT, hydro STRING, n_plants BIGINT, generation DOUBLE, batch_id BIGINT"

    def __init__(self, plant_results: DataFrame, folder: str):
        super().__init__(plant_results.sparkSession, folder)
        self._results = (
            clean_results(plant_results, PLANT)
            .where(HAS_RESULT_KEY)
            .selectExpr(
                *RESULT_KEY, "row_no", "bus_id", "greatest(cenpgen, 0) AS output"
            )
        )
        self._outputs = BucketedBatchTable(
            self.spark,
            f"{folder}/outputs",
            self._results.schema,
            _BLOCK,
            self._newest,
            clustered_by=["id"],
        )
        self._totals = BatchTable(
            self.spark,
            f"{folder}/totals",
            self._TOTALS,
            lambda totals: latest(
                totals, _BUS_BLOCK, ["n_plants", "generation", "batch_id"], "batch_id"
            ),
        )

    def writer(self) -> DataStreamWriter:
        return self._results.writeStream.foreachBatch(self._book)

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._outputs.add(self._newest(batch_df), batch_id).withColumn(
            "is_new", lit(True)
        )
        totals = (
            union_by_name(
                [new_df, self._neighbours(new_df, self._outputs.history_of(batch_id))]
            )
            .groupBy(*RESULT_KEY)
            .agg(
                expr("max_by(struct(bus_id, output), row_no) AS current"),
                expr("collect_set(bus_id) AS buses"),
                expr("bool_or(is_new) AS is_new"),
            )
            .withColumn("bus_id", explode("buses"))
            .where(IS_CONNECTED)
            .groupBy(*_BUS_BLOCK)
            .agg(
                expr("count_if(current.bus_id = bus_id) AS n_plants"),
                expr(
                    "sum(if(current.bus_id = bus_id, current.output, 0)) AS generation"
                ),
                expr("bool_or(is_new) AS is_touched"),
            )
        )
        updates = totals.where("is_touched").selectExpr(
            "* EXCEPT (is_touched)", f"{batch_id}L AS batch_id"
        )
        self._totals.add(updates, batch_id)

    @staticmethod
    def _neighbours(new_df: DataFrame, history: DataFrame) -> DataFrame:
        """Return the history of the batch's plants and of every plant ever connected to one of their buses."""
        plants = union_by_name([new_df, _seeking(history, "id", new_df)])
        return _seeking(
            history,
            "id",
            union_by_name(
                [new_df, _seeking(history, "bus_id", plants.where(IS_CONNECTED))]
            ),
        )

    @staticmethod
    def _newest(outputs: DataFrame) -> DataFrame:
        return latest(outputs, RESULT_KEY, ["row_no", "bus_id", "output"])

    def read(self) -> DataFrame:
        return (
            self._totals.read()
            .where("n_plants > 0")
            .select("hydro", "bus_id", "time", "n_plants", "generation")
        )


class PricedGeneration(StreamingJob):
    """Joins the plant and bus result streams to value generation at the bus price, regardless of arrival order.

    A joined row is appended by the batch in which its later side arrives. Duplicates and reruns are all joined.
    """

    _PAIRS = """plant_row_no BIGINT, bus_row_no BIGINT, hydro STRING, time INT, id BIGINT, bus_id BIGINT,
        energy DOUBLE, price DOUBLE, revenue DOUBLE"""

    def __init__(self, plant_results: DataFrame, bus_results: DataFrame, folder: str):
        super().__init__(plant_results.sparkSession, folder)
        plants = clean_results(plant_results, PLANT).selectExpr(
            *_BUS_BLOCK, "row_no AS plant_row_no", "id", "cenegen AS energy"
        )
        buses = clean_results(bus_results, BUS).selectExpr(
            "id AS bus_id", "time", "hydro", "row_no AS bus_row_no", "cmgbar AS price"
        )
        self._halves = union_by_name([plants, buses]).where(
            f"{IS_CONNECTED} AND time IS NOT NULL AND hydro IS NOT NULL"
        )
        self._seen = BucketedBatchTable(
            self.spark,
            f"{folder}/arrivals",
            self._halves.schema,
            _BLOCK,
            lambda df: df,
            clustered_by=["bus_id"],
        )
        self._pairs = BatchTable(self.spark, f"{folder}/priced_generation", self._PAIRS)

    def writer(self) -> DataStreamWriter:
        return self._halves.writeStream.foreachBatch(self._pair_up)

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._seen.add(batch_df, batch_id)
        history = _seeking(self._seen.history_of(batch_id), "bus_id", new_df)
        joined = union_by_name(
            [
                self._matches(new_df, union_by_name([history, new_df])),
                self._matches(history, new_df),
            ]
        )
        self._pairs.add(joined.withColumn("revenue", expr("energy * price")), batch_id)

    @staticmethod
    def _matches(plant_side: DataFrame, bus_side: DataFrame) -> DataFrame:
        plants = plant_side.where("plant_row_no IS NOT NULL").drop(
            "bus_row_no", "price"
        )
        buses = bus_side.where("bus_row_no IS NOT NULL").select(
            *_BUS_BLOCK, "bus_row_no", "price"
        )
        return skew_safe_join(plants, buses, _BUS_BLOCK)

    def read(self) -> DataFrame:
        return self._pairs.read()
