"""Incrementally update stored results and published documents when parts of a study are rerun."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gridloom.errors import InputError
from gridloom.functions.text import hash_partition_label
from gridloom.operators.axes import compute_axes
from gridloom.operators.series import (
    RECORD_SCHEMAS,
    Alignment,
    build_series,
    with_document,
)
from gridloom.operators.versions import (
    HAS_RESULT_KEY,
    RESULT_KEY,
    deduplicate_results,
    earliest,
    latest,
)
from gridloom.sinks.files import write_files
from gridloom.sinks.tables import BatchTable, replace_table
from gridloom.sources.case import CaseSource, clean_results, open_case
from gridloom.sources.layouts import BUS, LINE, PLANT, PLANT_RESULTS
from gridloom.storage import claim_output_path, exists, literal, output_folder


class PlantResultTable:
    """A file-backed table of the latest version of each plant result. Batches may arrive out of order.

    A row is replaced in full, and only by one with the same key and a higher `row_no`, so upserts are idempotent.
    """

    _VALUES = ("row_no", "name", "bus_id", "cenpgen", "cencvar", "cenqgen")
    _SCHEMA = """hydro STRING, id BIGINT, time INT, row_no BIGINT, name STRING, bus_id BIGINT,
        cenpgen DOUBLE, cencvar DOUBLE, cenqgen DOUBLE"""

    def __init__(self, spark: SparkSession, folder: str):
        raw_schema = ", ".join(
            f"{field.name} {field.type}" for field in PLANT_RESULTS.fields
        )
        self._rows = BatchTable(
            spark,
            f"{folder}/plant_results",
            self._SCHEMA,
            lambda rows: latest(rows, RESULT_KEY, self._VALUES),
        )
        self._rejected = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"row_no BIGINT, {raw_schema}, reason STRING",
            lambda rows: rows.distinct(),
        )

    def upsert(self, batch: DataFrame) -> None:
        """Merge raw plant results into the table, quarantining rows with a null key column."""
        reason_sql = "CASE WHEN hidro IS NULL THEN 'no scenario' WHEN id IS NULL THEN 'no id' ELSE 'no block' END"
        self._rejected.add(
            batch.where(f"NOT ({HAS_RESULT_KEY})").withColumn(
                "reason", expr(reason_sql)
            )
        )
        self._rows.add(deduplicate_results(clean_results(batch, PLANT), *self._VALUES))

    def read(self) -> DataFrame:
        """Return the latest row per scenario, plant and block."""
        return self._rows.read().select("hydro", "id", "time", *self._VALUES)

    def rejected(self) -> DataFrame:
        """Return the distinct quarantined rows with their rejection `reason`."""
        return self._rejected.read()


def upsert_plant_batches(
    spark: SparkSession, batches: Iterable[DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Upsert batches of plant results into the stored table sequentially, and return the table."""
    table = PlantResultTable(spark, output_folder(spark, output_dir))
    for batch in batches:
        table.upsert(batch)
    return table.read()


def upsert_plant_results(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the plant results from `source` into the stored table as one batch, and return the table."""
    return upsert_plant_batches(
        spark, [open_case(spark, source).table(PLANT_RESULTS)], output_dir
    )


class LineResultTable:
    """Line results partitioned by scenario, so that each scenario can be overwritten independently."""

    _VALUES = ("row_no", "linflup", "capacity")
    _SCHEMA = """hydro STRING, id BIGINT, time INT, row_no BIGINT, linflup DOUBLE, capacity DOUBLE, reloaded BOOLEAN,
        scenario_key STRING"""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return exists(self._spark, f"{self._folder}/line_results/_SUCCESS")

    def load(self, results: DataFrame) -> None:
        """Overwrite the table with the earliest version of each cleaned line result."""
        earliest_results = earliest(
            results.where(HAS_RESULT_KEY), RESULT_KEY, self._VALUES
        )
        replace_table(
            self._keyed(earliest_results, reloaded=False),
            self._folder,
            "line_results",
            ["scenario_key"],
        )

    def reload(self, results: DataFrame, scenario: str) -> None:
        """Overwrite one scenario's partition with the latest versions in `results`, leaving other partitions intact."""
        scenario_rows = results.where(HAS_RESULT_KEY).where(
            col("hydro") == scenario.replace(" ", "")
        )
        if scenario_rows.isEmpty():
            raise InputError(f"there are no line results for the scenario {scenario!r}")
        writer = self._keyed(
            deduplicate_results(scenario_rows, *self._VALUES), reloaded=True
        ).write.partitionBy("scenario_key")
        path = claim_output_path(self._spark, self._folder, "line_results")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return one row per scenario, line and block; `reloaded` flags the scenarios that have been overwritten."""
        stored_results = self._spark.read.schema(self._SCHEMA).parquet(
            literal(f"{self._folder}/line_results")
        )
        return stored_results.drop("scenario_key")

    @staticmethod
    def _keyed(rows: DataFrame, reloaded: bool) -> DataFrame:
        return rows.withColumns(
            {"reloaded": lit(reloaded), "scenario_key": hash_partition_label("hydro")}
        )


def replace_scenario_results(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    scenario: str | None = None,
) -> DataFrame:
    """Load a case's original line results if not yet stored, then reload one scenario with its reruns applied.

    `scenario` defaults to the first one in the results. Returns the stored table.
    """
    results = open_case(spark, source).results(LINE)
    table = LineResultTable(spark, output_folder(spark, output_dir))
    if not table.exists():
        table.load(results)
    if scenario is None:
        scenario = (
            results.where(HAS_RESULT_KEY).selectExpr("min_by(hidro, row_no)").first()[0]
        )
    if scenario is not None:
        table.reload(results, scenario)
    return table.read()


def publish_changed_buses(series: DataFrame, folder: str) -> DataFrame:
    """Write the bus documents that are new or have changed since they were last published to `folder`.

    A state table tracks what was published, so no document has to be read back. It is updated after the documents,
    so retrying an interrupted run at worst rewrites some of them. Returns one row per document written.
    """
    state_table = _open_published_buses_table(series.sparkSession, folder)
    previous_series = state_table.read().selectExpr(
        "id", "scenario", "name AS old_name", "blocks AS old_blocks"
    )
    values_match = " AND ".join(
        f"block.{name} <=> get(old_blocks, place).{name}"
        for name in RECORD_SCHEMAS[BUS].sources
    )
    record_matches = (
        f"place < size(old_blocks) AND name <=> old_name AND {values_match}"
    )
    changed_series = (
        series.join(previous_series.hint("merge"), ["id", "scenario"], "left")
        .withColumn(
            "changed",
            expr(
                f"filter(blocks, (block, place) -> ({record_matches}) IS NOT TRUE).time"
            ),
        )
        .where(
            "size(changed) > 0 OR old_blocks IS NULL OR size(old_blocks) <> size(blocks)"
        )
        .select("id", "scenario", "name", "blocks", "changed")
    )
    written_files = write_files(with_document(changed_series, BUS), folder)
    if not written_files.isEmpty():
        batch_id = state_table.next_batch_id()
        state_table.add(
            written_files.selectExpr(
                "id", "scenario", "name", "blocks", f"{batch_id} AS edition"
            ),
            batch_id,
        )
    return written_files.selectExpr(
        "scenario",
        "id",
        "path",
        "bigint(size(changed)) AS n_changed",
        "array_min(changed) AS first_time",
        "array_max(changed) AS last_time",
    )


def _open_published_buses_table(spark: SparkSession, folder: str) -> BatchTable:
    measure_fields = ", ".join(
        f"{name}: DOUBLE" for name in RECORD_SCHEMAS[BUS].sources
    )
    block_type = f"STRUCT<time: INT, is_gap: BOOLEAN, {measure_fields}>"
    return BatchTable(
        spark,
        f"{folder}/published_buses",
        f"id BIGINT, scenario INT, name STRING, blocks ARRAY<{block_type}>, edition INT",
        lambda rows: latest(
            rows, ["id", "scenario"], ["name", "blocks", "edition"], "edition"
        ),
    )


def refresh_corrected_documents(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Rewrite only the bus documents corrected by reruns, and return a summary of each one's changed blocks.

    If nothing has been published to the folder yet, the original results are published first.
    """
    case = open_case(spark, source)
    folder = output_folder(spark, output_dir)
    axes = compute_axes(case)
    if _open_published_buses_table(spark, folder).next_batch_id() == 0:
        publish_changed_buses(build_series(case, axes, BUS, Alignment.ORIGINAL), folder)
    return publish_changed_buses(
        build_series(case, axes, BUS, Alignment.LATEST), folder
    )
