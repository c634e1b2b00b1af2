"""Convert a case's CSV files to Parquet once, so downstream jobs read only the columns and row groups they need.

Each task reads, parses, sorts and writes its own byte range, with no shuffle or intermediate storage. The sort
clusters the results by scenario and bus. Combined with the stored, space-stripped scenario label and dictionaries or
Bloom filters on the bus columns, this lets a predicate on either skip most row groups.

Tables are written to a staging folder and renamed into place once all files pass validation. Each table has a marker
file with its source file's version, so a rerun can skip work completed by an interrupted or failed run.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import isnotnull, lit

from gridloom.errors import OutputExistsError
from gridloom.functions.text import remove_spaces
from gridloom.operators.joins import union_by_name
from gridloom.session import run_concurrently
from gridloom.sources.case import UNSPACED_LABEL, Case, CaseSource, open_case, to_stored
from gridloom.sources.case_files import REJECT_REASON_COLUMN
from gridloom.sources.layouts import ENTITY_KINDS, LAYOUTS, Layout
from gridloom.sources.parsing import parsing_settings
from gridloom.storage import (
    StagingFolder,
    exists,
    find,
    literal,
    create_marker,
    move,
    output_folder,
)

ROW_GROUP_BYTES = 16 << 20

# Generous estimate of row group bytes per distinct bus or entity id, used to size the Bloom filters.
_BYTES_PER_ID = 64
_VERDICT = "_refused"
_ID_COLUMNS = {kind.results: (*kind.links, "id") for kind in ENTITY_KINDS}


def _clustered_writer(
    rows: DataFrame, layout: Layout, row_group_bytes: int
) -> DataFrameWriter:
    """Return a writer that partitions rows into valid and rejected, and clusters results by the extract filter keys."""
    id_columns = _ID_COLUMNS.get(layout, ())
    if id_columns:
        labelled = rows.withColumn(UNSPACED_LABEL, remove_spaces("hidro"))
        rows = labelled.sortWithinPartitions(
            _VERDICT, UNSPACED_LABEL, *id_columns, "row_no"
        )
    bloom_options = {
        f"parquet.bloom.filter.expected.ndv#{name}": max(
            row_group_bytes // _BYTES_PER_ID, 1
        )
        for name in id_columns
    }
    return (
        rows.write.partitionBy(_VERDICT)
        .options(**bloom_options)
        .option("parquet.block.size", row_group_bytes)
    )


class _TableImporter:
    """Imports one table from its source file or Parquet table into the output folder."""

    def __init__(self, case: Case, layout: Layout, folder: str):
        self._case = case
        self._layout = layout
        self._folder = folder
        self._file = case.file(layout)
        self._mark = f"_imported-{self._file.version if self._file else uuid4().hex}"
        self.target = f"{folder}/{layout.table}.parquet"
        self.is_done = exists(case.spark, self.target)
        if self.is_done and not exists(case.spark, f"{self.target}/{self._mark}"):
            raise OutputExistsError(
                f"{self.target} exists, and was not imported from the same file"
            )

    def stage(self, staging: StagingFolder, row_group_bytes: int) -> str:
        """Stage the table unless already staged, handle rejected rows, and return the path of the valid rows."""
        spark = self._case.spark
        table = self._layout.table
        markers = find(
            spark,
            self._folder,
            f"{staging.pattern}/{table}/{_VERDICT}=false/{self._mark}",
        )
        staged_path = (
            markers[0].rsplit("/", 2)[0]
            if markers
            else self._write(f"{staging.path}/{table}", row_group_bytes)
        )
        if self._file and exists(
            spark, rejected_path := f"{staged_path}/{_VERDICT}=true"
        ):
            self._file.settle_refusals(spark.read.parquet(literal(rejected_path)))
        return f"{staged_path}/{_VERDICT}=false"

    def size(self) -> DataFrame:
        """Return the name and row count of the target table."""
        rows = self._case.spark.read.schema("row_no BIGINT").parquet(
            literal(self.target)
        )
        return rows.selectExpr(
            f"'{self._layout.table}' AS table_name", "count(*) AS n_rows"
        )

    def _write(self, path: str, row_group_bytes: int) -> str:
        spark = self._case.spark
        valid_path = f"{path}/{_VERDICT}=false"
        rows = to_stored(
            self._file.judged() if self._file else self._case.table(self._layout)
        )
        flagged_rows = rows.withColumn(
            _VERDICT, isnotnull(REJECT_REASON_COLUMN) if self._file else lit(False)
        )
        with parsing_settings(spark):
            _clustered_writer(flagged_rows, self._layout, row_group_bytes).parquet(path)
        if not exists(spark, valid_path):
            rows.limit(0).write.parquet(valid_path)
        create_marker(spark, f"{valid_path}/{self._mark}")
        return path


def import_case(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Store a case's eight files as Parquet tables, typed but not cleaned, and return each table's row count.

    Any job can read the output folder as a case. No table is published unless all files pass validation. After an
    interruption, or once a rejected file is fixed, a rerun parses only the remaining files. An existing table from
    another source is never overwritten. Smaller row groups improve data skipping but slow full scans slightly.
    """
    case = open_case(spark, source)
    folder = output_folder(spark, output_dir)
    importers = run_concurrently(
        spark, lambda layout: _TableImporter(case, layout, folder), LAYOUTS
    )
    pending = [importer for importer in importers if not importer.is_done]
    staging = StagingFolder(spark, folder)
    staged_paths = run_concurrently(
        spark, lambda importer: importer.stage(staging, row_group_bytes), pending
    )
    for importer, path in zip(pending, staged_paths):
        move(spark, path, importer.target)
    staging.remove()
    return union_by_name(importer.size() for importer in importers)
