"""Read a case, the eight tables of one study, from a folder of Parquet tables or raw CSV files."""

import logging
from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from gridloom.errors import InputError
from gridloom.functions.cells import quoted
from gridloom.functions.numbers import finite, parse_decimal_comma
from gridloom.functions.text import remove_spaces
from gridloom.operators.joins import union_by_name
from gridloom.session import run_concurrently
from gridloom.sources.case_files import (
    REJECT_REASON_COLUMN,
    CaseFile,
    CsvOptions,
    Header,
    RowKey,
    get_accepted_rows,
    quarantine_rejected_rows,
)
from gridloom.sources.layouts import ENTITY_KINDS, LAYOUTS, Field, EntityKind, Layout
from gridloom.sources.parsing import materialize_validated
from gridloom.storage import exists, literal, materialize

# Columns that have a different name in the Parquet tables.
_STORED_COLUMN_NAMES = {"time": "time_block"}

# Imported results also store the scenario label with spaces removed, so filters on it can be pushed down to the scan.
UNSPACED_LABEL = "_unspaced_hidro"

_log = logging.getLogger(__name__)


class Case:
    """The tables of a study, each opened lazily on first access.

    `scope` lists the key columns that identify a case when the tables contain several. The series
    operators add it to every grouping and join key, so one job handles any number of cases. `file` returns a
    table's source CSV file, if it has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Layout], DataFrame],
        scope: Sequence[str] = (),
        file: Callable[[Layout], CaseFile | None] = lambda layout: None,
    ):
        self.spark = spark
        self.file = file
        self.scope = tuple(scope)
        self._open_table = open_table
        self._tables: dict[Layout, DataFrame] = {}
        self._opening = {layout: Lock() for layout in LAYOUTS}
        self._census: dict[EntityKind, DataFrame] = {}
        self.hot_kinds: dict[EntityKind, bool] = {}

    def table(self, layout: Layout) -> DataFrame:
        """Return the raw table. Values are not cleaned, and decimal-comma numbers may still be strings.

        Every table except the two dimensions has a unique `row_no` that increases in file order.
        """
        return self._opened(layout).drop(UNSPACED_LABEL)

    def _opened(self, layout: Layout) -> DataFrame:
        with self._opening[layout]:
            if layout not in self._tables:
                self._tables[layout] = self._open_table(layout)
        return self._tables[layout]

    def cleaned(self, layout: Layout) -> DataFrame:
        """Return the table with spaces removed from names and labels, and measures as finite numbers or null."""
        df = self._opened(layout)
        unspaced_columns = {
            name: _get_unspaced_column(df, name) for name in layout.unspaced
        }
        return df.withColumns(unspaced_columns | _parse_measures(df, layout)).drop(
            UNSPACED_LABEL
        )

    def labelled(self, layout: Layout, further: bool = False) -> DataFrame:
        """Return the cleaned loaded fields under their published names. `further` adds a dimension's extra columns."""
        df = self.cleaned(layout)
        alias_exprs = (
            f"{field.name} AS `{field.label}`" for field in layout.loaded_fields
        )
        return df.selectExpr(
            *alias_exprs, *(_extra_dimension_columns(df, layout) if further else ())
        )

    def results(self, kind: EntityKind) -> DataFrame:
        """Return the result table for `kind` with `clean_results` applied."""
        return clean_results(self._opened(kind.results), kind)

    def tallies(self, kind: EntityKind) -> DataFrame:
        """Return partial aggregates of results by scenario, id, name and buses: min `row_no`, max `time` and `n_rows`.

        A key may appear in many rows. Until `take_census` is called, each result row is its own partial aggregate.
        """
        return (
            self._census[kind]
            if kind in self._census
            else self.results(kind).withColumn("n_rows", expr("1L"))
        )

    def take_census(self) -> None:
        """Pre-aggregate `tallies` in one scan per result table, for jobs that need several axes and indexes."""

        def aggregate_results(kind: EntityKind) -> DataFrame:
            agg_exprs = map(
                expr,
                ("min(row_no) AS row_no", "max(time) AS time", "sum(n_rows) AS n_rows"),
            )
            return materialize(
                self.tallies(kind)
                .groupBy(*self.scope, "id", "hydro", "name", *kind.links)
                .agg(*agg_exprs)
            )

        self._census = self._census or dict(
            zip(
                ENTITY_KINDS,
                run_concurrently(self.spark, aggregate_results, ENTITY_KINDS),
            )
        )

    def per_kind(self, build: Callable[[EntityKind], DataFrame]) -> DataFrame:
        """Union the output of `build` for buses, plants and lines, adding a leading `kind` column."""
        dfs = run_concurrently(
            self.spark,
            lambda kind: build(kind).selectExpr(f"'{kind.name}' AS kind", "*"),
            ENTITY_KINDS,
        )
        return union_by_name(dfs)

    def dimension(self, kind: EntityKind) -> DataFrame:
        """Return `entity_id` and `name` for each row of the dimension table that defines a kind's published ids."""
        id_field, name_field = kind.dimension.fields[:2]
        return self.cleaned(kind.dimension).selectExpr(
            *self.scope, f"{id_field.name} AS entity_id", f"{name_field.name} AS name"
        )

    def attributes(self, kind: EntityKind) -> DataFrame:
        """Unpivot a dimension's extra columns into `column_no`, `attribute` (the header) and `label` (the value)."""
        layout = kind.dimension
        df = self.cleaned(kind.dimension)
        extra_columns = _extra_dimension_columns(df, layout)
        attribute_structs = [
            struct(
                lit(column.metadata.get("column_no", column_no)).alias("column_no"),
                lit(column.metadata.get("header", column.name) or None)
                .cast("string")
                .alias("attribute"),
                col(quoted(column.name)).cast("string").alias("label"),
            )
            for column_no, column in enumerate(df.schema, 1)
            if quoted(column.name) in extra_columns
        ]
        attribute_array = array(*attribute_structs).cast(
            "ARRAY<STRUCT<column_no: INT, attribute: STRING, label: STRING>>"
        )
        id_column, name_column = (col(field.name) for field in layout.fields[:2])
        return df.select(
            *self.scope,
            id_column.alias("entity_id"),
            name_column.alias("name"),
            inline(attribute_array),
        )


CaseSource = str | Case


def open_case(
    spark: SparkSession,
    source: CaseSource,
    encoding: str = "UTF-8",
    quarantine_dir: str | None = None,
    multiline: bool = False,
    row_key: RowKey = RowKey.LINE,
) -> Case:
    """Open a case folder, reading each table from `<table>.parquet` if it exists and from its CSV file otherwise.

    A table with the wrong columns always raises `InputError`. So does a malformed CSV line, unless `quarantine_dir`
    is set; such lines are then quarantined and numbered by `row_key`, like valid rows. With `multiline`, quoted
    cells may contain line breaks. Single-case jobs accept the returned `Case` in place of a folder path.
    """
    if isinstance(source, Case):
        return source

    def get_csv_file(layout: Layout) -> CaseFile | None:
        if exists(spark, f"{source}/{layout.table}.parquet"):
            return None
        if not exists(spark, f"{source}/{layout.file_name}"):
            raise InputError(
                f"{source} has neither {layout.table}.parquet nor {layout.file_name}"
            )
        return CaseFile(
            spark,
            source,
            layout,
            CsvOptions(encoding, multiline, row_key),
            quarantine_dir,
        )

    def read_table(layout: Layout) -> DataFrame:
        if csv_file := get_csv_file(layout):
            return csv_file.read()
        return from_stored(
            spark.read.parquet(literal(f"{source}/{layout.table}.parquet")), layout
        )

    return Case(spark, read_table, file=get_csv_file)


def open_raw_case(
    spark: SparkSession, source: CaseSource, quarantine_dir: str | None = None
) -> Case:
    """Open the case whose text a folder keeps in `large_case_lines.parquet`, or else as `open_case` does.

    That table has a `file_name`, a `line_text` and a rising `row_no` for every line, the header first. Bad lines
    are left out, and go to `quarantine_dir` if there is one. A missing or refused file has no rows, which is logged.
    """
    path = f"{source}/large_case_lines.parquet"
    if isinstance(source, Case) or not exists(spark, path):
        return open_case(spark, source, quarantine_dir=quarantine_dir)

    def read_table(layout: Layout) -> DataFrame:
        lines_df = spark.read.parquet(literal(path)).where(
            col("file_name") == layout.file_name
        )
        header_row_no, header_line = lines_df.select("row_no", "line_text").orderBy(
            "row_no"
        ).first() or (1, "")
        header = Header(spark, header_line, layout)
        if header.fault:
            _log.warning("%s has no usable %s", path, layout.file_name)
        validated_df = materialize_validated(
            header.judge(
                lines_df.select(
                    (col("row_no") - header_row_no + 1).alias("line_no"), "line_text"
                )
            )
        )
        quarantine_rejected_rows(validated_df, layout, quarantine_dir)
        return get_accepted_rows(validated_df)

    return Case(spark, read_table)


def clean_results(df: DataFrame, kind: EntityKind) -> DataFrame:
    """Parse measures to finite numbers or null; add the scenario label as `hydro` and the entity `name`, without spaces."""
    name_columns = {
        "hydro": _get_unspaced_column(df, "hidro"),
        "name": remove_spaces(kind.name_column),
    }
    return df.withColumns(name_columns | _parse_measures(df, kind.results)).drop(
        UNSPACED_LABEL
    )


def stored_schema(layout: Layout) -> str:
    """Return the DDL schema of a layout's Parquet table."""
    return ", ".join(
        f"{column} {field.type}"
        for column, field in _fields_by_stored_name(layout).items()
    )


def from_stored(stored_df: DataFrame, layout: Layout) -> DataFrame:
    """Validate the columns of a Parquet table or stream, then rename and cast them to the library's schema."""
    stored_df = stored_df.drop(REJECT_REASON_COLUMN)
    expected_fields = _fields_by_stored_name(layout)
    extra_columns = _extra_dimension_columns(stored_df, layout)
    if UNSPACED_LABEL in stored_df.columns and "hidro" in expected_fields:
        extra_columns.append(quoted(UNSPACED_LABEL))
    if sorted(
        column.lower()
        for column in stored_df.columns
        if quoted(column) not in extra_columns
    ) != sorted(expected_fields):
        raise InputError(
            f"{layout.table} has the columns {stored_df.columns}, expected {list(expected_fields)}"
        )
    cast_exprs = (
        f"CAST({column} AS {field.type}) AS {field.name}"
        for column, field in expected_fields.items()
    )
    return stored_df.selectExpr(*cast_exprs, *extra_columns)


def to_stored(df: DataFrame) -> DataFrame:
    """Rename columns to their Parquet names; the inverse of `from_stored`."""
    return df.withColumnsRenamed(_STORED_COLUMN_NAMES)


def _get_unspaced_column(df: DataFrame, name: str) -> Column:
    return (
        col(UNSPACED_LABEL)
        if name == "hidro" and UNSPACED_LABEL in df.columns
        else remove_spaces(name)
    )


def _extra_dimension_columns(df: DataFrame, layout: Layout) -> list[str]:
    """Return the SQL-quoted names of a dimension's columns other than its id and name."""
    declared_names = {field.name for field in layout.fields}
    return [
        quoted(column)
        for column in df.columns
        if layout.by_header and column.lower() not in declared_names
    ]


def _parse_measures(df: DataFrame, layout: Layout) -> dict[str, Column]:
    return {
        name: parse_decimal_comma(name) if sql_type == "string" else finite(name)
        for name, sql_type in df.dtypes
        if name in layout.measures
    }


def _fields_by_stored_name(layout: Layout) -> dict[str, Field]:
    ordering_fields = [] if layout.by_header else [Field("row_no", "row_no", "BIGINT")]
    return {
        _STORED_COLUMN_NAMES.get(field.name, field.name): field
        for field in (*ordering_fields, *layout.delivered_fields)
    }
