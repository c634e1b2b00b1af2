"""Read CSV files without a declared layout, taking column names from the header and optionally inferring types.

Use this for study files beyond the standard eight, or to explore files whose layout has changed.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    raise_error,
    size,
    when,
)

from gridloom.errors import InputError
from gridloom.functions.cells import cell_count, column_names, quoted, split_cells
from gridloom.operators.joins import union_by_name
from gridloom.session import run_concurrently
from gridloom.sinks.tables import replace_table
from gridloom.sources.inference import (
    MISSING_TOKENS,
    SQL_TYPES,
    InferredColumn,
    NumberFormat,
    infer_columns,
)
from gridloom.sources.layouts import SEMICOLON_FILES
from gridloom.sources.listing import IS_HIDDEN, list_tree
from gridloom.sources.text import open_text_file
from gridloom.storage import exists, literal

# Each file in a case gets its own view. A folder with more files is assumed not to be a single case and is rejected.
MAX_FILES = 1000

_PLACES = ("record_no", "line_no")
_NO_ROWS = "file_name STRING, row_no BIGINT, integers ARRAY<BIGINT>, doubles ARRAY<DOUBLE>, texts ARRAY<STRING>"
_EVIDENCE = """file_name STRING, column_no INT, header STRING, inferred_type STRING, n_values BIGINT, n_missing BIGINT,
    n_deciding BIGINT, decided_at BIGINT"""


class FileWithHeader:
    """Parses one file's `records`, each with a `row_no` and `line_text`, using the column names in `header`.

    Empty records and repeated headers are skipped. A record is ragged if its cell count differs from the header's.
    """

    def __init__(
        self, records: DataFrame, header: str, separator: str, notation: NumberFormat
    ):
        header_df = records.sparkSession.sql(
            "SELECT :text AS line_text FROM VALUES (0)", {"text": header}
        )
        self.header: list[str] = header_df.select(
            split_cells("line_text", separator)
        ).collect()[0][0]
        self._records = records.where(~col("line_text").isin("", header))
        self._separator = separator
        self._notation = notation

    def _complaint(self, n_cells: Column) -> Column:
        return format_string(f"line has %d cells, expected {len(self.header)}", n_cells)

    def ragged(self) -> DataFrame:
        """Return the records with the wrong cell count, each with a rejection `reason`."""
        n_cells = cell_count("line_text", self._separator)
        ragged_df = self._records.where(n_cells != len(self.header))
        return ragged_df.select(
            "row_no", "line_text", self._complaint(n_cells).alias("reason")
        )

    def with_cells(self, strict: bool = False) -> DataFrame:
        """Return the valid records with a `cells` array. If `strict`, reading a ragged record raises an error."""

        def check_cell_count(cells: Column) -> Column:
            error = raise_error(
                format_string("line %d: %s", "row_no", self._complaint(size(cells)))
            )
            return when(size(cells) == len(self.header), True).otherwise(
                error if strict else False
            )

        # A DataFrame filter would split every line twice.
        valid_cells = F.filter(
            array(split_cells("line_text", self._separator)), check_cell_count
        )
        return self._records.withColumn("cells", explode(valid_cells))

    @cached_property
    def inferred(self) -> list[InferredColumn]:
        """The inferred type of each column. Requires a full scan of the file."""
        return infer_columns(self.with_cells(), len(self.header), self._notation)

    def columns(
        self, infer_types: bool = True, reserved: Sequence[str] = ()
    ) -> list[Column]:
        """Return one column per header cell to select from `with_cells`, as text or cast to its inferred type."""
        types = (
            [column.type for column in self.inferred]
            if infer_types
            else ["text"] * len(self.header)
        )
        fields = enumerate(zip(column_names(self.header, reserved), types))
        return [
            self._notation.typed(col("cells")[index], dtype).alias(name)
            for index, (name, dtype) in fields
        ]


def _open_file(
    spark: SparkSession,
    path: str,
    separator: str,
    notation: NumberFormat,
    encoding: str,
    multiline: bool,
) -> FileWithHeader | None:
    if len(separator.encode()) != 1 or separator in '"\r\n':
        raise InputError(f"{separator!r} cannot separate cells")
    reader = open_text_file(spark, path, encoding, separator if multiline else None)
    splits = reader.plan()
    headers = reader.read_heads(splits).collect()
    records = reader.read(splits).withColumns(
        {"row_no": col("line_no"), "record_no": col("record_no") - 1}
    )
    return (
        FileWithHeader(records, headers[0].line_text, separator, notation)
        if headers
        else None
    )


def read_csv(
    spark: SparkSession,
    source: str,
    separator: str = ",",
    multiline: bool = False,
    infer_types: bool = False,
    decimal_comma: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
    encoding: str = "UTF-8",
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder of part files in parallel, as `record_no`, `line_no` and one column per header cell.

    Records are numbered from 1 after the header, and `line_no` is the line a record starts on. With `multiline`, quoted
    cells may contain line breaks. Columns are text (null if empty) unless `infer_types` is set and they contain only
    numbers and `missing` tokens. Columns with a blank, duplicate or reserved header are named `_c<position>`.

    Empty records and repeated headers are skipped. A record with too many or too few cells fails the job,
    unless `quarantine_dir` is set, in which case it is written there.
    """
    file = _open_file(
        spark,
        str(source),
        separator,
        NumberFormat(missing, decimal_comma),
        encoding,
        multiline,
    )
    if not file:
        raise InputError(f"{source} has no header")
    if quarantine_dir:
        replace_table(
            file.ragged().withColumnRenamed("row_no", "line_no"),
            quarantine_dir,
            "ragged",
        )
    return file.with_cells(strict=not quarantine_dir).select(
        *_PLACES, *file.columns(infer_types, _PLACES)
    )


def _collect_bounded(files: DataFrame, source: str) -> list:
    rows = files.limit(MAX_FILES + 1).collect()
    if len(rows) > MAX_FILES:
        raise InputError(f"{source} has more than {MAX_FILES} CSV files")
    return sorted(rows)


def _open_files(
    spark: SparkSession,
    source: str,
    notation: NumberFormat,
    encoding: str,
    multiline: bool,
) -> dict[str, FileWithHeader]:
    """Every CSV file that has a header, from a folder's `large_case_lines.parquet` or else from the folder itself."""

    def get_separator(name: str) -> str:
        return ";" if name in SEMICOLON_FILES else ","

    table_path = f"{source}/large_case_lines.parquet"
    if exists(spark, table_path):
        lines = spark.read.parquet(literal(table_path)).where(
            "endswith(file_name, '.csv')"
        )
        first_rows = _collect_bounded(
            lines.groupBy("file_name").agg(F.min("row_no")), source
        )
        headers = lines.where(
            col("row_no").isin([row_no for _, row_no in first_rows])
        ).select("file_name", "line_text")
        return {
            name: FileWithHeader(
                lines.where(col("file_name") == name),
                header,
                get_separator(name),
                notation,
            )
            for name, header in sorted(headers.collect())
        }
    entries = list_tree(spark, source, descend="false").where(
        f"endswith(name, '.csv') AND NOT {IS_HIDDEN}"
    )
    names = [name for (name,) in _collect_bounded(entries.select("name"), source)]
    files = run_concurrently(
        spark,
        lambda name: _open_file(
            spark,
            f"{source}/{name}",
            get_separator(name),
            notation,
            encoding,
            multiline,
        ),
        names,
    )
    return {name: file for name, file in zip(names, files) if file}


def load_inferred_tables(
    spark: SparkSession,
    source: str,
    missing: Sequence[str] = MISSING_TOKENS,
    decimal_comma: bool = False,
    multiline: bool = False,
    encoding: str = "UTF-8",
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Register each CSV file in a case folder as a temp view, inferring its schema from the header and a full scan.

    `plpbar.csv` becomes the view `plpbar`. The three manually maintained catalogues are semicolon-separated and all
    other files comma-separated. Records with the wrong cell count are dropped, and written to `quarantine_dir` if set.
    Returns the union of all views in a common schema: each row's `integers`, `doubles` and `texts`, in column order.
    """
    files = _open_files(
        spark, str(source), NumberFormat(missing, decimal_comma), encoding, multiline
    )
    view_names = dict(
        zip(files, column_names([name.removesuffix(".csv") for name in files]))
    )

    def load_table(name: str) -> DataFrame:
        df = files[name].with_cells()
        columns = files[name].columns()
        df.select(*columns).createOrReplaceTempView(quoted(view_names[name]))
        arrays_by_type = (
            array(
                *(
                    column
                    for column, inferred in zip(columns, files[name].inferred)
                    if inferred.type == dtype
                )
            )
            .cast(f"ARRAY<{sql_type}>")
            .alias(f"{dtype}s")
            for dtype, sql_type in SQL_TYPES.items()
        )
        return df.select(lit(name).alias("file_name"), "row_no", *arrays_by_type)

    if quarantine_dir and files:
        ragged_dfs = (
            file.ragged().select(lit(name).alias("file_name"), "*")
            for name, file in files.items()
        )
        replace_table(union_by_name(ragged_dfs), quarantine_dir, "ragged")
    return union_by_name(
        [
            spark.createDataFrame([], _NO_ROWS).limit(0),
            *run_concurrently(spark, load_table, files),
        ]
    )


def explain_inferred_types(
    spark: SparkSession,
    source: str,
    missing: Sequence[str] = MISSING_TOKENS,
    decimal_comma: bool = False,
    multiline: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Report how `load_inferred_tables` infers each column's type, to help locate invalid values in numeric columns.

    `n_deciding` counts the values that do not fit a narrower type, and `decided_at` is the `row_no` of the first one.
    """
    files = _open_files(
        spark, str(source), NumberFormat(missing, decimal_comma), encoding, multiline
    )
    inferred = run_concurrently(spark, lambda file: file.inferred, files.values())
    rows = [
        (name, column_no, header, *column)
        for (name, file), columns in zip(files.items(), inferred)
        for column_no, (header, column) in enumerate(zip(file.header, columns), 1)
    ]
    return spark.createDataFrame(rows, _EVIDENCE)
