"""Read numbered lines for multiple cases from a tree of case folders or from a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.sources.layouts import SEMICOLON_FILES
from gridloom.sources.listing import IS_HIDDEN, list_tree
from gridloom.sources.text import TextFiles
from gridloom.storage import exists, literal

LINE_COLUMNS = ("case_id", "file_name", "line_no", "line_text")


@dataclass(frozen=True)
class CaseLines:
    """A lazy source of lines, backed by the `splits` of `files`, the rows of a `table`, or both.

    `cases` contains every `case_id`, including those of folders with no lines.
    """

    cases: DataFrame
    table: DataFrame | None = None
    files: TextFiles | None = None
    splits: DataFrame | None = None

    @classmethod
    def of_table(cls, df: DataFrame) -> "CaseLines":
        """Create a source from a DataFrame that has the `LINE_COLUMNS`."""
        return cls(df.select("case_id").distinct(), df.select(*LINE_COLUMNS))

    def by_file(self, transform: Callable[[DataFrame], DataFrame]) -> "CaseLines":
        """Apply a file-level filter or join on `case_id` and `file_name`.

        For files, the transform is pushed down to the splits, so excluded files are never opened and joins do not
        shuffle line text.
        """
        table, splits = (
            None if df is None else transform(df) for df in (self.table, self.splits)
        )
        return replace(self, table=table, splits=splits)

    def where(self, condition: Column | str) -> "CaseLines":
        """Filter files by a condition on `case_id` and `file_name`."""
        return self.by_file(lambda df: df.where(condition))

    def without(self, cases_df: DataFrame) -> "CaseLines":
        """Exclude the given cases."""

        def exclude_cases(df: DataFrame) -> DataFrame:
            return skew_safe_join(df, cases_df, ["case_id"], "left_anti")

        return replace(self.by_file(exclude_cases), cases=exclude_cases(self.cases))

    def read(self) -> DataFrame:
        """Read all lines, with the `LINE_COLUMNS` and any columns added by `by_file`."""
        return self._lines(TextFiles.read, "line_no >= 1")

    def headers(self) -> DataFrame:
        """Read the first line of each file."""
        return self._lines(TextFiles.read_heads, "line_no = 1")

    def _lines(
        self, read_fn: Callable[[TextFiles, DataFrame], DataFrame], condition: str
    ) -> DataFrame:
        file_dfs = [read_fn(self.files, self.splits)] if self.files else []
        return union_by_name(
            file_dfs + ([] if self.table is None else [self.table.where(condition)])
        )


LineSource = str | DataFrame | CaseLines


def _find_case_folders(entries_df: DataFrame) -> DataFrame:
    """Return the folders that contain files or are empty. The root is included only if it contains CSV files."""
    is_subfolder = "is_folder AND NOT endswith(name, '.csv')"
    contents_df = entries_df.where("NOT endswith(folder, '.csv')").selectExpr(
        "folder AS case_id",
        f"NOT ({is_subfolder}) AND (folder <> '' OR endswith(name, '.csv')) AS is_file",
    )
    folders_df = union_by_name(
        [contents_df, entries_df.where(is_subfolder).selectExpr("path AS case_id")]
    )
    has_files_df = folders_df.groupBy("case_id").agg(
        expr("bool_or(is_file) AS has_files")
    )
    return has_files_df.where("has_files IS NOT FALSE").select("case_id")


def list_case_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return every `case_id` under `root`, and the cases' part files in the schema `TextFiles` expects.

    A case's id is its folder path relative to `root`. Hidden and empty folders also count as cases, and a CSV file
    may be a folder of part files.
    """
    entries_df = list_tree(spark, root, descend="NOT endswith(folder, '.csv')")
    return _find_case_folders(entries_df), (
        entries_df.where(f"NOT is_folder AND NOT {IS_HIDDEN}")
        .withColumn("file", expr("if(endswith(folder, '.csv'), folder, path)"))
        .selectExpr(
            r"regexp_extract(file, r'(?s)\A(.*)/', 1) AS case_id",
            "substring_index(file, '/', -1) AS file_name",
            "if(file = path, NULL, name) AS part",
            *("path", "size", "modified"),
        )
    )


def scan_case_folders(
    spark: SparkSession,
    root: str,
    file_names: Sequence[str] | None = None,
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> CaseLines:
    """Plan a scan of the named files (all by default) for every case that `list_case_files` finds under `root`.

    With `multiline`, quoted cells may contain line breaks. Each "line" is then a complete record, numbered by the
    physical line it starts on.
    """
    cases_df, parts_df = list_case_files(spark, root)
    selected_df = (
        parts_df.where(col("file_name").isin(list(file_names)))
        if file_names
        else parts_df
    )
    separator = when(
        lit(multiline), when(col("file_name").isin(SEMICOLON_FILES), ";").otherwise(",")
    )
    files = TextFiles(
        root,
        selected_df.withColumn("separator", separator),
        ["case_id", "file_name"],
        encoding,
    )
    return CaseLines(cases_df, files=files, splits=files.plan())


def open_case_lines(
    spark: SparkSession, source: LineSource, file_names: Sequence[str] | None = None
) -> CaseLines:
    """The lines of many cases, from a DataFrame, a folder with a `case_lines.parquet` table, or case folders."""
    if isinstance(source, CaseLines):
        return source
    if isinstance(source, DataFrame):
        return CaseLines.of_table(source)
    table_path = f"{source}/case_lines.parquet"
    if exists(spark, table_path):
        return CaseLines.of_table(spark.read.parquet(literal(table_path)))
    return scan_case_folders(spark, str(source), file_names)
