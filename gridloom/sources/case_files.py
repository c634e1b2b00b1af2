"""Validate the CSV files of a single case against their layouts and parse them into tables."""

from dataclasses import dataclass
from enum import Enum
from functools import cached_property
from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gridloom.errors import InputError
from gridloom.functions.cells import column_names, split_cells
from gridloom.sinks.tables import replace_table
from gridloom.sources.layouts import Layout
from gridloom.sources.parsing import (
    BLANK_LINE,
    header_metadata_columns,
    validate_lines,
    materialize_validated,
)
from gridloom.sources.plain_lines import PlainLineParser, plain_column_name
from gridloom.sources.text import open_text_file

# Struct column with the `line_no`, `line_text` and `reason` of a rejected line; null for accepted rows.
REJECT_REASON_COLUMN = "_refusal"


class RowKey(Enum):
    """How the 1-based `row_no` is assigned. With either option it is unique and increases in file order."""

    LINE = "line"
    """The row's starting line number. Large files need an extra pass beforehand to count their lines."""
    BYTE = "byte"
    """The row's starting byte position within the file's concatenated parts."""


@dataclass(frozen=True)
class CsvOptions:
    """Read options for a case's CSV files. With `multiline`, quoted cells may contain line breaks."""

    encoding: str = "UTF-8"
    multiline: bool = False
    row_key: RowKey = RowKey.LINE


class Header:
    """A parsed CSV header: its `cells` and, if the file is rejected, the validation error in `fault`."""

    def __init__(self, spark: SparkSession, text: str, layout: Layout):
        line_df = spark.sql("SELECT :text AS line_text FROM VALUES (0)", {"text": text})
        cells_df = line_df.select(
            split_cells("line_text", layout.separator).alias("cells")
        )
        metadata_df = cells_df.select("cells", *header_metadata_columns(layout))
        self.cells, *values = metadata_df.collect()[0]
        self._layout = layout
        self.fault = dict(zip(metadata_df.columns[1:], values))["header_fault"]
        self._facts = {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(metadata_df.schema[1:], values)
        }

    def judge(
        self, lines_df: DataFrame, plain_parser: PlainLineParser | None = None
    ) -> DataFrame:
        """Parse and validate each data line into a row with the table's columns and `REJECT_REASON_COLUMN`.

        Materialize the result before filtering it, or Spark parses every line a second time for the filter. Lines
        already parsed by `plain_parser` reuse those values.
        """
        layout = self._layout
        fields = self._layout.delivered_fields
        validated_df = validate_lines(
            lines_df.where("line_no > 1").withColumns(self._facts), layout, fields
        )
        if plain_parser:
            values = {
                field.name: coalesce(plain_column_name(field.name), field.name)
                for field in fields
            }
            validated_df = validated_df.withColumns(
                values | {"reason": when(isnotnull("line_text"), col("reason"))}
            )
        rejection_col = when(
            isnotnull("reason"), struct("line_no", "line_text", "reason")
        ).alias(REJECT_REASON_COLUMN)
        declared_names = [field.name for field in fields]
        if layout.by_header:
            return validated_df.select(
                *declared_names, *self._further_cells(), rejection_col
            )
        return validated_df.select(
            col("line_no").alias("row_no"), *declared_names, rejection_col
        )

    def _further_cells(self) -> list[Column]:
        """Return a dimension file's extra columns as strings, with their position and original header as metadata."""
        declared_names = {field.name for field in self._layout.fields}
        return [
            expr(f"nullif(get(cells, {index}), '')").alias(
                name, metadata={"column_no": index + 1, "header": cell}
            )
            for index, (cell, name) in enumerate(
                zip(self.cells, column_names(self.cells, [REJECT_REASON_COLUMN]))
            )
            if cell.lower() not in declared_names
        ]


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the materialized output of `Header.judge`."""
    return validated_df.where(isnull(REJECT_REASON_COLUMN)).drop(REJECT_REASON_COLUMN)


def quarantine_rejected_rows(
    validated_df: DataFrame, layout: Layout, quarantine_dir: str | None
) -> DataFrame:
    """Return non-blank rejected lines from materialized `Header.judge` output, writing them to `quarantine_dir` if set."""
    rejected_df = validated_df.select(
        lit(layout.file_name).alias("file_name"), f"{REJECT_REASON_COLUMN}.*"
    )
    rejected_df = rejected_df.where(f"reason <> '{BLANK_LINE}'")
    return (
        replace_table(rejected_df, quarantine_dir, layout.table)
        if quarantine_dir
        else rejected_df
    )


class CaseFile:
    """A CSV file in a case folder. The constructor lists the file's parts without reading them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout,
        options: CsvOptions,
        quarantine: str | None,
    ):
        self._spark = spark
        self._layout = layout
        self._options = options
        self._quarantine = quarantine
        self.path = f"{folder}/{layout.file_name}"
        self._text = open_text_file(
            spark,
            self.path,
            options.encoding,
            layout.separator if options.multiline else None,
        )

    @cached_property
    def version(self) -> str:
        """A fingerprint that changes when the file or its read options change."""
        return sha1(f"{self._text.version} {self._options}".encode()).hexdigest()

    def judged(self) -> DataFrame:
        """Validate the whole file with `Header.judge`. Raise `InputError` if the header is missing or malformed."""
        row_key = self._options.row_key
        splits = self._text.plan(numbered=row_key is RowKey.LINE)
        header_rows = self._text.read_heads(splits).collect()
        if not header_rows:
            raise InputError(f"{self.path} has no header")
        header = Header(self._spark, header_rows[0].line_text, self._layout)
        if header.fault:
            raise InputError(f"{self.path}, line 1: file refused: {header.fault}")
        layout = self._layout
        is_utf8 = self._options.encoding.upper() == "UTF-8"
        plain_parser = (
            PlainLineParser(layout.delivered_fields, layout.separator)
            if is_utf8 and not layout.by_header
            else None
        )
        columns = (
            f"{row_key.value}_no AS line_no",
            "line_text",
            *(plain_parser.columns.names if plain_parser else ()),
        )
        return header.judge(
            self._text.read(splits, plain_parser).selectExpr(*columns), plain_parser
        )

    def settle_refusals(self, validated_df: DataFrame) -> None:
        """Quarantine rejected lines in the materialized rows; with no quarantine set, raise `InputError` for the first."""
        rejected_df = quarantine_rejected_rows(
            validated_df, self._layout, self._quarantine
        )
        if not self._quarantine and (
            first_rejected := rejected_df.orderBy("line_no").first()
        ):
            raise InputError(
                f"{self.path}, {self._options.row_key.value} {first_rejected.line_no}: {first_rejected.reason}"
            )

    def read(self) -> DataFrame:
        """Parse the file once, materialize it in scratch storage and return the accepted rows."""
        validated_df = materialize_validated(self.judged())
        self.settle_refusals(validated_df)
        return get_accepted_rows(validated_df)
