"""Vectorized fast path that parses plain CSV lines in the task that reads them, one block at a time.

A line is plain if it has the expected cell count, no quotes, and numeric cells that are either empty or in a simple
format and too short to overflow. Such lines always pass validation, so a single regex replaces the per-cell checks.
All other lines keep their raw text and are validated cell by cell.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from gridloom.sources.layouts import Field

_ARROW_TYPES = {
    "STRING": pa.binary(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
}
_NUMBER_PATTERNS = {
    "INT": "-?[0-9]{1,9}",
    "BIGINT": "-?[0-9]{1,18}",
    "DOUBLE": r"-?[0-9]{1,30}(?:\.[0-9]{1,30})?(?:[eE][+-]?[0-9]{1,2})?",
}


def plain_column_name(field_name: str) -> str:
    """Return the name of the column that holds a field's value for plain lines and null for all others."""
    return f"_plain_{field_name}"


class PlainLineParser:
    """Parser for plain lines with positional columns. `columns` is the output schema; strings are kept as bytes."""

    def __init__(self, fields: Sequence[Field], separator: str):
        sep = rf"\x{ord(separator):02x}"
        patterns = {"STRING": rf'[^{sep}"\r\n\x00]*'} | {
            dtype: f"(?: *{regex} *)?" for dtype, regex in _NUMBER_PATTERNS.items()
        }
        self._pattern = rf"\A{sep.join(patterns[field.type] for field in fields)}\z"
        self._separator = separator
        self.columns = pa.schema(
            {
                plain_column_name(field.name): _ARROW_TYPES[field.type]
                for field in fields
            }
        )

    def typed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add the typed `columns` to a batch of lines and set `line_text` to null for plain lines."""
        lines = batch["line_text"]
        is_plain = pc.match_substring_regex(lines, self._pattern)
        plain_mask = is_plain.to_numpy(zero_copy_only=False)
        cells = self._cells(lines.filter(is_plain)).take(
            pa.array(np.cumsum(plain_mask) - 1, mask=~plain_mask)
        )
        columns = dict(zip(batch.column_names, batch.columns))
        columns["line_text"] = lines.take(
            pa.array(np.arange(len(lines)), mask=plain_mask)
        )
        columns |= {name: cells[name].combine_chunks() for name in self.columns.names}
        return pa.RecordBatch.from_pydict(columns)

    def _cells(self, lines: pa.Array) -> pa.Table:
        if not len(lines):
            return self.columns.empty_table()
        # Prepend the newlines so the reader does not strip a byte order mark that belongs to the first cell.
        prefixed_lines = pc.binary_join_element_wise(b"", lines, b"\n")
        csv_buffer = prefixed_lines.buffers()[2][: prefixed_lines.total_values_length]
        return csv.read_csv(
            pa.BufferReader(csv_buffer),
            csv.ReadOptions(
                column_names=self.columns.names,
                use_threads=False,
                block_size=csv_buffer.size + 1,
            ),
            csv.ParseOptions(delimiter=self._separator, quote_char=False),
            csv.ConvertOptions(
                column_types=self.columns, null_values=[""], strings_can_be_null=True
            ),
        )
