"""Count or read the lines and records of one input split (a byte range of a text file) within a task.

A split owns the lines and records that start in it, even if they end beyond it. Without a `separator`, each line is a
record terminated by LF, CRLF or a lone CR. With one, only LF ends a line, and records span lines inside quoted cells.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gridloom.errors import InputError

# A longer record is assumed to come from an unclosed quote or a binary file, and fails the job.
MAX_RECORD_BYTES = 256 << 20
BLOCK_BYTES = 2 << 20
_READ_AHEAD = 8 << 10
_LF, _CR, _QUOTE = b'\n\r"'


class Split(NamedTuple):
    """The byte range [`start`, `end`) of `path`, with the state carried over from preceding splits.

    `origin` is the size in bytes of the file's earlier parts. `lines_before` and `records_before` count the lines and
    records that start before this split. `quoted` is true if the split's first line starts inside a quoted cell.
    """

    path: str
    start: int
    end: int
    separator: str | None = None
    origin: int = 0
    lines_before: int = 0
    records_before: int = 0
    quoted: bool = False


class _LineBuffer:
    """Buffers complete lines in blocks, starting at the split's first line. `edges` holds the line boundary offsets."""

    def __init__(self, stream: pa.NativeFile, split: Split):
        self._stream, self._split = stream, split
        self.offset = max(split.start - 1, 0)
        self.data = b""
        self.is_last = False
        if split.start:
            stream.seek(self.offset)
            if self.fill():
                self.advance(1)

    def fill(self) -> bool:
        """Read until a complete line is buffered. Return False if the split has no more lines."""
        while self.offset < self._split.end:
            if len(self.data) > MAX_RECORD_BYTES:
                raise InputError(
                    f"{self._split.path}: the record at byte {self.offset} does not end"
                )
            if not self.is_last:
                read_size = (
                    max(min(self._split.end - self.offset, BLOCK_BYTES), len(self.data))
                    + _READ_AHEAD
                )
                chunk = self._stream.read(read_size)
                self.data, self.is_last = self.data + chunk, len(chunk) < read_size
            self._find_edges()
            if len(self.edges) > 1 or self.is_last:
                return len(self.edges) > 1
        return False

    def _find_edges(self) -> None:
        self._codes = np.frombuffer(self.data, np.uint8)
        is_line_end = self._codes == _LF
        if not self._split.separator and _CR in self.data:
            is_line_end[:-1] |= (self._codes[:-1] == _CR) & ~is_line_end[1:]
        is_line_end[-1:] |= self.is_last
        self.edges = np.append(0, np.flatnonzero(is_line_end) + 1)
        self.n_owned = int(
            np.searchsorted(self.edges[:-1], self._split.end - self.offset)
        )
        self._first_byte = (
            len(BOM_UTF8) if not self.offset and self.data.startswith(BOM_UTF8) else 0
        )

    def advance(self, n_lines: int) -> None:
        """Discard the first `n_lines` lines from the buffer."""
        n_bytes = int(self.edges[n_lines])
        self.offset, self.data = self.offset + n_bytes, self.data[n_bytes:]

    def quoted_at_edges(self, quoted: bool) -> np.ndarray:
        """Return whether each line boundary is inside a quoted cell, given the quote state at the first boundary.

        Escaped (doubled) quotes do not affect the state, so only odd-length runs count. After a separator or line
        ending, such a run opens or closes a cell, toggling the state. Anywhere else it closes a cell or is a literal
        quote, as in `5" pipe`; both reset the state to unquoted.
        """
        if not self._split.separator:
            return np.zeros(len(self.edges), bool)
        quote_offsets = np.flatnonzero(self._codes[: self.edges[-1]] == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_runs = quote_offsets[run_starts][
            np.diff(run_starts, append=len(quote_offsets)) % 2 == 1
        ]
        prev_bytes = self._codes[odd_runs - 1]
        is_toggle = (
            (odd_runs == self._first_byte)
            | (prev_bytes == _LF)
            | (prev_bytes == ord(self._split.separator))
        )
        n_toggles = np.cumsum(np.append(quoted, is_toggle))
        n_toggles_at_reset = np.maximum.accumulate(
            np.where(np.append(True, is_toggle), 0, n_toggles)
        )
        return ((n_toggles - n_toggles_at_reset) % 2 == 1)[
            np.searchsorted(odd_runs, self.edges)
        ]

    def texts(self, edge_indices: np.ndarray) -> pa.Array:
        """Return the bytes between each consecutive pair of the given boundaries, without the trailing line ending."""
        starts = np.maximum(self.edges[edge_indices[:-1]], self._first_byte)
        stops = self.edges[edge_indices[1:]]
        for terminator in (_LF, _CR):
            stops -= (stops > starts) & (self._codes[stops - 1] == terminator)
        offsets = np.column_stack([starts, stops]).astype(np.int32).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).take(
            np.arange(0, len(offsets), 2)
        )


def _open(filesystem: fs.FileSystem, root: str, split: Split) -> pa.NativeFile:
    """Open the split's file. Only unsplit parts may be compressed; the codec is inferred from the file extension."""
    return (
        filesystem.open_input_file if split.start else filesystem.open_input_stream
    )(f"{root}/{split.path}")


def count_split(filesystem: fs.FileSystem, root: str, split: Split) -> dict:
    """Compute the line count, record count and final quote state that subsequent splits depend on.

    The initial quote state is not yet known, so `n_records` and `ends_quoted` each hold two values: the first assumes
    the split starts outside quotes, the second inside. `reach` is the byte offset where the split ends.
    """
    n_lines = 0
    n_records = [0, 0]
    quoted = [False, True]
    with _open(filesystem, root, split) as stream:
        buffer = _LineBuffer(stream, split)
        while buffer.fill():
            for initial_state in (0, 1):
                in_quotes = buffer.quoted_at_edges(quoted[initial_state])
                n_records[initial_state] += int(
                    np.count_nonzero(~in_quotes[: buffer.n_owned])
                )
                quoted[initial_state] = bool(in_quotes[buffer.n_owned])
            n_lines += buffer.n_owned
            buffer.advance(buffer.n_owned)
    return {
        "n_lines": n_lines,
        "n_records": n_records,
        "ends_quoted": quoted,
        "reach": min(buffer.offset, split.end),
    }


def read_split(
    filesystem: fs.FileSystem, root: str, split: Split
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the split's records in batches, each with the 1-based record, line and byte numbers and the raw text."""
    quoted = split.quoted
    line_no = split.lines_before + 1
    record_no = split.records_before + 1
    with _open(filesystem, root, split) as stream:
        buffer = _LineBuffer(stream, split)
        while buffer.fill():
            in_quotes = buffer.quoted_at_edges(quoted)
            in_quotes[-1] &= not buffer.is_last
            record_bounds = np.flatnonzero(~in_quotes)
            record_starts = record_bounds[:-1][record_bounds[:-1] < buffer.n_owned]
            if len(record_starts):
                byte_no = split.origin + buffer.offset + buffer.edges[record_starts] + 1
                positions = np.stack(
                    [
                        record_no + np.arange(len(record_starts)),
                        line_no + record_starts,
                        byte_no,
                    ]
                )
                yield positions, buffer.texts(record_bounds[: len(record_starts) + 1])
            n_consumed = (
                int(record_bounds[-1]) if len(record_bounds) else len(in_quotes) - 1
            )
            quoted, line_no, record_no = (
                in_quotes[n_consumed],
                line_no + n_consumed,
                record_no + len(record_starts),
            )
            buffer.advance(n_consumed)
