"""Find record boundaries in a byte range of a CSV file without parsing the preceding data.

A line belongs to the range it starts in. At the start of a line, the parser is either inside or outside quotes,
so a single read of the range covers both states. Lines end in LF or CRLF, and empty lines are not records.
"""

import codecs
from typing import BinaryIO

import numpy as np
import pyarrow as pa

# An unclosed quote turns the rest of the file into one record. Fail above this size instead of running out of memory.
MAX_RECORD_BYTES = 2**28
_QUOTE, _COMMA, _LF, _CR = b'",\n\r'
_READ_AHEAD_BYTES = 2**16


class Lines:
    """Complete lines of CSV text, with the quote state at each line boundary."""

    def __init__(self, text: bytes):
        self.text = text
        data = np.frombuffer(text, np.uint8)
        self._ends = np.flatnonzero(data == _LF)
        if text and not text.endswith(b"\n"):
            self._ends = np.append(self._ends, len(data))
        self._starts = np.append(0, self._ends + 1)[:-1]
        self._ends = self._ends - (
            (self._ends > self._starts) & (data[self._ends - 1] == _CR)
        )

        # An even-length run of quotes preserves the quote state. An odd-length run toggles it at the start of a
        # field. Anywhere else, it is a closing quote or literal text, so it resets the state to outside quotes.
        quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
        is_toggle = (
            (odd_runs == 0)
            | (data[odd_runs - 1] == _COMMA)
            | (data[odd_runs - 1] == _LF)
        )
        toggle_counts = np.cumsum(is_toggle)
        toggles_since_reset = toggle_counts - np.maximum.accumulate(
            np.where(is_toggle, 0, toggle_counts)
        )
        runs_before_line = np.searchsorted(odd_runs, np.append(self._starts, len(data)))
        self._flipped = np.append(False, toggles_since_reset % 2 == 1)[runs_before_line]
        self._settled = np.append(False, np.logical_or.accumulate(~is_toggle))[
            runs_before_line
        ]

    @classmethod
    def in_range(cls, file: BinaryIO, start: int, size: int) -> "Lines":
        """Read the lines that begin within ``size`` bytes from ``start``, stripping the file's byte order mark."""
        file.seek(max(0, start - 1))
        if start:
            file.readline(size + 1)
        text = _read_lines(file, start + size - file.tell())
        return cls(text if start else text.removeprefix(codecs.BOM_UTF8))

    def ends_inside(self, in_quotes: bool) -> bool:
        """Return whether the last line ends inside quotes, given the initial state ``in_quotes``."""
        return bool(self._begin_inside(in_quotes)[-1])

    def count(self, in_quotes: bool) -> int:
        """Count the records that start in these lines."""
        return len(self._first_lines(in_quotes))

    def records(self, in_quotes: bool, file: BinaryIO) -> pa.Array:
        """Return the records that start in these lines, reading ahead in ``file`` if the last one is incomplete."""
        first_lines = self._first_lines(in_quotes)
        last_lines = np.flatnonzero(~self._begin_inside(in_quotes)[1:])
        if not len(first_lines):
            return pa.array([], pa.string())
        text, ends = self.text, self._ends[last_lines]
        if self.ends_inside(in_quotes):
            text += _read_rest_of_record(file)
            ends = np.append(ends, len(text))
        bounds = np.column_stack(
            [self._starts[first_lines], ends[np.searchsorted(last_lines, first_lines)]]
        ).astype(np.int32)
        with_gaps = pa.Array.from_buffers(
            pa.string(), bounds.size - 1, [None, *map(pa.py_buffer, (bounds, text))]
        )
        return with_gaps.take(np.arange(0, bounds.size, 2))

    def until_closed(self) -> bytes | None:
        """Return the rest of the current record, assuming the text starts inside quotes; None if it is unterminated."""
        last_lines = np.flatnonzero(~self._begin_inside(True)[1:])
        return self.text[: self._ends[last_lines[0]]] if len(last_lines) else None

    def _begin_inside(self, in_quotes: bool) -> np.ndarray:
        """Return the quote state at the start of each line and after the last line."""
        return self._flipped ^ (in_quotes & ~self._settled)

    def _first_lines(self, in_quotes: bool) -> np.ndarray:
        return np.flatnonzero(
            ~self._begin_inside(in_quotes)[:-1] & (self._ends > self._starts)
        )


def read_header(file: BinaryIO) -> str | None:
    """Return the header record, or None if the file contains only empty lines."""
    lines = Lines.in_range(file, 0, 1)
    while lines.text and not lines.count(False):
        lines = Lines(_read_lines(file, 1))
    return lines.records(False, file)[0].as_py() if lines.text else None


def _read_lines(file: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes, then continue to the end of the current line."""
    text = file.read(max(0, size))
    if not text or text.endswith(b"\n"):
        return text
    remainder = file.readline(MAX_RECORD_BYTES)
    if len(remainder) == MAX_RECORD_BYTES:
        raise ValueError(f"a line has more than {MAX_RECORD_BYTES} bytes")
    return text + remainder


def _read_rest_of_record(file: BinaryIO) -> bytes:
    buffer = bytearray()
    while (lines := Lines(_read_lines(file, _READ_AHEAD_BYTES))).text:
        if (last_chunk := lines.until_closed()) is not None:
            return bytes(buffer + last_chunk)
        buffer += lines.text
        if len(buffer) > MAX_RECORD_BYTES:
            raise ValueError(f"a quoted field has more than {MAX_RECORD_BYTES} bytes")
    return bytes(buffer)
