"""Parser state transitions for a byte range, computed for every possible initial state.

A task that starts in the middle of a CSV file cannot know whether it is inside quotes. The parser
has few states, so the task evaluates all of them and ``ranges`` later selects the correct one (Ge
et al., 2019). State 0 is the start of a line, which is where a well-formed file begins and ends.
"""

import codecs
import re
from abc import ABC, abstractmethod
from functools import cache
from typing import NamedTuple

import pyarrow as pa

from tonemill.functions.csv_text import FIELD

_MAX_HEADER_BYTES = 64

_BLANK_LINES = r"(?:\r?\n)*+"
_RECORD = re.compile(rf"{_BLANK_LINES}{FIELD},{FIELD}\r?\n".encode())
_ANY_RECORD = re.compile(rf"{_BLANK_LINES}{FIELD}(?:,{FIELD})*+\r?\n".encode())
_PARTIAL_RECORD = re.compile(
    rf"{_BLANK_LINES}(?P<one>{FIELD},)?+(?P<more>(?:{FIELD},)++)?+"
    rf'(?:(?P<open>"(?:[^"]++|"")*+)|(?P<field>{FIELD})(?P<cr>\r)?)'.encode()
)
# Each CSV parser state is represented by the shortest input that reaches it: zero, one or more
# commas, combined with field start, unquoted field, open quote, closing quote or carriage return.
# The last two states are a carriage return on a blank line and an unrecoverable syntax error.
_PARSER_STATES = [
    b"," * n + rest for n in range(3) for rest in (b"", b"x", b'"', b'""', b"x\r")
]
_PARSER_STATES += [b"\r", b"\rx"]


class RangeTransition(NamedTuple):
    """A range's ``exit`` state, count of completed ``records``, and first and last end offsets."""

    exit: int
    records: int = 0
    first_end: int | None = None
    last_end: int | None = None
    ragged: bool = False


class RecordFormat(ABC):
    """Strategy for detecting record boundaries in a file."""

    @abstractmethod
    def crossings(
        self, file: pa.NativeFile, start: int, end: int
    ) -> list[RangeTransition]:
        """Return the byte range's transition for each initial parser state."""

    def lead(self, file: pa.NativeFile, first_end: int) -> bytes:
        """Return the bytes to prepend to every block except the first."""
        return b""


class Lines(RecordFormat):
    """Newline-delimited records."""

    def crossings(
        self, file: pa.NativeFile, start: int, end: int
    ) -> list[RangeTransition]:
        data = file.read_at(end - start, start)
        end_offsets = [
            start + pos + 1 for pos in (data.find(b"\n"), data.rfind(b"\n")) if pos >= 0
        ]
        return [RangeTransition(0, data.count(b"\n"), *end_offsets)]


class TwoColumnCsv(RecordFormat):
    """Two-column CSV in the ``csv_text`` dialect. Any other field count sets ``ragged``."""

    def crossings(
        self, file: pa.NativeFile, start: int, end: int
    ) -> list[RangeTransition]:
        if start < 3 and file.read_at(3, 0) == codecs.BOM_UTF8:
            start = min(3, end)
        # EOF also terminates a record. Append CRLF, since a bare LF would mask a trailing lone CR.
        data = file.read_at(end - start, start) + b"\r\n" * (end == file.size())

        @cache
        def scan_remaining(first_end: int) -> RangeTransition:
            """Scan past the first record. Cached because most states agree on where it ends."""
            pos, n_records, ragged = first_end, 1, False
            while record := _RECORD.match(data, pos):
                pos, n_records = record.end(), n_records + 1
            while record := _ANY_RECORD.match(data, pos):
                pos = record.end()
                n_records = n_records + 1
                ragged = True
            end_offsets = min(start + first_end, end), min(start + pos, end)
            return RangeTransition(
                _parser_state_after(data[pos:]), n_records, *end_offsets, ragged
            )

        def compute_transition(prefix: bytes) -> RangeTransition:
            text = prefix + data
            if not (first_record := _ANY_RECORD.match(text)):
                return RangeTransition(_parser_state_after(text))
            transition = scan_remaining(first_record.end() - len(prefix))
            return (
                transition if _RECORD.match(text) else transition._replace(ragged=True)
            )

        return [compute_transition(prefix) for prefix in _PARSER_STATES]

    def lead(self, file: pa.NativeFile, first_end: int) -> bytes:
        """Return the first record (a placeholder if too long) so each block includes any header."""
        start = max(first_end - _MAX_HEADER_BYTES, 0)
        tail = file.read_at(first_end - start, start).removeprefix(codecs.BOM_UTF8)
        line = tail[tail.rfind(b"\n", 0, -1) + 1 :]
        return codecs.BOM_UTF8 + (line if _RECORD.fullmatch(line) else b",\n")


class AnyCsv(RecordFormat):
    """The ``csv_text`` dialect with any number of columns. The block parser checks field counts."""

    def crossings(
        self, file: pa.NativeFile, start: int, end: int
    ) -> list[RangeTransition]:
        return [
            t._replace(ragged=False) for t in TwoColumnCsv().crossings(file, start, end)
        ]

    def content(
        self, file: pa.NativeFile, start: int, end: int, first_end: int
    ) -> bytes:
        """Read a block's records, stripping the file's byte order mark.

        If the file's first record ends in CRLF, normalize every CRLF to LF to match Spark's reader.
        """
        data = file.read_at(end - start, start)
        if end and file.read_at(2, max(first_end - 2, 0)) == b"\r\n":
            data = data.replace(b"\r\n", b"\n")
        return data if start else data.removeprefix(codecs.BOM_UTF8)


def _parser_state_after(partial_record: bytes) -> int:
    if not (match := _PARTIAL_RECORD.fullmatch(partial_record)):
        return len(_PARSER_STATES) - 1
    commas = b"," * (bool(match["one"]) + bool(match["more"]))
    field = match["field"]
    if match["open"]:
        return _PARSER_STATES.index(commas + b'"')
    if match["cr"]:
        return _PARSER_STATES.index(commas + b"x\r" if commas or field else b"\r")
    return _PARSER_STATES.index(
        commas + (b'""' if field.startswith(b'"') else b"x" * bool(field))
    )
