"""Vectorized parsing of records and fields in a chunk of CSV bytes.

A quote opens a quoted section only at the start of a field and is a literal anywhere else. Inside
the section, a doubled quote is an escaped quote and a single one closes it; the field may continue.

Sets of byte positions are stored as integer bitmasks with one bit per byte. Adding the lowest bit
of a run of ones carries to the position after the run, so one addition processes all runs at once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])

# Complete records span ``first`` up to ``last``. ``widths`` lists records with more fields than any
# earlier one. ``places`` holds the requested columns' indices if the first record is a header.
SCAN_RESULT_DDL = """struct<
    first: long, last: long, ends_quoted: boolean, opened_at: long, records: long,
    widths: array<struct<record: long, fields: long>>, places: array<long>>"""


class CsvScan:
    """A scan of LF-terminated CSV bytes that start inside quotes or at a record boundary."""

    def __init__(
        self, text: bytes, returns_end_lines: bool, starts_quoted: bool = False
    ):
        self._text = text
        self._returns_end_lines = returns_end_lines
        self._quoted = starts_quoted
        self._bytes = data = np.frombuffer(text, np.uint8)
        is_line_break, is_cr = data == _LF, data == _CR
        if not returns_end_lines:
            is_cr[:-1] &= is_line_break[1:]
        is_line_break |= is_cr
        separators = _to_bitmask(is_line_break | (data == _COMMA))
        self._follow_quotes(separators)

        self._ends = _clear_bits(separators, self._inside)
        is_field_end = np.unpackbits(
            self._words(self._ends).view(np.uint8), bitorder="little"
        )
        self._field_ends = np.flatnonzero(is_field_end.view(bool))
        last_fields = np.flatnonzero(is_line_break[self._field_ends])
        self._line_ends = self._field_ends[last_fields] + 1
        is_record = np.diff(self._line_ends, prepend=0) > 1
        is_record[: int(starts_quoted)] = False
        self._record_ends = self._line_ends[is_record]
        self._widths = np.diff(last_fields, prepend=-1)[is_record]
        self._first_fields = last_fields[is_record] + 1 - self._widths

    def _follow_quotes(self, separators: int) -> None:
        """Compute the mask of positions inside quotes. A run of quotes takes the preceding state.

        An even-length run preserves the state. An odd-length run toggles it after a separator, and
        otherwise resets it to unquoted, whether as a closing quote or as a literal.
        """
        size = len(self._text)
        self._all = (1 << size) - 1
        self._quotes = quotes = _to_bitmask(self._bytes == _QUOTE)
        self._run_starts = run_starts = _clear_bits(quotes, quotes << 1)
        self._leading = _bit_runs_from(run_starts & (separators << 1 | 1), quotes)
        even_bits = int.from_bytes(b"\x55" * (size // 8 + 1), "little")
        # Mark every second quote in each run.
        self._doubling = (quotes & even_bits) ^ _bit_runs_from(
            run_starts & even_bits, quotes
        )
        odd_run_ends = _clear_bits(quotes, self._doubling | quotes >> 1)
        resets = _clear_bits(odd_run_ends, self._leading) << 1
        parity = self._parities(odd_run_ends << 1 | self._quoted)
        corrections = resets & parity
        self._inside = parity ^ (
            corrections | _bit_runs_from(corrections << 1, self._all ^ resets)
        )

    def _parities(self, mask: int) -> int:
        """Return the inclusive prefix XOR of the bits in ``mask``."""
        words = self._words(mask).copy()
        for shift in (1, 2, 4, 8, 16, 32):
            words ^= words << np.uint64(shift)
        words[1:] ^= np.bitwise_xor.accumulate(words.view("<i8")[:-1] >> 63).view(
            np.uint64
        )
        return int.from_bytes(words.tobytes(), "little") & self._all

    def _words(self, mask: int) -> np.ndarray:
        return np.frombuffer(
            mask.to_bytes(8 * (len(self._text) // 64 + 1), "little"), "<u8"
        )

    def first_break_is_return(self) -> bool | None:
        """Return whether the first unquoted line ending is a bare CR, or None if there is none."""
        if not len(self._line_ends):
            return None
        end = self._line_ends[0]
        return self._text[end - 1] == _CR and self._text[end] != _LF

    def reading(self, names: Sequence[str]) -> dict:
        """Return the ``SCAN_RESULT_DDL`` summary used to combine chunks and validate the file."""
        boundaries = (
            self._line_ends if self._quoted else np.concatenate([[0], self._line_ends])
        )
        first, last = boundaries[[0, -1]] if len(boundaries) else [len(self._text)] * 2
        quoted_starts = _clear_bits(self._inside, self._inside << 1 | self._quoted)
        preceding_run_starts = self._run_starts & (
            (1 << quoted_starts.bit_length()) - 1
        )
        wider_records = np.flatnonzero(
            np.diff(np.maximum.accumulate(self._widths), prepend=0)
        )
        header = []
        if len(wider_records):
            header_scan = CsvScan(
                self._text[first : self._record_ends[0]] + b"\n",
                self._returns_end_lines,
            )
            fields = (
                header_scan._fields()
                .slice(header_scan._first_fields[0], header_scan._widths[0])
                .view(pa.binary())
            )
            header = [field.decode(errors="replace") for field in fields.to_pylist()]
        return {
            "first": first,
            "last": last,
            "ends_quoted": self._inside.bit_length() == len(self._text),
            "opened_at": (
                preceding_run_starts.bit_length() - 1 if quoted_starts else None
            ),
            "records": len(self._widths),
            "widths": [{"record": i, "fields": self._widths[i]} for i in wider_records],
            "places": [
                header.index(name) if name in header else None for name in names
            ],
        }

    def columns(self, indices: Sequence[int | None]) -> list[pa.Array]:
        """Return one array per field index over all complete records; missing fields are null."""
        fields = self._fields()
        return [
            (
                pa.nulls(len(self._widths), pa.string())
                if index is None
                else fields.take(
                    pa.array(self._first_fields + index, mask=self._widths <= index)
                )
            )
            for index in indices
        ]

    def _fields(self) -> pa.Array:
        # Unescape doubled quotes by keeping the second of each pair.
        inner_quotes = self._quotes & self._inside
        opening_runs = _clear_bits(self._leading, inner_quotes)
        syntax_quotes = _clear_bits(inner_quotes, self._doubling) | opening_runs & (
            self._doubling | self._run_starts
        )
        is_text = self._words(self._all ^ (syntax_quotes | self._ends)).view(np.uint8)
        byte = self._field_ends >> 3
        bit = self._field_ends & 7
        offsets = np.zeros(len(byte) + 1, np.int32)
        offsets[1:] = _POPCOUNT_TABLE.take(is_text).cumsum()[
            byte
        ] - _POPCOUNT_TABLE.take(is_text[byte] >> bit)
        mask = pa.Array.from_buffers(
            pa.bool_(), len(self._text), [None, pa.py_buffer(is_text)]
        )
        text = pa.array(self._bytes).filter(mask).buffers()[1]
        return pa.StringArray.from_buffers(len(byte), pa.py_buffer(offsets), text)


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _clear_bits(mask: int, bits: int) -> int:
    return mask ^ (mask & bits)


def _bit_runs_from(starts: int, mask: int) -> int:
    """Return the runs of consecutive set bits in ``mask`` that begin at a bit in ``starts``."""
    return ((mask + starts) ^ mask) & mask
