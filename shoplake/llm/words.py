"""Words of many texts at once, as numpy arrays over an Arrow string column.

Tasks that look at every word of a corpus would spend most of their time in Python string
objects. Here the UTF-8 bytes of a run of texts are cut into words by table look-ups, and words
and word windows get 64-bit hashes from running sums, so that no word becomes a Python object.
Runs are cut at ``SLICE_BYTES`` of text, which bounds the arrays whatever the batch size; only a
single longer text makes a longer run.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_U = np.uint64


def byte_table(is_word) -> np.ndarray:
    """256 booleans: which bytes belong to words."""
    return np.array([bool(is_word(b)) for b in range(256)])


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: Lower-cases A-Z and leaves other bytes alone.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with at most ``limit`` bytes each, or a single row."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, values = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sums(values: np.ndarray, base: np.uint64) -> np.ndarray:
    """Running sums of ``values[i] * base**i`` (modulo 2**64), starting with 0."""
    out = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _powers(base, len(values)), out=out[1:])
    return out


def _spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal content wherever it stands."""
    inverse = _U(pow(int(base), -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * _powers(inverse, len(sums))[starts] + (ends - starts).astype(_U))


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``data`` holds the bytes; word i is ``data[starts[i]:ends[i]]`` and belongs to row
    ``rows[i]``; the words of row r are ``first[r]`` up to ``first[r + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word: np.ndarray | Callable[[np.ndarray], np.ndarray] = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
        """Words are runs of the bytes that ``is_word``, a table or a function of all bytes, is true for."""
        data, offsets = text_bytes(texts)
        inside = is_word(data) if callable(is_word) else is_word[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]  # a word never runs from one text into the next
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first = np.searchsorted(starts, offsets)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        return cls(data if fold is None else fold[data], offsets, starts, ends, rows, first)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        base = _BASES[0]
        return _spans(_sums(self.data.astype(_U) + _U(1), base), self.starts, self.ends, base)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None, longest: int = 64) -> np.ndarray:
    """The crc32 of every span ``data[start:end]``, all spans at once byte by byte.

    ``before`` gives, for each span, the crc32 of what precedes it. Spans over ``longest`` bytes are rare in prose and are worked out one by one.
    """
    sizes = np.minimum(ends - starts, longest + 1).astype(np.int16)
    order = np.argsort(-sizes, kind="stable")
    at, sizes = starts[order], sizes[order]
    before = np.zeros(len(at), np.uint32) if before is None else before.astype(np.uint32)
    state = ~before[order]
    live = np.searchsorted(-sizes, -np.arange(longest), side="left")  # spans with more than k bytes
    for k, n in enumerate(live):
        if not n:
            break
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + k]) & np.uint32(0xFF)] ^ (state[:n] >> np.uint32(8))
    out = np.empty(len(at), np.uint32)
    out[order] = ~state
    for i in np.flatnonzero(ends - starts > longest):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(before[i]))
    return out


class Windows:
    """Hashes of runs of words, from the words' own hashes."""

    def __init__(self, hashes: np.ndarray, which: int = 0):
        self._base = _BASES[which]
        self._sums = _sums(hashes, self._base)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _spans(self._sums, starts, ends, self._base)


def word_hash(text: str) -> int:
    """The hash that :meth:`Words.hashes` gives this single word."""
    return int(Words.of(pa.array([text])).hashes()[0])
