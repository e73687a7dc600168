"""Vectorised word splitting over whole Arrow string columns.

The text operators look at every word of every document, so they share one splitter that works on
the UTF-8 bytes of a column at once instead of looping over words in Python.  A word is a maximal
run of non-separator bytes; its identity is a 64-bit hash of its bytes (the same in every process,
so hashes can be shuffled and joined).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that separate words: the ASCII white space characters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes that separate words made of ASCII letters, digits and all non-ASCII characters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Texts are handled in runs of about this many bytes, which bounds the scratch arrays.
RUN_BYTES = 4 << 20

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lowest_hashes(text: str, wanted: int, n: Column) -> Column:
    """True for about four times ``wanted`` of ``n`` rows, those whose text has the lowest hashes.

    Picking ``wanted`` rows by their hash then moves a bounded number of texts, however many there are.
    """
    share = F.least(F.lit(1.0), 4.0 * wanted / F.greatest(n, F.lit(1)))
    return F.xxhash64(text).cast("double") <= share * 2.0 ** 64 - 2.0 ** 63


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``data`` holds the (possibly lower-cased) bytes of all texts, text ``i`` at
    ``text_start[i]:text_start[i + 1]``; word ``j`` is ``data[start[j]:end[j]]`` and belongs to text
    ``text[j]``; ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.text_start) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hashes of the words, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        length = self.end - self.start
        out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        live, at = None, self.start
        while len(at):
            left = length if live is None else length[live] - (at - self.start[live])
            part = eights[at]
            part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - np.minimum(left, 8)) * 8).astype(np.uint64)
            if live is None:
                out = mix(out ^ part)
                live = np.flatnonzero(left > 8)
                at = at[live] + 8
            else:
                out[live] = mix(out[live] ^ part)
                more = left > 8
                live, at = live[more], at[more] + 8
        return out


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool) -> Words:
    """Split the texts ``data[offsets[i]:offsets[i + 1]]`` into words; none crosses two texts."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = inside[1:] != inside[:-1]
    begins, ends = edge & inside[1:], edge & inside[:-1]
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]  # word bytes on both sides of a text border
    begins[joints] = ends[joints] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, text, first)


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into ``(from, to, data, offsets)`` runs of whole texts of about ``run_bytes``."""
    data, offsets = column_bytes(column)
    n, at = len(offsets) - 1, 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + run_bytes, "right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_runs(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True,
              run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``(from, to, words)`` for consecutive runs of whole texts of a column."""
    for at, to, data, offsets in runs(column, run_bytes):
        yield at, to, split(data, offsets, separators, lower)
