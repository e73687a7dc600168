"""Fill-in-the-middle examples: cut texts at line borders and move the middle to the end.

The lines of all texts of a batch are found together.  Their UTF-8 bytes are read as 64-bit words, eight bytes
at a time; arithmetic on whole words marks the bytes that end a line, and a bit count per word gives running
totals.  The end of any line then takes a binary search over the totals for its word, and a selection of the
right bit in that word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.llm.words import runs

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LOW, _HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)
_NEWLINES = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE, _SEVEN = np.uint64(1), np.uint64(7)


def newline_marks(words: np.ndarray) -> np.ndarray:
    """Each word with the highest bit set in every byte that is a line feed, and no other bit."""
    x = words ^ _NEWLINES  # such bytes are zero now
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def continuation_marks(words: np.ndarray) -> np.ndarray:
    """Each word with the highest bit set in every byte that continues a character (10xxxxxx)."""
    return words & ~(words << _ONE) & _HIGH


class Marked:
    """Rank and select over the marked bytes of a byte array."""

    def __init__(self, data: np.ndarray, mark) -> None:
        padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
        padded[:len(data)] = data
        self.marks = mark(padded.view("<u8"))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (_ONE << (byte * np.uint64(8))) - _ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position of the marked byte with each number, counted from 0."""
        word = np.searchsorted(self.before, number, "right") - 1
        marks, left = self.marks[word].copy(), number - self.before[word]
        while (more := left > 0).any():
            marks[more] &= marks[more] - _ONE  # drop the lowest mark
            left = left - more
        return word * 8 + (np.bitwise_count((marks & (~marks + _ONE)) - _ONE) >> 3).astype(np.int64)


def cut_lines(data: np.ndarray, offsets: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(n, first, second, prefix_chars, middle_chars)`` of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``n`` counts lines; the last one may lack its line feed.  The cuts, as positions in ``data``, lie after the
    smaller and the larger of the two rests of ``choice[:, i]`` by ``n + 1`` lines.
    """
    lines, inside = Marked(data, newline_marks), Marked(data, continuation_marks)
    start, end = offsets[:-1], offsets[1:]
    before = lines.rank(start)
    feeds = lines.rank(end) - before
    open_end = np.zeros(len(start), bool)
    filled = end > start
    open_end[filled] = data[end[filled] - 1] != 0x0A
    n = feeds + open_end
    after = np.sort(choice % (n + 1), axis=0)
    cuts = []
    for count in after:
        cut = np.where(count > feeds, end, start)
        some = (count > 0) & (count <= feeds)
        cut[some] = lines.select(before[some] + count[some] - 1) + 1
        cuts.append(cut)
    chars = [at - inside.rank(at) for at in (start, *cuts)]
    return n, *cuts, chars[1] - chars[0], chars[2] - chars[1]


def fill_in_middle(text: Column | str, key: Column | str, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> Column:
    """A struct ``(n, form, prefix_chars, middle_chars, output)`` for a text column.

    Texts are cut at two random line borders.  ``rate`` % of them are rearranged: form ``psm`` puts the
    prefix, the suffix and the middle in this order, each after its marker; ``spm`` (``spm_rate`` % of the
    rearranged ones) puts the suffix first.  All other texts, and empty or null ones and those that contain a
    marker, stay ``plain``, without lengths.  Random numbers come from SHA-256 of the seed and the row's
    ``key``, so a rerun gives the same result; rows without a key share one draw.
    """
    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(texts: pa.Array, draws: pa.Array) -> pa.Array:
        h = np.frombuffer(bytes.fromhex("".join(draws.to_pylist())), ">u4").reshape(-1, 4).astype(np.int64)
        parts = []
        for begin, to, data, offsets in runs(texts):
            n, first, second, prefix_chars, middle_chars = cut_lines(data, offsets, h[begin:to, :2].T)
            forms, output, whole = [], [], data.tobytes()
            for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist())):
                text = whole[a:d]
                if a == d or h[begin + i, 2] % 100 >= rate or p in text or s in text or m in text:
                    forms.append("plain")
                    output.append(text)
                elif h[begin + i, 3] % 100 < spm_rate:
                    forms.append("spm")
                    output.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
                else:
                    forms.append("psm")
                    output.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
            plain = np.array([form == "plain" for form in forms], bool)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n), pa.array(forms, pa.string()), pa.array(prefix_chars, mask=plain), pa.array(middle_chars, mask=plain),
                 pa.array(output, pa.binary()).cast(pa.string())], fields=[pa.field(*f) for f in fields]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    key = (F.col(key) if isinstance(key, str) else key).cast("string")
    draw = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))), 256), 1, 32)
    schema = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>"
    return F.arrow_udf(rearrange, schema).asNondeterministic()(F.col(text) if isinstance(text, str) else text, draw)


def restore(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an example and its form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    piece = lambda i: F.get(parts, i)
    return (F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
            .when(form == "spm", F.concat(piece(2), piece(3), piece(1))).otherwise(output))
