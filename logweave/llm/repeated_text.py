"""Remove long strings that occur more than once in the corpus.

A suffix array puts equal strings side by side, but no task can hold the whole corpus, so the text is first
dealt out in a way that keeps equal strings together:

1. Every window of the given length is represented by an anchor, the smallest hash among the strings of half
   that length in it.  Equal windows have equal anchors.  Neighbouring windows mostly share theirs, so a text has
   one row for about every hundred bytes.
2. Where an anchor's whole surroundings (all bytes of its windows) occur twice, all its windows are repeated;
   that takes a count and no text.  Copies of any number end here.
3. What is left are anchors that occur in different surroundings.  Those surroundings are dealt out by
   anchor, and each task sorts their suffixes in two stages and compares neighbours.
4. An anchor with very many surroundings is dealt out in parts.  Windows that are new within their part are
   then counted over all parts by their hash, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.suffixes import covered
from logweave.llm.words import column_bytes, mix, runs
from logweave.session import materialize, scratch_tables

#: Bytes of a string that may occur only once.
LENGTH = 400
#: Surroundings of one anchor that are sorted together, and bytes in one suffix array.
PART, SORT_BYTES = 1000, 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODE = mix(np.arange(1, 257, dtype=np.uint64))


class RangeHash:
    """Hashes of any byte range of ``data``, wherever it lies, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        powers = lambda x: np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), x)]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODE[data] * powers(_FACTOR)[:-1], dtype=np.uint64)])
        self.back = powers(np.uint64(pow(int(_FACTOR), -1, 1 << 64)))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima inside blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, surroundings, first, last)`` for one text: hashes, and the starts of the windows they serve."""
    part = length // 2
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    n = len(data) - part + 1
    ranges = RangeHash(data)
    at = np.arange(n)
    gram = ranges(at, at + part)
    bits = np.uint64(int(n).bit_length())
    order = (gram >> bits << bits) | at.astype(np.uint64)  # equal strings: the first one
    chosen = (_smallest(order, length - part + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], len(chosen)) - 1
    chosen = chosen[first]
    around = mix(ranges(first, last + length) + (chosen - first).astype(np.uint64))
    return gram[chosen].view(np.int64), around.view(np.int64), first, last


def two_stage_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data`` in the order of their first ``depth`` bytes or more.

    Only suffixes smaller than their successors are sorted directly.  A scan through the buckets of first
    bytes, in rising order, then puts each larger one behind those of its bucket that came before.
    """
    n = len(data)
    rises = np.zeros(n, bool)  # smaller than the suffix after it
    change = np.flatnonzero(data[1:] != data[:-1])
    up = data[change + 1] > data[change]
    upto = np.searchsorted(change, np.arange(n))
    inner = upto < len(change)
    rises[inner] = up[upto[inner]]
    whole = data.tobytes()
    small = np.array(sorted(np.flatnonzero(rises).tolist(), key=lambda i: whole[i:i + depth]), np.int64)
    begin = np.concatenate([[0], np.cumsum(np.bincount(data, minlength=256))])
    n_small = np.bincount(data[small], minlength=256) if len(small) else np.zeros(256, np.int64)
    small_begin = np.concatenate([[0], np.cumsum(n_small)])
    order = np.empty(n, np.int64)
    free = begin[:256].copy()

    def put(found: np.ndarray) -> None:
        """Place the suffixes before ``found`` that are larger than their successors, in this order."""
        found = found[found > 0] - 1
        found = found[~rises[found]]
        first = data[found]
        by = np.argsort(first, kind="stable")
        found, first = found[by], first[by]
        count = np.bincount(first, minlength=256)
        order[free[first] + np.arange(len(found)) - (np.cumsum(count) - count)[first]] = found
        free[:] += count

    put(np.array([n]))  # the last suffix is larger than the empty one after it
    for byte in np.flatnonzero(np.diff(begin)):
        at = begin[byte]
        while at < free[byte]:  # a run of one byte adds to its own bucket
            end = free[byte]
            put(order[at:end])
            at = end
        own = small[small_begin[byte]:small_begin[byte + 1]]
        order[free[byte]:begin[byte + 1]] = own
        put(own)
    return order


def repeated_windows(data: np.ndarray, usable: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which window starts, among ``usable`` ones, have the same ``length`` bytes as another of them."""
    order = two_stage_order(data, length)
    order = order[usable[order]]
    code = RangeHash(data)(order, order + length)
    same = code[1:] == code[:-1]  # neighbours with a common prefix of the full length
    out = np.zeros(len(data), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _sort_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows ``(anchor, part, parts, text_key, first, piece)``, grouped, to repeated windows and unsettled ones."""
    names = ["text_key", "first", "last", "window"]

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        _, _, parts, key, first, pieces = zip(*rows)
        parts, key, first = np.array(parts), np.array(key), np.array(first)
        size = np.array([len(p) for p in pieces])
        begin = np.cumsum(size) - size
        data = np.frombuffer(b"".join(pieces), np.uint8)
        row = np.repeat(np.arange(len(rows)), size)
        place = np.arange(len(data)) - begin[row]
        usable = place + length <= size[row]
        hit = repeated_windows(data, usable, length)
        # Spans of neighbouring hits; the last bytes of a piece start no window, so none crosses pieces.
        step = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        low, high = np.flatnonzero(step > 0), np.flatnonzero(step < 0) - 1
        # An anchor in several parts: one of each different window speaks for its part.
        open_ = np.flatnonzero(usable & (parts[row] > 1))
        code, one = np.unique(RangeHash(data)(open_, open_ + length), return_index=True)
        low, high = np.concatenate([low, open_[one]]), np.concatenate([high, open_[one]])
        window = pa.array(np.concatenate([np.zeros(len(low) - len(code), np.int64), code.view(np.int64)]),
                          mask=np.arange(len(low)) < len(low) - len(code))
        return pa.RecordBatch.from_arrays([pa.array(key[row[low]]), pa.array(first[row[low]] + place[low]),
                                           pa.array(first[row[high]] + place[high]), window], names=names)

    waiting, size, group = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SORT_BYTES and row[:2] != group:
                yield settle(waiting)
                waiting, size = [], 0
            group = row[:2]
            waiting.append(row)
            size += len(row[5])
    if waiting:
        yield settle(waiting)


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["text_key", "anchor", "around", "first", "last"]
    for batch in batches:
        key = batch.column(0).to_numpy()
        for begin, to, data, offsets in runs(batch.column(1)):
            found = [anchors(data[a:b], length) for a, b in zip(offsets[:-1], offsets[1:])]
            owner = np.repeat(key[begin:to], [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(owner), *(pa.array(np.concatenate(c)) for c in zip(*found))], names=names)


def _compare_surroundings(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """``(settled, open)``: windows known to be repeated, and one of each surroundings of the other repeated anchors.

    Both are stored.  The tables of all anchors and surroundings, which are about as large as the texts, are
    deleted before the texts themselves are shuffled.
    """
    with scratch_tables(texts.sparkSession):
        rows = materialize(texts.mapInArrow(partial(_anchor_rows, length=length), "text_key long, anchor long, around long, first long, last long"), "anchors")
        around = rows.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("one"))
        around = materialize(around, "surroundings")
        settled = rows.join(around.where(F.col("n") > 1).select("anchor", "around"), ["anchor", "around"]).select("text_key", "first", "last")
        settled = materialize(settled, "repeated-surroundings", keep=True)
        several = materialize(around.groupBy("anchor").agg(F.count("*").alias("variants")).where(F.col("variants") > 1), "varied-anchors")
        parts = F.ceil(F.col("variants") / PART)
        open_ = (around.join(several, "anchor")
                 .select("anchor", F.pmod("around", parts).alias("part"), parts.alias("parts"), "one.*"))
        return settled, materialize(open_, "varied-surroundings", keep=True)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(text_key, first, last)``: starts of repeated windows in the texts of a frame ``(text_key, text)``, stored."""
    with scratch_tables(texts.sparkSession):
        settled, open_ = _compare_surroundings(texts, length)
        first, size = F.col("first").cast("int"), (F.col("last") - F.col("first") + length).cast("int")
        pieces = (open_.join(texts, "text_key")
                  .select("anchor", "part", "parts", "text_key", "first", F.substring(F.col("text").cast("binary"), first + 1, size).alias("piece"))
                  .dropDuplicates(["anchor", "part", "text_key", "first"])
                  .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
        found = materialize(pieces.mapInArrow(partial(_sort_parts, length=length), "text_key long, first long, last long, window long"), "sorted-parts")
        windows = found.where(F.col("window").isNotNull())
        twice = windows.groupBy("window").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("window")
        spans = (settled.unionByName(found.where(F.col("window").isNull()).drop("window"))
                 .unionByName(windows.join(twice, "window").drop("window")).distinct())
        return materialize(spans, "repeated-spans", keep=True)


def remove_repeats(docs: DataFrame, text: str = "text", as_text: bool = False, length: int = LENGTH) -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``repeats``.

    Every byte of the UTF-8 text that lies in a string of ``length`` bytes which also starts anywhere else, in the
    same text or in another, is removed; strings are judged on the input.  ``repeats`` holds ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes; with ``as_text`` that is
    a string, without characters of which only a part is left.  Null texts count as empty; shorter and unique
    texts stay whole; copies lose all their bytes.  A column ``repeats`` of ``docs`` is replaced.  ``text`` may be a
    field of a struct column, as in ``row.text``.
    """
    key, kind = F.xxhash64(F.coalesce(F.col(text), F.lit(""))), pa.string() if as_text else pa.binary()
    spans = (repeated_spans(docs.select(key.alias("text_key"), F.col(text).alias("text")), length)
             .groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("windows")))

    def cut(column: pa.Array, windows: pa.Array) -> pa.Array:
        data, offsets = column_bytes(column)
        out = []
        for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), windows):
            own, gone = data[a:b], np.zeros(b - a, bool)
            if found.is_valid and len(found):
                first, last = (found.values.field(i).to_numpy() for i in (0, 1))
                gone = covered(first, last - first + length, b - a)
            edges = int((np.diff(np.concatenate([[False], gone]).astype(np.int8)) > 0).sum())
            kept = own[~gone].tobytes()
            out.append((b - a, int(gone.sum()), edges, kept.decode("utf-8", "ignore") if as_text else kept))
        columns = list(zip(*out)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), kind))],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"struct<n_bytes:long,n_removed:long,n_spans:long,kept:{kind}>"
    marked = docs.select(F.struct("*").alias("row"), key.alias("text_key")).join(spans, "text_key", "left")
    return marked.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "repeats"), F.arrow_udf(cut, schema).asNondeterministic()(F.col(f"row.{text}"), "windows").alias("repeats"))
