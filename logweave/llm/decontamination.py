"""Benchmark decontamination with an FM-index over each shard of the training text.

The phrases of the benchmark are searched backwards through wavelet-tree ranks of the shard's
Burrows-Wheeler transform, all phrases at once; the occurrences found are located by walking to
sampled suffix positions, and their spans are merged per document.  A shard is a run of whole
documents inside one task, so the search needs no shuffle.

The benchmark is read in blocks of a fixed number of bytes.  Each block is a broadcast variable of
its own, and a task holds one block at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.suffixes import SuffixArray, covered
from logweave.llm.words import PUNCTUATION, column_bytes, split, word_runs

#: Consecutive words of an item that make a phrase; a shorter item is one phrase.
PHRASE_WORDS = 13
#: Bytes of benchmark text in one broadcast block.
BLOCK_BYTES = 8 << 20
#: Bytes of training text under one index.
SHARD_BYTES = 8 << 20
#: Every so many-th suffix position is stored; the others are reached by walking backwards.
SAMPLE = 8


class WaveletTree:
    """Ranks in a sequence of small integers, as one bit vector a level (a wavelet matrix)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``, element by element."""
        begin = np.zeros(len(place), np.int64)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            b, p = before[begin], before[place]
            begin = np.where(one, zeros + b, begin - b)
            place = np.where(one, zeros + p, place - p)
        return place - begin

    def at(self, place: np.ndarray) -> np.ndarray:
        """The symbols at ``place``."""
        out = np.zeros(len(place), np.int64)
        for bit, before, zeros in self.levels:
            ones = before[place]
            one = before[place + 1] > ones
            out |= one.astype(np.int64) << bit
            place = np.where(one, zeros + ones, place - ones)
        return out


class FMIndex:
    """Phrase search in ``symbols``, where 0 separates sequences and phrases consist of 1, 2, ..."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        n = len(symbols)
        gaps = symbols == 0
        unique = symbols + n  # separators get symbols of their own, in order of position
        unique[gaps] = np.arange(int(gaps.sum()))
        order = SuffixArray(unique).order
        self.transform = WaveletTree(symbols[order - 1], n_symbols)
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        # A walk goes back through the words before a position, so each sequence's start is stored.
        stored = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.stored = np.concatenate([[0], np.cumsum(stored)])
        self.position = order[stored]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence; row ``i`` holds ``lengths[i]`` symbols at its end."""
        live = np.arange(len(phrases))
        width = phrases.shape[1]
        low = np.zeros(len(live), np.int64)
        high = np.full(len(live), self.begin[-1])
        for back in range(1, width + 1):
            go = lengths[live] >= back
            symbol = phrases[live[go], width - back]
            low[go] = self.begin[symbol] + self.transform.rank(symbol, low[go])
            high[go] = self.begin[symbol] + self.transform.rank(symbol, high[go])
            some = high > low
            live, low, high = live[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        return np.repeat(live, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        out = np.zeros(len(row), np.int64)
        todo, walked = np.arange(len(row)), 0
        while len(todo):
            at = row[todo]
            known = self.stored[at + 1] > self.stored[at]
            out[todo[known]] = self.position[self.stored[at[known]]] + walked
            todo, at = todo[~known], at[~known]
            symbol = self.transform.at(at)
            row[todo] = self.begin[symbol] + self.transform.rank(symbol, at)
            walked += 1
        return out


def phrase_table(items: pa.Array, phrase_words: int) -> dict[str, np.ndarray]:
    """The phrases of a block of benchmark texts: ``vocabulary`` (sorted word hashes), ``phrases``
    (symbols from 1, flush right), ``lengths`` and the ``item`` that each comes from."""
    data, offsets = column_bytes(items)
    words = split(data, offsets, PUNCTUATION, lower=True)
    vocabulary, symbol = np.unique(words.hashes(), return_inverse=True)
    size = np.minimum(words.counts()[words.text], phrase_words)
    starts = np.flatnonzero(np.arange(len(symbol)) + size <= words.first[1:][words.text])
    lengths = size[starts]
    phrases = np.zeros((len(starts), phrase_words), np.int64)
    for j in range(phrase_words):
        has = lengths > j
        phrases[has, phrase_words - lengths[has] + j] = symbol[starts[has] + j] + 1
    return {"vocabulary": vocabulary, "phrases": phrases, "lengths": lengths, "item": words.text[starts]}


def find_phrases(hashes: np.ndarray, text: np.ndarray, table: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, word)`` for every occurrence among the words of a shard.

    Only runs of benchmark words that are long enough to hold a phrase enter the index.
    """
    vocabulary, lengths = table["vocabulary"], table["lengths"]
    if not len(lengths) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbol = np.searchsorted(vocabulary, hashes)
    known = vocabulary[np.minimum(symbol, len(vocabulary) - 1)] == hashes
    at = np.flatnonzero(known)
    new_run = np.ones(len(at), bool)
    new_run[1:] = (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])
    run = np.cumsum(new_run) - 1
    keep = np.bincount(run)[run] >= lengths.min() if len(at) else np.zeros(0, bool)
    at, run = at[keep], run[keep]
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, run = np.unique(run, return_inverse=True)
    place = np.arange(len(at)) + run + 1  # a separator before each run and one at the end
    symbols = np.zeros(len(at) + run[-1] + 2, np.int64)
    symbols[place] = symbol[at] + 1
    phrase, position = FMIndex(symbols, len(vocabulary) + 1).search(table["phrases"], lengths)
    return phrase, at[np.searchsorted(place, position)]


def _benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, phrase_words: int, block_bytes: int):
    """Broadcast the phrase table of one block of items after the other."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // block_bytes) + 1
    blocks = []
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow()
        table = phrase_table(part["text"].combine_chunks(), phrase_words)
        blocks.append(spark.sparkContext.broadcast(pickle.dumps((part["id"].to_pylist(), table))))
    return blocks


def contamination(text: Column | str, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                  phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> Column:
    """What a text column shares with a benchmark, as a struct of ``n_words``, ``n_hit`` (words inside an
    occurrence of a benchmark phrase), ``items`` (sorted ids of the items with such phrases), ``spans`` (merged, as word positions ``start`` and ``end``) and
    ``contaminated`` (a twentieth of the words or more is hit).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A null or
    empty text has no words; null items and items without words have no phrases; rows of the benchmark
    that share an id count as one item, and items without an id are searched but not counted.
    """
    blocks = _benchmark_blocks(benchmark, item_id, item_text, phrase_words, block_bytes)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [pa.field("n_words", pa.int64()), pa.field("n_hit", pa.int64()), pa.field("items", pa.list_(pa.string())),
              pa.field("spans", span), pa.field("contaminated", pa.bool_())]

    def shard(words) -> Iterator[tuple]:
        hashes, n = words.hashes(), len(words.start)
        starts, lengths, found = [], [], [set() for _ in range(words.n_texts)]
        for block in blocks:
            ids, table = pickle.loads(block.value)
            phrase, word = find_phrases(hashes, words.text, table)
            starts.append(word)
            lengths.append(table["lengths"][phrase])
            pairs = np.unique(np.stack([words.text[word], table["item"][phrase]]), axis=1)
            for t, i in pairs.T.tolist():
                if ids[i] is not None:
                    found[t].add(ids[i])
        hit = covered(np.concatenate(starts), np.concatenate(lengths), n)
        for t in range(words.n_texts):
            own = hit[words.first[t]:words.first[t + 1]]
            total, spans = int(own.sum()), []
            if total:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            yield len(own), total, sorted(found[t]), spans, total > 0 and 20 * total >= len(own)

    def search(column: pa.Array) -> pa.Array:
        rows = [row for _, _, words in word_runs(column, PUNCTUATION, run_bytes=SHARD_BYTES) for row in shard(words)]
        columns = list(zip(*rows)) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    schema = ("struct<n_words:long,n_hit:long,items:array<string>,"
              "spans:array<struct<start:long,end:long>>,contaminated:boolean>")
    return F.arrow_udf(search, schema).asNondeterministic()(text)
