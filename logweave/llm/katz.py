"""Score texts with a Katz backoff bigram model of the corpus.

Counting and scoring are Spark jobs over partitioned count tables:

1. every task counts the words of its training texts; the sums are written as a table of word counts;
2. all word pairs are counted and summed in the same way, and give every word its backoff weight;
3. every task scores its texts with the frequent words and pairs, whose number is bounded because each
   of them makes up a fixed part of the corpus, and asks for all other words and pairs.  Questions and
   tables meet in buckets whose number grows with the corpus.  No hot word or pair is among them.

Counts up to five are discounted by Good-Turing estimates.  What the discounts set free goes to the next
lower order, through backoff weights that make the probabilities of all known words, the end of the text
and "any unknown word" add up to exactly one after every context.

Each token of a text is a word once and a context once, so a text's score is the sum of its tokens'
unigram scores and backoff weights, and of what each known pair gains over backing off.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import Words, mix, runs, word_runs
from logweave.session import materialize, scratch_tables

#: A word is frequent if it makes up this part of all training tokens; there are at most 1 / part such words.
FREQUENT_WORD = 1e-6
#: A pair is frequent if it makes up this part of all training tokens.
FREQUENT_PAIR = 1e-6
#: Largest count that is discounted.
DISCOUNTED = 5
#: Rare words and pairs are looked up in buckets, one for about this many training tokens.
BUCKET_TOKENS = 2 << 20
#: Rare words and pairs are packed in runs of about this many, which bounds the scratch arrays.
PACK_ROWS = 1 << 20
#: Words and pairs are counted and looked up for runs of texts of about this many bytes.
RUN_BYTES = 8 << 20
#: Texts are split into tokens in parts of about this many bytes, as that takes many times their size in memory.
PART_BYTES = 1 << 20
#: The sums that are made for each text.
SUMS = ["n_known", "base_score", "score"]
#: The hash that stands for the end of a text, and for the place before its first word.
END = np.int64(0x5BD1E995)
#: Set in the ids of rare words and of pairs with one, which are hashes; the other ids are small numbers.
RARE = np.int64(-1 << 63)


def good_turing(count_of_counts: dict[int, int], largest: int = DISCOUNTED) -> np.ndarray:
    """Katz's discount ratio for each count from 0 to ``largest`` (1 where the estimates are unusable)."""
    n = [count_of_counts.get(r, 0) for r in range(largest + 2)]
    ratio = np.ones(largest + 1)
    common = (largest + 1) * n[largest + 1] / n[1] if n[1] else 1.0
    for r in range(1, largest + 1):
        if n[r] and common < 1:
            d = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            if 0 < d <= 1:
                ratio[r] = d
    return ratio


def discounted(count: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return count * np.where(count < len(ratio), ratio[np.minimum(count, len(ratio) - 1)], 1.0)


@dataclass
class KatzModel:
    """What every task needs to score texts: totals, discounts, frequent words and pairs.

    ``words`` (sorted hashes), ``word_counts`` and ``backoff`` (log10 weight after the word) belong
    together, as do ``pairs`` (sorted pair ids) and ``gains`` (log10 of the pair's probability over that of
    backing off).  ``rest`` has all other words and pairs, as ``(id, n, score)``: a word's count, and by how
    much its unigram score and backoff weight exceed an unknown word's; or a pair's gain, with a count of 0.
    They are dealt out over ``buckets`` and packed.
    """

    tokens: int
    types: int
    ratio: np.ndarray
    unknown: float
    words: np.ndarray
    word_counts: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray
    rest: DataFrame | None = None

    @property
    def buckets(self) -> int:
        return self.tokens // BUCKET_TOKENS + 1

    def unigram(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of words with these counts; a count of 0 is any unknown word."""
        return np.log10(np.where(count > 0, discounted(count, self.ratio) / (self.tokens + 1), self.unknown))

    def additive(self, count: np.ndarray) -> np.ndarray:
        """The plain comparison: log10 of the add-0.1 estimate."""
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.types + 1)))


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, known)`` of keys in a sorted table."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def word_ids(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted hashes ``frequent``, or its hash marked as rare."""
    place, known = find(frequent, words)
    return np.where(known, place, words | RARE)


def pair_ids(context: np.ndarray, word: np.ndarray, frequent: int) -> np.ndarray:
    """One id for each pair of word ids; ``frequent`` is the number of frequent words."""
    mixed = mix(context.view(np.uint64) * np.uint64(3) + mix(word.view(np.uint64))).view(np.int64)
    return np.where((context >= 0) & (word >= 0), context * np.int64(frequent) + word, mixed | RARE)


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(token, first)``: each text's word hashes and END, and where each text begins."""
    n = len(words.start)
    token = np.full(n + words.n_texts, END)
    token[np.arange(n) + words.text] = words.hashes().view(np.int64)
    return token, words.first + np.arange(words.n_texts + 1)


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one of whole texts; the last token is END, which also stands before the first text."""
    return np.concatenate([tokens[-1:], tokens[:-1]])


def packed(values: np.ndarray) -> bytes:
    """The bytes of an array of numbers, few if the numbers are small or alike in their high bytes."""
    values = np.ascontiguousarray(values)
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers that ``packed`` wrote."""
    size = np.dtype(kind).itemsize
    raw = pa.decompress(data, n * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, n).T).view(kind).ravel()


def unpacked_column(rows: pa.Table, column: str, kind: type, rising: bool = False) -> np.ndarray:
    """All numbers of a packed column, one row after the other; ``rising`` ones were packed as differences."""
    parts = [unpacked(data, n, kind) for data, n in zip(rows[column].to_pylist(), rows["size"].to_pylist())]
    if rising:
        parts = [part.cumsum() for part in parts]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def token_parts(column: pa.Array) -> Iterator[tuple[int, int, Iterator[tuple[int, Words]]]]:
    """``(from, to, parts)`` for runs of whole texts; each part is ``(first text, words)``, counted from the run's start."""
    for begin, to, _, _ in runs(column, RUN_BYTES):
        yield begin, to, ((at, words) for at, _, words in word_runs(column.slice(begin, to - begin), run_bytes=PART_BYTES))


def grouped(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, starts)``: places of ids in rising order, and where in it each different id begins."""
    order = np.argsort(ids)  # np.unique would use a stable sort, which is slower
    ids = ids[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(len(ids), 1), bool), ids[1:] != ids[:-1]]))


def by_bucket(ids: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(bucket, places)`` of ids dealt out by their hash; the places are in the order of the ids."""
    order = np.argsort(ids)
    bucket = (mix(ids[order].view(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    dealt = np.argsort(bucket, kind="stable")
    order, bucket = order[dealt], bucket[dealt]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    if len(ids):
        yield from zip(bucket[starts].tolist(), np.split(order, starts[1:]))


def word_count_table(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in a one-column frame of texts, END included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, parts in token_parts(batch.column(0)):
                counts = np.unique(np.concatenate([tokens_of(words)[0] for _, words in parts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in counts], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_count_table(texts: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """``(context, word, n)`` for all neighbours, as ids by the sorted array ``frequent``.

    Each run of texts sends every pair once, packed with the others of its bucket.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    size = len(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, parts in token_parts(batch.column(0)):
                token = np.concatenate([word_ids(shared.value, tokens_of(words)[0]) for _, words in parts])
                context = before(token)
                ids = pair_ids(context, token, size)
                order, starts = grouped(ids)
                n, first = np.diff(starts, append=len(order)), order[starts]
                ids, context, token = ids[first], context[first], token[first]
                rows = [(b, len(at), packed(np.diff(context[at], prepend=0)), packed(token[at]), packed(n[at]))
                        for b, at in by_bucket(ids, buckets)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "size", "context", "word", "n"])

    def add(bucket: pa.Table) -> pa.Table:
        context, word, n = (unpacked_column(bucket, c, np.int64, rising=c == "context") for c in ("context", "word", "n"))
        order, starts = grouped(pair_ids(context, word, size))
        first = order[starts]
        return pa.table([context[first], word[first], np.add.reduceat(n[order], starts)], names=["context", "word", "n"])

    return (texts.mapInArrow(run, "bucket long, size long, context binary, word binary, n binary")
            .groupBy("bucket").applyInArrow(add, "context long, word long, n long"))


def _count_of_counts(table: DataFrame) -> dict[int, int]:
    rows = table.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    return {row[0]: row[1] for row in rows}


def _discounted(n: Column, ratio: np.ndarray) -> Column:
    ratios = F.array(*(F.lit(float(r)) for r in ratio))
    return n * F.when(n <= DISCOUNTED, F.element_at(ratios, F.least(n, F.lit(DISCOUNTED)).cast("int") + 1)).otherwise(1.0)


def _with_word(pairs: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Join ``words`` to the word ids in a column; the frequent ones, a bounded number, are broadcast."""
    words = words.withColumnRenamed("id", column)
    frequent = F.col(column) >= 0
    return (pairs.where(frequent).join(F.broadcast(words.where(frequent)), column)
            .unionByName(pairs.where(~frequent).join(words.where(~frequent).hint("merge"), column)))


def fit(texts: DataFrame, frequent_word: float = FREQUENT_WORD,
        frequent_pair: float = FREQUENT_PAIR) -> tuple[KatzModel, DataFrame]:
    """The model of a one-column frame of texts, and its full table of word counts."""
    table = materialize(word_count_table(texts), "word-counts")
    tokens, types = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    of_words = _count_of_counts(table)
    ratio = good_turing(of_words)
    freed = sum((1 - ratio[r]) * r * of_words.get(r, 0) for r in range(1, DISCOUNTED + 1))
    frequent = F.col("n") >= frequent_word * tokens
    top = table.where(frequent).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    model = KatzModel(tokens, types, ratio, (freed + 1) / (tokens + 1), words, n, np.zeros(len(words)),
                      np.zeros(0, np.int64), np.zeros(0))
    numbered = texts.sparkSession.createDataFrame(pa.table({"id": np.arange(len(words)), "n": n}), "id long, n long")
    rare = table.where(~frequent).select(F.col("word").bitwiseOR(F.lit(int(RARE))).alias("id"), "n")
    _add_pairs(model, texts, numbered.unionByName(rare), frequent_pair * tokens)
    return model, table


def _add_pairs(model: KatzModel, texts: DataFrame, words: DataFrame, least: float) -> None:
    """Fill in the backoff weights, pairs and ``rest``; ``words`` has the id and count of every word."""
    pairs = materialize(pair_count_table(texts, model.words, model.buckets), "pair-counts")
    ratio = good_turing(_count_of_counts(pairs))
    unigram = _discounted(F.col("n"), model.ratio) / F.lit(float(model.tokens + 1))
    seen = (_with_word(pairs.withColumnRenamed("n", "times"), "word", words.select("id", unigram.alias("lower")))
            .groupBy(F.col("context").alias("id")).agg(F.sum(_discounted(F.col("times"), ratio)).alias("kept"), F.sum("lower").alias("lower")))
    backoff = F.log10((1 - F.col("kept") / (F.col("n") + 1)) / (1 - F.col("lower")))
    words = materialize(words.join(seen.hint("merge"), "id")
                        .select("id", "n", F.log10(unigram).alias("unigram"), backoff.alias("backoff")), "backoff-weights")
    top = words.where("id >= 0").select("id", "backoff").toArrow()
    model.backoff[top["id"].to_numpy()] = top["backoff"].to_numpy()

    shared = texts.sparkSession.sparkContext.broadcast(model)

    def of_frequent(batch: pa.RecordBatch) -> pa.RecordBatch:
        m = shared.value
        context, word, n = (column.to_numpy() for column in batch.columns)
        gain = np.log10(discounted(n, ratio) / (m.word_counts[context] + 1)) - m.backoff[context] - m.unigram(m.word_counts[word])
        return _gain_rows(pair_ids(context, word, len(m.words)), gain)

    def of_others(batch: pa.RecordBatch) -> pa.RecordBatch:
        context, word, gain = (column.to_numpy() for column in batch.columns)
        return _gain_rows(pair_ids(context, word, len(shared.value.words)), gain)

    def gains(some: DataFrame, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """What ``then`` makes of the rows ``(id, n, score)`` of some pairs; one Python process per task does both."""
        both = (F.col("context") >= 0) & (F.col("word") >= 0)
        rare = _with_word(some.where(~both).withColumnRenamed("n", "times"), "word", words.select("id", "unigram"))
        rare = _with_word(rare, "context", words.select("id", "n", "backoff"))
        gain = F.log10(_discounted(F.col("times"), ratio) / (F.col("n") + 1)) - F.col("backoff") - F.col("unigram")
        return (some.where(both).select("context", "word", "n").mapInArrow(lambda batches: then(map(of_frequent, batches)), schema)
                .unionByName(rare.select("context", "word", gain.alias("score")).mapInArrow(lambda batches: then(map(of_others, batches)), schema)))

    top = gains(pairs.where(F.col("n") >= least), iter, "id long, n long, score double").toArrow()
    order = np.argsort(top["id"].to_numpy())
    model.pairs, model.gains = top["id"].to_numpy()[order], top["score"].to_numpy()[order]
    pack, schema = partial(_pack_rest, buckets=model.buckets), "bucket long, size long, ids binary, counts binary, scores binary"
    rare_words = words.where("id < 0").select("id", "n", (F.col("unigram") + F.col("backoff") - math.log10(model.unknown)).alias("score"))
    rest = rare_words.mapInArrow(pack, schema).unionByName(gains(pairs.where(F.col("n") < least), pack, schema))
    model.rest = materialize(rest, "rare-words-and-pairs", keep=True)


def _gain_rows(ids: np.ndarray, gain: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.zeros(len(ids), np.int64)), pa.array(gain)], names=["id", "n", "score"])


def _pack_rest(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, n, score)`` to ``(bucket, size, ids, counts, scores)``: packed arrays in the order of their ids."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(map(len, held)) >= PACK_ROWS):
            table, held = pa.Table.from_batches(held), []
            ids, n, score = (table[c].to_numpy() for c in ("id", "n", "score"))
            score = score.astype(np.float32)
            rows = [(b, len(at), packed(np.diff(ids[at], prepend=0)), packed(n[at]), packed(score[at]))
                    for b, at in by_bucket(ids, buckets)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "size", "ids", "counts", "scores"])


def _answer(asked: pa.Table, rest: pa.Table) -> pa.Table:
    """Look up one bucket: what the ids that a run of texts asks for add to the sums of each of its texts."""
    ids = unpacked_column(rest, "ids", np.int64, rising=True)
    order = np.argsort(ids)
    ids, counts, scores = ids[order], unpacked_column(rest, "counts", np.int64)[order], unpacked_column(rest, "scores", np.float32)[order]
    questions = asked.filter(pc.is_valid(asked["ids"]))
    rows = []
    for run, size, wanted, texts in zip(*(questions[c].to_pylist() for c in ("run", "size", "ids", "texts"))):
        place, known = find(ids, unpacked(wanted, size, np.int64).cumsum())
        place, texts = place[known], unpacked(texts, size, np.int32)[known]
        n, found = counts[place], np.flatnonzero(np.bincount(texts)).astype(np.int32)
        sums = [np.bincount(texts, v)[found] for v in (n > 0, np.log10(n / 0.1 + 1), scores[place])]
        rows.append((run, len(found), packed(found), *map(packed, sums)))
    answers = pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, [pa.int64()] * 2 + [pa.binary()] * 4)],
                       names=["run", "size", "texts", *SUMS])
    own = asked.filter(pc.is_valid(asked["own"])).select(["run", "own"])
    return pa.concat_tables([own, answers], promote_options="default")


def _add_up(run: pa.Table) -> pa.Table:
    """The rows of one run of texts, with all answers added to their sums."""
    own = pa.Table.from_struct_array(run["own"].drop_null().combine_chunks().flatten())
    sums = {c: own[c].to_numpy().astype(np.float64) for c in SUMS}
    for row in run.filter(pc.is_valid(run["texts"])).select(["size", "texts", *SUMS]).to_pylist():
        texts = unpacked(row["texts"], row["size"], np.int32)
        for c in SUMS:
            sums[c][texts] += unpacked(row[c], row["size"], np.float64)
    return pa.table([own["doc_id"], own["n_tokens"], sums["n_known"].astype(np.int64), sums["base_score"], sums["score"]],
                    names=["doc_id", "n_tokens", *SUMS])


def katz_scores(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text",
                frequent_word: float = FREQUENT_WORD, frequent_pair: float = FREQUENT_PAIR) -> DataFrame:
    """Score every text by a model of the texts for which ``train`` is true.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_tokens`` (words split at ASCII white space with
    A-Z in lower case, and one end), ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (add-0.1 unigrams) and ``score`` (this model), both as log10 probabilities.  Null and
    empty texts consist of the end alone; rows with repeated or null ids are scored one by one.  The result
    is stored; tables in between are deleted.
    """
    with scratch_tables(docs.sparkSession):
        with scratch_tables(docs.sparkSession):
            model, _ = fit(docs.where(train).select(text), frequent_word, frequent_pair)
        return materialize(_scores(docs.select(doc_id, text), model), "language-model-scores", keep=True)


def _scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score the texts in the second column of ``docs``, whose first one has their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, rest=None))
    columns = f"doc_id {docs.schema[0].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    own_type = f"array<struct<{columns.replace(' ', ':').replace(',:', ',')}>>"
    buckets = model.buckets

    def score_part(at: int, words: Words) -> tuple[np.ndarray, ...]:
        """The tokens and sums of each text, and the ids to look up with the texts that ask for them."""
        m = shared.value
        token, first = tokens_of(words)
        word = word_ids(m.words, token)
        pair = pair_ids(before(word), word, len(m.words))
        frequent, (place, seen) = word >= 0, find(m.pairs, pair)
        # Words that are not frequent count as unknown until they are looked up.
        count = np.zeros(len(token), np.int64)
        count[frequent] = m.word_counts[word[frequent]]
        base, score = m.additive(count), m.unigram(count)
        score[frequent] += m.backoff[word[frequent]]
        score[seen] += m.gains[place[seen]]
        sums = (np.add.reduceat(v, first[:-1]) for v in (frequent.astype(np.int64), base, score))
        text = np.repeat(np.arange(at, at + words.n_texts, dtype=np.int32), np.diff(first))
        return (np.diff(first), *sums, np.concatenate([word[~frequent], pair[~seen]]), np.concatenate([text[~frequent], text[~seen]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin, to, parts in token_parts(batch.column(1)):
                *sums, asked, text = map(np.concatenate, zip(*(score_part(*part) for part in parts)))
                n = to - begin
                texts = pa.StructArray.from_arrays([batch.column(0).slice(begin, n), *map(pa.array, sums)],
                                                   names=["doc_id", "n_tokens", *SUMS])
                rows = [(b, len(at), packed(np.diff(asked[at], prepend=0)), packed(text[at])) for b, at in by_bucket(asked, buckets)]
                # The texts' own row goes along with one of the questions' buckets.
                bucket, size, ids, of = zip((number % buckets, n, None, None), *rows)
                own = pa.ListArray.from_arrays(pa.array([0] + [n] * len(bucket), pa.int32()), texts,
                                               mask=pa.array([False] + [True] * len(rows)))
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(bucket)), pa.array(bucket), pa.array(size),
                                                  pa.array(ids, pa.binary()), pa.array(of, pa.binary()), own],
                                                 names=["run", "bucket", "size", "ids", "texts", "own"])
                number += 1

    asked = docs.mapInArrow(run, f"run long, bucket long, size long, ids binary, texts binary, own {own_type}")
    answers = asked.groupBy("bucket").cogroup(model.rest.groupBy("bucket")).applyInArrow(
        _answer, f"run long, own {own_type}, size long, texts binary, n_known binary, base_score binary, score binary")
    return (answers.groupBy("run").applyInArrow(_add_up, columns)
            .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
