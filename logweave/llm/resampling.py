"""Quality selection by importance resampling.

Two generative models, bags of hashed words and word pairs, describe the target text and the raw corpus.
The logarithm of their ratio says how much likelier a document is as target text.  Adding Gumbel noise to
these weights and keeping the largest draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import Words, mix, word_runs
from logweave.session import materialize

#: Hash buckets of each model.
BUCKETS = 1 << 16
#: Part of the documents that is drawn.
SHARE = 0.8
#: A document weighs as much as this many of its average words and pairs, so that length does not decide.
SPAN = 50
#: Largest number of keys that are sorted in one place to find the last document drawn.
EXACT = 10_000


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` of every word and of every pair of neighbours."""
    h = words.hashes()
    pair = words.text[1:] == words.text[:-1]
    both = mix(h[:-1] * np.uint64(3) + h[1:])[pair]
    code = np.concatenate([h, both]) % np.uint64(BUCKETS)
    return np.concatenate([words.text, words.text[1:][pair]]), code.astype(np.int64)


def bucket_model(texts: DataFrame) -> np.ndarray:
    """Smoothed log-probabilities of the buckets over a one-column frame of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, words in word_runs(batch.column(0)):
                total += np.bincount(_buckets(words)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = np.ones(BUCKETS)
    table = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[table["bucket"].to_numpy()] += table["n"].to_numpy()
    return np.log(counts / counts.sum())


def nth_largest(values: DataFrame, column: str, n: int) -> float:
    """The n-th largest value, by counting in ever narrower ranges instead of sorting all of them."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width == 0 or low + width == low or inside.count() <= EXACT:
            top = inside.orderBy(F.desc(column)).limit(EXACT).collect() if width else []
            return top[min(n, len(top)) - 1][column] if top else low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("place")
        ranges = inside.groupBy(place).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(ranges.collect(), reverse=True):
            if n <= row["n"]:
                low, high = row["low"], row["high"]
                break
            n -= row["n"]


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
             share: float = SHARE, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, draw, selected)`` for every row of ``docs``; ``target`` has one column of texts.

    ``log_weight`` is the log ratio of the two models over ``SPAN`` average words and pairs, ``draw`` adds the
    noise, and ``selected`` marks the ``share`` with the largest draws.  Null and empty texts weigh 0.  The
    noise depends on id, text and seed alone, so equal rows are drawn together and runs repeat.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(bucket_model(target) - bucket_model(docs.select(text)))

    def weigh(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, _, words in word_runs(column):
            owner, bucket = _buckets(words)
            n = np.bincount(owner, minlength=words.n_texts)
            out.append(SPAN * np.bincount(owner, ratio.value[bucket], words.n_texts) / np.maximum(n, 1))
        return pa.array(np.concatenate(out))

    weight: Column = F.arrow_udf(weigh, "double").asNondeterministic()(text)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = materialize(docs.select(F.col(doc_id).alias("doc_id"), weight.alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise"))
                        .select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw")), "draws")
    n = round(share * drawn.count())
    least = nth_largest(drawn, "draw", n) if n else float("inf")
    return drawn.withColumn("selected", F.col("draw") >= least)
