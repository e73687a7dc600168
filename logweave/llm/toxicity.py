"""Toxicity scores that see through disguised spelling.

Words written with look-alike characters (``1d10t``), repeated letters (``idiiiot``) or spacing
(``i d i o t``) are treated as the output of a noisy channel: each observed character could stand for
several letters or for none.  A Viterbi search through that lattice under a character language model
restores the likeliest word.  The restored words join the text, and a logistic regression over character
strings, trained here on labelled rows, scores it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import lowest_hashes, PUNCTUATION, WHITE_SPACE, Words, mix, runs, split

#: Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Log-probabilities of the channel: a letter as itself, a look-alike, a mark put between letters, and a
#: look-alike that stands for no letter.
AS_IS, DISGUISED, INSERTED, IGNORED = -0.1, -1.0, -3.0, -14.0
#: Longest disguised word that is decoded as one.  Longer ones are decoded in parts of this size, each of which
#: starts in the middle of the one before, so every string of half the size lies whole in some part.
LATTICE = 64

#: Bytes of text that a task handles at once.
RUN = 1 << 20

#: Bytes in a feature string, and the number of hash buckets that features are counted in.
GRAM, BUCKETS = 5, 1 << 20
#: Features of the classifier, and labelled rows of each class that it is fitted on.
FEATURES, SAMPLE_ROWS = 512, 4000

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTER = np.array([97 <= b <= 122 for b in range(256)])
_MARK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_NEVER = -1e9


def _channel() -> np.ndarray:
    """``[observed byte, letter]`` log-probabilities; column 26 is "no letter"."""
    table = np.full((256, 27), _NEVER)
    table[np.arange(97, 123), np.arange(26)] = AS_IS
    table[_MARK, 26] = INSERTED
    for seen, letters in LOOK_ALIKES.items():
        table[ord(seen), 26] = IGNORED
        for letter in letters:
            table[ord(seen), ord(letter) - 97] = DISGUISED
    return table


CHANNEL = _channel()


def _plain_marks() -> np.ndarray:
    """What stands for each character up to U+FFFF: a space for punctuation and symbols, an apostrophe for those within words."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(0x80, 1 << 16):
        kind = unicodedata.category(chr(code))
        if kind == "Cf" or chr(code) in "\u2018\u2019\u201b\uff07":
            table[code] = ord("'")
        elif kind[0] in "PSZ":
            table[code] = ord(" ")
    return table


PLAIN_MARKS = _plain_marks()


def with_plain_marks(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with every byte of non-ASCII punctuation, symbols and emoji replaced by an ASCII mark."""
    out = data.copy()
    for lead, bits, size in ((0xC0, 0x1F, 2), (0xE0, 0x0F, 3)):
        at = np.flatnonzero((data[:len(data) - size + 1] & ~np.uint8(bits)) == lead) if len(data) >= size else np.zeros(0, np.int64)
        code = (data[at] & bits).astype(np.int64)
        for j in range(1, size):
            code = code << 6 | data[at + j] & 0x3F
        mark = PLAIN_MARKS[code]
        at, mark = at[mark > 0], mark[mark > 0]
        for j in range(size):
            out[at + j] = mark
    at = np.flatnonzero(data[:-3] == 0xF0)
    at = at[data[at + 1] == 0x9F]
    for j in range(4):
        out[at + j] = ord(" ")
    return out


def restore(observed: np.ndarray, lengths: np.ndarray, bigrams: np.ndarray) -> list[bytes]:
    """The likeliest letters behind rows of observed bytes (runs of one byte count as one or two letters).

    ``bigrams[a, b]`` is the log-probability of letter ``b`` after ``a``; letter 26 is the word's border.
    All rows take a step of the search together.
    """
    n, width = observed.shape
    best = np.full((n, 27), _NEVER)
    best[:, 26] = 0
    back = np.zeros((width, n, 27), np.int8)
    repeated = np.zeros((n, width), bool)
    repeated[:, 1:] = observed[:, 1:] == observed[:, :-1]
    for t in range(width):
        live = t < lengths
        emit = CHANNEL[observed[:, t]]
        letter, source = best[:, :1] + bigrams[0], np.zeros((n, 27), np.int8)
        for a in range(1, 27):
            step = best[:, a:a + 1] + bigrams[a]
            np.copyto(source, a, where=step > letter)
            np.maximum(letter, step, out=letter)
        letter += emit
        letter[:, 26] = _NEVER
        # No letter: a mark, or one more of a repeated character.
        silent = best + np.where(repeated[:, t], AS_IS, emit[:, 26])[:, None]
        skip = silent >= letter
        best = np.where(live[:, None], np.where(skip, silent, letter), best)
        back[t] = np.where(skip | ~live[:, None], -1, source)
    state = (best + bigrams[:, 26]).argmax(axis=1)
    out = np.zeros((n, width), np.uint8)
    for t in range(width - 1, -1, -1):
        came = back[t, np.arange(n), state]
        real = came >= 0
        out[real, t] = state[real] + 97
        state = np.where(real, came, state)
    return [row.tobytes().replace(b"\0", b"") for row in out]


def disguised_words(data: np.ndarray, words: Words) -> Iterator[tuple[int, bytes]]:
    """``(text, observed)`` for words in disguised spelling; ``data`` is in lower case, ``words`` are split at white space.

    These are ASCII words with a letter that also hold a look-alike or a mark between letters, or one letter
    three times in a row, and rows of three or more single letters, which are read as one word.
    """
    total = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    inside = lambda flags, a, b: (lambda c: c[b] - c[a])(total(flags))
    letter, mark = _LETTER[data], _MARK[data]
    # Marks at the edges are ordinary punctuation, but look-alike symbols next to the rest may belong to the word.
    core = split(data, words.text_start, PUNCTUATION, lower=False)
    begin = np.searchsorted(core.start, words.start)
    end = np.searchsorted(core.end, words.end, "right")
    has = end > begin
    a = np.where(has, core.start[np.minimum(begin, len(core.start) - 1)], words.start) if len(core.start) else words.start
    b = np.where(has, core.end[np.maximum(end - 1, 0)], words.start) if len(core.start) else words.start
    stand_in = np.zeros(256, bool)
    stand_in[[ord(c) for c in LOOK_ALIKES if not c.isdigit()]] = True
    if has.any():
        place = np.arange(len(data))
        # The last place up to each one without a look-alike symbol, and without an exclamation mark.
        other, no_call = (np.maximum.accumulate(np.where(flags, place, -1)) for flags in (~stand_in[data], data != ord("!")))
        following = np.append(np.flatnonzero(~stand_in[data]), len(data))
        before = np.where(a > 0, other[np.maximum(a, 1) - 1] + 1, 0)
        after = np.minimum(following[np.searchsorted(following, b)], words.end)
        after = np.maximum(b, no_call[np.maximum(after, 1) - 1] + 1)
        a, b = np.where(has, np.maximum(before, words.start), a), np.where(has, after, b)
    thrice = np.zeros(len(data), bool)
    thrice[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    odd = inside(~letter, a, b) + inside(thrice, a, np.maximum(a, b))
    plain = inside(data >= 0x80, words.start, words.end) == 0
    raw = data.tobytes()
    odd_ones = np.flatnonzero(has & plain & (odd > 0) & (inside(letter, a, b) > 0))
    for text, i, j in zip(words.text[odd_ones].tolist(), a[odd_ones].tolist(), b[odd_ones].tolist()):
        yield text, raw[i:j]
    single = has & (b - a == 1) & ((letter | (CHANNEL[data, :26] > _NEVER).any(axis=1))[np.minimum(a, len(data) - 1)] if len(data) else has)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
    rows = edge.reshape(-1, 2)
    for i, j in rows[rows[:, 1] - rows[:, 0] >= 3].tolist():
        while j - i >= 3:
            stop = i + int(np.searchsorted(words.text[i:j], words.text[i], "right"))
            if stop - i >= 3:
                yield int(words.text[i]), data[a[i:stop]].tobytes()
            i = stop


def _restored(data: np.ndarray, offsets: np.ndarray, bigrams: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray]:
    """``(text, bytes, offsets)`` of the restored words, each between spaces."""
    data = with_plain_marks(_LOWER[data])
    found = list(disguised_words(data, split(data, offsets, WHITE_SPACE, lower=False)))
    step = LATTICE // 2
    parts = [(t, w[i:i + LATTICE]) for t, w in found for i in range(0, max(1, len(w) - step), step)]
    known = sorted({w for _, w in parts}, key=len)
    answer = {}
    for at in range(0, len(known), 2048):
        block = known[at:at + 2048]
        lengths = np.array([len(w) for w in block])
        observed = np.frombuffer(b"".join(w.ljust(lengths[-1], b"\0") for w in block), np.uint8).reshape(len(block), -1)
        answer.update(zip(block, restore(observed, lengths, bigrams)))
    words = [b" " + answer[w] + b" " for _, w in parts]
    return (np.array([t for t, _ in parts], np.int64), b"".join(words),
            np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` of every string of ``GRAM`` bytes, with all marks turned into spaces."""
    lower = _LOWER[data]
    lower = np.where(_MARK[lower], np.uint8(32), lower)
    padded = np.concatenate([lower, np.zeros(8, np.uint8)])
    code = np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * GRAM) - 1)
    bucket = (mix(code) >> np.uint64(44)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = offsets[1:][text] - np.arange(len(data)) >= GRAM
    return text[whole], bucket[whole]


def present(data: np.ndarray, offsets: np.ndarray, bigrams: np.ndarray, chosen: np.ndarray | None) -> np.ndarray:
    """Sorted distinct ``text * BUCKETS + feature`` codes, of the features in ``chosen`` (-1: not a feature)."""
    owner, extra, extra_offsets = _restored(data, offsets, bigrams)
    text, bucket = _grams(data, offsets)
    more, more_bucket = _grams(np.frombuffer(extra, np.uint8), extra_offsets)
    text, bucket = np.concatenate([text, owner[more]]), np.concatenate([bucket, more_bucket])
    if chosen is not None:
        bucket = chosen[bucket]
        text, bucket = text[bucket >= 0], bucket[bucket >= 0]
    code = np.sort(text * BUCKETS + bucket)
    return code[np.diff(code, prepend=-1) > 0]


@dataclass
class ToxicityModel:
    bigrams: np.ndarray
    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        code = present(data, offsets, self.bigrams, self.chosen)
        total = np.bincount(code // BUCKETS, self.weights[code % BUCKETS], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-total))


def letter_bigrams(texts: DataFrame) -> np.ndarray:
    """The character language model: smoothed log-probabilities of a letter (or border) after another."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 27, np.int64)
        for batch in batches:
            for _, _, data, offsets in runs(batch.column(0), RUN):
                lower = _LOWER[data]
                code = np.where(_LETTER[lower], lower.astype(np.int64) - 97, 26)
                total += np.bincount(code[:-1] * 27 + code[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 * 27)), pa.array(total)], names=["pair", "n"])

    counts = np.zeros(27 * 27)
    for pair, n in texts.mapInArrow(count, "pair long, n long").groupBy("pair").sum("n").collect():
        counts[pair] = n
    counts = counts.reshape(27, 27) + 0.5
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _regress(x: np.ndarray, y: np.ndarray, steps: int = 1000, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum."""
    w, b, dw, db = np.zeros(x.shape[1], np.float32), 0.0, 0.0, 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ w + b))) - y
        dw = 0.9 * dw + x.T @ error / len(y) + penalty * w
        db = 0.9 * db + error.mean()
        w, b = (w - 0.5 * dw).astype(np.float32), b - 0.5 * db
    return w, float(b)


def lowest_rows(rows: DataFrame, n: dict[int, int], wanted: int = SAMPLE_ROWS) -> DataFrame:
    """``(text, y, hash)``: of each class, the ``wanted`` rows whose texts have the lowest hashes; ``n`` is the size of each class.

    The rows are picked by counts of their hashes, so texts stay where they are instead of being sorted in one task.
    """
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    low = [(F.col("y") == y) & lowest_hashes("text", wanted, F.lit(n.get(y, 0))) for y in (0, 1)]
    counts = hashed.where(low[0] | low[1]).groupBy("y", "hash").agg(F.count("*").alias("copies")).toArrow().sort_by("hash")
    whole, cut = F.lit(False), []
    for y in (0, 1):
        of_class = counts.filter(pc.equal(counts["y"], y))
        hashes, total = of_class["hash"].to_pylist(), np.cumsum([0, *of_class["copies"].to_pylist()])
        fit = int(np.searchsorted(total, wanted, "right")) - 1
        if fit:
            whole |= (F.col("y") == y) & (F.col("hash") <= hashes[fit - 1])
        if fit < len(hashes) and total[fit] < wanted:  # Only some copies of the next text fit in.
            cut.append(hashed.where((F.col("y") == y) & (F.col("hash") == hashes[fit])).limit(int(wanted - total[fit])))
    return reduce(DataFrame.unionByName, cut, hashed.where(whole))


def train_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit the scorer on rows with a 0/1 label.

    All labelled rows count towards the language model and the choice of features; the regression is fitted
    on at most ``SAMPLE_ROWS`` rows of each class.
    """
    rows = labelled.where(F.col(toxic).isNotNull()).select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("y"))
    bigrams = letter_bigrams(rows.select("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            y = batch.column(1).to_numpy()
            for at, _, data, offsets in runs(batch.column(0), RUN):
                code = present(data, offsets, bigrams, None)
                total += np.bincount(y[at + code // BUCKETS] * BUCKETS + code % BUCKETS, minlength=2 * BUCKETS).reshape(2, -1).astype(np.int32)
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c[some].astype(np.int64)) for c in total)], names=["bucket", "clean", "toxic"])

    n = dict(rows.groupBy("y").count().collect())
    clean, bad = max(1, n.get(0, 0)), max(1, n.get(1, 0))
    counted = (rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    # How much more often toxic texts hold the string, in standard errors.
    share = (F.col("clean") + F.col("toxic")) / (clean + bad)
    gain = (F.col("toxic") / bad - F.col("clean") / clean) / F.sqrt(share * (1 - share) + 1e-9)
    top = counted.orderBy(F.desc(gain), "bucket").limit(FEATURES).select("bucket").collect()
    chosen = np.full(BUCKETS, -1, np.int64)
    chosen[[r[0] for r in top]] = np.arange(len(top))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in runs(batch.column(0), RUN):
                code = present(data, offsets, bigrams, chosen)
                first = np.searchsorted(code // BUCKETS, np.arange(to - at + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(first), pa.array((code % BUCKETS).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, to - at) for i in (1, 2)), lists], names=["y", "hash", "f"])

    sample = lowest_rows(rows, n).mapInArrow(features, "y int, hash long, f array<int>").toArrow().sort_by([("y", "ascending"), ("hash", "ascending")])
    x, y = np.zeros((len(sample), max(1, len(top))), np.float32), sample["y"].to_numpy().astype(np.float32)
    lists = sample["f"].combine_chunks()
    x[np.repeat(np.arange(len(x)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    weights, bias = _regress(x, y) if 0 < y.sum() < len(y) else (np.zeros(x.shape[1]), -5.0)
    # The sample holds more toxic rows than the table does.
    if 0 < y.sum() < len(y):
        bias += float(np.log(bad / clean) - np.log(y.sum() / (len(y) - y.sum())))
    return ToxicityModel(bigrams, chosen, weights, bias)


def toxicity(text: Column | str, labelled: DataFrame) -> Column:
    """The probability that each whole text is toxic, learned from ``labelled`` (columns text and toxic).

    Null and empty texts get the score of a text without any known feature, as do all texts when only one
    class is labelled.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(train_toxicity(labelled))

    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.scores(data, offsets) for _, _, data, offsets in runs(column, RUN)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(score, "double").asNondeterministic()(text)
