"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards, labels every byte position with a language
distribution, and a document's probabilities are the mean over all its positions.  It is trained here by
backpropagation through time on a bounded sample of labelled rows.  Within a task, equal words are
evaluated once and weighted by how often each document uses them; that changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.words import lowest_hashes, Words, column_bytes, split, word_runs

#: Units in each direction.
HIDDEN = 12
#: Bytes that are read as one sequence; longer words are cut.
SEQUENCE = 24
#: Labelled rows of each language, and words of each row, in the training sample.
SAMPLE_ROWS, SAMPLE_WORDS = 400, 60
STEPS, BATCH = 400, 256
#: The answer for texts without a letter.
UNDETERMINED = "und"

#: Bytes that are not part of a word: everything in ASCII but the letters.
NOT_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


class ByteTagger:
    """Two gated recurrent layers, one in each direction, under a softmax at every position.

    ``forward`` and ``backward`` hold input weights for each byte, recurrent weights and the bias of the
    candidate's recurrent part; gates are ordered update, reset, candidate.
    """

    def __init__(self, n_labels: int, hidden: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {}
        for way in ("f", "b"):
            self.p[way + "x"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.p[way + "h"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
        self.p["out"] = rng.normal(0, 0.3, (2 * hidden, n_labels)).astype(np.float32)
        self.p["bias"] = np.zeros(n_labels, np.float32)

    def _read(self, way: str, symbols: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step for rows of ``symbols``; a masked step leaves the state alone."""
        h, n = np.zeros((len(symbols), self.hidden), np.float32), self.hidden
        x, u = self.p[way + "x"], self.p[way + "h"]
        states = np.empty((symbols.shape[1], len(symbols), n), np.float32)
        for t in range(symbols.shape[1]):
            a, r = x[symbols[:, t]], h @ u
            gates = 0.5 * np.tanh(0.5 * (a[:, :2 * n] + r[:, :2 * n])) + 0.5
            z, reset = gates[:, :n], gates[:, n:]
            c = np.tanh(a[:, 2 * n:] + reset * r[:, 2 * n:])
            live = mask[:, t, None]
            if keep is not None:
                keep.append((h, z, reset, c, r[:, 2 * n:], live))
            h = h + live * z * (c - h)
            states[t] = h
        return states

    def probabilities(self, symbols: np.ndarray, lengths: np.ndarray, keep=None) -> tuple[np.ndarray, np.ndarray]:
        """``(distribution, states)`` at every position; rows hold ``lengths`` bytes each."""
        steps = np.arange(symbols.shape[1])
        mask = (steps < lengths[:, None]).astype(np.float32)
        turned = np.where(mask > 0, lengths[:, None] - 1 - steps, steps)
        rows = np.arange(len(symbols))[:, None]
        forward = self._read("f", symbols, mask, keep and keep["f"])
        backward = self._read("b", symbols[rows, turned], mask, keep and keep["b"])
        states = np.concatenate([forward.transpose(1, 0, 2), backward[turned, rows]], axis=2)
        logits = states @ self.p["out"] + self.p["bias"]
        e = np.exp(logits - logits.max(axis=2, keepdims=True))
        return e / e.sum(axis=2, keepdims=True), states

    def gradients(self, symbols: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        keep = {"f": [None], "b": [None]}  # a first entry, as an empty list would count as false
        p, states = self.probabilities(symbols, lengths, keep)
        steps, rows, n = np.arange(symbols.shape[1]), np.arange(len(symbols))[:, None], self.hidden
        mask = (steps < lengths[:, None]).astype(np.float32)
        d = p.copy()
        d[rows, steps, labels[:, None]] -= 1
        d *= (mask / mask.sum())[:, :, None]
        g = {"out": np.einsum("mth,mtl->hl", states, d), "bias": d.sum(axis=(0, 1))}
        d = d @ self.p["out"].T
        turned = np.where(mask > 0, lengths[:, None] - 1 - steps, steps)
        for way, order, part in (("f", np.broadcast_to(steps, turned.shape), d[:, :, :n]), ("b", turned, d[:, :, n:])):
            seen, part = symbols[rows, order], part[rows, order]
            gx, gh = np.zeros_like(self.p[way + "x"]), np.zeros_like(self.p[way + "h"])
            dh = np.zeros((len(symbols), n), np.float32)
            for t in steps[::-1]:
                h, z, reset, c, r, live = keep[way][t + 1]
                dh = dh + part[:, t]
                dc = dh * live * z * (1 - c * c)
                dz = dh * live * (c - h) * z * (1 - z)
                dr = dc * r * reset * (1 - reset)
                inner = np.concatenate([dz, dr, dc * reset], axis=1)
                np.add.at(gx, seen[:, t], np.concatenate([dz, dr, dc], axis=1))
                gh += h.T @ inner
                dh = dh * (1 - live * z) + inner @ self.p[way + "h"].T
            g[way + "x"], g[way + "h"] = gx, gh
        return g

    def fit(self, symbols: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int, batch: int,
            rate: float = 0.01) -> None:
        """Adam over random batches, with a falling step size."""
        rng = np.random.default_rng(1)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(1, steps + 1):
            pick = rng.integers(0, len(symbols), batch)
            width = int(lengths[pick].max())
            for k, g in self.gradients(symbols[pick, :width], lengths[pick], labels[pick]).items():
                m[k] += 0.1 * (g - m[k])
                s[k] += 0.01 * (g * g - s[k])
                self.p[k] -= rate * (1 - 0.9 * i / steps) * (m[k] / (1 - 0.9 ** i)) / (np.sqrt(s[k] / (1 - 0.99 ** i)) + 1e-8)


def sequences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, lengths, word)``: the words' bytes in rows of at most ``SEQUENCE``."""
    size = words.end - words.start
    parts = np.maximum(1, -(-size // SEQUENCE))
    word = np.repeat(np.arange(len(size)), parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = words.start[word] + part * SEQUENCE
    lengths = np.minimum(words.end[word] - begin, SEQUENCE)
    padded = np.concatenate([words.data, np.zeros(SEQUENCE, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, SEQUENCE)[begin], lengths, word


def train_tagger(docs: DataFrame, train: Column, text: str, lang: str) -> tuple[ByteTagger, list[str]]:
    """A network and its languages, from a bounded sample of the rows for which ``train`` is true."""
    # A hash of the text picks the rows, so that the sample is the same in every run.
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    known = (docs.where(train).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
             .where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    rows = (known.join(known.groupBy("lang").agg(F.count("*").alias("n")), "lang")
            .where(lowest_hashes("text", SAMPLE_ROWS, F.col("n")))
            .withColumn("row", F.row_number().over(pick)).where(F.col("row") <= SAMPLE_ROWS)
            .select("lang", F.array_join(F.slice(F.shuffle(F.split("text", r"\s+"), 7), 1, SAMPLE_WORDS), " ").alias("text"))
            .orderBy("lang", "text").toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    tagger = ByteTagger(max(1, len(names)), HIDDEN)
    words = split(*column_bytes(rows["text"]), NOT_LETTER, lower=True)
    if len(words.start) and len(names) > 1:
        label = np.array([names.index(x) for x in rows["lang"].to_pylist()])
        symbols, lengths, word = sequences(words)
        labels = label[words.text[word]]
        # Every language weighs the same.
        share = np.bincount(labels, minlength=len(names))
        even = np.random.default_rng(2).choice(len(labels), 60_000, p=1 / share[labels] / (share > 0).sum())
        tagger.fit(symbols[even], lengths[even], labels[even], STEPS, BATCH)
    return tagger, names


def word_evidence(tagger: ByteTagger, words: Words, block: int = 4096) -> np.ndarray:
    """The sum of the label distributions over the positions of each word."""
    symbols, lengths, word = sequences(words)
    out = np.zeros((len(words.start), len(tagger.p["bias"])))
    by_length = np.argsort(lengths, kind="stable")
    for at in range(0, len(by_length), block):
        rows = by_length[at:at + block]
        width = int(lengths[rows[-1]])
        p, _ = tagger.probabilities(symbols[rows, :width], lengths[rows])
        p *= (np.arange(width) < lengths[rows, None])[:, :, None]
        np.add.at(out, word[rows], p.sum(axis=1))
    return out


def identify_language(docs: DataFrame, train: Column, text: str = "text", lang: str = "lang") -> Column:
    """A struct of ``lang`` and ``score`` (its probability) for each whole text.

    The network learns from rows of ``docs`` for which ``train`` is true and ``lang`` is known.  Texts that
    are null, empty or without a letter are ``und`` with score 0, as is every text when nothing is labelled.
    """
    tagger, names = train_tagger(docs, train, text, lang)
    shared = docs.sparkSession.sparkContext.broadcast((tagger, names))

    def predict(column: pa.Array) -> pa.Array:
        net, labels = shared.value
        answers, scores = [], []
        for _, _, words in word_runs(column, NOT_LETTER, run_bytes=16 << 20):
            _, one, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
            distinct = Words(words.data, words.text_start, words.start[one], words.end[one], words.text[one], words.first)
            evidence = word_evidence(net, distinct)
            total = np.stack([np.bincount(words.text, evidence[same, k], words.n_texts) for k in range(len(net.p["bias"]))], axis=1)
            size = np.bincount(words.text, words.end - words.start, words.n_texts)
            ascii_letter = np.concatenate([[0], np.cumsum((words.data < 0x80) & ~NOT_LETTER[words.data])])[words.text_start]
            for i, best in enumerate(total.argmax(axis=1).tolist()):
                known = bool(labels) and size[i] > 0 and (
                    ascii_letter[i + 1] > ascii_letter[i]
                    or any(map(str.isalpha, words.data[words.text_start[i]:words.text_start[i + 1]].tobytes().decode())))
                answers.append(labels[best] if known else UNDETERMINED)
                scores.append(min(1.0, float(total[i, best] / size[i])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(answers, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(text)
