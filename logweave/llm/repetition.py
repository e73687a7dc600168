"""Quality rules: reject documents that are too short or repeat themselves.

A suffix array over a document's words and its longest-common-prefix values give every maximal
repeated word string.  Their spans are united, and a document is rejected when the united spans of
long repeats cover too much of it, or when one repeat is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.llm.suffixes import SuffixArray, covered
from logweave.llm.words import WHITE_SPACE, Words, runs, split

#: Shortest repeat, in words, that counts as copied text rather than a recurring phrase.
REPEAT_WORDS = 10
#: Largest part of a document that such repeats may cover.
MAX_COVERED = 0.3
#: Longest repeat, in words, that a document may hold.
MAX_REPEAT = 200
#: A document of fewer words is rejected.
MIN_WORDS = 50
#: A document is rejected if more than this part of its words lies in repeated three-word windows.
MAX_REPEAT_WORDS = 0.5

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "n_covered": "long", "longest_repeat": "long",
          "base_failed": "boolean", "kept": "boolean"}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NEWLINE = np.arange(256) == 10


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _within(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Symbols that are equal only for equal hashes of the same text."""
    bits = max(1, int(n_texts - 1).bit_length())
    if n_texts == 1:
        return hashes
    return (hashes >> np.uint64(bits)) | (text.astype(np.uint64) << np.uint64(64 - bits))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = split(data, offsets, _NEWLINE, lower=False)
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    text = lines.text[with_word]
    key = _within(text, lines.hashes()[with_word], lines.n_texts)
    _, one = np.unique(key, return_index=True)
    n = lines.n_texts
    return np.bincount(text, minlength=n) - np.bincount(text[one], minlength=n)


def repetition_measures(data: np.ndarray, offsets: np.ndarray, repeat_words: int) -> dict[str, np.ndarray]:
    """The measures of each text ``data[offsets[i]:offsets[i + 1]]``."""
    words = split(data, offsets, WHITE_SPACE, lower=False)
    n, n_texts = len(words.start), words.n_texts
    # One unique symbol after each text; the words of a text match only those of the same text.
    _, word_symbol = np.unique(_within(words.text, words.hashes(), n_texts), return_inverse=True)
    place = np.arange(n) + words.text
    symbols = np.arange(n + n_texts, dtype=np.int64) + n
    symbols[place] = word_symbol
    repeat = SuffixArray(symbols).longest_repeats()[place]

    def words_in(least: int) -> np.ndarray:
        at = np.flatnonzero(repeat >= least)
        return _per_text(covered(at, repeat[at], n), words.first)

    longest = np.zeros(n_texts, np.int64)
    np.maximum.at(longest, words.text, repeat)
    whole = _per_text((data & 0xC0) != 0x80, offsets)  # code points
    return {"n_words": words.counts(), "word_chars": whole - _per_text(WHITE_SPACE[data], offsets),
            "n_symbols": _per_text(_SYMBOL[data], offsets),
            "n_dup_lines": _repeated_lines(data, offsets, words), "n_repeat_words": words_in(3),
            "n_covered": words_in(repeat_words), "longest_repeat": longest}


def quality_rules(text: Column | str, repeat_words: int = REPEAT_WORDS, max_covered: float = MAX_COVERED,
                  max_repeat: int = MAX_REPEAT) -> Column:
    """A struct of measures and the verdict ``kept`` for a text column.

    Words are separated by ASCII white space and compared exactly.  ``n_repeat_words`` are the words
    in three-word windows that occur twice or more in the text; ``n_covered`` those in repeats of
    ``repeat_words`` words or more.  ``base_failed`` marks texts that are too short or consist mostly
    of repeated windows; ``kept`` is false for them and for texts whose repeats pass the limits.
    Null and empty texts have no words and are rejected.
    """
    fields = pa.struct([(name, pa.bool_() if kind == "boolean" else pa.int64())
                        for name, kind in FIELDS.items()])

    def measure(column: pa.Array) -> pa.Array:
        parts = [repetition_measures(data, offsets, repeat_words) for _, _, data, offsets in runs(column)]
        m = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64)
             for k in list(FIELDS)[:7]}
        n = m["n_words"]
        m["base_failed"] = (n < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEAT_WORDS * n)
        m["kept"] = ~m["base_failed"] & (m["n_covered"] <= max_covered * n) & (m["longest_repeat"] <= max_repeat)
        return pa.StructArray.from_arrays([pa.array(m[k]) for k in FIELDS], fields=list(fields))

    schema = "struct<" + ",".join(f"{k}:{v}" for k, v in FIELDS.items()) + ">"
    # Marked as not deterministic so that the optimizer never runs it a second time for a filter.
    return F.arrow_udf(measure, schema).asNondeterministic()(text)

