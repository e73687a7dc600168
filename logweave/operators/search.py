"""Document search as table jobs: postings, term, wildcard, fuzzy, phrase-prefix and range.

Tokens are maximal runs of Unicode letters or digits, lower-cased, except that every Han
character is a token by itself.  Each document is tokenised once into an array inside the scan
task; matching then runs as built-in array functions over that array, so searching needs no
shuffle of the token occurrences and no per-document pairs of positions.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import materialize


def tokens(text: Column) -> Column:
    """The lower-cased tokens of a text, in order.

    Every Han character is first set apart by spaces; the text is then split at runs of
    characters that are neither letters nor digits, and empty pieces (from leading or trailing
    separators) are dropped.  Two plain regular-expression passes replace a match-by-match
    extraction, which is several times slower on long texts.
    """
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{IsHan})", " $1 ")
    pieces = F.split(spaced, r"[^\p{L}\p{Nd}\p{IsHan}]+", -1)
    return F.transform(F.filter(pieces, lambda t: t != ""), lambda t: F.lower(t))


def query_tokens(text: str) -> list[str]:
    """Tokens of a short query string, by the rule for documents."""
    return SparkSession.active().range(1).select(tokens(F.lit(text))).first()[0]


def postings(docs: DataFrame, fields: Sequence[str] = ("text",), key: str = "doc_id") -> DataFrame:
    """``(term, doc_id, field, position)``: one row per token occurrence of each field."""
    parts = []
    for field in fields:
        parts.append(docs.select(F.col(key).alias("doc_id"), F.lit(field).alias("field"),
                                 F.posexplode(tokens(F.col(field))).alias("position", "term"))
                     .select("term", "doc_id", "field", F.col("position").cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _matching(docs: DataFrame, predicate: Column, key: str) -> DataFrame:
    return docs.where(F.coalesce(predicate, F.lit(False))).select(key)


def search_any(docs: DataFrame, text: str, fields: Sequence[str] = ("text",), key: str = "doc_id") -> DataFrame:
    """``(doc_id, hits)``: documents holding any token of ``text`` in any field; ``hits`` is the
    number of such documents.  The matching ids are stored once, then counted and returned."""
    wanted = tokens(F.lit(text))
    cond = F.lit(False)
    for field in fields:
        cond = cond | F.arrays_overlap(tokens(F.col(field)), wanted)
    matches = materialize(_matching(docs, cond, key).withColumnRenamed(key, "doc_id"), "matches")
    return matches.withColumn("hits", F.lit(matches.count()).cast("bigint"))


def search_term(docs: DataFrame, field: str, term: str, key: str = "doc_id") -> DataFrame:
    """Documents whose ``field`` holds the exact (lower-case) token ``term``."""
    return _matching(docs, F.array_contains(tokens(F.col(field)), term), key)


def wildcard_regex(pattern: str) -> str:
    """``?`` is one character, ``*`` any run; everything else matches itself; whole token."""
    out = []
    for ch in pattern:
        out.append("." if ch == "?" else ".*" if ch == "*" else re.escape(ch))
    return "^" + "".join(out) + r"\z"


def search_wildcard(docs: DataFrame, field: str, pattern: str, key: str = "doc_id") -> DataFrame:
    regex = wildcard_regex(pattern)
    return _matching(docs, F.exists(tokens(F.col(field)), lambda t: t.rlike(regex)), key)


def search_fuzzy(docs: DataFrame, field: str, term: str, edits: int = 2, key: str = "doc_id") -> DataFrame:
    """Documents with a token within ``edits`` insertions, deletions or substitutions of ``term``.

    A length test runs before the bounded edit distance, which stops early past ``edits``.
    """
    n = len(term)
    near = lambda t: ((F.abs(F.length(t) - n) <= edits)
                      & (F.levenshtein(t, F.lit(term), edits) >= 0))
    return _matching(docs, F.exists(tokens(F.col(field)), near), key)


def phrase_regex(words: Sequence[str], slop: int) -> str:
    """A Java regular expression over tokens joined by single spaces that matches the phrase
    in order, with at most ``slop`` skipped tokens in total and the last word as a prefix.

    Tokens hold only letters and digits, so a space always separates whole tokens.
    """
    gaps = [g for g in itertools.product(range(slop + 1), repeat=len(words) - 1) if sum(g) <= slop]
    quoted = [rf"\Q{w}\E" for w in words]
    options = []
    for g in gaps:
        body = quoted[0]
        for j, w in enumerate(quoted[1:]):
            body += " " + "[^ ]+ " * g[j] + w
        options.append(f"(?:^| ){body}")
    return "|".join(options)


def search_phrase(docs: DataFrame, field: str, phrase: str, slop: int = 1, key: str = "doc_id") -> DataFrame:
    """Documents with the phrase's tokens in order, the last one as a prefix, skipping at most
    ``slop`` tokens in total between them.

    The tokens are re-joined by single spaces and searched with one regular expression that
    lists every allowed spacing, so matching is a single linear scan inside generated code.
    """
    words = query_tokens(phrase)
    if not words:
        return docs.where(F.lit(False)).select(key)
    joined = F.array_join(tokens(F.col(field)), " ")
    return _matching(docs, joined.rlike(phrase_regex(words, slop)), key)


def search_range(docs: DataFrame, field: str, lo, hi, inclusive: bool = True, key: str = "doc_id") -> DataFrame:
    c = F.col(field)
    cond = (c >= lo) & (c <= hi) if inclusive else (c > lo) & (c < hi)
    return docs.where(cond).select(key, field)
