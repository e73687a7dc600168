"""Corpus statistics over text split into lines and single-space tokens.

A line's tokens follow the JVM ``split(" ")`` rule: trailing empty tokens are dropped, so an
empty line is one empty token and a line of only spaces has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (``line``) per ``\\n``-separated line of every text."""
    return docs.select(F.explode(F.split(F.col(text), "\n", -1)).alias("line"))


def line_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space, trailing empty tokens dropped."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, cnt)`` over all lines (case and punctuation kept)."""
    tokens = text_lines(docs, text).select(F.explode(line_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("cnt"))


def max_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row: the greatest token count of any line."""
    return text_lines(docs, text).agg(F.max(F.size(line_tokens(F.col("line")))).alias("max_words"))


def term_stats(docs: DataFrame, term: str, text: str = "text") -> DataFrame:
    """One row: ``lines``, ``lines_with`` the term (case-sensitive substring) and ``tokens_with`` it."""
    lines = text_lines(docs, text)
    tokens = line_tokens(F.col("line"))
    return lines.agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("line").contains(term)).alias("lines_with"),
        F.coalesce(F.sum(F.size(F.filter(tokens, lambda t: t.contains(term)))), F.lit(0))
        .cast("bigint").alias("tokens_with"))


def compare_counts(df: DataFrame, col: str, pivot) -> DataFrame:
    """One row: rows ``below``, ``equal`` to and ``above`` ``pivot`` (NULL counts in none)."""
    c = F.col(col)
    return df.agg(F.count_if(c < pivot).alias("below"), F.count_if(c == pivot).alias("equal"),
                  F.count_if(c > pivot).alias("above"))
