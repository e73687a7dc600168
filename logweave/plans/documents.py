"""Queries over the document corpus: word statistics, postings, search and keyed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import documents as D
from logweave.operators import search as S
from logweave.operators import text as X
from logweave.session import materialize, scratch_path
from logweave.sources import sinks
from logweave.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts, most frequent first, also stored as ``word,cnt`` text lines below ``folder``."""
    counts = materialize(X.word_count(_docs(spark, data_dir)), "word-counts")
    # Rows read back from several files come in any order, so the stored counts are sorted again.
    ordered = counts.orderBy(F.desc("cnt"))
    sinks.write_text(ordered, folder or scratch_path(spark, "word_count"), "%s,%d", ["word", "cnt"])
    return ordered


def max_words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.max_words(_docs(spark, data_dir))


def corpus_term_stats(spark: SparkSession, data_dir: str, term: str = "ment") -> DataFrame:
    return X.term_stats(_docs(spark, data_dir), term)


def threshold_counts(spark: SparkSession, data_dir: str, pivot: int = 1000) -> DataFrame:
    return X.compare_counts(_docs(spark, data_dir), "n_chars", pivot)


def doc_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.postings(_docs(spark, data_dir), ["text"])


def search_any_term(spark: SparkSession, data_dir: str, text: str = "queque tiontion 数据") -> DataFrame:
    return S.search_any(_docs(spark, data_dir), text, ["text"])


def search_term(spark: SparkSession, data_dir: str, term: str = "outre") -> DataFrame:
    return S.search_term(_docs(spark, data_dir), "text", term)


def search_wildcard(spark: SparkSession, data_dir: str, pattern: str = "ou?ent*") -> DataFrame:
    return S.search_wildcard(_docs(spark, data_dir), "text", pattern)


def search_fuzzy(spark: SparkSession, data_dir: str, term: str = "outer", edits: int = 2) -> DataFrame:
    return S.search_fuzzy(_docs(spark, data_dir), "text", term, edits)


def search_phrase_prefix(spark: SparkSession, data_dir: str, phrase: str = "of the th", slop: int = 1) -> DataFrame:
    return S.search_phrase(_docs(spark, data_dir), "text", phrase, slop)


def search_range(spark: SparkSession, data_dir: str, lo: int = 1000, hi: int = 2000) -> DataFrame:
    return S.search_range(_docs(spark, data_dir), "n_chars", lo, hi, inclusive=True)


def doc_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.get_documents(_docs(spark, data_dir), read_table(spark, data_dir, "labels")).select("doc_id", "text")


def doc_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delete_documents(_docs(spark, data_dir), read_table(spark, data_dir, "labels")).select("doc_id")


# Reference SQL (DuckDB dialect) stating what the corpus statistics and keyed reads return; the
# tests compare the Spark results with it.
_LINE_TOKENS = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
tokenised AS (
  SELECT line, CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM lines)
"""

WORD_COUNTS_SQL = _LINE_TOKENS + """
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM tokenised) GROUP BY word"""

MAX_WORDS_PER_LINE_SQL = _LINE_TOKENS + "SELECT CAST(max(len(toks)) AS INT) AS max_words FROM tokenised"

TERM_STATS_SQL = _LINE_TOKENS + """
SELECT count(*) AS lines, count(*) FILTER (WHERE contains(line, 'ment')) AS lines_with,
       (SELECT count(*) FROM (SELECT unnest(toks) AS t FROM tokenised) WHERE contains(t, 'ment')) AS tokens_with
FROM tokenised"""

THRESHOLD_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE n_chars < 1000) AS below, count(*) FILTER (WHERE n_chars = 1000) AS equal,
       count(*) FILTER (WHERE n_chars > 1000) AS above FROM documents"""

LENGTH_RANGE_SQL = "SELECT doc_id, n_chars FROM documents WHERE n_chars BETWEEN 1000 AND 2000"

LABELLED_DOCUMENTS_SQL = """
SELECT doc_id, text FROM documents WHERE doc_id IN (SELECT doc_id FROM labels)"""

UNLABELLED_DOCUMENT_IDS_SQL = """
SELECT doc_id FROM documents WHERE doc_id NOT IN (SELECT doc_id FROM labels WHERE doc_id IS NOT NULL)"""
