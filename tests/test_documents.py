"""Document statistics against SQL, and every search against a brute-force Python scan."""

import fnmatch

import pytest
import regex

from logweave.operators import search as S
from logweave.plans import documents
from logweave.sources.tables import read_table
from oracle import assert_same_rows

CASES = [
    (documents.word_count, documents.WORD_COUNTS_SQL),
    (documents.max_words_per_line, documents.MAX_WORDS_PER_LINE_SQL),
    (documents.corpus_term_stats, documents.TERM_STATS_SQL),
    (documents.threshold_counts, documents.THRESHOLD_COUNTS_SQL),
    (documents.search_range, documents.LENGTH_RANGE_SQL),
    (documents.doc_multi_get, documents.LABELLED_DOCUMENTS_SQL),
    (documents.doc_delete, documents.UNLABELLED_DOCUMENT_IDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_corpus_queries_match_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_word_count_is_ordered_over_several_files(spark, data_dir, tmp_path):
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")  # one task for each stored file
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = [r.cnt for r in documents.word_count(spark, data_dir, str(tmp_path / "out")).collect()]
        assert counts == sorted(counts, reverse=True)
        lines = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
        assert sorted(int(line.rpartition(",")[2]) for line in lines) == sorted(counts)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


_TOKEN = regex.compile(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{Nd}])+")


def _tokens(text):
    return [t.lower() for t in _TOKEN.findall(text or "")]


def _edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _phrase(toks, words, slop):
    n = len(words)
    for p in range(len(toks)):
        if toks[p] != words[0]:
            continue
        frontier = {(p, 0)}
        for j in range(1, n):
            nxt = set()
            for pos, used in frontier:
                for skip in range(slop - used + 1):
                    q = pos + 1 + skip
                    if q < len(toks) and (toks[q].startswith(words[j]) if j == n - 1 else toks[q] == words[j]):
                        nxt.add((q, used + skip))
            frontier = nxt
        if frontier:
            return True
    return False


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return {r.doc_id: _tokens(r.text) for r in read_table(spark, data_dir, "documents").collect()}


def _ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_tokens_match_python(spark, data_dir, corpus):
    docs = read_table(spark, data_dir, "documents")
    from pyspark.sql import functions as F
    got = {r.doc_id: list(r.t) for r in docs.select("doc_id", S.tokens(F.col("text")).alias("t")).collect()}
    assert got == corpus


def test_postings_match_python(spark, data_dir, corpus):
    want = sorted((t, d, "text", i) for d, toks in corpus.items() for i, t in enumerate(toks))
    got = sorted(tuple(r) for r in documents.doc_postings(spark, data_dir).collect())
    assert got == want


def test_search_term(spark, data_dir, corpus):
    assert _ids(documents.search_term(spark, data_dir)) == sorted(d for d, t in corpus.items() if "outre" in t)


def test_search_any_term(spark, data_dir, corpus):
    query = set(_tokens("queque tiontion 数据"))
    want = sorted(d for d, t in corpus.items() if query & set(t))
    rows = documents.search_any_term(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == want
    assert all(r.hits == len(want) for r in rows)


def test_search_wildcard(spark, data_dir, corpus):
    want = sorted(d for d, t in corpus.items() if any(fnmatch.fnmatchcase(x, "ou?ent*") for x in t))
    assert _ids(documents.search_wildcard(spark, data_dir)) == want


def test_search_fuzzy(spark, data_dir, corpus):
    want = sorted(d for d, t in corpus.items() if any(_edit_distance(x, "outer") <= 2 for x in set(t)))
    assert _ids(documents.search_fuzzy(spark, data_dir)) == want


def test_search_phrase_prefix(spark, data_dir, corpus):
    want = sorted(d for d, t in corpus.items() if _phrase(t, ["of", "the", "th"], 1))
    assert _ids(documents.search_phrase_prefix(spark, data_dir)) == want


def test_phrase_with_made_up_texts(spark):
    # made-up texts for the edge cases of spacing and prefixes
    docs = spark.createDataFrame(
        [(1, "Most of the things"), (2, "of a the thing"), (3, "of x y the then"), (4, "the of the"),
         (5, "of the"), (6, "OF THE THEORY"), (7, None), (8, ""), (9, "of the-th")],
        "doc_id bigint, text string")
    assert _ids(S.search_phrase(docs, "text", "of the th", 1)) == [1, 2, 6, 9]
