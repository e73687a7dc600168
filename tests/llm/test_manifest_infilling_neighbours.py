"""Manifest, infilling and vector search against plain versions, on small made-up rows."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import queries
from logweave.llm.infilling import fill_in_middle, restore
from logweave.llm.manifest import fold, merkle_manifest, siblings
from logweave.llm.neighbours import best_matches

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """``(root, paths)``: the root over some nodes, and for each node its siblings on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 3:place - place % 3 + 3]
            paths[i].append("".join(run[:place % 3] + run[place % 3 + 1:]))
            at[i] = place // 3
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ["".join(path) for path in paths]


def _plain_manifest(leaves):
    """``{id: (subroot, root, siblings)}`` of ``(source, id, leaf)``."""
    sources = sorted({s for s, _, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((i, leaf) for t, i, leaf in leaves if t == s) for s in sources}
    climbed = {s: _climb([leaf for _, leaf in trees[s]]) for s in sources}
    root, above = _climb([climbed[s][0] for s in sources])
    return {i: (climbed[s][0], root, path + top) for s, top in zip(sources, above)
            for (i, _), path in zip(trees[s], climbed[s][1])}


MIXED = [1, 28, 3, 100, 2, 9, 82]


@pytest.mark.parametrize("sizes,levels", [([1], 1), ([5, 1], 1), ([243, 4], 1), (MIXED, 1), (MIXED, 2), (MIXED, 8)])
def test_manifest_matches_a_plain_tree(spark, sizes, levels):
    names = [None, "", "b", "a", "ä", "B", "z"]
    leaves = [(names[s], 1000 * s + i, H(str(s), str(i))) for s, n in enumerate(sizes) for i in range(n)]
    frame = spark.createDataFrame(leaves, "source string, doc_id long, leaf string")
    got = merkle_manifest(frame, block_levels=levels).select(
        "row.doc_id", "subroot", "root", siblings(F.col("proof")).alias("path"), fold(F.col("row.leaf"), F.col("proof")).alias("folded"))
    rows = {r.doc_id: (r.subroot, r.root, r.path) for r in got.collect()}
    assert rows == _plain_manifest(leaves)
    assert got.where("folded <> root").isEmpty()


def test_manifest_of_no_and_of_repeated_rows(spark):
    schema = "source string, doc_id long, leaf string, root string"
    assert merkle_manifest(spark.createDataFrame([], schema)).collect() == []
    rows = merkle_manifest(spark.createDataFrame([(None, None, "x", "own"), (None, None, "x", "own")], schema)).collect()
    assert [(r.row.root, r.root) for r in rows] == [("own", H("x", "x"))] * 2


def test_manifest_query_finds_lost_line_feeds(spark, data_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {i: H(*map(text, (r.doc_id, r.source, r.lang, r.n_chars, r.text))) for i, r in docs.items()}
    want = _plain_manifest([(r.source, i, leaf[i]) for i, r in docs.items()])
    got = {r.doc_id: r for r in queries.dataset_manifest(spark, data_dir).collect()}
    assert got.keys() == docs.keys()
    for i, r in got.items():
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf[i], *want[i][:2], H(want[i][2]))
        harmed = zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (docs[i].text or "")
        assert r.verified == (r.folded_root == r.root) == (not harmed)


def _plain_example(key, text):
    h = [int(H(f"7:{key}")[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_matches_plain_splitting(spark, data_dir):
    odd = ["", None, "\n", "\n\n\n", "one line", "a\nb", "ä\n€𝄞\n\nx\n", "<P", "a<S>b\n", "\x0b\x8a\n" * 9, "\r\n" * 50, "é\n" * 2000 + "end", "x" * 100_000 + "\n<"]
    texts = [(i, t) for i, t in enumerate(odd * 4)] + [(None, "a\nb")]
    texts += [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    frame = spark.createDataFrame(texts, "key long, text string").coalesce(2)
    made = frame.select("key", "text", fill_in_middle("text", "key").alias("m"))
    rows = made.select("key", "text", "m.*", restore(F.col("m.output"), F.col("m.form")).alias("restored")).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_example("" if r.key is None else r.key, r.text)
        assert r.restored == (r.text or "")
    assert frame.limit(0).select(fill_in_middle("text", "key")).collect() == []


def _plain_search(vectors, k):
    usable = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in vectors
              if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, q in usable:
        if i % 10 == 0:
            score = sorted((-int(q[:min(len(q), len(x))] @ x[:min(len(q), len(x))]), j) for j, x in usable if j != i)
            out += [(i, place + 1, j, -s) for place, (s, j) in enumerate(score[:k])]
    return sorted(out)


@pytest.mark.parametrize("pivots,block", [(64, 20_000), (3, 7), (1, 1000)])
def test_search_matches_brute_force(spark, pivots, block):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6, 8))
    vectors = [(i, [float(x) for x in points[i % 6] * (3 if i % 6 else 1) + rng.normal(size=8) * (i % 3) * 0.05]) for i in range(150)]
    vectors += [(200 + i, vectors[0][1]) for i in range(40)]  # many copies, so ties
    vectors += [(300, None), (310, [None] * 8), (320, [float("nan")] * 8), (330, [float("inf")] * 8), (340, [1.0]), (350, [])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = best_matches(frame, F.col("vec_id") % 10 == 0, 10, pivots=pivots, block=block)
    assert sorted(map(tuple, got.collect())) == _plain_search(vectors, 10)


def test_search_of_few_vectors_and_large_numbers(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    assert best_matches(frame([]), F.col("vec_id") == 0).collect() == []
    got = best_matches(frame([(0, [1e6, 1.0], "x"), (1, [1e6, 1.0], "x"), (2, [-1.0, 0.0], None)]), F.col("vec_id") < 2).collect()
    big = 1024_000_000 ** 2 + 1024 ** 2
    assert sorted(map(tuple, got)) == [(0, 1, 1, big), (0, 2, 2, -1024 * 1024_000_000), (1, 1, 0, big), (1, 2, 2, -1024 * 1024_000_000)]


def test_search_query_on_the_tables(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    usable = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float)).astype(int)) for r in rows
              if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    want = []
    for i, q in usable:
        if i % 100 == 0:
            score = sorted((-int(q @ x), j) for j, x in usable if j != i)[:10]
            want += [(i, place + 1, j, -s) for place, (s, j) in enumerate(score)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, data_dir).collect())) == sorted(want)
