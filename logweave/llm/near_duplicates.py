"""Near-duplicate groups by MinHash: one-permutation signatures, banded buckets, star-shaped candidates.

Documents whose signatures agree in a whole band share a bucket.  A bucket proposes only the pairs of one
document, its centre, with the others, so the number of pairs grows with its size and not with the square.
The centre is the document that shares the most buckets with others: edited copies resemble their original
more than each other.  Pairs are confirmed on the full shingle sets.  Documents that still share a bucket
with another component are dealt into finer buckets by fresh hashes, each with a star of its own.

Exact copies are joined before by a hash of their shingle set and take no part in the buckets, so a group
of copies of any size costs one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.shingles import band_keys, one_permutation_signatures, reseeded, shingle_sets
from logweave.llm.words import mix, word_runs
from logweave.operators.graph import connected_components
from logweave.session import materialize, scratch_tables

#: Bands and signature columns in each: a pair with similarity 0.75 shares a bucket with probability 0.9999.
BANDS, ROWS = 48, 6
#: Bands and columns of the finer buckets: a pair with similarity 0.75 shares one with probability 0.999.
FINE_BANDS, FINE_ROWS = 120, 10
#: Least similarity of linked documents, in percent.
PERCENT = 75


def sketches(docs: DataFrame, doc_id: str, text: str, bands_of: int = BANDS, rows: int = ROWS, seed: int = 0) -> DataFrame:
    """``(doc_id, n_shingles, copy_key, bands)`` of every row; equal shingle sets have equal copy keys.

    Each ``seed`` gives bands of its own.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, to, words in word_runs(batch.column(1)):
                hashes, first = shingle_sets(words)
                drawn, begin_of = reseeded(hashes, first, seed)
                bands = band_keys(one_permutation_signatures(drawn, begin_of, bands_of * rows), rows).view(np.int64)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                key = mix(total[first[1:]] - total[first[:-1]]).view(np.int64)
                offsets = pa.array(np.arange(to - begin + 1, dtype=np.int32) * bands_of)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, to - begin), pa.array(np.diff(first)), pa.array(key),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))],
                    names=["doc_id", "n_shingles", "copy_key", "bands"])

    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, copy_key long, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``(a, b)`` whose texts in ``(doc_id, text)`` have a Jaccard similarity of ``percent`` or more."""
    id_type = pairs.schema["a"].dataType.simpleString()

    def sets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        coded, out = pc.dictionary_encode(column), []
        for _, _, words in word_runs(coded.dictionary):
            hashes, first = shingle_sets(words)
            out.extend(np.split(hashes, first[1:-1]))
        return out, coded.indices.to_numpy(zero_copy_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, i), (right, j) = sets(batch.column(2)), sets(batch.column(3))
            keep = []
            for x, y in zip(i, j):
                one, two = left[x], right[y]
                both = np.concatenate([one, two])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # The ids grow with the corpus, so the join is planned as a shuffle at any size.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    found = materialize(texts.join(wanted, "doc_id", "left_semi"), "candidate-texts")
    both = (pairs.join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
            .join(found.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a"))
    return both.select("a", "b", "a_text", "b_text").mapInArrow(run, f"a {id_type}, b {id_type}").distinct()


def rare_shingle_pairs(texts: DataFrame, groups: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs ``(a, b)`` of different components in ``(doc_id, text)`` that share one of their rarest shingles.

    Of texts with a similarity of ``percent`` or more, each has a shared shingle among its rarest ones, as
    many as it could lack and one more.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, to, words in word_runs(batch.column(1)):
                hashes, first = shingle_sets(words)
                n = np.diff(first)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                of = np.repeat(np.arange(to - begin), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, to - begin).take(pa.array(of)), pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)[of]),
                     pa.array(n[of]), pa.array(hashes.view(np.int64))], names=["doc_id", "copy_key", "n", "shingle"])

    # Rows that share an id may have different texts, which the key tells apart.
    sets = materialize(texts.mapInArrow(run, f"doc_id {id_type}, copy_key long, n long, shingle long").distinct(), "shingles")
    common = sets.groupBy("shingle").agg(F.count("*").alias("times"))
    place = F.row_number().over(Window.partitionBy("doc_id", "copy_key").orderBy("times", "shingle"))
    rarest = (sets.join(common, "shingle").withColumn("place", place)
              .where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("times") > 1))
              .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("shingle", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    rarest = materialize(rarest, "rarest-shingles")
    one, two = rarest.alias("one"), rarest.alias("two")
    return (one.join(two, "shingle")
            .where((F.col("one.doc_id") < F.col("two.doc_id")) & (F.col("one.component") != F.col("two.component"))
                   & (100 * F.least("one.n", "two.n") >= percent * F.greatest("one.n", "two.n")))
            .select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")).distinct())


def shared_buckets(members: DataFrame) -> DataFrame:
    """``(band, doc_id, n, size)``: the members of all buckets with two or more."""
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(members.join(sizes, "band"), "buckets")


def star_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each bucket's centre with its other members, from ``shared_buckets``.

    ``n`` is the number of shingles; pairs whose sizes differ too much to be alike are left out.
    """
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    centre = (shared.join(met, "doc_id").groupBy("band")
              .agg(F.min(F.struct(-F.col("met"), "doc_id", "n")).alias("c")).select("band", "c.doc_id", "c.n").toDF("band", "centre", "centre_n"))
    alike = 100 * F.least("n", "centre_n") >= PERCENT * F.greatest("n", "centre_n")
    return (shared.join(centre, "band").where((F.col("doc_id") != F.col("centre")) & alike)
            .select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fine_rounds: int = 1,
                    exact: bool = False) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when 75 % or more of their united five-word shingles are shared (words split at
    ASCII white space, A-Z in lower case; a text of fewer words is one shingle).  ``component_id`` is the
    smallest id that a document reaches over links, itself included, and ``kept`` marks that document.
    Null and empty texts have no shingles and no links.  Rows that share an id are one document; rows
    without an id have no component and are kept.  ``fine_rounds`` is how often documents that share a bucket
    with another component are dealt into fresh, finer buckets.  ``exact`` also compares the documents that share a rare
    shingle with another component, which misses no link, but whose cost can grow with the square of a
    family of related texts.  The result is stored; tables in between are deleted.
    """
    with scratch_tables(docs.sparkSession):
        texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        sketch = materialize(sketches(texts, "doc_id", "text"), "sketches")
        filled = sketch.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        first = filled.groupBy("copy_key", "n_shingles").agg(F.min("doc_id").alias("first"))
        # Links of copies to the first of them; the join is on a hot key for large groups, which is split.
        links = materialize(filled.select("doc_id", "copy_key", "n_shingles").join(first, ["copy_key", "n_shingles"])
                            .where(F.col("doc_id") != F.col("first"))
                            .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), "copies")
        members = (filled.join(first.select("copy_key", F.col("first").alias("doc_id")), ["copy_key", "doc_id"], "left_semi")
                   .select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")))
        shared = shared_buckets(members)
        # Whole texts are shuffled once; all comparisons read the few that share a bucket.
        near = materialize(texts.join(shared.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "near-texts")
        links = links.unionByName(materialize(similar_pairs(materialize(star_pairs(shared), "pairs"), near), "links"))
        groups = connected_components(links, src="a", dst="b")
        for seed in range(1, fine_rounds + 1):
            of = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
            part = F.coalesce("doc_id_group", "doc_id")
            left = shared.select("band", "doc_id").join(of("doc_id"), "doc_id", "left")
            mixed = left.groupBy("band").agg(F.min(part).alias("least"), F.max(part).alias("most")).where("least < most")
            open_ones = materialize(left.join(mixed, "band", "left_semi").select("doc_id").distinct(), "uncompared")
            fresh = sketches(near.join(open_ones.hint("merge"), "doc_id", "left_semi"), "doc_id", "text", FINE_BANDS, FINE_ROWS, seed)
            shared = shared_buckets(materialize(fresh.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")), "members"))
            pairs = (star_pairs(shared).join(of("a"), "a", "left").join(of("b"), "b", "left")
                     .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b"))
            new = materialize(similar_pairs(materialize(pairs, "pairs"), near), "links")
            if new.isEmpty():
                break
            links = links.unionByName(new)
            groups = connected_components(links, src="a", dst="b")
        if exact:
            pairs = rare_shingle_pairs(texts, groups)
            new = materialize(similar_pairs(materialize(pairs, "pairs"), texts), "links")
            groups = connected_components(links.unionByName(new), src="a", dst="b")
        found = (sketch.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                 .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
                 .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
        return materialize(found, "near-duplicates", keep=True)
