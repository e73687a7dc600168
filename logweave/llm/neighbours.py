"""Exact search for the vectors with the highest inner product: a Voronoi join of queries and data.

A few vectors serve as pivots, and every vector joins the group of its nearest pivot.  A group is summed up by
its size, its radius and the distances of the vectors closest to the pivot.  From these, each query gets a score
that enough vectors are sure to reach, and for each group a score that none of its vectors can exceed.  The query
is sent only to the groups that may hold one of its best vectors, and each group solves its queries by itself.
Large groups are split, so a task holds a bounded number of vectors even if most of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ranking import top_per_group
from logweave.session import materialize, scratch_tables

#: Most pivots, and with them groups.
PIVOTS = 64
#: Most vectors, and most queries, that a task compares at a time, on average.
BLOCK = 20_000
#: Components are rounded down to this part of one.
SCALE = 1024


def whole_numbers(column: pa.Array | pa.ChunkedArray, width: int, scale: int = SCALE) -> np.ndarray:
    """One row of ``width`` whole numbers, as doubles, for each list; missing places are zero."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_matches(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
                 pivots: int = PIVOTS, block: int = BLOCK, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row, the ``k`` other rows with the highest scores.

    The score is the inner product of the vectors after each component is multiplied by ``scale`` and rounded
    down; it must fit 64 bits.  Ties go to the smaller id.  Vectors that are null or hold null or non-finite
    components take no part, and a shorter vector counts as filled up with zeros.  Rows that share an id are
    answered and listed one by one.  Without queries there are no rows.  The result is stored.
    """
    spark = vectors.sparkSession
    with scratch_tables(spark):
        size = F.size(vector)
        finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = vectors.where(F.col(vector).isNotNull() & finite).select(
            F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"), size.alias("width"))
        rows = materialize(rows, "vectors")
        width, queries = rows.agg(F.max("width"), F.count_if("is_query")).first()
        chosen = rows.select("row", "vector").orderBy(F.xxhash64("row"), "row").limit(pivots).toArrow()
        centres = whole_numbers(chosen["vector"], width or 0, scale) if len(chosen) else np.zeros((0, 0))

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = whole_numbers(batch.column(2), width, scale)
                squares = (centres ** 2).sum(axis=1) - 2 * x @ centres.T
                nearest = squares.argmin(axis=1)
                away = np.sqrt(((x - centres[nearest]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(away)],
                                                 names=["row", "vec_id", "vector", "is_query", "group", "away"])

        types = {name: rows.schema[name].dataType.simpleString() for name in ("vec_id", "vector")}
        grouped = rows.drop("width").mapInArrow(
            assign, f"row long, vec_id {types['vec_id']}, vector {types['vector']}, is_query boolean, group int, away double")
        grouped = materialize(grouped, "groups")
        # One more than k, as a query may be among the vectors closest to a pivot.
        closest = top_per_group(grouped.select("group", "away"), ["group"], [F.asc("away")], k + 1)
        summary = (grouped.groupBy("group").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
                   .join(closest.groupBy("group").agg(F.collect_list("away").alias("closest")), "group").toArrow())
        groups, n = summary["group"].to_numpy(), summary["n"].to_numpy()
        radius, near = summary["radius"].to_numpy(), summary["closest"].to_pylist()
        blocks = np.maximum(-(-n // block), 1)
        query_blocks = max(-(-(queries or 0) // block), 1)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            owner = np.repeat(np.arange(len(groups)), [len(d) for d in near])
            reach = np.array([d for distances in near for d in distances])
            for batch in batches:
                q = whole_numbers(batch.column(2), width, scale)
                length, middle = np.sqrt((q ** 2).sum(axis=1))[:, None], q @ centres[groups].T
                sure = middle[:, owner] - length * reach
                least = -np.partition(-sure, k, axis=1)[:, k] if sure.shape[1] > k else np.full(len(q), -np.inf)
                slack = 1e-9 * (np.abs(middle) + length * radius + 1)
                query, group = np.nonzero(middle + length * radius + slack >= least[:, None])
                copies = blocks[group]  # one for each part of the group
                part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                query, group = np.repeat(query, copies), np.repeat(group, copies)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(query)) for c in batch.columns[:3]), pa.array(groups[group]), pa.array(part)],
                    names=["row", "vec_id", "vector", "group", "part"])

        places = "group int, part long"
        asked = (grouped.where("is_query").select("row", "vec_id", "vector")
                 .mapInArrow(send, f"row long, vec_id {types['vec_id']}, vector {types['vector']}, {places}")
                 .withColumn("queries", F.pmod(F.xxhash64("row"), F.lit(query_blocks))))
        parts = F.element_at(F.create_map(*(F.lit(int(v)) for pair in zip(groups, blocks) for v in pair)), F.col("group")) if len(groups) else F.lit(1)
        data = (grouped.select("row", "vec_id", "vector", "group", F.pmod(F.xxhash64("row"), parts).alias("part"))
                .withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))))

        def solve(some: pa.Table, these: pa.Table) -> pa.Table:
            these = these.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            found: list[tuple[np.ndarray, ...]] = []
            if some.num_rows and these.num_rows:
                x, rows_of = whole_numbers(these["vector"], width, scale), these["row"].to_numpy()
                q, own = whole_numbers(some["vector"], width, scale), some["row"].to_numpy()
                step = max(1, (4 << 20) // len(x))
                for begin in range(0, len(q), step):
                    score = _products(q[begin:begin + step], x)
                    other = own[begin:begin + step, None] != rows_of
                    lowest = np.iinfo(np.int64).min
                    kept = np.where(other, score, lowest)
                    bar = np.partition(kept, -k, axis=1)[:, -k] if kept.shape[1] > k else np.full(len(kept), lowest)
                    query, at = np.nonzero((kept >= bar[:, None]) & other)
                    # Places ascend by id, so among equal scores the smaller ids come first.
                    order = np.lexsort((at, -score[query, at], query))
                    query, at = query[order], at[order]
                    place = np.arange(len(query)) - np.searchsorted(query, query)
                    query, at = query[place < k], at[place < k]
                    found.append((query + begin, at, score[query, at]))
            query, at, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            return pa.table({"query": some["row"].take(pa.array(query)), "query_id": some["vec_id"].take(pa.array(query)),
                             "vec_id": these["vec_id"].take(pa.array(at)), "score": pa.array(score)})

        key = ["group", "part", "queries"]
        found = asked.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(
            solve, f"query long, query_id {types['vec_id']}, vec_id {types['vec_id']}, score long")
        best = top_per_group(found, ["query"], [F.desc("score"), F.asc_nulls_last("vec_id")], k, rank_col="rank")
        return materialize(best.select("query_id", "rank", "vec_id", "score"), "best-matches", keep=True)
