"""Connected components of an undirected graph, as iterated DataFrame joins.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) rewrite the edge set until every component is a star whose
centre is its smallest vertex.  Each step is one aggregate (the smallest neighbour of each
vertex, partially aggregated on the map side) and one join, so a vertex of huge degree -- a
junk device id shared by millions of events -- is never gathered into one task: the join side
with the hot key is split by adaptive skew handling while the other side holds one row per
vertex.  Every round is written once as Parquet into the cluster's checkpoint folder, which keeps the
lineage short and lets a lost executor be recovered from the last round instead of from the
input.  The number of rounds grows with the logarithm of the component size, not its
diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize, scratch_tables


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct undirected edges as ``(lo, hi)`` with ``lo < hi``; self-loops dropped."""
    return (edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"))
            .where(F.col("lo").isNotNull() & (F.col("lo") != F.col("hi")))
            .distinct())


def _smallest_lower_neighbour(edges: DataFrame) -> DataFrame:
    """``(node, m)``: the smallest neighbour below each vertex that has one."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest vertex of its closed neighbourhood."""
    m = _smallest_lower_neighbour(edges)
    joined = edges.join(m, edges["lo"] == m["node"], "left")
    new_lo = F.coalesce(F.col("m"), F.col("lo"))
    return (joined.select(new_lo.alias("lo"), F.col("hi"),
                          (new_lo != F.col("lo")).cast("int").alias("changed"))
            .groupBy("lo", "hi").agg(F.max("changed").alias("changed")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and all its lower neighbours to the smallest of them."""
    m = _smallest_lower_neighbour(edges)
    joined = edges.join(m, edges["hi"] == m["node"], "inner")
    moved = joined.select(
        F.explode(F.array(
            F.struct(F.col("m").alias("lo"), F.col("hi").alias("hi"),
                     (F.col("m") != F.col("lo")).cast("int").alias("changed")),
            F.struct(F.col("m").alias("lo"), F.col("lo").alias("hi"), F.lit(1).alias("changed")),
        )).alias("e")).select("e.*")
    return (moved.where(F.col("lo") != F.col("hi"))
            .groupBy("lo", "hi").agg(F.max("changed").alias("changed")))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex: str = "id") -> DataFrame:
    """``(id, component)`` for every vertex; the label is the smallest vertex of the component.

    Edge direction is ignored and vertices without edges label themselves.  ``vertices``
    (column ``vertex``) adds vertices without edges; every endpoint of ``edges`` (self-loops
    included) is a vertex either way.
    The edges are computed once, and the rounds go on until no edge changes.  The result is stored;
    the tables of the rounds are deleted.
    """
    with scratch_tables(edges.sparkSession):
        edges = materialize(edges.select(src, dst).distinct(), "cc-input")
        current = _canonical(edges, src, dst)
        while True:
            large = materialize(_large_star(current), "cc-large")
            small = materialize(_small_star(large.select("lo", "hi")), "cc-small")
            changes = (large.agg(F.coalesce(F.sum("changed"), F.lit(0))).first()[0]
                       + small.agg(F.coalesce(F.sum("changed"), F.lit(0))).first()[0])
            current = small.select("lo", "hi")
            if changes == 0:
                break

        labels = _smallest_lower_neighbour(current).select(F.col("node").alias("id"), F.col("m").alias("component"))
        ends = current.select(F.col("lo").alias("id")).unionByName(current.select(F.col("hi").alias("id")))
        ends = (ends.unionByName(edges.select(F.col(src).alias("id")))
                .unionByName(edges.select(F.col(dst).alias("id"))))
        if vertices is not None:
            ends = ends.unionByName(vertices.select(F.col(vertex).alias("id")))
        ids = ends.where(F.col("id").isNotNull()).distinct()
        found = ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        return materialize(found, "components", keep=True)


def component_sizes(components: DataFrame) -> DataFrame:
    """``(component, size)`` -- counted with partial aggregation, safe for giant components."""
    return components.groupBy("component").agg(F.count("*").alias("size"))


def component_members(components: DataFrame) -> DataFrame:
    """``(component, members, size)``: the sorted member ids of each component in one array.

    The array of a component is built in one task, so its size is bounded only by the largest
    component; ``component_sizes`` or the long ``(id, component)`` form scale without limit.
    """
    return (components.groupBy("component")
            .agg(F.array_sort(F.collect_list("id")).alias("members"), F.count("*").alias("size")))
