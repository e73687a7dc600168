"""Identity graph: components against a union-find over the same edges."""

from pathlib import Path

from pyspark.sql import functions as F

from logweave.operators.graph import component_members, connected_components
from logweave.plans import adlog
from logweave.session import checkpoint_dir, materialize, scratch_tables


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_matchunion_find(spark, data_dir):
    edges = [(r.src, r.dst) for r in adlog.identity_edges(spark, data_dir).collect()]
    got = {r.id: r.component for r in adlog.connected_components(spark, data_dir).collect()}
    nodes = {n for e in edges for n in e if n is not None} | set(got)
    assert got == union_find([e for e in edges if None not in e], nodes)


def test_components_of_made_up_graph(spark):
    # a made-up chain, a star around a hub, an isolated vertex and a self-loop
    edges = spark.createDataFrame(
        [("d", "c"), ("c", "b"), ("b", "a"), ("h", "x1"), ("h", "x2"), ("h", "x3"), ("x3", "y"), ("s", "s")],
        "src string, dst string")
    vertices = spark.createDataFrame([("lonely",), ("a",)], "id string")
    comps = {r.id: r.component for r in connected_components(edges, vertices).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "h": "h", "x1": "h", "x2": "h", "x3": "h",
                     "y": "h", "s": "s", "lonely": "lonely"}
    members = {r.component: (list(r.members), r.size) for r in component_members(
        connected_components(edges, vertices)).collect()}
    assert members["h"] == (["h", "x1", "x2", "x3", "y"], 5)


def test_primary_id_is_first_of_all_ids(spark, data_dir):
    primary = adlog.user_primary_id(spark, data_dir)
    every = adlog.user_all_ids(spark, data_dir)
    # repeated session ids are possible, so compare per-row pairs as multisets
    a = sorted((r.sessionid, r.user_id) for r in primary.collect())
    b = sorted((r.sessionid, r.ids[0]) for r in every.collect())
    assert a == b
    assert every.where(F.size("ids") == 0).count() == 0


def test_tables_of_the_rounds_are_deleted(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    found = connected_components(edges)
    assert [p.name.split("-")[0] for p in set(folder.iterdir()) - before] == ["components"]
    with scratch_tables(spark):
        inner = materialize(found, "inner")
        outer = materialize(inner, "outer", keep=True)
    assert outer.count() == 3
    assert {p.name.split("-")[0] for p in set(folder.iterdir()) - before} == {"components", "outer"}
