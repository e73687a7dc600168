"""Merkle manifest of a dataset: every row gets a proof that it belongs to the published root.

Each group of rows has a tree of its own, whose roots are the leaves of one tree above.  Rows are put in
order once and cut into blocks of at most ``FANOUT ** BLOCK_LEVELS`` leaves, which single tasks hash.  The
blocks then learn their upper proofs by a butterfly exchange: in each round, runs of ``FANOUT`` subtrees swap
their roots, and every block hashes its own ancestor, as all blocks below that ancestor do.  After the last
round each block holds the root and its whole path to it, so nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.ranking import with_row_index
from logweave.session import materialize, scratch_tables

FANOUT = 3
#: Levels of a tree that one task hashes; a block has at most 6,561 leaves.
BLOCK_LEVELS = 8
#: The siblings before and after a node on one level, as joined digests.
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256, in hexadecimal, of the fields as texts with their UTF-8 lengths, so that no two rows look alike."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof from the leaf's siblings to those below the root, joined."""
    return F.array_join(F.transform(proof, lambda at: F.concat(at["left"], at["right"])), "")


def exchange(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Butterfly exchange of subtree roots ``(tree, place, size, node)``, place 0 to size - 1 in each tree.

    Returns the same rows with ``node`` as the root of the tree and ``path``, the siblings on the way up.
    In a round, the holders of a node at equal offsets form a group of at most ``fanout`` members.  The last
    node of a level may have fewer holders than its siblings; each of them then answers for several offsets.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    state, step = nodes.withColumn("path", F.array().cast(PATH)), 1
    while step < most:
        at, offset = F.floor(F.col("place") / step), F.col("place") % step
        last = F.floor((F.col("size") - 1) / step)
        holders = F.when((at == last) & (F.col("size") > step), F.col("size") - last * step).otherwise(F.lit(step))
        sent = (state.withColumns({"at": at, "offset": offset, "holders": holders})
                .withColumn("slot", F.explode(F.sequence(F.col("offset"), F.lit(step - 1).cast("long"), F.col("holders").cast("long")))))
        run = (Window.partitionBy("tree", F.floor(F.col("at") / fanout), "slot").orderBy("at")
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        own = (F.col("at") % fanout).cast("int")
        met = sent.withColumn("run", F.collect_list("node").over(run)).where(F.col("slot") == F.col("offset"))
        level = F.struct(F.array_join(F.slice("run", F.lit(1), own), "").alias("left"),
                         F.array_join(F.slice("run", own + 2, F.lit(fanout)), "").alias("right"))
        open_tree = F.col("size") > step
        state = met.select("tree", "place", "size",
                           F.when(open_tree, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("node")).alias("node"),
                           F.when(open_tree, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"))
        step *= fanout
    return state


def _levels(leaves: list[str], whole: bool, fanout: int, most: int) -> list[list[str]]:
    """The nodes of each level of a block; a tree that is ``whole`` in one block ends with its root."""
    levels = [leaves]
    while len(levels) <= most and not (whole and len(levels[-1]) == 1):
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)])
    return levels


def merkle_manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id",
                    fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(row, subroot, root, proof)`` for every row of a frame of leaf digests and other short columns.

    ``row`` holds the row's own columns, so no name can clash.  Leaves of a group ascend by ``order``, nulls
    first, and equal ones by digest; every ``fanout`` consecutive nodes (the last run may have fewer, even
    one) are hashed together until one remains, the ``subroot``.  The subroots, ordered by group with null
    first, give the ``root`` in the same way.  ``proof`` lists the siblings level by level from the leaf to
    the root; ``fold`` follows it.  Repeated rows are leaves of their own.  An empty frame gives no rows.  The
    result is stored.
    """
    size = fanout ** block_levels
    with scratch_tables(rows.sparkSession):
        named = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("leaf"))
        leaves = with_row_index(materialize(named, "leaves"), ["group", "order", "leaf"], "index").drop("order")
        trees = leaves.groupBy("group").agg(F.min("index").alias("tree"), F.count("*").alias("n"))
        trees = materialize(with_row_index(trees, ["tree"], "rank"), "trees")
        of_group = trees.select(F.col("group").alias("tree_group"), "tree", "n")
        placed = leaves.join(of_group, F.col("group").eqNullSafe(F.col("tree_group")))
        at = F.col("index") - F.col("tree")
        placed = placed.select("row", "leaf", "tree", at.alias("at"), F.floor(at / size).alias("place"), F.ceil(F.col("n") / size).alias("size"))

        def block_root(block: pa.Table) -> pa.Table:
            block = block.sort_by("at")
            top = _levels(block["leaf"].to_pylist(), block["size"][0].as_py() == 1, fanout, block_levels)[-1][0]
            return block.select(["tree", "place", "size"]).slice(0, 1).append_column("node", pa.array([top]))

        roots = (placed.select("tree", "place", "size", "at", "leaf").groupBy("tree", "place")
                 .applyInArrow(block_root, "tree long, place long, size long, node string"))
        blocks = materialize(exchange(materialize(roots, "block-roots"), fanout), "blocks")
        subroots = blocks.where("place = 0").select("tree", F.col("node").alias("subroot"))
        tops = subroots.join(trees.select("tree", "rank"), "tree")
        top = exchange(materialize(tops.select(F.lit(0).cast("long").alias("tree"), F.col("rank").cast("long").alias("place"),
                                               F.lit(trees.count()).cast("long").alias("size"), F.col("subroot").alias("node")),
                                   "subroots"), fanout)
        above = trees.join(top.select(F.col("place").alias("rank"), F.col("node").alias("root"), F.col("path").alias("above")), "rank")
        uppers = (blocks.join(above.select("tree", "root", "above"), "tree")
                  .select("tree", "place", F.col("node").alias("subroot"), "root", F.concat("path", "above").alias("path")))
        row_type = placed.schema["row"].dataType.simpleString()

        def proofs(block: pa.Table, upper: pa.Table) -> pa.Table:
            block = block.sort_by("at")
            levels = _levels(block["leaf"].to_pylist(), block["size"][0].as_py() == 1, fanout, block_levels)[:-1]
            left = [["".join(nodes[i - i % fanout:i]) for i in range(len(nodes))] for nodes in levels]
            right = [["".join(nodes[i + 1:i - i % fanout + fanout]) for i in range(len(nodes))] for nodes in levels]
            rest = upper["path"][0].as_py()
            ends = ([step["left"] for step in rest], [step["right"] for step in rest])
            n, sides = block.num_rows, []
            for side, end in zip((left, right), ends):
                flat = []
                for i in range(n):
                    for nodes in side:
                        flat.append(nodes[i])
                        i //= fanout
                    flat += end
                sides.append(pa.array(flat, pa.string()))
            depth = len(levels) + len(rest)
            steps = pa.StructArray.from_arrays(sides, names=["left", "right"])
            offsets = pa.array(range(0, (n + 1) * depth, depth) if depth else [0] * (n + 1), pa.int32())
            same = lambda name: pa.array([upper[name][0].as_py()] * n, pa.string())
            return pa.table({"row": block["row"], "subroot": same("subroot"), "root": same("root"),
                             "proof": pa.ListArray.from_arrays(offsets, steps)})

        found = (placed.groupBy("tree", "place").cogroup(uppers.groupBy("tree", "place"))
                 .applyInArrow(proofs, f"row {row_type}, subroot string, root string, proof {PATH}"))
        return materialize(found, "manifest", keep=True)
