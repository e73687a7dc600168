"""Per-group and global rankings.

``top_per_group`` is the one per-group top-k of the library.  A filter on ``row_number``,
``rank`` or ``dense_rank`` lets Spark insert a partial group limit before the shuffle, so each
task sends at most ``n`` rows (plus ties) per group and a hot group never arrives whole at one
task.  Ties under ``row_number`` are broken by explicit keys so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir, materialize

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], n: int,
                  method: str = "row_number", rank_col: str | None = None) -> DataFrame:
    """Rows whose ``method`` rank within ``group`` under ``order`` is at most ``n``.

    ``rank_col`` keeps the rank as a column (INT); otherwise it is dropped.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, _RANKERS[method]().over(window)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Global top ``n`` rows: planned as a per-task top-n followed by one small merge."""
    return df.orderBy(*order).limit(n)


def with_row_index(df: DataFrame, order: Sequence[str | Column], name: str = "row_index") -> DataFrame:
    """Add a gap-free 0-based position in ``order`` without a single-partition window.

    The frame is range-partitioned and sorted by ``order`` (a per-row tie key lets Spark split
    runs of equal keys across partitions), each row takes its position inside its sorted
    partition, and per-partition row counts -- one small row per partition -- give the offsets.
    The sorted frame is written once (positions carry their partition) so the counting pass and the numbering pass see the
    same partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tie = "_tie"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = keyed.orderBy(*cols, F.col(tie)).withColumn("_pos", F.monotonically_increasing_id())
    ordered = materialize(ordered, "row-index")
    part = F.shiftright(F.col("_pos"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    indexed = (ordered.withColumn("_part", part)
               .join(F.broadcast(offsets), "_part")
               .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + local))
    return indexed.drop("_part", "_offset", "_pos", tie)
