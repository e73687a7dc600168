"""Writers for results.  Every writer takes the destination path as an argument."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; by default fail if ``path`` exists so an ingest never clobbers data."""
    df.write.mode(mode).parquet(path)


def write_json_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """JSON lines, one folder (``<column>_folder=<value>``) per distinct value of the ``by`` columns.

    The columns themselves stay in the files: a folder name cannot tell an empty value from NULL.
    """
    folders = {f"{c}_folder": F.col(c) for c in by}
    df.withColumns(folders).write.mode(mode).partitionBy(*folders).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """CSV without a header."""
    df.write.mode(mode).option("header", "false").csv(path)


def write_text(df: DataFrame, path: str, fmt: str, cols: Sequence[str], mode: str = "errorifexists") -> None:
    """One formatted record per line, e.g. ``fmt='%s,%d'``."""
    df.select(F.format_string(fmt, *[F.col(c) for c in cols]).alias("value")).write.mode(mode).text(path)


def write_partitioned_sorted(df: DataFrame, path: str, key: str, order, mode: str = "errorifexists",
                             fmt: str = "json") -> None:
    """One folder per distinct ``key`` holding only its rows, each file sorted by ``order``.

    Rows are rebalanced by key, so that a key has few files while adaptive execution still splits the rows
    of a hot key over several tasks.
    """
    orders = order if isinstance(order, (list, tuple)) else [order]
    (df.hint("rebalance", key).sortWithinPartitions(key, *orders)
     .write.mode(mode).partitionBy(key).format(fmt).save(path))


def numbered_folders(spark: SparkSession, folder: str, name: str) -> dict[int, bool]:
    """The folders ``<name>=<number>`` in a folder by number, each with whether its write was finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = {}
    for status in files.listStatus(path):
        label, _, number = status.getPath().getName().partition("=")
        if label == name and number.isdigit():
            found[int(number)] = files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return dict(sorted(found.items()))


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the last finished version of a kept table; None if there is none."""
    finished = [n for n, done in numbered_folders(spark, folder, "version").items() if done]
    return f"{folder}/version={finished[-1]}" if finished else None


def publish_snapshot(spark: SparkSession, folder: str, rows: DataFrame,
                     merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Publish ``rows`` onto the table kept in ``folder`` and return the table's new state.

    The state is ``merge(current state, rows)``, or ``rows`` for a new table.  It is written as a version
    of its own, so readers of the version before are not disturbed, and a write that breaks off changes
    nothing: its folder stays unused.
    """
    last = latest_version(spark, folder)
    state = rows if last is None else merge(spark.read.parquet(last), rows)
    target = f"{folder}/version={max(numbered_folders(spark, folder, 'version'), default=-1) + 1}"
    state.write.parquet(target)
    return spark.read.parquet(target)
