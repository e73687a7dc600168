"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and coalesces or splits
# shuffle partitions from runtime statistics (including skewed join keys), and a UTC session
# time zone makes date arithmetic independent of the machine the job runs on.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams that count every record once keep state on disk instead of in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "logweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    The location comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only when neither is set -- a local run or a test -- a private
    temporary folder is created and registered, so later checkpoints land in the same place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="logweave-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared checkpoint folder for one output of one run."""
    base = checkpoint_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


#: Paths from ``block_path`` in the open ``scratch_tables`` blocks, outermost first.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("scratch_tables", default=())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this block at its end, except kept ones.

    Whatever leaves the block must be stored with ``keep=True``, as other frames may still read
    the deleted tables.
    """
    made: list[str] = []
    token = _blocks.set((*_blocks.get(), made))
    try:
        yield
    finally:
        _blocks.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def block_path(spark: SparkSession, name: str, keep: bool = False) -> str:
    """A ``scratch_path`` that the innermost ``scratch_tables`` block deletes at its end, or with ``keep`` the one around it."""
    path = scratch_path(spark, name)
    blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if blocks:
        blocks[-1].append(path)
    return path


def materialize(df: DataFrame, name: str, keep: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame only once (a reliable
    RDD checkpoint of an unpersisted frame runs its plan a second time to write it), and the
    files survive the loss of any executor.  They stay until the innermost ``scratch_tables``
    block ends; with ``keep`` they outlive it and belong to the block around it, if there is one.
    The columns ``by`` become folders, so that a filter on them reads only its own files.
    The write's shuffle files are deleted as soon as it is done, not when the driver next collects garbage.
    """
    path = block_path(df.sparkSession, name, keep)
    with _setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.partitionBy(*by).parquet(path)
    reader = df.sparkSession.read.schema(df.schema) if by else df.sparkSession.read
    return reader.parquet(path).select(*df.columns) if by else reader.parquet(path)
