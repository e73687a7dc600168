"""Streaming sources, operators and runners."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from logweave.functions.time import valid_epoch_ms
from logweave.sources.logs import parse_delimited
from logweave.sources.sinks import numbered_folders
from logweave.operators.text import line_tokens


# --- sources -------------------------------------------------------------------------------

def read_line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text", **options) -> DataFrame:
    """An unbounded table of text lines (``value``): files in a folder, or a socket source
    (``fmt='socket'`` with host and port options)."""
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load(path) if path is not None else reader.load()


def read_topics(spark: SparkSession, servers: str, topics: str, start: str = "latest", **options) -> DataFrame:
    """Records of message-broker topics (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", start))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def decode_records(records: DataFrame) -> DataFrame:
    """String key and value with topic, partition and offset of broker records."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset")


def click_fields(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``(epoch_ms, province, ad_id)`` of click lines with at least 5 tab-separated fields."""
    return parse_delimited(lines, "\t", [(0, "epoch_ms", "bigint"), (1, "province", "string"),
                                         (4, "ad_id", "string")], min_fields=5, line_col=line_col)


# --- operators -----------------------------------------------------------------------------

def running_counts(rows: DataFrame, key: str = "ad_id") -> DataFrame:
    """Per key, the count over everything seen so far (state never expires)."""
    return rows.groupBy(key).agg(F.count("*").alias("cnt"))


def window_counts(rows: DataFrame, time_col: str, key: str, length: str = "10 seconds",
                  slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Counts per ``(window, key)`` of event time.  Equal length and slide give tumbling
    windows aligned to the epoch; a watermark (optional) bounds the state kept for late rows."""
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    w = F.window(time_col, length, slide or length)
    return (rows.groupBy(w.alias("w"), key).agg(F.count("*").alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "cnt"))


def with_event_time(clicks: DataFrame) -> DataFrame:
    """Clicks with a valid epoch time and their event time ``ts`` (TIMESTAMP)."""
    return (clicks.where(valid_epoch_ms(F.col("epoch_ms")).isNotNull())
            .withColumn("ts", F.timestamp_millis(F.col("epoch_ms"))))


def batch_word_counts(batch: DataFrame, line_col: str = "value", sep: str = " ") -> DataFrame:
    """Word counts of one micro-batch of lines split at every ``sep`` (single spaces by default)."""
    tokens = line_tokens(F.col(line_col)) if sep == " " else F.split(F.col(line_col), re.escape(sep), -1)
    words = batch.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("cnt"))


def leaderboard(counts: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Top ``n`` keys by ``cnt`` (ties to the smaller key) with their 1-based rank, from a
    static snapshot of running counts."""
    from logweave.operators.ranking import top_per_group
    return top_per_group(counts.withColumn("_all", F.lit(0)), ["_all"], [F.desc("cnt"), F.asc(key)], n,
                         rank_col="rank").drop("_all")


# --- runners -------------------------------------------------------------------------------

def snapshot_sink(path: str, fn: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing ``fn(batch)`` to ``<path>/batch_id=<id>``.

    Rewriting the folder of a replayed batch makes the sink idempotent by batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = fn(batch) if fn is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start(stream: DataFrame, checkpoint: str, sink: Callable, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query with one checkpoint location; a restart with the same location resumes."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery, poll_s: float = 60) -> None:
    """Wait, however long it takes, for an ``availableNow`` query to consume its input; failures are raised."""
    while not query.awaitTermination(poll_s):
        pass


def _last_batch(spark: SparkSession, path: str) -> int | None:
    """The highest batch id below ``path`` whose write was finished; None before the first."""
    return max((n for n, done in numbered_folders(spark, path, "batch_id").items() if done), default=None)


def latest_snapshot(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The output of the last batch written below ``path``; no rows if nothing was written yet."""
    last = _last_batch(spark, path)
    return spark.createDataFrame([], schema) if last is None else spark.read.parquet(f"{path}/batch_id={last}")


#: Every so many batches the whole result is written, all others write what has changed.
COMPACT_EVERY = 50


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                upto: int | None = None) -> DataFrame:
    """The last row of each key in the batches that ``changed_rows_sink`` wrote below ``path``.

    Only the last whole result and the changes after it are read.  A batch that is missing among them raises.
    """
    last = _last_batch(spark, path) if upto is None else upto
    if last is None:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/batch_id={n}" for n in range(last - last % COMPACT_EVERY, last + 1)]
    rows = (spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())]))
            .option("basePath", path).parquet(*folders))
    return _last_per_key(rows, keys, schema.names, "batch_id")


def _last_per_key(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str) -> DataFrame:
    values = F.struct(*(c for c in columns if c not in keys))
    return rows.groupBy(*keys).agg(F.max_by(values, order).alias("_v")).select(*keys, "_v.*").select(*columns)


def changed_rows_sink(path: str, keys: str | Sequence[str]):
    """A ``foreachBatch`` function for ``update`` mode: each batch stores the rows that it changed.

    ``latest_rows`` puts the current result together.  A replayed batch overwrites its own folder.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id > 0:
            # A missing batch raises: going on without it would lose every count seen so far.
            before = latest_rows(batch.sparkSession, path, keys, batch.schema, batch_id - 1)
            if batch_id % COMPACT_EVERY == 0:
                both = before.withColumn("_n", F.lit(0)).unionByName(batch.withColumn("_n", F.lit(1)))
                rows = _last_per_key(both, keys, batch.columns, "_n")
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def leaderboard_sink(path: str, key: str, n: int = 5):
    """A ``foreachBatch`` function for ``update`` mode that stores the top ``n`` keys after each batch.

    Counts only grow, so a key of the new board was on the board before or has changed in this batch; no
    other counts are needed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_n", F.lit(1))
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(f"{path}/batch_id={batch_id - 1}").select(*batch.columns)
            rows = rows.unionByName(before.withColumn("_n", F.lit(0)))
        board = leaderboard(_last_per_key(rows, [key], batch.columns, "_n"), key, n)
        board.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write
