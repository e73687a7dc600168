"""Click-stream jobs: running, resumable, windowed, leaderboard, per-batch and per-batch-operator
counts over a folder of arriving click-log files.

Every job takes the folder the click lines land in (Parquet files with a ``line`` column, or text
files with ``fmt='text'``) and a work folder holding its checkpoint and its output.  Jobs run with
the ``availableNow`` trigger: they consume everything that has landed, in micro-batches of
``files_per_batch`` files, and stop.  Running them again with the same work folder resumes from
the checkpointed offsets and state, so files already counted are never counted again.
Each job returns the result as a DataFrame read back from its output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming import jobs

LINE_SCHEMA = "line STRING"
#: Most files that one micro-batch takes; its tasks follow the size of the files.
FILES_PER_BATCH = 1000


def _lines(spark: SparkSession, source: str, fmt: str, files_per_batch: int) -> tuple[DataFrame, str]:
    if fmt == "text":
        return jobs.read_line_stream(spark, source, "text", maxFilesPerTrigger=files_per_batch), "value"
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).format(fmt).load(source)
    return stream, "line"


def _clicks(spark: SparkSession, source: str, fmt: str, files_per_batch: int) -> DataFrame:
    lines, col = _lines(spark, source, fmt, files_per_batch)
    return jobs.click_fields(lines, col)


def _run(stream: DataFrame, workdir: str, sink, mode: str = "update") -> None:
    query = jobs.start(stream, f"{workdir}/checkpoint", sink, output_mode=mode)
    jobs.run_until_done(query)


def running_ad_counts(spark: SparkSession, source: str, workdir: str, fmt: str = "parquet",
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``(ad_id, cnt)`` over every line consumed so far; state is kept in the checkpoint and
    never expires.  Restartable: a second call with the same ``workdir`` continues the count."""
    out = f"{workdir}/counts"
    counts = jobs.running_counts(_clicks(spark, source, fmt, files_per_batch), "ad_id")
    _run(counts, workdir, jobs.changed_rows_sink(out, "ad_id"))
    return jobs.latest_rows(spark, out, ["ad_id"], counts.schema)


def windowed_province_counts(spark: SparkSession, source: str, workdir: str, length: str = "10 seconds",
                             fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``(window_start, window_end, province, cnt)`` over tumbling event-time windows aligned to
    the epoch.  Without a watermark late lines still land in their own window (state grows
    with the number of windows; pass a watermark to ``jobs.window_counts`` to bound it)."""
    out = f"{workdir}/windows"
    clicks = jobs.with_event_time(_clicks(spark, source, fmt, files_per_batch))
    counts = jobs.window_counts(clicks, "ts", "province", length)
    keys = ["window_start", "province"]
    _run(counts, workdir, jobs.changed_rows_sink(out, keys))
    return jobs.latest_rows(spark, out, keys, counts.schema).select("window_start", "window_end", "province", "cnt")


def live_leaderboard(spark: SparkSession, source: str, workdir: str, n: int = 5, fmt: str = "parquet",
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``(ad_id, cnt, rank)``: after every micro-batch the top ``n`` ads by running count (ties
    to the smaller ad id) are stored; the latest board is returned."""
    out = f"{workdir}/board"
    counts = jobs.running_counts(_clicks(spark, source, fmt, files_per_batch), "ad_id")
    _run(counts, workdir, jobs.leaderboard_sink(out, "ad_id", n))
    return jobs.latest_snapshot(spark, out, "ad_id string, cnt bigint, rank int").select("ad_id", "cnt", F.col("rank").cast("int"))


def per_batch_word_counts(spark: SparkSession, source: str, workdir: str, fmt: str = "parquet",
                          files_per_batch: int = 1, sep: str = "\t") -> DataFrame:
    """``(batch_id, word, cnt)``: words of each micro-batch's lines (split at ``sep``) counted
    within that batch only; nothing is carried between batches."""
    out = f"{workdir}/words"
    lines, col = _lines(spark, source, fmt, files_per_batch)
    count = lambda batch: jobs.batch_word_counts(batch, col, sep)
    _run(lines, workdir, jobs.snapshot_sink(out, count), mode="append")
    return spark.read.parquet(out).select("batch_id", "word", "cnt")


def per_batch_transform(spark: SparkSession, source: str, workdir: str, fn: Callable[[DataFrame], DataFrame],
                        fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Apply a batch operator ``fn`` to the parsed clicks of each micro-batch and store its result
    under the batch id; a replayed batch overwrites its own folder, so the store is idempotent.
    Returns every stored batch result with its ``batch_id``."""
    out = f"{workdir}/batches"
    clicks = _clicks(spark, source, fmt, files_per_batch)
    _run(clicks, workdir, jobs.snapshot_sink(out, fn), mode="append")
    return spark.read.parquet(out)
