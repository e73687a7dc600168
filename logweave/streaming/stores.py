"""Streams that count every event once, however often and however late it is delivered.

Stream state remembers each event's identity, so a repeat is dropped before it is stored.  Each micro-batch
is stored below its batch id and replaces itself when it is replayed.  Results are put together from all
stored batches, so late events also correct what was reported before, and neither the order of arrival nor a
restart changes them.  Every job runs with the ``availableNow`` trigger: it takes everything that has arrived
and stops; run again with the same work folder, it goes on from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.time import wall_clock
from logweave.functions.values import digits_to_long
from logweave.sources.adlog import parse_ad_log
from logweave.sources.sinks import publish_snapshot
from logweave.streaming import jobs

#: Topics whose records are clicks.
CLICK_TOPICS = ("click-app", "click-web")
#: Fields of a click, by which it is told from others.
CLICK_FIELDS = ["epoch_ms", "province", "city", "user_id", "ad_id"]
#: The last millisecond of the year 9999.
LAST_DAY_MS = 253402300799999


def _store(stream: DataFrame, workdir: str, accepted: str, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stream and store ``shape(batch)`` in two folders by the boolean column ``accepted``; returns both."""
    path = f"{workdir}/batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").partitionBy(accepted).parquet(f"{path}/batch_id={batch_id}")

    jobs.run_until_done(jobs.start(stream, f"{workdir}/checkpoint", write, output_mode="append"))
    spark = stream.sparkSession
    schema = shape(spark.createDataFrame([], stream.schema)).schema
    if jobs.numbered_folders(spark, path, "batch_id"):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_records(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of stored broker records that land in a folder as Parquet files."""
    schema = "topic string, partition int, offset bigint, key binary, value binary"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def store_decoded(records: DataFrame, workdir: str, topics: Sequence[str] = CLICK_TOPICS) -> DataFrame:
    """Store the records of some topics with key and value as text: ``(key, value, topic, partition, offset)``.

    ``records`` may come from a broker (``jobs.read_topics``) or from stored files.  Repeats stay.
    """
    out = f"{workdir}/records"
    decoded = jobs.decode_records(records.where(F.col("topic").isin(list(topics))))
    jobs.run_until_done(jobs.start(decoded, f"{workdir}/checkpoint", jobs.snapshot_sink(out), output_mode="append"))
    return decoded.sparkSession.read.parquet(out).select(*decoded.columns)


def store_clicks(records: DataFrame, workdir: str, topics: Sequence[str] = CLICK_TOPICS) -> tuple[DataFrame, DataFrame]:
    """Store the clicks of a stream of broker records; returns ``(clicks, rejected)``.

    ``clicks`` has one row per click, with its number of ``deliveries``: records under different offsets or
    topics that are equal in all five fields are one click, and rows equal in topic, partition and offset are
    one record.  ``rejected`` keeps ``(topic, partition, offset, value)`` of records that are no clicks: those
    that are null, not UTF-8, too short, or without a time in digits.
    """
    text = F.col("value").cast("string")
    parts = F.split(F.when(F.is_valid_utf8(text), text), "\t", -1)
    part = lambda i: F.get(F.col("_parts"), i)
    first = (records.where(F.col("topic").isin(list(topics)))
             .dropDuplicates(["topic", "partition", "offset"])
             .select("topic", "partition", "offset", "value", parts.alias("_parts")))
    fields = first.select("topic", "partition", "offset", "value", digits_to_long(part(0)).alias("epoch_ms"),
                          *(part(i).alias(name) for i, name in enumerate(CLICK_FIELDS) if i))
    fields = fields.withColumn("is_click", F.col("epoch_ms").isNotNull() & F.col("ad_id").isNotNull())
    stored = _store(fields, workdir, "is_click", lambda batch: batch.withColumn("value", F.when(~F.col("is_click"), F.col("value"))))
    clicks = stored.where("is_click").groupBy(*CLICK_FIELDS).agg(F.count("*").alias("deliveries"))
    return clicks, stored.where("not is_click").select("topic", "partition", "offset", "value")


def screen_clicks(clicks: DataFrame, workdir: str, max_clicks: int = 10) -> DataFrame:
    """``(day, ad_id, valid, blocked, blocked_users)`` of clicks that each stand once.

    A user with more than ``max_clicks`` clicks on a day is blocked for that whole day, over all ads.  The
    blocked users are stored with day and number of clicks as a new version of ``<workdir>/blocked-users``.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("epoch_ms") / 86400000).cast("int"))
    counts = (clicks.where(F.col("epoch_ms") <= LAST_DAY_MS)
              .groupBy(F.date_format(day, "yyyy-MM-dd").alias("day"), "user_id", "ad_id").agg(F.count("*").alias("clicks")))
    users = counts.groupBy("day", "user_id").agg(F.sum("clicks").alias("clicks")).where(F.col("clicks") > max_clicks)
    blocked = publish_snapshot(clicks.sparkSession, f"{workdir}/blocked-users", users, lambda before, now: now)
    marked = counts.join(blocked.select("day", "user_id", F.lit(True).alias("out")), ["day", "user_id"], "left")
    out = F.col("out").isNotNull()
    # A user has one row for each day and ad here, so counting rows counts users.
    return marked.groupBy("day", "ad_id").agg(
        F.coalesce(F.sum(F.when(~out, F.col("clicks"))), F.lit(0)).alias("valid"),
        F.coalesce(F.sum(F.when(out, F.col("clicks"))), F.lit(0)).alias("blocked"), F.count_if(out).alias("blocked_users"))


def spend_pacing(lines: DataFrame, workdir: str, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Spend per advertiser and hour from a stream of bidding-log lines; returns ``(spend, undated)``.

    ``spend`` is ``(advertiser_id, hour, wins, spend, spend_to_date)`` with money in yuan; the last column
    adds up all hours so far.  Equal lines are one event.  ``undated`` keeps the lines of wins without a valid
    time.  Each micro-batch stores one row per advertiser and hour, however many wins it has.
    """
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    hour = F.when(wall_clock(F.col("requestdate")).isNotNull(), F.substring("requestdate", 1, 13))
    wins = (parse_ad_log(lines, line_col, keep=(line_col,)).where(won)
            .withColumn("digest", F.unhex(F.sha2(line_col, 256))).dropDuplicates(["digest"])
            .select(F.col("advertisersid").alias("advertiser_id"), hour.alias("hour"), F.col(line_col).alias("line"), "winprice"))

    def per_hour(batch: DataFrame) -> DataFrame:
        undated = F.when(F.col("hour").isNull(), F.col("line"))
        return (batch.groupBy("advertiser_id", "hour", undated.alias("undated"))
                .agg(F.count("*").alias("wins"), F.sum("winprice").alias("price"))
                .withColumn("dated", F.col("hour").isNotNull()))

    stored = _store(wins, workdir, "dated", per_hour)
    hours = stored.where("dated").groupBy("advertiser_id", "hour").agg(F.sum("wins").alias("wins"), F.sum("price").alias("price"))
    so_far = F.sum("price").over(Window.partitionBy("advertiser_id").orderBy("hour"))
    spend = hours.select("advertiser_id", "hour", "wins", (F.col("price") / 1000).alias("spend"), (so_far / 1000).alias("spend_to_date"))
    return spend, stored.where("not dated").select(F.col("undated").alias("line"))
