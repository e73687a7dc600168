"""Visits of web clients, and unique visitors of sites from kept daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.ip import ipv4_number
from logweave.functions.time import compact_wall_clock, epoch_seconds
from logweave.operators.weblogs import url_host

#: Seconds without a request after which the next one begins a new visit.
PAUSE = 30 * 60
#: Binary logarithm of the registers in a summary: 16 KiB at most, with a standard error of 0.8 %.
SKETCH_BITS = 14


def web_visits(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visit from requests ``(time, ip, url, referer)``.

    A request more than ``pause`` seconds after the client's one before it begins a new visit.  Requests
    without a valid address or time are skipped.  Requests at the same time are ordered by URL, then referer.

    Requests within one time slot of ``pause`` seconds always belong together.  Each slot of a client is
    therefore reduced to its first and last request before the shuffle, and only slots are put in order,
    at most 48 a day, however many requests a client sends.
    """
    at = epoch_seconds(compact_wall_clock(F.col("time")))
    timed = (requests.where(ipv4_number(F.col("ip")).isNotNull())
             .select("ip", F.struct("time", "url", "referer", at.alias("at")).alias("request"))
             .where("request.at is not null"))
    slots = (timed.groupBy("ip", F.floor(F.col("request.at") / pause).alias("slot"))
             .agg(F.min("request").alias("first"), F.max("request").alias("last"), F.count("*").alias("pages")))
    in_order = Window.partitionBy("ip").orderBy("slot")
    begins = F.coalesce(F.col("first.at") - F.lag("last.at").over(in_order) > pause, F.lit(True))
    visits = (slots.withColumn("begins", begins.cast("int"))
              .withColumn("visit", F.sum("begins").over(in_order))
              .groupBy("ip", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                          F.sum("pages").alias("pages")))
    return visits.select("ip", F.substring("first.time", 1, 14).alias("visit_start"),
                         F.substring("last.time", 1, 14).alias("visit_end"),
                         (F.col("last.at") - F.col("first.at")).alias("seconds"), "pages",
                         F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"),
                         F.col("first.referer").alias("referer"))


def daily_visitors(requests: DataFrame) -> DataFrame:
    """``(host, day, visitors)``: a mergeable summary of the distinct client addresses of each site and day.

    ``requests`` has ``time``, ``ip`` and ``url``.  A summary has a bounded size whatever the traffic.
    """
    day = F.concat(F.substring("time", 1, 8), F.lit("000000"))
    used = requests.select(url_host(F.col("url")).alias("host"), compact_wall_clock(day).cast("date").alias("day"), "ip")
    return (used.where(F.col("host").isNotNull() & F.col("day").isNotNull() & ipv4_number(F.col("ip")).isNotNull())
            .groupBy("host", "day").agg(F.hll_sketch_agg("ip", SKETCH_BITS).alias("visitors")))


def audience_over_periods(summaries: DataFrame, lengths: Sequence[int] = (1, 3, 7)) -> DataFrame:
    """``(host, day, days, visitors)``: distinct visitors in the ``days`` days that end with ``day``.

    It reads the summaries of ``daily_visitors`` alone.  Periods end with the days that a site has a summary
    for.  Each summary is handed to the periods that it lies in, so a site's days are never gathered.
    """
    periods = F.array(*(F.struct(F.lit(n).alias("days"), F.lit(later).alias("later"))
                        for n in lengths for later in range(n)))
    parts = (summaries.select("host", "day", "visitors", F.inline(periods))
             .select("host", F.date_add("day", F.col("later")).alias("day"), "days", "visitors"))
    return (parts.join(summaries.select("host", "day"), ["host", "day"], "left_semi")
            .groupBy("host", "day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
            .select("host", F.date_format("day", "yyyy-MM-dd").alias("day"), "days", "visitors"))
