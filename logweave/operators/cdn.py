"""CDN access reports: top clients, top videos, hourly traffic, distinct clients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.ranking import top_n
from logweave.sources.logs import cdn_client, cdn_video

GIB = 1073741824


def client_lines(lines: DataFrame) -> DataFrame:
    """``(ip, video)`` of every non-empty line: text before the first space, and the video id."""
    line = F.col("line")
    return lines.where(line != "").select(cdn_client(line).alias("ip"), cdn_video(line).alias("video"))


def top_clients(lines: DataFrame, n: int = 10) -> DataFrame:
    counts = client_lines(lines).groupBy("ip").agg(F.count("*").alias("hits"))
    return top_n(counts, [F.desc("hits"), F.asc("ip")], n)


def top_videos(lines: DataFrame, n: int = 10) -> DataFrame:
    """Videos watched from the most distinct client addresses.

    ``(video, ip)`` pairs are de-duplicated first (a partial aggregate), then counted, so no
    per-video set of addresses is ever held in memory.
    """
    pairs = (client_lines(lines).where(F.col("video").isNotNull()).select("video", "ip").distinct())
    counts = pairs.groupBy("video").agg(F.count("*").alias("ips"))
    return top_n(counts, [F.desc("ips"), F.asc("video")], n)


def distinct_clients(lines: DataFrame) -> DataFrame:
    """One row: the exact number of distinct client addresses (two-phase distinct count)."""
    return client_lines(lines).select("ip").distinct().agg(F.count("*").alias("ips"))


def hourly_traffic(parsed: DataFrame, statuses: Sequence[str] | None = ("200", "206", "304"),
                   exclude: str | None = None) -> DataFrame:
    """``(hour, bytes, gib)`` over lines with digit byte counts and a matching status.

    Either ``statuses`` lists the statuses to keep, or ``exclude`` drops every status text that
    contains it.  ``gib`` is the hour's total in whole GiB, rounded down after summing.
    """
    rows = parsed.where(F.col("bytes").isNotNull())
    if exclude is not None:
        rows = rows.where(~F.col("status").contains(exclude))
    elif statuses is not None:
        rows = rows.where(F.col("status").isin(*statuses))
    return (rows.groupBy("hour").agg(F.sum("bytes").cast("bigint").alias("bytes"))
            .withColumn("gib", F.floor(F.col("bytes") / F.lit(GIB)).cast("bigint")))
