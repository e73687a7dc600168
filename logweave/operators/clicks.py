"""Ad click reports: time buckets, top ads per province (and hour), and multiset operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.time import day_of, hour_of
from logweave.operators.ranking import top_per_group


def epoch_hour(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Hour of day 0-23 of epoch milliseconds in time zone ``tz``."""
    return hour_of(epoch_ms, tz)


def epoch_day(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Calendar day ``yyyy-MM-dd`` of epoch milliseconds in time zone ``tz``."""
    return day_of(epoch_ms, tz)


def with_time_buckets(clicks: DataFrame, tz: str = "UTC", millis: str = "epoch_ms") -> DataFrame:
    """Add ``hour`` (INT) and ``day`` (text) from epoch milliseconds in ``tz``."""
    ms = F.col(millis)
    return clicks.withColumn("hour", epoch_hour(ms, tz)).withColumn("day", epoch_day(ms, tz))


def top_ads(clicks: DataFrame, n: int = 3, hourly: bool = False, tz: str = "UTC") -> DataFrame:
    """``(province[, hour], ad_id, clicks)``: the ``n`` most clicked ads per province (and hour).

    Counting first reduces the clicks to one row per key before any ranking; ties go to the
    smaller ad id.
    """
    keys = ["province"]
    if hourly:
        clicks = clicks.withColumn("hour", epoch_hour(F.col("epoch_ms"), tz))
        keys.append("hour")
    counts = clicks.groupBy(*keys, "ad_id").agg(F.count("*").alias("clicks"))
    return top_per_group(counts, keys, [F.desc("clicks"), F.asc("ad_id")], n)


def click_pairs_on(clicks: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """The multiset of ``(province, ad_id)`` of the clicks on calendar ``day``."""
    return (clicks.where(epoch_day(F.col("epoch_ms"), tz) == day)
            .select("province", "ad_id"))


def distinct_pairs(clicks: DataFrame) -> DataFrame:
    return clicks.select("province", "ad_id").distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset union: multiplicities add."""
    return a.unionByName(b)


def intersect_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset intersection: the smaller multiplicity of each row."""
    return a.intersectAll(b)


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset difference: multiplicities subtract, down to zero."""
    return a.exceptAll(b)
