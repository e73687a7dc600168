"""Top-up (recharge) reports and station dwell times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.ranking import top_per_group


def recharge_totals(recharges: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(phone, total)``: money of successful (status 1) top-ups per phone, largest first.

    Missing money counts 0.  Phones without a success are omitted unless ``keep_zero``.
    """
    ok = F.col("status") == 1
    money = F.coalesce(F.col("money"), F.lit(0))
    if keep_zero:
        totals = recharges.groupBy("phone").agg(F.sum(F.when(ok, money).otherwise(0)).alias("total"))
    else:
        totals = recharges.where(ok).groupBy("phone").agg(F.sum(money).alias("total"))
    return totals.select("phone", F.col("total").cast("bigint").alias("total")).orderBy(F.desc("total"))


def terminal_counts(recharges: DataFrame) -> DataFrame:
    """``(terminal, cnt)``: rows per terminal text, any status, most first."""
    return recharges.groupBy("terminal").agg(F.count("*").alias("cnt")).orderBy(F.desc("cnt"))


def top_provinces(recharges: DataFrame, n: int = 3) -> DataFrame:
    """``(province, cnt, rnk)``: provinces ranked by rows; ties share a rank and leave a gap.

    Rows are counted per province first, so the global ranking window only sees one row per
    province.
    """
    counts = recharges.groupBy("province").agg(F.count("*").alias("cnt"))
    ranked = counts.withColumn("rnk", F.rank().over(Window.orderBy(F.desc("cnt"))))
    return ranked.where(F.col("rnk") <= n)


def top_users(recharges: DataFrame, n: int = 3) -> DataFrame:
    """``(province, phone, cnt, rnk)`` with dense rank of row count within the province <= n."""
    counts = recharges.groupBy("province", "phone").agg(F.count("*").alias("cnt"))
    return top_per_group(counts, ["province"], [F.desc("cnt")], n, method="dense_rank", rank_col="rnk")


def mean_of(df: DataFrame, value: str, by: str, name: str) -> DataFrame:
    """Mean of ``value`` per ``by`` from a mergeable ``(sum, count)`` state; NULL with no values."""
    total = F.sum(F.col(value).cast("decimal(38,0)"))
    return df.groupBy(by).agg(F.try_divide(total.cast("double"), F.count(value)).alias(name))


def dwell(events: DataFrame, connect: str = "1", balanced: bool = False) -> DataFrame:
    """``(phone, station, dwell)``: ``-time`` for each connect event plus ``+time`` for the others.

    The sum is the dwell when every connect has a matching disconnect; with ``balanced`` only
    stations with as many connects as other events are kept.
    """
    is_connect = F.col("event") == connect
    signed = F.when(is_connect, -F.col("time")).otherwise(F.col("time"))
    agg = events.groupBy("phone", "station").agg(
        F.sum(signed).cast("bigint").alias("dwell"),
        F.sum(F.when(is_connect, 1).otherwise(-1)).alias("_balance"))
    if balanced:
        agg = agg.where(F.col("_balance") == 0)
    return agg.drop("_balance")


def top_locations(events: DataFrame, stations: DataFrame, n: int = 2) -> DataFrame:
    """``(phone, station, dwell, lon, lat)``: each phone's ``n`` stations of longest dwell.

    Stations are inner-joined before ranking, so unknown stations never take a place.
    """
    joined = dwell(events).join(stations, "station")
    top = top_per_group(joined, ["phone"], [F.desc("dwell"), F.asc("station")], n)
    return top.select("phone", "station", "dwell", "lon", "lat")
