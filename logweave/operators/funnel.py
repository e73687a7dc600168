"""Bidding funnel reports: conditional counts and money sums per dimension.

One aggregation pass per report.  Every measure is a ``count_if`` or a sum inside the same
``groupBy``, so Spark computes partial aggregates on the map side and shuffles only one small
row per group and task, however skewed the dimension is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import money_sum_divided

FUNNEL_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "win_rate",
    "impressions", "clicks", "click_rate", "win_price", "ad_payment",
]


def funnel_measures(money_divisor: float | int | None = None, won_only: bool = False) -> list[Column]:
    """The ten funnel measures as aggregate expressions over parsed bidding events.

    Requests count by ``requestmode = 1`` and how far the request got (``processnode``); a bid
    and a win both need an effective, billable event; impressions and clicks are effective events
    of mode 2 and 3.  Rates are NULL when their denominator is 0.  Money sums cover every event of
    the group unless ``won_only`` is set, and are divided by ``money_divisor`` when given.
    """
    mode, node = F.col("requestmode"), F.col("processnode")
    effective, billing = F.col("iseffective") == 1, F.col("isbilling") == 1
    bids = F.count_if(effective & billing & (F.col("isbid") == 1))
    wins = F.count_if(effective & billing & (F.col("iswin") == 1))
    impressions = F.count_if((mode == 2) & effective)
    clicks = F.count_if((mode == 3) & effective)
    win_price, payment = F.col("winprice"), F.col("adpayment")
    if won_only:
        won = effective & billing & (F.col("iswin") == 1)
        win_price, payment = F.when(won, win_price), F.when(won, payment)
    return [
        F.count_if((mode == 1) & (node >= 1)).alias("raw_requests"),
        F.count_if((mode == 1) & (node >= 2)).alias("valid_requests"),
        F.count_if((mode == 1) & (node >= 3)).alias("ad_requests"),
        bids.alias("bids"),
        F.try_divide(wins.cast("double"), bids).alias("win_rate"),
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        F.try_divide(clicks.cast("double"), impressions).alias("click_rate"),
        money_sum_divided(win_price, money_divisor).alias("win_price"),
        money_sum_divided(payment, money_divisor).alias("ad_payment"),
    ]


def funnel_report(events: DataFrame, dims: Sequence[str | Column],
                  money_divisor: float | int | None = None, won_only: bool = False) -> DataFrame:
    """Funnel measures per distinct value of ``dims`` (exact text; NULL is its own group)."""
    return events.groupBy(*dims).agg(*funnel_measures(money_divisor, won_only))


def device_type_label(c="devicetype") -> Column:
    """'手机' (phone) for 1, '平板' (tablet) for 2, '其他' (other) otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == 1, "手机").when(c == 2, "平板").otherwise("其他")


def os_label(c="client") -> Column:
    """'android' for client 1, 'ios' for 2, '其他' (other) otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == 1, "android").when(c == 2, "ios").otherwise("其他")


def funnel_by_geo(events: DataFrame) -> DataFrame:
    """Per (provincename, cityname); money in yuan (the log stores thousandths)."""
    return funnel_report(events, ["provincename", "cityname"], 1000)


def funnel_by_device_type(events: DataFrame) -> DataFrame:
    return funnel_report(events, [device_type_label().alias("device_type")])


def funnel_by_os(events: DataFrame) -> DataFrame:
    return funnel_report(events, [os_label().alias("os")])


def funnel_by_network(events: DataFrame) -> DataFrame:
    return funnel_report(events, ["networkmannername"])


def funnel_by_carrier(events: DataFrame) -> DataFrame:
    return funnel_report(events, ["ispname"])
