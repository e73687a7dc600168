"""Audiences of advertisers and keywords: reach, frequency, response, and people like those who click."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.time import wall_clock
from logweave.operators.identity import primary_id
from logweave.session import materialize, scratch_tables


def is_impression() -> Column:
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def is_click() -> Column:
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def advertiser_reach(events: DataFrame, components: DataFrame) -> DataFrame:
    """Impressions, clicks, devices and people per advertiser, and over all of them in a row without an id.

    ``components`` is ``(id, component)`` for the primary ids of the events; a component is one person.
    The events are first reduced to one row per advertiser and device.  Devices and people are then counted
    by aggregating one key at a time, so no advertiser's audience is gathered in one task.
    """
    contacts = (events.where(is_impression() | is_click())
                .groupBy(F.col("advertisersid").alias("advertiser_id"), primary_id().alias("id"))
                .agg(F.count_if(is_impression()).alias("impressions"), F.count_if(is_click()).alias("clicks"))
                .join(components, "id", "left"))
    contacts = materialize(contacts, "contacts", keep=True)
    seen = F.col("impressions") > 0

    def measures(by: Sequence[str]) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("impressions", "clicks")]
        people = (contacts.groupBy(*by, "component", "id").agg(*sums)
                  .groupBy(*by, "component").agg(*sums, F.count_if(seen & F.col("id").isNotNull()).alias("devices")))
        known = F.col("component").isNotNull()
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        return people.groupBy(*by).agg(
            total("impressions").alias("impressions"), total("clicks").alias("clicks"),
            total(F.when(~known, F.col("impressions"))).alias("anonymous"), total("devices").alias("devices"),
            F.count_if(seen & known).alias("people"))

    both = measures(["advertiser_id"]).unionByName(measures([]).withColumn("advertiser_id", F.lit(None).cast("int")))
    identified = (F.col("impressions") - F.col("anonymous")).cast("double")
    return both.withColumn("frequency", F.try_divide(identified, F.col("people")))


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user, score, shared_tags)``: how closely every other user's tags resemble those of the seed users.

    ``profiles`` is ``(user, tag, weight)``, one row per tag of a user, and ``seeds`` has the column ``user``.
    Each seed's tag vector is scaled to length one and added up; the score is the cosine of the angle
    between that sum and a user's vector, 0 without a common tag.  Without seeds there are no rows.
    The result reads stored tables, so store it before the ``scratch_tables`` block around this call ends.
    """
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("user")))
    marked = profiles.join(seeds.select("user").distinct().withColumn("seed", F.lit(True)), "user", "left")
    # Stored once, the seeds' rows apart from the others: each part is then read by itself, and both inputs are worked out once.
    marked = materialize(marked.select("user", "tag", "weight", length.alias("length"), F.col("seed").isNotNull().alias("seed")),
                         "marked-profiles", by=["seed"])
    pull = marked.where("seed").groupBy("tag").agg(F.sum(F.col("weight") / F.col("length")).alias("pull"))
    pull = materialize(pull, "seed-vector", keep=True)
    norm = pull.agg(F.sqrt(F.sum(F.col("pull") * F.col("pull")))).first()[0]
    # A frequent tag is in most profiles but only once in the seed vector, so a skewed join can be split.
    score = F.coalesce(F.sum(F.col("weight") * F.col("pull")), F.lit(0.0)) / (F.max("length") * F.lit(norm))
    return (marked.where(~F.col("seed") & F.lit(norm is not None)).join(pull, "tag", "left")
            .groupBy("user").agg(F.least(score, F.lit(1.0)).alias("score"), F.count("pull").alias("shared_tags")))


def frequent_keywords(words: DataFrame, percent: int = 5) -> DataFrame:
    """``(word)``: words of more than ``percent`` % of the events whose keywords are not empty.

    ``words`` has the distinct ``words`` of each event and whether it is ``filled``.  An event holds a bounded
    number of words, so few words can be this frequent.
    """
    filled = words.agg(F.count_if("filled")).first()[0]
    return (words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("events"))
            .where(F.col("events") * 100 > filled * percent).select("word"))


def keyword_events(events: DataFrame, shortest: int = 3, longest: int = 8) -> DataFrame:
    """``(words, filled, user, impression, click)`` of each event: its distinct keywords of a length in range."""
    pieces = F.filter(F.split("keywords", r"\|", -1), lambda w: F.length(w).between(shortest, longest))
    return events.select(F.array_distinct(pieces).alias("words"), (F.col("keywords") != "").alias("filled"),
                         primary_id().alias("user"), is_impression().alias("impression"), is_click().alias("click"))


def keyword_audience(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Events, users, impressions, clicks and click rate of each keyword that is no stop word.

    ``words`` comes from ``keyword_events``; ``stop_words`` (column ``word``) may have any number of words.
    Events are added up per keyword and user first, so no keyword's audience is gathered in one task.
    """
    rows = (words.select(F.explode("words").alias("keyword"), "user", "impression", "click")
            .join(stop_words.select(F.col("word").alias("keyword")), "keyword", "left_anti"))
    sums = [F.sum(c).alias(c) for c in ("events", "impressions", "clicks")]
    return (rows.groupBy("keyword", "user").agg(F.count("*").alias("events"), F.count_if("impression").alias("impressions"),
                                                F.count_if("click").alias("clicks"))
            .groupBy("keyword").agg(F.count("user").alias("users"), *sums)
            .select("keyword", "events", "users", "impressions", "clicks",
                    F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("click_rate")))


def exposure_response(events: DataFrame) -> DataFrame:
    """``(exposure, pairs, clicks, click_rate)``: how often people click after seeing an advertiser n times.

    A pair is a user and an advertiser with an impression or a click.  A click's exposure is the number of
    the pair's impressions up to and including its second.  ``pairs`` counts the pairs with at least so many
    impressions.  Events without a user or a valid time are left out.  Impressions and clicks are added up
    per second before a pair's seconds are put in order.  The result is stored.
    """
    with scratch_tables(events.sparkSession):
        pair = ["advertisersid", "user"]
        seconds = (events.where(is_impression() | is_click())
                   .select("advertisersid", primary_id().alias("user"), "requestdate", is_impression().alias("seen"), is_click().alias("clicked"))
                   .where(F.col("user").isNotNull() & wall_clock(F.col("requestdate")).isNotNull())
                   .groupBy(*pair, "requestdate").agg(F.count_if("seen").alias("seen"), F.count_if("clicked").alias("clicks")))
        so_far = F.sum("seen").over(Window.partitionBy(*pair).orderBy("requestdate"))
        steps = materialize(seconds.select(*pair, "clicks", so_far.alias("exposure")), "exposures")
        clicks = steps.where("clicks > 0").groupBy("exposure").agg(F.sum("clicks").alias("clicks"))
        # One row for each number of impressions that some pair has: few, as the numbers add up to all impressions.
        totals = (steps.groupBy(*pair).agg(F.max("exposure").alias("most"))
                  .groupBy("most").agg(F.count("*").alias("pairs")))
        upwards = Window.orderBy("most")
        at_least = F.sum("pairs").over(upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        below = F.coalesce(F.lag("most").over(upwards), F.lit(-1))
        levels = (totals.select("most", at_least.alias("pairs"), below.alias("below"))
                  .select(F.explode(F.sequence(F.col("below") + 1, F.col("most"))).alias("exposure"), "pairs"))
        found = levels.join(clicks, "exposure", "left").select(
            "exposure", "pairs", F.coalesce("clicks", F.lit(0)).alias("clicks"))
        return materialize(found.withColumn("click_rate", F.col("clicks") / F.col("pairs")), "exposure-response", keep=True)
