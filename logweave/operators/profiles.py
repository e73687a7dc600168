"""Audience profiles: tags summed per user, per identity component, and stored as daily cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators import tags as T
from logweave.operators.geo import with_geo_cell
from logweave.operators.graph import connected_components
from logweave.operators.identity import all_ids, identified, primary_id


def user_tag_counts(events: DataFrame, taggers: Sequence[T.Tagger], user: str = "user", by: Sequence[str] = ()) -> DataFrame:
    """``(user, tag, weight)``: tag weights summed per primary id, and per value of the columns ``by``.

    Tags are aggregated per ``(user, tag)`` with map-side partial sums, so a user with a third
    of all events (a shared junk id) contributes one row per distinct tag and task to the
    shuffle, never its raw events.
    """
    users = identified(events).withColumn(user, primary_id())
    rows = T.tag_rows(users, taggers, keys=[*by, user])
    return rows.groupBy(*by, user, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def daily_profile_taggers(apps: DataFrame, cache: DataFrame, stopwords: Sequence[str] = T.DEFAULT_STOPWORDS) -> list[T.Tagger]:
    """Ad space, app placeholder, channel, labelled device, keywords, location with blanks,
    business area."""
    return [T.ad_space_tagger, T.app_placeholder_tagger(apps), T.channel_tagger,
            T.device_labelled_tagger, T.keyword_tagger_without(stopwords), T.location_with_blanks_tagger,
            T.business_area_tagger(cache)]


def compact_profile_taggers(apps: DataFrame, stopwords: Sequence[str] = T.DEFAULT_STOPWORDS) -> list[T.Tagger]:
    """Ad space, app, keywords, device and location without blanks."""
    return [T.ad_space_tagger, T.app_tagger(apps), T.keyword_tagger_without(stopwords), T.device_tagger,
            T.location_tagger]


def _located(events: DataFrame) -> tuple[DataFrame, Column]:
    """A tagger without tags of its own that adds the geohash ``cell``; it is costly, so events that bring it along keep it.

    Taggers run when a user's ids have become one.  Planning takes seconds if all the ids are carried past the geohash.
    """
    return events if "cell" in events.columns else with_geo_cell(events), T.no_tags()


def user_profiles(events: DataFrame, apps: DataFrame, cache: DataFrame,
                  stopwords: Sequence[str] = T.DEFAULT_STOPWORDS, by: Sequence[str] = ()) -> DataFrame:
    """Daily profile tags per user (needs the refreshed area ``cache``), and per value of the columns ``by``."""
    return user_tag_counts(events, [_located, *daily_profile_taggers(apps, cache, stopwords)], by=by)


def user_profiles_compact(events: DataFrame, apps: DataFrame,
                          stopwords: Sequence[str] = T.DEFAULT_STOPWORDS) -> DataFrame:
    return user_tag_counts(events, compact_profile_taggers(apps, stopwords))


def unified_profiles(events: DataFrame, apps: DataFrame, cache: DataFrame,
                     components: DataFrame | None = None,
                     stopwords: Sequence[str] = T.DEFAULT_STOPWORDS) -> DataFrame:
    """``(component, tag, weight)``: profiles merged over identity components.

    Each event's tags (compact taggers plus business areas) are first summed per primary id,
    then those few rows per id are joined to the id's component and summed again.  Every member
    id of a component is also listed as a tag of weight 0 (adding to a real tag of the same
    text).  ``components`` is ``(id, component)``; it is computed from the events when omitted.
    """
    taggers = [_located, *compact_profile_taggers(apps, stopwords), T.business_area_tagger(cache)]
    per_user = user_tag_counts(events, taggers, user="id")
    if components is None:
        from logweave.operators.identity import identity_edges
        components = connected_components(identity_edges(events))
    merged = (per_user.join(components, "id")
              .select("component", "tag", "weight"))
    members = components.select("component", F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight"))
    return (merged.unionByName(members)
            .groupBy("component", "tag").agg(F.sum("weight").cast("bigint").alias("weight")))


def profile_cells(profiles: DataFrame, day: str | Column, user: str = "user",
                  family: str = "tags") -> DataFrame:
    """One wide-column cell per user and day: ``(row_key, family, qualifier=day, value)``.

    ``day`` is one day for all profiles, or the column that has the day of each.
    The value lists ``tag,weight`` pairs sorted by tag, joined by commas.  Its length is bounded
    by the number of distinct tags a user has, not by the number of events.
    """
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    value = F.array_join(F.transform(pairs, lambda p: F.concat_ws(",", p["tag"], p["weight"].cast("string"))), ",")
    days = [day.alias("qualifier")] if isinstance(day, Column) else []
    return (profiles.groupBy(F.col(user).alias("row_key"), *days)
            .agg(value.alias("value"))
            .select("row_key", F.lit(family).alias("family"), "qualifier" if days else F.lit(day).alias("qualifier"), "value"))


def merge_cells(existing: DataFrame, cells: DataFrame) -> DataFrame:
    """New cell snapshot: ``cells`` replace the same ``(row_key, family, qualifier)``; others stay."""
    kept = existing.join(cells.select("row_key", "family", "qualifier"),
                         ["row_key", "family", "qualifier"], "left_anti")
    return kept.unionByName(cells)
