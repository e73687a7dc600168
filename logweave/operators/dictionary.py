"""The app dictionary: app id to app name, published as a key-value table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import INT_PATTERN, not_blank


#: Names that the log writes for apps that it does not know.
PLACEHOLDERS = ["其他", "未知"]


def dictionary_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(seq, app_id, app_name)`` from tab-separated catalogue lines with at least 5 fields.

    Field 0 is the publication sequence number, field 1 the name and field 4 the id; both texts
    are kept verbatim.
    """
    f = F.split(F.col(line_col), "\t", -1)
    seq = F.get(F.col("_f"), 0)
    return (lines.select(f.alias("_f"))
            .where(F.size("_f") >= 5)
            .select(F.when(seq.rlike(INT_PATTERN), seq.try_cast("bigint")).alias("seq"),
                    F.get(F.col("_f"), 4).alias("app_id"), F.get(F.col("_f"), 1).alias("app_name")))


def latest_names(entries: DataFrame) -> DataFrame:
    """One ``(app_id, app_name)`` per id: the entry with the greatest sequence, then greatest name.

    ``max_by`` over a ``(seq, name)`` key is a mergeable aggregate, so ids published many times
    are reduced on the map side.
    """
    latest = F.max_by("app_name", F.struct("seq", "app_name"))
    return entries.groupBy("app_id").agg(latest.alias("app_name"))


def app_dictionary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return latest_names(dictionary_entries(lines, line_col))


def replace_names(base: DataFrame, fresh: DataFrame) -> DataFrame:
    """``base`` with the names of ``fresh`` for its ids (both ``app_id, app_name``); other ids stay."""
    kept = base.select("app_id", "app_name").join(fresh.select("app_id"), "app_id", "left_anti")
    return kept.unionByName(fresh)


def upsert_dictionary(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Publish ``updates`` (``seq, app_id, app_name``) onto ``base`` (``app_id, app_name``).

    Each id that has updates takes the latest update (greatest ``seq``, then greatest name);
    every other id keeps its base name.
    """
    return replace_names(base, latest_names(updates))


def unknown_apps(events: DataFrame, placeholder: str = "未知") -> DataFrame:
    """``(appid, appname)`` of every event whose app name is exactly the unknown placeholder."""
    return events.where(F.col("appname") == placeholder).select("appid", "appname")


def names_from_log(events: DataFrame, base: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """``(app_id, app_name)`` for apps of the log that ``base`` has no name for.

    An app takes the name that most of its events carry, the smallest on a tie; blank names and placeholders
    do not count.  Names are counted before the shuffle and before they meet the dictionary.
    """
    named = events.where(not_blank("appid") & not_blank("appname") & ~F.col("appname").isin(list(placeholders)))
    votes = named.groupBy("appid", "appname").agg(F.count("*").alias("times"))
    best = votes.groupBy(F.col("appid").alias("app_id")).agg(F.min_by("appname", F.struct(-F.col("times"), "appname")).alias("app_name"))
    return best.join(base.where(not_blank("app_name")), "app_id", "left_anti")
