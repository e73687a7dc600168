"""Device identifiers of bidding events: the primary id, all ids, and identity-graph edges.

An id is written ``PREFIX: value`` (prefix, colon, one space, the untrimmed value).  Ids are
taken in a fixed priority order, which is not the order of the log's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import not_blank

# The 15 device-id columns in priority order, each with the prefix of its ids.
ID_PRIORITY = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]
#: The ids that are not hashes; each has two hash columns, its name followed by ``md5`` and ``sha1``.
PLAIN_IDS = ["imei", "mac", "idfa", "openudid", "androidid"]
ID_COLUMNS = [name for name, _ in ID_PRIORITY]


def _prefixed(name: str, prefix: str) -> Column:
    return F.when(not_blank(name), F.concat(F.lit(f"{prefix}: "), F.col(name)))


def without_junk_imei(events: DataFrame) -> DataFrame:
    """Events whose ``imei`` is blank where it consists of zeros only: a fault that would join strangers."""
    return events.withColumn("imei", F.when(F.col("imei").rlike(r"^0+\z"), "").otherwise(F.col("imei")))


def has_any_id() -> Column:
    """True when at least one of the 15 id fields is not blank."""
    cond = F.lit(False)
    for name in ID_COLUMNS:
        cond = cond | not_blank(name)
    return cond


def primary_id() -> Column:
    """The first non-blank id in priority order, with its prefix; NULL when there is none."""
    return F.coalesce(*[_prefixed(name, prefix) for name, prefix in ID_PRIORITY])


def all_ids() -> Column:
    """Every non-blank prefixed id, in priority order (equal values in two fields both stay)."""
    return F.array_compact(F.array(*[_prefixed(name, prefix) for name, prefix in ID_PRIORITY]))


def identified(events: DataFrame) -> DataFrame:
    """Events carrying at least one usable device id."""
    return events.where(has_any_id())


def filter_identified(events: DataFrame) -> DataFrame:
    """Identified events with their session, request time and the 15 raw id fields."""
    return identified(events).select("sessionid", "requestdate", *ID_COLUMNS)


def with_primary_id(events: DataFrame, name: str = "user_id") -> DataFrame:
    """Identified events with their primary id added as ``name``."""
    return identified(events).withColumn(name, primary_id())


def with_all_ids(events: DataFrame, name: str = "ids") -> DataFrame:
    """Identified events with the array of all their prefixed ids added as ``name``."""
    return identified(events).withColumn(name, all_ids())


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges from each event's primary id to each of its ids.

    The primary id is the first element of the id list, so one projection yields both; the
    ``distinct`` runs as a partial aggregate before the shuffle, which collapses the many repeats
    of a hot id on the map side.
    """
    ids = with_all_ids(events).select("ids")
    return (ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))
            .distinct())


def match_hashed_ids(events: DataFrame) -> DataFrame:
    """``(field, hashed_id, plain_id, events, regained)``: the device behind each hashed id of the log.

    A hashed id belongs to the plain id of its own kind whose MD5 or SHA-1 it is, from any event;
    ``regained`` counts the events that have only hashes but whose device is now known.  Hashed ids are
    compared in lower case.  Ids are counted and made distinct before they are matched.
    """
    plain = PLAIN_IDS
    lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hashes = F.array(*(F.struct(F.lit(f"{kind}{hashed}").alias("field"), lower(F.col(f"{kind}{hashed}")).alias("hashed_id"))
                       for kind in plain for hashed in ("md5", "sha1")))
    anonymous = ~F.greatest(*(not_blank(kind) for kind in plain))
    hashed = (events.select(anonymous.alias("anonymous"), F.inline(hashes)).where(not_blank("hashed_id"))
              .groupBy("field", "hashed_id").agg(F.count("*").alias("events"), F.count_if("anonymous").alias("regained")))
    known = (events.select(F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("plain_id")) for kind in plain))))
             .where(not_blank("plain_id")).distinct())
    known = known.select("plain_id", F.inline(F.array(
        F.struct(F.concat("kind", F.lit("md5")).alias("field"), F.md5("plain_id").alias("hashed_id")),
        F.struct(F.concat("kind", F.lit("sha1")).alias("field"), F.sha1("plain_id").alias("hashed_id")))))
    return hashed.join(known, ["field", "hashed_id"], "left").select(
        "field", "hashed_id", "plain_id", "events",
        F.when(F.col("plain_id").isNotNull(), F.col("regained")).otherwise(0).alias("regained"))
