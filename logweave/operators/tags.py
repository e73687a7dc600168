"""Audience taggers.

A tagger turns each event into zero or more ``(tag, weight)`` pairs.  Here a tagger is a
function ``events -> (events', tags)``: it may first join a dimension onto the events, then
returns an ``array<struct<tag string, weight int>>`` Column.  ``apply_taggers`` concatenates the
arrays of several taggers, so all tags of an event come out of one projection and one
``inline`` -- the event table is scanned once however many taggers run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import not_blank

Tagger = Callable[[DataFrame], tuple[DataFrame, Column]]

TAG_TYPE = "array<struct<tag:string,weight:int>>"

# Device codes: operating system by client code, network by name, carrier by name; the last
# entry of each list is the code for anything else.  Matching is exact and case-sensitive.
OS_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
NETWORK_CODES = [("Wifi", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

# Readable labels written before each device code in the labelled variant.
OS_LABELS = {1: "1 Android", 2: "2 IOS", 3: "3 WinPhone"}
OS_OTHER_LABEL = "_ 其 他"
NETWORK_LABELS = {"Wifi": "WIFI", "4G": "4G", "3G": "3G", "2G": "2G"}
CARRIER_LABELS = {"移动": "移动", "联通": "联通", "电信": "电信"}
OTHER_LABEL = "_"

# Keywords that never become tags.
DEFAULT_STOPWORDS = ["高清在线", "免费观看", "最新版"]
#: Most words of a stop-word table.
MAX_STOPWORDS = 10_000


def tag(text: Column, weight: int = 1) -> Column:
    return F.struct(text.alias("tag"), F.lit(weight).alias("weight"))


def optional_tags(*pairs: tuple[Column, Column]) -> Column:
    """Array of the tags whose condition holds; each pair is ``(condition, text)``."""
    return F.array_compact(F.array(*[F.when(cond, tag(text)) for cond, text in pairs]))


def no_tags() -> Column:
    return F.array().cast(TAG_TYPE)


def _plain(tags_of: Callable[[], Column]) -> Tagger:
    def tagger(events: DataFrame) -> tuple[DataFrame, Column]:
        return events, tags_of()
    return tagger


def ad_space_tags() -> Column:
    """``LC0n`` for ad-space type 1-9, ``LCn`` above 9, none at 0 or below; ``LN`` + non-blank name."""
    kind = F.col("adspacetype")
    return optional_tags(
        (kind > 0, F.format_string("LC%02d", kind)),
        (not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename"))),
    )


def channel_tags(min_provider: int = 100000) -> Column:
    """``CN`` + provider id when the id is at least ``min_provider``."""
    provider = F.col("adplatformproviderid")
    return optional_tags((provider >= min_provider, F.concat(F.lit("CN"), provider.cast("string"))))


def _code(column: str, codes, other: str, labels=None, other_label=None) -> Column:
    c = F.col(column)
    expr = None
    for value, code in codes:
        text = F.lit(code if labels is None else f"{labels[value]} {code}")
        expr = F.when(c == value, text) if expr is None else expr.when(c == value, text)
    return expr.otherwise(F.lit(other if labels is None else f"{other_label} {other}"))


def device_tags(labelled: bool = False) -> Column:
    """Always three codes: operating system, network and carrier (labelled: after a label)."""
    if labelled:
        codes = [
            _code("client", OS_CODES, OS_OTHER, OS_LABELS, OS_OTHER_LABEL),
            _code("networkmannername", NETWORK_CODES, NETWORK_OTHER, NETWORK_LABELS, OTHER_LABEL),
            _code("ispname", CARRIER_CODES, CARRIER_OTHER, CARRIER_LABELS, OTHER_LABEL),
        ]
    else:
        codes = [
            _code("client", OS_CODES, OS_OTHER),
            _code("networkmannername", NETWORK_CODES, NETWORK_OTHER),
            _code("ispname", CARRIER_CODES, CARRIER_OTHER),
        ]
    return F.array(*[tag(c) for c in codes])


def keyword_tags(stopwords: Sequence[str] = DEFAULT_STOPWORDS, min_len: int = 3, max_len: int = 8) -> Column:
    """``K`` + each pipe-separated keyword of length ``min_len``..``max_len`` that is no stop word.

    Words are not trimmed (spaces count in the length and stay in the tag) and a word repeated
    in one event is tagged each time.  The stop list is a short literal set checked inside the
    projection, so no join is needed; ``stopword_list`` reads it from a table.
    """
    words = F.split(F.col("keywords"), r"\|", -1)
    kept = F.filter(words, lambda w: (F.length(w) >= min_len) & (F.length(w) <= max_len)
                    & ~w.isin(list(stopwords)))
    return F.transform(kept, lambda w: tag(F.concat(F.lit("K"), w)))


def stopword_list(table: DataFrame, word: str = "word", most: int = MAX_STOPWORDS) -> list[str]:
    """The distinct words of a stop-word table.  They become part of the plan, so more than ``most`` are refused.

    ``audience.keyword_audience`` leaves out the words of a table of any size, by a join.
    """
    words = [r[0] for r in table.select(word).where(F.col(word).isNotNull()).distinct().take(most + 1)]
    if len(words) > most:
        raise ValueError(f"the stop-word table has more than {most} words")
    return sorted(words)


def location_tags(keep_blank: bool = False) -> Column:
    """``ZP`` + province and ``ZC`` + city; blank values are skipped unless ``keep_blank``."""
    province, city = F.col("provincename"), F.col("cityname")
    if keep_blank:
        return F.array(tag(F.concat(F.lit("ZP"), F.coalesce(province, F.lit("")))),
                       tag(F.concat(F.lit("ZC"), F.coalesce(city, F.lit("")))))
    return optional_tags((not_blank(province), F.concat(F.lit("ZP"), province)),
                         (not_blank(city), F.concat(F.lit("ZC"), city)))


def with_dictionary_name(events: DataFrame, apps: DataFrame, name: str = "_dict_name") -> DataFrame:
    """Left-join the app dictionary (``app_id``, ``app_name``; one row per id) on ``appid``.

    The dictionary is a catalogue of apps, small next to the event stream; the planner broadcasts
    it when its measured size is under the broadcast threshold and shuffles both sides otherwise.
    """
    dictionary = apps.select(F.col("app_id").alias("_dict_id"), F.col("app_name").alias(name))
    return events.join(dictionary, events["appid"] == dictionary["_dict_id"], "left").drop("_dict_id")


def app_tagger(apps: DataFrame) -> Tagger:
    """``APP`` + the logged name if not blank, else the dictionary name, else the app id."""
    def tagger(events: DataFrame) -> tuple[DataFrame, Column]:
        joined = with_dictionary_name(events, apps)
        name = (F.when(not_blank("appname"), F.col("appname"))
                .otherwise(F.coalesce(F.col("_dict_name"), F.col("appid"))))
        tags = optional_tags((not_blank("appname") | not_blank("appid"), F.concat(F.lit("APP"), name)))
        return joined, tags
    return tagger


def app_placeholder_tagger(apps: DataFrame, placeholder: str = "其他", prefix: str = "LN") -> Tagger:
    """``prefix`` + app name; the placeholder name is replaced by the dictionary name.

    The default prefix is the ad-space name prefix, so equal names merge into one tag.  A missing
    dictionary entry for a placeholder, or a blank logged name, gives no tag; a dictionary name is
    used as published.
    """
    def tagger(events: DataFrame) -> tuple[DataFrame, Column]:
        joined = with_dictionary_name(events, apps)
        is_placeholder = F.col("appname") == placeholder
        name = F.when(is_placeholder, F.col("_dict_name")).otherwise(F.col("appname"))
        keep = F.when(is_placeholder, F.col("_dict_name").isNotNull()).otherwise(not_blank("appname"))
        return joined, optional_tags((F.coalesce(keep, F.lit(False)), F.concat(F.lit(prefix), name)))
    return tagger


def business_area_tagger(cache: DataFrame, cell_col: str = "cell") -> Tagger:
    """One unprefixed tag per business-area name cached for the event's geohash cell.

    ``cache`` is ``(geohash, areas)`` with names joined by commas.  Events need a ``cell`` column
    (see ``logweave.operators.geo.with_geo_cell``).
    """
    def tagger(events: DataFrame) -> tuple[DataFrame, Column]:
        names = cache.select(F.col("geohash").alias("_cache_cell"), F.col("areas").alias("_areas"))
        joined = events.join(names, events[cell_col] == names["_cache_cell"], "left").drop("_cache_cell")
        parts = F.filter(F.split(F.coalesce(F.col("_areas"), F.lit("")), ",", -1), lambda n: n != "")
        return joined, F.transform(parts, lambda n: tag(n))
    return tagger


ad_space_tagger = _plain(ad_space_tags)
channel_tagger = _plain(channel_tags)
device_tagger = _plain(lambda: device_tags(False))
device_labelled_tagger = _plain(lambda: device_tags(True))
keyword_tagger = _plain(keyword_tags)
location_tagger = _plain(lambda: location_tags(False))
location_with_blanks_tagger = _plain(lambda: location_tags(True))


def keyword_tagger_without(stopwords: Sequence[str]) -> Tagger:
    """The keyword tagger with a stop list of its own."""
    return _plain(lambda: keyword_tags(stopwords))


def apply_taggers(events: DataFrame, taggers: Sequence[Tagger], name: str = "tags") -> DataFrame:
    """Events with one ``array<struct<tag, weight>>`` column holding the tags of every tagger."""
    arrays = []
    for tagger in taggers:
        events, tags = tagger(events)
        arrays.append(tags)
    combined = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    return events.withColumn(name, combined)


def tag_rows(events: DataFrame, taggers: Sequence[Tagger], keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One ``(keys..., tag, weight)`` row per tag an event receives."""
    tagged = apply_taggers(events, taggers)
    # A plain ``inline`` makes the optimizer work out all tags a second time, to drop events without any first.
    return tagged.select(*keys, F.inline_outer("tags")).where(F.col("weight").isNotNull())
