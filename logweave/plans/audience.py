"""Queries over the bidding log about people: reach, look-alikes, keywords, frequency, hashed ids and kept profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import audience, click_rate, dictionary, geo, graph, identity, profiles
from logweave.plans import adlog
from logweave.session import materialize, scratch_path, scratch_tables
from logweave.sources.adlog import AD_LOG_FIELDS, load_clean
from logweave.sources.cells import write_cells
from logweave.sources.sinks import publish_snapshot
from logweave.sources.tables import read_table


def advertiser_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and people that each advertiser reached; people are the components of linked device ids."""
    with scratch_tables(spark):
        events = identity.without_junk_imei(adlog.ad_events(spark, data_dir))
        events = materialize(events.select("advertisersid", "requestmode", "iseffective", *identity.ID_COLUMNS), "ad-contacts")
        people = graph.connected_components(identity.identity_edges(events))
        return materialize(audience.advertiser_reach(events, people), "advertiser-reach", keep=True)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the tag profile of every user who never clicked resembles those of the users who did."""
    with scratch_tables(spark):
        users = adlog.user_profiles_compact(spark, data_dir)
        clickers = adlog.ad_events(spark, data_dir).where(audience.is_click()).select(identity.primary_id().alias("user"))
        return materialize(audience.lookalikes(users, clickers), "lookalikes", keep=True)


def keyword_audience(spark: SparkSession, data_dir: str, stop_words: str | None = None) -> DataFrame:
    """Audience of each keyword, without stop words; these are found in the log and kept as a table at ``stop_words``."""
    path = stop_words or scratch_path(spark, "stop-words")
    with scratch_tables(spark):
        words = materialize(audience.keyword_events(adlog.ad_events(spark, data_dir)), "keyword-events")
        audience.frequent_keywords(words).write.parquet(path)
        return materialize(audience.keyword_audience(words, spark.read.parquet(path)), "keyword-audience", keep=True)


def exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often people click after seeing an advertiser's ads once, twice or n times."""
    return audience.exposure_response(identity.without_junk_imei(adlog.ad_events(spark, data_dir)))


def click_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected clicks per impression of each kind of bid request, learned from the log's impressions and clicks."""
    return click_rate.click_rates(adlog.ad_events(spark, data_dir))


def hashed_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device behind each hashed device id of the log."""
    return identity.match_hashed_ids(adlog.ad_events(spark, data_dir))


def ad_log_clean_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the log as a clean table in ``folder`` and return how much of each numeric field was empty or repaired."""
    folder = folder or scratch_path(spark, "ad-log-clean")
    report = load_clean(read_table(spark, data_dir, "ad_log"), f"{folder}/events", f"{folder}/short-lines")
    return spark.createDataFrame(report, "position int, field string, type string, empty bigint, repaired bigint, total double")


def app_dictionary_from_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The app dictionary kept in ``folder``, with names from the log for apps that the catalogue leaves without one."""
    folder = folder or scratch_path(spark, "app-dictionary")
    with scratch_tables(spark):
        kept = adlog.app_dictionary(spark, data_dir, folder)
        found = materialize(dictionary.names_from_log(adlog.ad_events(spark, data_dir), kept), "names-from-log")
        state = publish_snapshot(spark, folder, found, dictionary.replace_names)
        marked = state.join(found.select("app_id", F.lit(True).alias("from_log")), "app_id", "left")
        return materialize(marked.select("app_id", "app_name", F.coalesce("from_log", F.lit(False)).alias("from_log")),
                           "app-dictionary", keep=True)


def keep_profiles(spark: SparkSession, data_dir: str, folder: str, days: Sequence[str]) -> None:
    """Build the profiles of each of ``days`` (``yyyy-MM-dd``) and put them into the kept table of cells in ``folder``.

    The log is read once, and the cells of all days are built together.  Writing a day again replaces its cells and leaves all others.
    """
    with scratch_tables(spark):
        day = F.substring("requestdate", 1, 10)
        events = adlog.ad_events(spark, data_dir).where(day.isin(list(days))).withColumn("day", F.replace(day, F.lit("-"), F.lit("")))
        areas = geo.business_areas(read_table(spark, data_dir, "geo_replies"))
        # All cells with a reply are refreshed, used or not: finding the used ones would take a pass over the events of its own.
        cache = materialize(geo.refresh_area_cache(areas, read_table(spark, data_dir, "area_cache"), areas), "area-cache")
        tags = profiles.user_profiles(events, adlog.app_names(spark, data_dir), cache, by=["day"])
        cells = materialize(profiles.profile_cells(tags, F.col("day")), "daily-cells", by=["qualifier"])
        for number in (day.replace("-", "") for day in days):
            write_cells(folder, number, cells.where(F.col("qualifier") == number))


# Reference SQL (DuckDB dialect) stating what the queries return; the tests compare the results with it.
_ROWS = "WITH kept AS (SELECT f FROM (SELECT string_split(line, ',') AS f FROM ad_log) WHERE len(f) >= 85)"
_IS_FILLED = adlog.NOT_BLANK_SQL


def _integer(at: int) -> str:
    """Field ``at`` (from 1) as an integer, 0 if it is none."""
    return f"coalesce(CASE WHEN regexp_full_match(f[{at}], '[+-]?[0-9]+') THEN TRY_CAST(f[{at}] AS INTEGER) END, 0)"


def _ids(junk: str = "false") -> str:
    """The device ids of an event in priority order, each NULL if blank; ``junk`` tells an imei that counts as blank."""
    return ", ".join(f"CASE WHEN {_IS_FILLED.format(f'f[{at}]')} AND NOT ({junk if at == 47 else 'false'}) THEN '{prefix}: ' || f[{at}] END"
                     for prefix, at in adlog.ID_FIELDS)


_EVENTS = _ROWS + """,
ev AS (SELECT f, f[12] AS requestdate, f[14] AS appid, f[15] AS appname, f[81] AS keywords,
              {advertiser} AS advertiser_id, {mode} = 2 AND {effective} = 1 AS seen, {mode} = 3 AND {effective} = 1 AS clicked
       FROM kept)
""".format(advertiser=_integer(2), mode=_integer(9), effective=_integer(31))

_ONLY_ZEROS = "regexp_full_match(f[47], '0+')"
_USER = f"coalesce({_ids()})"
_USER_WITHOUT_JUNK = f"coalesce({_ids(_ONLY_ZEROS)})"

KEYWORD_AUDIENCE_SQL = _EVENTS + f""",
numbered AS (SELECT row_number() OVER () AS n, {_USER} AS user_id, * FROM ev),
words AS (SELECT DISTINCT n, user_id, seen, clicked, unnest(string_split(keywords, '|')) AS keyword FROM numbered),
fit AS (SELECT * FROM words WHERE length(keyword) BETWEEN 3 AND 8),
stop AS (SELECT keyword FROM fit GROUP BY keyword
         HAVING count(*) * 20 > (SELECT count(*) FROM ev WHERE keywords <> ''))
SELECT keyword, count(*) AS events, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE seen) AS impressions,
       count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE clicked) / nullif(count(*) FILTER (WHERE seen), 0) AS click_rate
FROM fit WHERE keyword NOT IN (SELECT keyword FROM stop) GROUP BY keyword"""

EXPOSURE_RESPONSE_SQL = _EVENTS + f""",
timed AS (SELECT *, {_USER_WITHOUT_JUNK} AS user_id FROM ev
          WHERE (seen OR clicked) AND regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            AND TRY_CAST(requestdate AS TIMESTAMP) IS NOT NULL),
known AS (SELECT * FROM timed WHERE user_id IS NOT NULL),
pairs AS (SELECT count(*) FILTER (WHERE seen) AS most FROM known GROUP BY user_id, advertiser_id),
clicks AS (SELECT (SELECT count(*) FROM known s WHERE s.seen AND s.user_id = c.user_id AND s.advertiser_id = c.advertiser_id
                                                 AND s.requestdate <= c.requestdate) AS exposure
           FROM known c WHERE clicked),
levels AS (SELECT unnest(range(0, (SELECT max(most) FROM pairs) + 1)) AS exposure)
SELECT exposure, (SELECT count(*) FROM pairs WHERE most >= l.exposure) AS pairs,
       (SELECT count(*) FROM clicks c WHERE c.exposure = l.exposure) AS clicks,
       (SELECT count(*) FROM clicks c WHERE c.exposure = l.exposure) / (SELECT count(*) FROM pairs WHERE most >= l.exposure) AS click_rate
FROM levels l"""

# (plain id, its field, fields of its MD5 and SHA-1), counted from 1.
_HASH_FIELDS = [("imei", 47, 62, 67), ("mac", 48, 63, 68), ("idfa", 49, 64, 69), ("openudid", 50, 65, 70), ("androidid", 51, 66, 71)]

HASHED_ID_MATCH_SQL = _ROWS + ",\nhashed AS (" + " UNION ALL ".join(
    f"SELECT '{kind}{hashed}' AS field, lower(f[{at}]) AS hashed_id, NOT (" +
    " OR ".join(_IS_FILLED.format(f"f[{plain}]") for _, plain, _, _ in _HASH_FIELDS) + f") AS bare FROM kept WHERE {_IS_FILLED.format(f'f[{at}]')}"
    for kind, _, md5, sha1 in _HASH_FIELDS for hashed, at in (("md5", md5), ("sha1", sha1))) + "),\nplain AS (" + " UNION ".join(
    f"SELECT '{kind}{hashed}' AS field, {hashed}(f[{at}]) AS hashed_id, f[{at}] AS plain_id FROM kept WHERE {_IS_FILLED.format(f'f[{at}]')}"
    for kind, at, _, _ in _HASH_FIELDS for hashed in ("md5", "sha1")) + """)
SELECT h.field, h.hashed_id, p.plain_id, count(*) AS events, count(*) FILTER (WHERE bare AND p.plain_id IS NOT NULL) AS regained
FROM hashed h LEFT JOIN plain p USING (field, hashed_id) GROUP BY h.field, h.hashed_id, p.plain_id"""

ADVERTISER_REACH_SQL = _EVENTS + f""",
ids AS (SELECT seen, clicked, advertiser_id, {_USER_WITHOUT_JUNK} AS main, list_filter([{_ids(_ONLY_ZEROS)}], lambda x: x IS NOT NULL) AS others FROM ev),
links AS (SELECT main AS a, unnest(others) AS b FROM ids WHERE main IS NOT NULL),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  WITH RECURSIVE walk(id, other) AS (
    SELECT a, b FROM both_ways UNION SELECT w.id, n.b FROM walk w JOIN both_ways n ON w.other = n.a)
  SELECT id, min(other) AS person FROM walk GROUP BY id),
contacts AS (SELECT i.*, r.person FROM ids i LEFT JOIN reached r ON i.main = r.id WHERE seen OR clicked)
""" + " UNION ALL ".join(f"""SELECT {key} AS advertiser_id, count(*) FILTER (WHERE seen) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE seen AND main IS NULL) AS anonymous, count(DISTINCT main) FILTER (WHERE seen) AS devices,
       count(DISTINCT person) FILTER (WHERE seen) AS people,
       count(*) FILTER (WHERE seen AND main IS NOT NULL) / nullif(count(DISTINCT person) FILTER (WHERE seen), 0) AS frequency
FROM contacts {group}""" for key, group in (("advertiser_id", "GROUP BY advertiser_id"), ("CAST(NULL AS INTEGER)", "")))

APP_DICTIONARY_FROM_LOG_SQL = _EVENTS + f""",
catalogue AS ({adlog.APP_DICTIONARY_SQL}),
named AS (SELECT appid, appname, count(*) AS times FROM ev
          WHERE {_IS_FILLED.format("appid")} AND {_IS_FILLED.format("appname")} AND appname NOT IN ('其他', '未知') GROUP BY appid, appname),
best AS (SELECT appid, appname FROM (
           SELECT *, row_number() OVER (PARTITION BY appid ORDER BY times DESC, appname) AS place FROM named) WHERE place = 1
           AND appid NOT IN (SELECT app_id FROM catalogue WHERE app_id IS NOT NULL AND {_IS_FILLED.format("coalesce(app_name, '')")}))
SELECT coalesce(c.app_id, b.appid) AS app_id, coalesce(b.appname, c.app_name) AS app_name, b.appid IS NOT NULL AS from_log
FROM catalogue c FULL OUTER JOIN best b ON c.app_id = b.appid"""


# A finite decimal number between spaces or tabs, else NULL.
_NUMBER = r"""CASE WHEN regexp_full_match({0}, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                   AND isfinite(TRY_CAST(trim({0}, chr(32) || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim({0}, chr(32) || chr(9)) AS DOUBLE) END"""
_WHOLE = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN CAST(TRY_CAST({0} AS INTEGER) AS DOUBLE) END"

CLEAN_LOAD_SQL = _ROWS + ",\nread AS (" + " UNION ALL ".join(
    f"SELECT {i} AS position, '{name}' AS field, '{kind.upper()}' AS type, f[{i + 1}] AS given, "
    f"{(_WHOLE if kind == 'int' else _NUMBER).format(f'f[{i + 1}]')} AS value FROM kept"
    for i, (name, kind) in enumerate(AD_LOG_FIELDS) if kind != "string") + """)
SELECT position, field, type, count(*) FILTER (WHERE given = '') AS empty,
       count(*) FILTER (WHERE given <> '' AND value IS NULL) AS repaired, coalesce(sum(value), 0) AS total
FROM read GROUP BY position, field, type"""
