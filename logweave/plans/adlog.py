"""Queries over the bidding log: ingest, funnel reports, ids, tags, geography and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions.values import money_sum
from logweave.operators import dictionary, funnel, geo, graph, identity, profiles
from logweave.operators import tags as T
from logweave.session import materialize, scratch_path, scratch_tables
from logweave.sources import sinks
from logweave.sources.adlog import AD_LOG_FIELD_COUNT, field_count, parse_ad_log, typed_fields
from logweave.sources.tables import read_table


def ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bidding events parsed from the raw ``ad_log`` lines."""
    return parse_ad_log(read_table(spark, data_dir, "ad_log"))


def ad_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed bidding log: 85 typed columns per line with at least 85 fields."""
    return ad_events(spark, data_dir)


def ingest_ad_log(lines: DataFrame, path: str) -> dict:
    """Parse raw lines, write them as Parquet at ``path`` (failing if it exists) and return
    totals gathered by the same pass: lines read, kept and dropped, and money sums of kept lines.
    """
    line = F.col("line")
    kept = field_count(line) >= AD_LOG_FIELD_COUNT
    fields = F.split(line, ",", -1)
    staged = lines.select(kept.alias("_kept"), fields.alias("_f"))
    typed = staged.select("_kept", *typed_fields(F.col("_f")))
    observation = Observation("ingest_totals")
    observed = typed.observe(
        observation,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("_kept").alias("lines_kept"),
        money_sum(F.when(F.col("_kept"), F.col("winprice"))).alias("win_price_sum"),
        money_sum(F.when(F.col("_kept"), F.col("adpayment"))).alias("ad_payment_sum"),
    )
    sinks.write_parquet(observed.where("_kept").drop("_kept"), path)
    totals = observation.get
    totals["lines_dropped"] = totals["lines_read"] - totals["lines_kept"]
    return totals


def ad_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bidding log into Parquet and return the stored events."""
    path = scratch_path(spark, "ad_log_ingest")
    ingest_ad_log(read_table(spark, data_dir, "ad_log"), path)
    return spark.read.parquet(path)


def ingest_observed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals observed while the ingest writes its table, without a second scan."""
    totals = ingest_ad_log(read_table(spark, data_dir, "ad_log"), scratch_path(spark, "ad_log_ingest"))
    schema = ("lines_read bigint, lines_kept bigint, lines_dropped bigint, "
              "win_price_sum double, ad_payment_sum double")
    row = (totals["lines_read"], totals["lines_kept"], totals["lines_dropped"],
           totals["win_price_sum"], totals["ad_payment_sum"])
    return spark.createDataFrame([tuple(None if v is None else v for v in row)], schema)


def funnel_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel report per province and city, money in yuan."""
    return funnel.funnel_by_geo(ad_events(spark, data_dir))


def funnel_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel report per device type label (phone, tablet, other)."""
    return funnel.funnel_by_device_type(ad_events(spark, data_dir))


def funnel_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel report per operating-system label of the client code."""
    return funnel.funnel_by_os(ad_events(spark, data_dir))


def funnel_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel report per raw network name."""
    return funnel.funnel_by_network(ad_events(spark, data_dir))


def funnel_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel report per raw carrier name."""
    return funnel.funnel_by_carrier(ad_events(spark, data_dir))


def geo_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("provincename", "cityname").agg(F.count("*").alias("ct")).select(
        "ct", "provincename", "cityname")


def geo_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and city, also written as JSON folders per province and city."""
    counts = materialize(geo_counts(ad_events(spark, data_dir)), "geo-counts")
    sinks.write_json_partitioned(counts, scratch_path(spark, "geo_event_counts"), ["provincename", "cityname"])
    return counts


def filter_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with at least one usable device id, with their raw id fields."""
    return identity.filter_identified(ad_events(spark, data_dir))


def filter_unknown_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids of events whose name is the unknown placeholder."""
    return dictionary.unknown_apps(ad_events(spark, data_dir))


def user_primary_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.with_primary_id(ad_events(spark, data_dir)).select("sessionid", "user_id")


def user_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.with_all_ids(ad_events(spark, data_dir)).select("sessionid", "ids")


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_edges(ad_events(spark, data_dir))


def app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary ``(app_id, app_name)`` parsed from the catalogue export."""
    return dictionary.app_dictionary(read_table(spark, data_dir, "app_dict"))


def app_dictionary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the catalogue onto the key-value table kept in ``folder`` (a new one by default).

    Ids of the catalogue take its latest name; all other ids of the table stay.
    """
    entries = dictionary.app_dictionary(read_table(spark, data_dir, "app_dict"))
    return sinks.publish_snapshot(spark, folder or scratch_path(spark, "app_dictionary"), entries,
                                  dictionary.replace_names)


def _tags(spark: SparkSession, data_dir: str, tagger: T.Tagger) -> DataFrame:
    return T.tag_rows(ad_events(spark, data_dir), [tagger])


def tag_ad_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.ad_space_tagger)


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.app_tagger(app_names(spark, data_dir)))


def tag_app_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.app_placeholder_tagger(app_names(spark, data_dir)))


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.channel_tagger)


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.device_tagger)


def tag_device_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.device_labelled_tagger)


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.keyword_tagger)


def tag_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir, T.location_tagger)


def geo_cell_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's 8-character geohash cell inside the service area."""
    return geo.with_geo_cell(ad_events(spark, data_dir)).select("sessionid", "long", "lat", "cell")


def geocode_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.business_areas(read_table(spark, data_dir, "geo_replies"))


def refreshed_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area cache after refreshing the cells the events use (not yet written)."""
    cells = geo.with_geo_cell(ad_events(spark, data_dir)).select("cell")
    return geo.refresh_area_cache(cells, read_table(spark, data_dir, "area_cache"),
                                  geo.business_areas(read_table(spark, data_dir, "geo_replies")))


def published_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the area cache and publish it as a new snapshot, never over the one being read."""
    path = scratch_path(spark, "area_cache")
    sinks.write_parquet(refreshed_cache(spark, data_dir), path)
    return spark.read.parquet(path)


def geo_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_cache(spark, data_dir)


def tag_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    events = geo.with_geo_cell(ad_events(spark, data_dir))
    return T.tag_rows(events, [T.business_area_tagger(published_cache(spark, data_dir))])


def poi_business_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.poi_business_area_counts(read_table(spark, data_dir, "geo_replies"))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.poi_type_counts(read_table(spark, data_dir, "geo_replies"))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest id) of every device id in the identity graph."""
    events = ad_events(spark, data_dir)
    return graph.connected_components(identity.identity_edges(events))


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_members(connected_components(spark, data_dir))


def user_profiles_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_profiles_compact(ad_events(spark, data_dir), app_names(spark, data_dir))


def user_profiles_daily(spark: SparkSession, data_dir: str, day: str = "20261101", folder: str | None = None) -> DataFrame:
    """Daily tag profiles per user, also kept as one cell per user and day in the table in ``folder``.

    Running a day again replaces its cells of the same users; all other cells stay.
    """
    with scratch_tables(spark):
        events = stored_events(spark, data_dir)
        cache = materialize(geo.refresh_area_cache(events.select("cell"), read_table(spark, data_dir, "area_cache"),
                                                   geo.business_areas(read_table(spark, data_dir, "geo_replies"))),
                            "area-cache")
        result = materialize(profiles.user_profiles(events, app_names(spark, data_dir), cache), "profiles", keep=True)
        cells = profiles.profile_cells(result, day)
        sinks.publish_snapshot(spark, folder or scratch_path(spark, "profile_cells"), cells, profiles.merge_cells)
        return result


#: What tags read from an event with its geohash cell, besides its device ids.
PROFILE_FIELDS = ["adspacetype", "adspacetypename", "appid", "appname", "adplatformproviderid", "client",
                  "networkmannername", "ispname", "keywords", "provincename", "cityname", "cell"]


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of bidding events that profiles need, written once as Parquet below the checkpoint folder.

    Jobs that read the events several times (identity graph, cache refresh, tagging) read this
    columnar copy, pruned to the columns each step needs, instead of splitting every raw line
    again for each step.  The geohash cells are worked out here, once.
    """
    return materialize(geo.with_geo_cell(ad_events(spark, data_dir)).select(*PROFILE_FIELDS, *identity.ID_COLUMNS), "ad-events")


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles merged across each identity component, with member ids as weight-0 tags."""
    with scratch_tables(spark):
        events = stored_events(spark, data_dir)
        components = graph.connected_components(identity.identity_edges(events))
        cache = materialize(geo.refresh_area_cache(events.select("cell"), read_table(spark, data_dir, "area_cache"),
                                                   geo.business_areas(read_table(spark, data_dir, "geo_replies"))),
                            "area-cache")
        found = profiles.unified_profiles(events, app_names(spark, data_dir), cache, components)
        return materialize(found, "unified-profiles", keep=True)


# Reference SQL (DuckDB dialect) for the funnel per province and city; the tests compare the
# Spark result with it.  Integers follow Integer.parseInt and doubles Double.parseDouble, bad
# text reading as 0; money is summed exactly over finite values.
_FUNNEL_EVENTS = r"""
WITH raw AS (SELECT string_split(line, ',') AS f FROM ad_log),
kept AS (SELECT f FROM raw WHERE len(f) >= 85),
ints AS (
  SELECT f[25] AS provincename, f[26] AS cityname, f[30] AS networkmannername, f[28] AS ispname,
         coalesce(CASE WHEN regexp_full_match(f[35], '[+-]?[0-9]+') THEN TRY_CAST(f[35] AS INTEGER) END, 0) AS devicetype,
         coalesce(CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END, 0) AS client,
         coalesce(CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END, 0) AS requestmode,
         coalesce(CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN TRY_CAST(f[36] AS INTEGER) END, 0) AS processnode,
         coalesce(CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN TRY_CAST(f[31] AS INTEGER) END, 0) AS iseffective,
         coalesce(CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN TRY_CAST(f[32] AS INTEGER) END, 0) AS isbilling,
         coalesce(CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN TRY_CAST(f[40] AS INTEGER) END, 0) AS isbid,
         coalesce(CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN TRY_CAST(f[43] AS INTEGER) END, 0) AS iswin,
         f[42] AS winprice_text, f[76] AS adpayment_text
  FROM kept),
money AS (
  SELECT *,
    CASE WHEN regexp_full_match(winprice_text, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
         THEN coalesce(TRY_CAST(regexp_replace(trim(winprice_text, chr(32) || chr(9)), '[fFdD]$', '') AS DOUBLE),
                       CASE WHEN starts_with(trim(winprice_text), '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE 0 END AS winprice,
    CASE WHEN regexp_full_match(adpayment_text, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
         THEN coalesce(TRY_CAST(regexp_replace(trim(adpayment_text, chr(32) || chr(9)), '[fFdD]$', '') AS DOUBLE),
                       CASE WHEN starts_with(trim(adpayment_text), '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE 0 END AS adpayment
  FROM ints)
"""


def _exact_money_sum(col: str, divisor: int = 1000) -> str:
    return f"""CASE WHEN bool_or(isnan({col})) OR (bool_or({col} = 'inf'::DOUBLE) AND bool_or({col} = -'inf'::DOUBLE)) THEN 'nan'::DOUBLE
            WHEN bool_or({col} = 'inf'::DOUBLE) THEN 'inf'::DOUBLE
            WHEN bool_or({col} = -'inf'::DOUBLE) THEN -'inf'::DOUBLE
            ELSE CAST(sum(CAST(CASE WHEN isfinite({col}) THEN {col} END AS DECIMAL(38, 6))) / {divisor} AS DOUBLE) END"""


def _funnel_sql(dims: str, divisor: int) -> str:
    """Funnel measures grouped by the comma-separated expressions ``dims`` (each ``expr AS name``)."""
    keys = ", ".join(d.rsplit(" AS ", 1)[0] for d in dims.split(";"))
    return _FUNNEL_EVENTS + f"""
SELECT {", ".join(dims.split(";"))},
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 3) AS ad_requests,
       count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
       count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1)
         / nullif(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1), 0) AS win_rate,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1)
         / nullif(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1), 0) AS click_rate,
       {_exact_money_sum("winprice", divisor)} AS win_price,
       {_exact_money_sum("adpayment", divisor)} AS ad_payment
FROM money GROUP BY {keys}"""


FUNNEL_BY_GEO_SQL = _funnel_sql("provincename AS provincename;cityname AS cityname", 1000)
FUNNEL_BY_DEVICE_TYPE_SQL = _funnel_sql(
    "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type", 1)
FUNNEL_BY_OS_SQL = _funnel_sql("CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os", 1)
FUNNEL_BY_NETWORK_SQL = _funnel_sql("networkmannername AS networkmannername", 1)
FUNNEL_BY_CARRIER_SQL = _funnel_sql("ispname AS ispname", 1)


# Expected tags as SQL (DuckDB dialect).  Blank is empty or only characters that
# Character.isWhitespace accepts.
_TAG_EVENTS = r"""
WITH raw AS (SELECT string_split(line, ',') AS f FROM ad_log),
ev AS (
  SELECT f[1] AS sessionid, f[25] AS provincename, f[26] AS cityname, f[34] AS adspacetypename,
         coalesce(CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END, 0) AS provider,
         coalesce(CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN TRY_CAST(f[33] AS INTEGER) END, 0) AS adspacetype
  FROM raw WHERE len(f) >= 85)
"""

NOT_BLANK_SQL = (r"NOT regexp_full_match({0}, '[\t\n\x0B\f\r\x1C-\x1F \x{{1680}}\x{{2000}}-\x{{2006}}"
              r"\x{{2008}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{205F}}\x{{3000}}]*')")

LOCATION_TAGS_SQL = _TAG_EVENTS + f"""
SELECT sessionid, 'ZP' || provincename AS tag, 1 AS weight FROM ev
WHERE provincename IS NOT NULL AND {NOT_BLANK_SQL.format("provincename")}
UNION ALL
SELECT sessionid, 'ZC' || cityname AS tag, 1 AS weight FROM ev
WHERE cityname IS NOT NULL AND {NOT_BLANK_SQL.format("cityname")}"""

CHANNEL_TAGS_SQL = _TAG_EVENTS + """
SELECT sessionid, 'CN' || CAST(provider AS VARCHAR) AS tag, 1 AS weight FROM ev WHERE provider >= 100000"""

AD_SPACE_TAGS_SQL = _TAG_EVENTS + f"""
SELECT sessionid, CASE WHEN adspacetype <= 9 THEN 'LC0' ELSE 'LC' END || CAST(adspacetype AS VARCHAR) AS tag,
       1 AS weight FROM ev WHERE adspacetype >= 1
UNION ALL
SELECT sessionid, 'LN' || adspacetypename AS tag, 1 AS weight FROM ev
WHERE adspacetypename IS NOT NULL AND {NOT_BLANK_SQL.format("adspacetypename")}"""

_DEVICE_EVENTS = r"""
WITH raw AS (SELECT string_split(line, ',') AS f FROM ad_log),
ev AS (
  SELECT f[1] AS sessionid, f[30] AS network, f[28] AS carrier, f[81] AS keywords, f[14] AS appid, f[15] AS appname,
         coalesce(CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END, 0) AS client
  FROM raw WHERE len(f) >= 85)
"""

DEVICE_TAGS_SQL = _DEVICE_EVENTS + """
SELECT sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
                  ELSE 'D00010004' END AS tag, 1 AS weight FROM ev
UNION ALL
SELECT sessionid, CASE WHEN network = 'Wifi' THEN 'D00020001' WHEN network = '4G' THEN 'D00020002'
                       WHEN network = '3G' THEN 'D00020003' WHEN network = '2G' THEN 'D00020004'
                       ELSE 'D00020005' END, 1 FROM ev
UNION ALL
SELECT sessionid, CASE WHEN carrier = '移动' THEN 'D00030001' WHEN carrier = '联通' THEN 'D00030002'
                       WHEN carrier = '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM ev"""

KEYWORD_TAGS_SQL = _DEVICE_EVENTS + """
SELECT sessionid, 'K' || word AS tag, 1 AS weight
FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS word FROM ev WHERE keywords IS NOT NULL)
WHERE length(word) BETWEEN 3 AND 8 AND word NOT IN ('高清在线', '免费观看', '最新版')"""

UNKNOWN_APPS_SQL = _DEVICE_EVENTS + "SELECT appid, appname FROM ev WHERE appname = '未知'"

# (prefix, 1-based field) of the device ids in priority order, for the SQL below.
ID_FIELDS = [("IM", 47), ("MC", 48), ("OD", 50), ("AD", 51), ("ID", 49), ("IMM", 62), ("MCM", 63),
              ("ODM", 65), ("ADM", 66), ("IDM", 64), ("IMS", 67), ("MCS", 68), ("ODS", 70), ("ADS", 71),
              ("IDS", 69)]

PRIMARY_IDS_SQL = r"""
WITH raw AS (SELECT string_split(line, ',') AS f FROM ad_log WHERE len(string_split(line, ',')) >= 85),
ids AS (SELECT f[1] AS sessionid, coalesce(""" + ", ".join(
    f"CASE WHEN f[{i}] IS NOT NULL AND {NOT_BLANK_SQL.format(f'f[{i}]')} THEN '{p}: ' || f[{i}] END"
    for p, i in ID_FIELDS) + r""") AS user_id FROM raw)
SELECT sessionid, user_id FROM ids WHERE user_id IS NOT NULL"""

APP_DICTIONARY_SQL = """
WITH raw AS (SELECT string_split(line, chr(9)) AS f FROM app_dict),
entries AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS seq,
         f[5] AS app_id, f[2] AS app_name
  FROM raw WHERE len(f) >= 5)
SELECT app_id, app_name FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY seq DESC NULLS LAST, app_name DESC) AS rn
  FROM entries) WHERE rn = 1"""

INGEST_TOTALS_SQL = _FUNNEL_EVENTS + f"""
SELECT (SELECT count(*) FROM ad_log) AS lines_read, count(*) AS lines_kept,
       (SELECT count(*) FROM ad_log) - count(*) AS lines_dropped,
       {_exact_money_sum("winprice", 1)} AS win_price_sum, {_exact_money_sum("adpayment", 1)} AS ad_payment_sum
FROM money"""

GEO_EVENT_COUNTS_SQL = _FUNNEL_EVENTS + """
SELECT count(*) AS ct, provincename, cityname FROM money GROUP BY provincename, cityname"""

_ID_LISTS = r"""
WITH raw AS (SELECT string_split(line, ',') AS f FROM ad_log WHERE len(string_split(line, ',')) >= 85),
listed AS (SELECT f[1] AS sessionid, list_filter([""" + ", ".join(
    f"CASE WHEN f[{i}] IS NOT NULL AND {NOT_BLANK_SQL.format(f'f[{i}]')} THEN '{p}: ' || f[{i}] END"
    for p, i in ID_FIELDS) + r"""], lambda x: x IS NOT NULL) AS ids FROM raw)
"""

ALL_IDS_SQL = _ID_LISTS + "SELECT sessionid, ids FROM listed WHERE len(ids) > 0"

IDENTITY_EDGES_SQL = _ID_LISTS + """
SELECT DISTINCT src, dst FROM (SELECT ids[1] AS src, unnest(ids) AS dst FROM listed WHERE len(ids) > 0)"""

LABELLED_DEVICE_TAGS_SQL = _DEVICE_EVENTS + """
SELECT sessionid, CASE client WHEN 1 THEN '1 Android D00010001' WHEN 2 THEN '2 IOS D00010002'
                  WHEN 3 THEN '3 WinPhone D00010003' ELSE '_ 其 他 D00010004' END AS tag, 1 AS weight FROM ev
UNION ALL
SELECT sessionid, CASE WHEN network = 'Wifi' THEN 'WIFI D00020001' WHEN network = '4G' THEN '4G D00020002'
                       WHEN network = '3G' THEN '3G D00020003' WHEN network = '2G' THEN '2G D00020004'
                       ELSE '_ D00020005' END, 1 FROM ev
UNION ALL
SELECT sessionid, CASE WHEN carrier = '移动' THEN '移动 D00030001' WHEN carrier = '联通' THEN '联通 D00030002'
                       WHEN carrier = '电信' THEN '电信 D00030003' ELSE '_ D00030004' END, 1 FROM ev"""

_APP_EVENTS = _DEVICE_EVENTS + """,
dict AS (""" + APP_DICTIONARY_SQL.replace("WITH raw AS", "WITH dict_raw AS").replace(
    "FROM raw WHERE", "FROM dict_raw WHERE") + """)
"""

APP_TAGS_SQL = _APP_EVENTS + f"""
SELECT e.sessionid, 'APP' || CASE WHEN e.appname IS NOT NULL AND {NOT_BLANK_SQL.format("e.appname")} THEN e.appname
                                  WHEN d.app_name IS NOT NULL THEN d.app_name ELSE e.appid END AS tag, 1 AS weight
FROM ev e LEFT JOIN dict d ON d.app_id = e.appid
WHERE (e.appname IS NOT NULL AND {NOT_BLANK_SQL.format("e.appname")})
   OR (e.appid IS NOT NULL AND {NOT_BLANK_SQL.format("e.appid")})"""

APP_PLACEHOLDER_TAGS_SQL = _APP_EVENTS + f"""
SELECT e.sessionid, 'LN' || CASE WHEN e.appname = '其他' THEN d.app_name ELSE e.appname END AS tag, 1 AS weight
FROM ev e LEFT JOIN dict d ON d.app_id = e.appid
WHERE (e.appname = '其他' AND d.app_name IS NOT NULL)
   OR (e.appname <> '其他' AND {NOT_BLANK_SQL.format("e.appname")})"""

_POIS = """
WITH ok AS (SELECT reply FROM geo_replies
            WHERE json_valid(reply) AND json_type(reply) = 'OBJECT' AND json_extract_string(reply, '$.status') = '1'),
arrays AS (SELECT json_extract(reply, '$.regeocode.pois') AS arr FROM ok),
pois AS (SELECT unnest(json_extract(arr, '$[*]')) AS p FROM arrays WHERE json_type(arr) = 'ARRAY')
"""

POI_TYPE_COUNTS_SQL = _POIS + """
SELECT part AS poi_type, count(*) AS cnt
FROM (SELECT unnest(string_split(json_extract_string(p, '$.type'), ';')) AS part FROM pois WHERE json_type(p) = 'OBJECT')
WHERE part <> '' GROUP BY part"""

POI_BUSINESS_AREA_COUNTS_SQL = _POIS + """
SELECT json_extract_string(p, '$.businessarea') AS businessarea, count(*) AS cnt FROM pois
WHERE json_type(p) = 'OBJECT' AND json_type(json_extract(p, '$.businessarea')) = 'VARCHAR'
  AND json_extract_string(p, '$.businessarea') <> ''
GROUP BY 1"""

BUSINESS_AREAS_SQL = """
WITH replies AS (SELECT DISTINCT cell, reply FROM geo_replies),
parsed AS (
  SELECT cell, CASE WHEN json_valid(reply) AND json_type(reply) = 'OBJECT'
                         AND json_extract_string(reply, '$.status') = '1'
                    THEN json_extract(reply, '$.regeocode.addressComponent.businessAreas') END AS arr
  FROM replies)
SELECT cell, CASE WHEN json_type(arr) = 'ARRAY'
                  THEN list_filter([json_extract_string(e, '$.name') FOR e IN json_extract(arr, '$[*]')
                                    IF json_type(e) = 'OBJECT'], lambda x: x IS NOT NULL)
                  ELSE []::VARCHAR[] END AS areas
FROM parsed"""

_DOUBLE_TEXT = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*"


def _lenient_double_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DOUBLE_TEXT}') THEN coalesce("
            f"TRY_CAST(regexp_replace(trim({text}, chr(32) || chr(9)), '[fFdD]$', '') AS DOUBLE), "
            f"CASE WHEN starts_with(trim({text}), '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) ELSE 0 END")


GEO_CELLS_SQL = r"""
WITH raw AS (SELECT string_split(line, ',') AS f FROM ad_log WHERE len(string_split(line, ',')) >= 85),
coords AS (SELECT f[1] AS sessionid, f[23] AS long, f[24] AS lat,
                  """ + _lenient_double_sql("f[23]") + """ AS lon_d, """ + _lenient_double_sql("f[24]") + r""" AS lat_d
           FROM raw),
cells AS (
  SELECT *, CAST(floor((lon_d + 180) / 360 * 1048576) AS BIGINT) AS qlon,
            CAST(floor((lat_d + 90) / 180 * 1048576) AS BIGINT) AS qlat
  FROM coords WHERE NOT isnan(lon_d) AND NOT isnan(lat_d)
    AND lon_d BETWEEN 73 AND 135 AND lat_d BETWEEN 3 AND 54),
coded AS (
  SELECT sessionid, long, lat,
         list_sum([(((qlon >> b) & 1) << (2 * b + 1)) | (((qlat >> b) & 1) << (2 * b)) FOR b IN range(20)]) AS code
  FROM cells)
SELECT sessionid, long, lat,
       array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> (35 - 5 * i)) & 31) AS INT) + 1, 1)
                        FOR i IN range(8)], '') AS cell
FROM coded
UNION ALL
SELECT sessionid, long, lat, NULL AS cell FROM coords
WHERE isnan(lon_d) OR isnan(lat_d) OR NOT (lon_d BETWEEN 73 AND 135 AND lat_d BETWEEN 3 AND 54)"""

AREA_CACHE_REFRESH_SQL = """
WITH used AS (SELECT DISTINCT cell AS geohash FROM (""" + GEO_CELLS_SQL + """) WHERE cell IS NOT NULL),
areas AS (""" + BUSINESS_AREAS_SQL + """),
stale AS (SELECT u.geohash FROM used u
          WHERE NOT EXISTS (SELECT 1 FROM area_cache c WHERE c.geohash = u.geohash
                            AND c.areas IS NOT NULL AND c.areas <> '')),
fresh AS (SELECT s.geohash, array_to_string(a.areas, ',') AS areas FROM stale s JOIN areas a ON a.cell = s.geohash)
SELECT geohash, areas FROM area_cache WHERE geohash NOT IN (SELECT geohash FROM fresh)
UNION ALL
SELECT geohash, areas FROM fresh"""

BUSINESS_AREA_TAGS_SQL = """
WITH cells AS (""" + GEO_CELLS_SQL + """),
cache AS (""" + AREA_CACHE_REFRESH_SQL + """)
SELECT sessionid, tag, 1 AS weight FROM (
  SELECT e.sessionid, unnest(string_split(c.areas, ',')) AS tag
  FROM cells e JOIN cache c ON c.geohash = e.cell WHERE c.areas IS NOT NULL)
WHERE tag <> ''"""
