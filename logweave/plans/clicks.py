"""Queries over the ad click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import clicks as C
from logweave.sources.logs import parse_ad_clicks, timed_clicks
from logweave.sources.tables import read_table

# The two days compared by the multiset queries.
FIRST_DAY, SECOND_DAY = "2026-11-01", "2026-11-02"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def ad_clicks_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ad_clicks(_lines(spark, data_dir))


def epoch_time_buckets(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    clicks = timed_clicks(_lines(spark, data_dir))
    return C.with_time_buckets(clicks, tz).select("epoch_ms", "hour", "day")


def top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_ads(parse_ad_clicks(_lines(spark, data_dir)), 3)


def top_ads_per_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_ads(timed_clicks(_lines(spark, data_dir)), 3, hourly=True).select(
        "province", "hour", "ad_id", "clicks")


def set_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_pairs(parse_ad_clicks(_lines(spark, data_dir)))


def _days(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    clicks = timed_clicks(_lines(spark, data_dir))
    return C.click_pairs_on(clicks, FIRST_DAY), C.click_pairs_on(clicks, SECOND_DAY)


def set_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.union_all(*_days(spark, data_dir))


def set_intersect_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.intersect_all(*_days(spark, data_dir))


def set_except_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.except_all(*_days(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what each click
# query returns; the tests compare the Spark results with it.
_CLICK_ROWS = """
WITH raw AS (SELECT string_split(line, chr(9)) AS f FROM ad_clicks),
clicks AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS epoch_ms,
         f[2] AS province, f[3] AS city,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS user_id,
         f[5] AS ad_id
  FROM raw WHERE len(f) >= 5),
timed AS (SELECT *, epoch_ms(epoch_ms) AS ts_utc FROM clicks WHERE epoch_ms IS NOT NULL)
"""

AD_CLICKS_PARSE_SQL = _CLICK_ROWS + "SELECT epoch_ms, province, city, user_id, ad_id FROM clicks"

EPOCH_TIME_BUCKETS_SQL = _CLICK_ROWS + """
SELECT epoch_ms, CAST(hour(ts_utc) AS INT) AS hour, strftime(ts_utc, '%Y-%m-%d') AS day FROM timed"""

TOP_ADS_PER_PROVINCE_SQL = _CLICK_ROWS + """
SELECT province, ad_id, clicks FROM (
  SELECT province, ad_id, count(*) AS clicks,
         row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ad_id) AS rn
  FROM clicks GROUP BY province, ad_id) WHERE rn <= 3"""

TOP_ADS_PER_PROVINCE_HOUR_SQL = _CLICK_ROWS + """
SELECT province, hour, ad_id, clicks FROM (
  SELECT province, CAST(hour(ts_utc) AS INT) AS hour, ad_id, count(*) AS clicks,
         row_number() OVER (PARTITION BY province, hour(ts_utc) ORDER BY count(*) DESC, ad_id) AS rn
  FROM timed GROUP BY province, hour(ts_utc), ad_id) WHERE rn <= 3"""

DISTINCT_CLICK_PAIRS_SQL = _CLICK_ROWS + "SELECT DISTINCT province, ad_id FROM clicks"

_TWO_DAYS = _CLICK_ROWS + """,
a AS (SELECT province, ad_id FROM timed WHERE strftime(ts_utc, '%Y-%m-%d') = '2026-11-01'),
b AS (SELECT province, ad_id FROM timed WHERE strftime(ts_utc, '%Y-%m-%d') = '2026-11-02')
"""

UNION_ALL_PAIRS_SQL = _TWO_DAYS + "SELECT * FROM a UNION ALL SELECT * FROM b"
INTERSECT_ALL_PAIRS_SQL = _TWO_DAYS + "SELECT * FROM a INTERSECT ALL SELECT * FROM b"
EXCEPT_ALL_PAIRS_SQL = _TWO_DAYS + "SELECT * FROM a EXCEPT ALL SELECT * FROM b"
