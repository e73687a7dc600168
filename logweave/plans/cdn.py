"""Queries over the CDN access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import cdn
from logweave.sources.logs import parse_cdn_log
from logweave.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdn_log")


def cdn_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_cdn_log(_lines(spark, data_dir))


def cdn_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdn.top_clients(_lines(spark, data_dir), 10)


def cdn_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdn.top_videos(_lines(spark, data_dir), 10)


def cdn_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdn.distinct_clients(_lines(spark, data_dir))


def cdn_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdn.hourly_traffic(parse_cdn_log(_lines(spark, data_dir)))


def cdn_hourly_traffic_non404(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdn.hourly_traffic(parse_cdn_log(_lines(spark, data_dir)), statuses=None, exclude="404")


# Reference SQL (DuckDB dialect) stating what each CDN report returns; the tests compare the
# Spark results with it.
_CDN_ROWS = """
WITH raw AS (SELECT line, string_split(line, ' ') AS f FROM cdn_log),
parsed AS (
  SELECT f[1] AS ip,
         CASE WHEN instr(f[4], ':') > 0 THEN substr(f[4], instr(f[4], ':') + 1, 2) END AS hour,
         NULLIF(regexp_extract(line, '([0-9]+)\\.mp4', 1), '') AS video,
         f[9] AS status,
         CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes
  FROM raw WHERE len(f) >= 10),
clients AS (SELECT split_part(line, ' ', 1) AS ip, NULLIF(regexp_extract(line, '([0-9]+)\\.mp4', 1), '') AS video
            FROM cdn_log WHERE line <> '')
"""

CDN_LOG_ROWS_SQL = _CDN_ROWS + "SELECT ip, hour, video, status, bytes FROM parsed"

CDN_TOP_CLIENTS_SQL = _CDN_ROWS + """
SELECT ip, count(*) AS hits FROM clients GROUP BY ip ORDER BY hits DESC, ip LIMIT 10"""

CDN_TOP_VIDEOS_SQL = _CDN_ROWS + """
SELECT video, count(DISTINCT ip) AS ips FROM clients WHERE video IS NOT NULL
GROUP BY video ORDER BY ips DESC, video LIMIT 10"""

CDN_DISTINCT_CLIENTS_SQL = _CDN_ROWS + "SELECT count(DISTINCT ip) AS ips FROM clients"

CDN_HOURLY_BYTES_SQL = _CDN_ROWS + """
SELECT hour, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(floor(sum(bytes) / 1073741824) AS BIGINT) AS gib
FROM parsed WHERE bytes IS NOT NULL AND status IN ('200', '206', '304') GROUP BY hour"""

CDN_HOURLY_BYTES_NON404_SQL = _CDN_ROWS + """
SELECT hour, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(floor(sum(bytes) / 1073741824) AS BIGINT) AS gib
FROM parsed WHERE bytes IS NOT NULL AND NOT contains(status, '404') GROUP BY hour"""
