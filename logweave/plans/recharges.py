"""Queries over the phone top-up log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import telecom
from logweave.sources.logs import parse_recharges
from logweave.sources.tables import read_table


def recharges_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_recharges(read_table(spark, data_dir, "recharges"))


def recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return telecom.recharge_totals(recharges_parse(spark, data_dir))


def terminal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return telecom.terminal_counts(recharges_parse(spark, data_dir))


def top_provinces_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return telecom.top_provinces(recharges_parse(spark, data_dir), 3)


def top_users_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return telecom.top_users(recharges_parse(spark, data_dir), 3).select("province", "phone", "cnt", "rnk")


def udaf_typed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return telecom.mean_of(recharges_parse(spark, data_dir), "money", "province", "avg_money")


# Reference SQL (DuckDB dialect) stating what each top-up report returns; the tests compare the
# Spark results with it.
_TOPUP_ROWS = """
WITH docs AS (SELECT line FROM recharges WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
topups AS (
  SELECT json_extract_string(line, '$.phoneNum') AS phone,
         CASE WHEN regexp_full_match(json_extract_string(line, '$.money'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(line, '$.money') AS BIGINT) END AS money,
         CASE WHEN regexp_full_match(json_extract_string(line, '$.status'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(line, '$.status') AS BIGINT) END AS status,
         json_extract_string(line, '$.terminal') AS terminal,
         json_extract_string(line, '$.province') AS province
  FROM docs)
"""

TOPUP_ROWS_SQL = _TOPUP_ROWS + "SELECT phone, money, status, terminal, province FROM topups"

SUCCESSFUL_TOPUP_TOTALS_SQL = _TOPUP_ROWS + """
SELECT phone, CAST(sum(coalesce(money, 0)) AS BIGINT) AS total FROM topups WHERE status = 1 GROUP BY phone"""

TERMINAL_ROW_COUNTS_SQL = _TOPUP_ROWS + "SELECT terminal, count(*) AS cnt FROM topups GROUP BY terminal"

TOP_PROVINCES_BY_ROWS_SQL = _TOPUP_ROWS + """
SELECT province, cnt, rnk FROM (
  SELECT province, count(*) AS cnt, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rnk
  FROM topups GROUP BY province) WHERE rnk <= 3"""

TOP_PHONES_PER_PROVINCE_SQL = _TOPUP_ROWS + """
SELECT province, phone, cnt, rnk FROM (
  SELECT province, phone, count(*) AS cnt,
         CAST(dense_rank() OVER (PARTITION BY province ORDER BY count(*) DESC) AS INT) AS rnk
  FROM topups GROUP BY province, phone) WHERE rnk <= 3"""

MEAN_MONEY_PER_PROVINCE_SQL = _TOPUP_ROWS + """
SELECT province, avg(money) AS avg_money FROM topups GROUP BY province"""
