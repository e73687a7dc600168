import pytest

from logweave.plans import cdn, recharges
from oracle import assert_same_rows

CASES = [
    (cdn.cdn_log_parse, cdn.CDN_LOG_ROWS_SQL),
    (cdn.cdn_top_ips, cdn.CDN_TOP_CLIENTS_SQL),
    (cdn.cdn_top_videos, cdn.CDN_TOP_VIDEOS_SQL),
    (cdn.cdn_distinct_ips, cdn.CDN_DISTINCT_CLIENTS_SQL),
    (cdn.cdn_hourly_traffic, cdn.CDN_HOURLY_BYTES_SQL),
    (cdn.cdn_hourly_traffic_non404, cdn.CDN_HOURLY_BYTES_NON404_SQL),
    (recharges.recharges_parse, recharges.TOPUP_ROWS_SQL),
    (recharges.recharge_totals, recharges.SUCCESSFUL_TOPUP_TOTALS_SQL),
    (recharges.terminal_counts, recharges.TERMINAL_ROW_COUNTS_SQL),
    (recharges.top_provinces_rank, recharges.TOP_PROVINCES_BY_ROWS_SQL),
    (recharges.top_users_per_province, recharges.TOP_PHONES_PER_PROVINCE_SQL),
    (recharges.udaf_typed_average, recharges.MEAN_MONEY_PER_PROVINCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_log_reports_match_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_topup_totals_are_ordered(spark, data_dir):
    totals = [r.total for r in recharges.recharge_totals(spark, data_dir).collect()]
    assert totals == sorted(totals, reverse=True)
