import pytest

from logweave.plans import clicks
from oracle import assert_same_rows

CASES = [
    (clicks.ad_clicks_parse, clicks.AD_CLICKS_PARSE_SQL),
    (clicks.epoch_time_buckets, clicks.EPOCH_TIME_BUCKETS_SQL),
    (clicks.top_ads_per_province, clicks.TOP_ADS_PER_PROVINCE_SQL),
    (clicks.top_ads_per_province_hour, clicks.TOP_ADS_PER_PROVINCE_HOUR_SQL),
    (clicks.set_distinct, clicks.DISTINCT_CLICK_PAIRS_SQL),
    (clicks.set_union_all, clicks.UNION_ALL_PAIRS_SQL),
    (clicks.set_intersect_all, clicks.INTERSECT_ALL_PAIRS_SQL),
    (clicks.set_except_all, clicks.EXCEPT_ALL_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_click_queries_match_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql)
