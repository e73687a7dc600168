import pytest

from logweave.plans import adlog
from oracle import assert_same_rows


def test_funnel_by_geo_matches_sql(spark, data_dir):
    assert_same_rows(adlog.funnel_by_geo(spark, data_dir), data_dir, adlog.FUNNEL_BY_GEO_SQL)


def test_funnel_reports_add_up_to_the_same_totals(spark, data_dir):
    """Every funnel report groups the same events, so its request and click totals agree."""
    cols = ["raw_requests", "valid_requests", "ad_requests", "bids", "impressions", "clicks"]
    totals = []
    for report in (adlog.funnel_by_geo, adlog.funnel_by_device_type, adlog.funnel_by_os,
                   adlog.funnel_by_network, adlog.funnel_by_carrier):
        df = report(spark, data_dir)
        totals.append(df.groupBy().sum(*cols).first())
    assert all(tuple(t) == tuple(totals[0]) for t in totals)


AD_LOG_CASES = [
    (adlog.tag_location, adlog.LOCATION_TAGS_SQL),
    (adlog.tag_channel, adlog.CHANNEL_TAGS_SQL),
    (adlog.tag_ad_space, adlog.AD_SPACE_TAGS_SQL),
    (adlog.tag_device, adlog.DEVICE_TAGS_SQL),
    (adlog.tag_keywords, adlog.KEYWORD_TAGS_SQL),
    (adlog.filter_unknown_apps, adlog.UNKNOWN_APPS_SQL),
    (adlog.user_primary_id, adlog.PRIMARY_IDS_SQL),
    (adlog.app_dictionary, adlog.APP_DICTIONARY_SQL),
    (adlog.ingest_observed_totals, adlog.INGEST_TOTALS_SQL),
    (adlog.geo_event_counts, adlog.GEO_EVENT_COUNTS_SQL),
    (adlog.funnel_by_device_type, adlog.FUNNEL_BY_DEVICE_TYPE_SQL),
    (adlog.funnel_by_os, adlog.FUNNEL_BY_OS_SQL),
    (adlog.funnel_by_network, adlog.FUNNEL_BY_NETWORK_SQL),
    (adlog.funnel_by_carrier, adlog.FUNNEL_BY_CARRIER_SQL),
    (adlog.user_all_ids, adlog.ALL_IDS_SQL),
    (adlog.identity_edges, adlog.IDENTITY_EDGES_SQL),
    (adlog.tag_device_labelled, adlog.LABELLED_DEVICE_TAGS_SQL),
    (adlog.tag_app, adlog.APP_TAGS_SQL),
    (adlog.tag_app_placeholder, adlog.APP_PLACEHOLDER_TAGS_SQL),
    (adlog.poi_type_counts, adlog.POI_TYPE_COUNTS_SQL),
    (adlog.poi_business_area_counts, adlog.POI_BUSINESS_AREA_COUNTS_SQL),
    (adlog.geocode_business_areas, adlog.BUSINESS_AREAS_SQL),
    (adlog.geo_cell_assign, adlog.GEO_CELLS_SQL),
    (adlog.geo_cache_refresh, adlog.AREA_CACHE_REFRESH_SQL),
    (adlog.tag_business_area, adlog.BUSINESS_AREA_TAGS_SQL),
]


@pytest.mark.parametrize("query,sql", AD_LOG_CASES, ids=[c[0].__name__ for c in AD_LOG_CASES])
def test_ad_log_queries_match_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql)
