"""Profiles against sums of the tags and ids that reference SQL finds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.operators import profiles
from logweave.operators.identity import ID_COLUMNS
from logweave.plans import adlog
from oracle import duckdb_rows
from test_identity import union_find

COMMON = [adlog.AD_SPACE_TAGS_SQL, adlog.KEYWORD_TAGS_SQL]
COMPACT = [*COMMON, adlog.APP_TAGS_SQL, adlog.DEVICE_TAGS_SQL, adlog.LOCATION_TAGS_SQL]
DAILY = [*COMMON, adlog.APP_PLACEHOLDER_TAGS_SQL, adlog.CHANNEL_TAGS_SQL, adlog.LABELLED_DEVICE_TAGS_SQL,
         adlog.LOCATION_TAGS_SQL, adlog.BUSINESS_AREA_TAGS_SQL]


@pytest.fixture(scope="module")
def folder(data_root):
    """Here lines that share a session id are repeats of one line, so a session has one user."""
    return f"{data_root}/sf0.001"


def expected(folder, queries, owner=lambda user: user):
    users = dict(duckdb_rows(folder, adlog.PRIMARY_IDS_SQL)[1])
    return Counter((owner(users[session]), tag) for sql in queries
                   for session, tag, _ in duckdb_rows(folder, sql)[1] if session in users)


def weights(profiles):
    rows = profiles.collect()
    found = {(r[0], r["tag"]): r["weight"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_compact_profiles(spark, folder):
    assert weights(adlog.user_profiles_compact(spark, folder)) == dict(expected(folder, COMPACT))


def test_daily_profiles_and_their_cells(spark, folder, tmp_path):
    kept = f"{tmp_path}/cells"
    found = weights(adlog.user_profiles_daily(spark, folder, "20261101", kept))
    # Blank places are tagged too here, each event with one province and one city.
    events = Counter(user for _, user in duckdb_rows(folder, adlog.PRIMARY_IDS_SQL)[1])
    places = lambda tags, user, kind: sum(n for (u, t), n in tags.items() if u == user and t.startswith(kind))
    assert all(places(found, user, kind) == n for user, n in events.items() for kind in ("ZP", "ZC"))
    not_blank = {(u, t): n for (u, t), n in found.items() if t.strip() not in ("ZP", "ZC")}
    assert not_blank == dict(expected(folder, DAILY))
    adlog.user_profiles_daily(spark, folder, "20261102", kept)
    again = adlog.user_profiles_daily(spark, folder, "20261101", kept)
    assert weights(again) == found
    cells = spark.read.parquet(f"{kept}/version=2").collect()
    assert Counter(r["qualifier"] for r in cells) == {"20261101": len(events), "20261102": len(events)}
    user = min(events)
    pairs = sorted((t, n) for (u, t), n in found.items() if u == user)
    assert {r["value"] for r in cells if r["row_key"] == user} == {",".join(f"{t},{n}" for t, n in pairs)}


def test_unified_profiles(spark, folder):
    edges = duckdb_rows(folder, adlog.IDENTITY_EDGES_SQL)[1]
    component = union_find(edges, {n for edge in edges for n in edge})
    want = expected(folder, [*COMPACT, adlog.BUSINESS_AREA_TAGS_SQL], component.get)
    want.update({(c, n): 0 for n, c in component.items()})
    assert weights(adlog.unified_profiles(spark, folder)) == dict(want)


def test_cells_of_several_days_from_events_with_a_known_area(spark):
    ids = ", ".join(f"{name} string" for name in ID_COLUMNS)
    event = lambda day, user, cell: (day, cell, 0, "", "", "", 0, 1, "Wifi", "", "", "p", "c", user, *[""] * (len(ID_COLUMNS) - 1))
    events = spark.createDataFrame(
        [event("1", "a", "made-up"), event("1", "a", None), event("2", "a", "made-up"), event("2", "", "made-up")],
        "day string, cell string, adspacetype int, adspacetypename string, appid string, appname string, adplatformproviderid int, "
        f"client int, networkmannername string, ispname string, keywords string, provincename string, cityname string, {ids}")
    apps = spark.createDataFrame([], "app_id string, app_name string")
    areas = spark.createDataFrame([("made-up", "x,y")], "geohash string, areas string")
    cells = profiles.profile_cells(profiles.user_profiles(events, apps, areas, by=["day"]), F.col("day")).collect()
    always = ["1 Android D00010001", "WIFI D00020001", "ZCc", "ZPp", "_ D00030004"]
    want = lambda n: ",".join(f"{t},{w}" for t, w in [*((t, n) for t in always), ("x", 1), ("y", 1)])
    assert sorted(map(tuple, cells)) == [("IM: a", "tags", "1", want(2)), ("IM: a", "tags", "2", want(1))]
