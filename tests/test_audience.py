"""People, keywords and visits: queries against reference SQL, and look-alikes against a plain calculation."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators.audience import lookalikes
from logweave.plans import adlog, audience
from logweave.sources.cells import read_cells, write_cells


def test_lookalikes_match_a_plain_calculation(spark, data_dir):
    vectors = defaultdict(dict)
    for row in adlog.user_profiles_compact(spark, data_dir).collect():
        vectors[row.user][row.tag] = row.weight
    clicks = adlog.user_primary_id(spark, data_dir).join(
        adlog.ad_events(spark, data_dir).where("requestmode = 3 and iseffective = 1").select("sessionid"), "sessionid", "left_semi")
    seeds = {row.user_id for row in clicks.collect()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    pull = defaultdict(float)
    for user in seeds:
        for tag, weight in vectors[user].items():
            pull[tag] += weight / norm(vectors[user])
    got = {row.user: row for row in audience.lookalike_audience(spark, data_dir).collect()}
    assert got.keys() == vectors.keys() - seeds
    for user, row in got.items():
        shared = vectors[user].keys() & pull.keys()
        dot = sum(vectors[user][tag] * pull[tag] for tag in shared)
        assert row.shared_tags == len(shared)
        assert row.score == pytest.approx(dot / norm(vectors[user]) / norm(pull), abs=1e-9)


def test_lookalikes_without_seeds_or_common_tags(spark):
    profiles = spark.createDataFrame([("a", "x", 2), ("b", "y", 1), ("c", "x", 3), ("c", "y", 4)], "user string, tag string, weight long")
    seeds = lambda *users: spark.createDataFrame([(u,) for u in users], "user string")
    assert lookalikes(profiles, seeds()).collect() == []
    got = {row.user: (round(row.score, 6), row.shared_tags) for row in lookalikes(profiles, seeds("a", "a")).collect()}
    assert got == {"b": (0.0, 0), "c": (0.6, 1)}


def test_lookalikes_work_out_their_inputs_once(spark):
    """Also with null users and tags, which match none, and with repeated rows, which add up."""
    read = {"profiles": spark.sparkContext.accumulator(0), "seeds": spark.sparkContext.accumulator(0)}

    def counted(name, rows, schema):
        total = read[name]

        def count(batches):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch
        return spark.createDataFrame(rows, schema).mapInArrow(count, schema)

    rows = [("a", "x", 2), ("a", None, 1), ("b", "y", 1), ("b", None, 1), (None, "x", 3), ("c", "x", 3), ("c", "x", 3), ("c", "y", 4)]
    found = lookalikes(counted("profiles", rows, "user string, tag string, weight long"),
                       counted("seeds", [("a",), ("a",), (None,), ("stranger",)], "user string")).collect()
    assert {row.user: (round(row.score, 6), row.shared_tags) for row in found} == {"b": (0.0, 0), None: (0.894427, 1), "c": (0.920358, 2)}
    assert (read["profiles"].value, read["seeds"].value) == (8, 4)


def test_clean_load_keeps_existing_tables_and_short_lines(spark, data_dir, tmp_path):
    audience.ad_log_clean_load(spark, data_dir, str(tmp_path))
    lines = spark.read.parquet(f"{data_dir}/ad_log.parquet")
    short = lines.where(F.size(F.split("line", ",", -1)) < 85)
    assert sorted(spark.read.parquet(f"{tmp_path}/short-lines").collect()) == sorted(short.collect())
    table = spark.read.parquet(f"{tmp_path}/events")
    assert len(table.columns) == 85 and table.count() == lines.count() - short.count()
    with pytest.raises(Exception, match="ALREADY_EXISTS|exists"):
        audience.ad_log_clean_load(spark, data_dir, str(tmp_path))


def test_profile_cells_of_several_days(spark, data_dir, tmp_path):
    cells = lambda day, *users: spark.createDataFrame([(u, "tags", day, "old,1") for u in users],
                                                      "row_key string, family string, qualifier string, value string")
    write_cells(str(tmp_path), "20261101", cells("20261101", "made-up user"))
    days = ["2026-11-01", "2026-11-02"]
    audience.keep_profiles(spark, data_dir, str(tmp_path), days)
    once = sorted(read_cells(spark, str(tmp_path)).collect())
    audience.keep_profiles(spark, data_dir, str(tmp_path), days[1:])
    assert sorted(read_cells(spark, str(tmp_path)).collect()) == once
    assert ("made-up user", "tags", "20261101", "old,1") in once
    for day in days:
        users = (adlog.ad_events(spark, data_dir).where(F.col("requestdate").startswith(day)))
        want = {row[0] for row in users.select(audience.identity.primary_id()).distinct().collect()} - {None}
        assert {row.row_key for row in once if row.qualifier == day.replace("-", "")} - {"made-up user"} == want


def test_profile_cells_need_no_pass_over_the_log_for_areas(spark, tmp_path, monkeypatch):
    """Repeated and empty cache entries, and replies for cells without events, give the tags of a refresh for used cells."""
    def line(user, lon, lat, day="2026-11-01"):
        fields = [""] * 85
        fields[11], fields[22], fields[23], fields[46] = f"{day} 10:00:00", lon, lat, user
        return ",".join(fields)

    store = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = [line("a", "116.3", "39.9"), line("a", "116.3", "39.9"), line("b", "121.4", "31.2"), line("b", "0", "0"),
             line("c", "113.2", "23.1"), line("", "113.2", "23.1"), line("c", "104.0", "30.6"), line("a", "x", "y", "2026-11-02"), "short"]
    store([(text,) for text in lines], "line string", "ad_log")
    beijing, shanghai, canton, chengdu = (
        adlog.geo_cell_assign(spark, str(tmp_path)).where(F.col("long") == lon).first().cell for lon in ("116.3", "121.4", "113.2", "104.0"))
    # Made-up replies of a geocoder.
    reply = lambda *names: '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[%s]}}}' % ",".join(f'{{"name":"{n}"}}' for n in names)
    store([(beijing, reply("x", "y")), (beijing, reply("x", "y")), (shanghai, reply("new")), (canton, "{"), ("unused", reply("z")), (None, reply("n"))],
          "cell string, reply string", "geo_replies")
    store([(beijing, None), (beijing, ""), (shanghai, "old"), (shanghai, None), (canton, None), (chengdu, "kept"), (None, "none")],
          "geohash string, areas string", "area_cache")
    store([], "line string", "app_dict")

    found, refresh = [], audience.geo.refresh_area_cache
    monkeypatch.setattr(audience.geo, "refresh_area_cache", lambda cells, *rest: found.extend(cells.inputFiles()) or refresh(cells, *rest))
    audience.keep_profiles(spark, str(tmp_path), f"{tmp_path}/cells", ["2026-11-01", "2026-11-02"])
    assert found and all("/geo_replies.parquet/" in path for path in found)

    events = audience.geo.with_geo_cell(adlog.ad_events(spark, str(tmp_path))).withColumn("day", F.translate(F.substring("requestdate", 1, 10), "-", ""))
    tags = audience.profiles.user_profiles(events, adlog.app_names(spark, str(tmp_path)), adlog.refreshed_cache(spark, str(tmp_path)), by=["day"])
    want = sorted(audience.profiles.profile_cells(tags, F.col("day")).collect())
    assert sorted(read_cells(spark, f"{tmp_path}/cells").collect()) == want and len(want) == 4
    assert [text in row.value for row, text in zip(want, [",x,2,y,2", "old", "old", "kept"])] == [True, False, True, True]
