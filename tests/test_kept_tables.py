"""Edge cases on small made-up rows: money, times, hosts, tokens, and tables that are kept between runs."""

import pytest
from pyspark.sql import functions as F

from logweave.functions.time import day_of
from logweave.functions.values import money_sum, money_sum_divided, typed_table
from logweave.operators.dictionary import replace_names
from logweave.operators.profiles import merge_cells
from logweave.operators.search import query_tokens
from logweave.operators.tags import keyword_tags, stopword_list
from logweave.operators.text import line_tokens
from logweave.sources.sinks import publish_snapshot, write_json_partitioned
from logweave.streaming.jobs import decode_records, changed_rows_sink


def test_money_of_any_size(spark):
    one = lambda values, agg: spark.createDataFrame([(v,) for v in values], "v double").agg(agg).first()[0]
    assert one([12.345678], money_sum_divided("v", 1000)) == pytest.approx(0.012345678, rel=1e-12)
    assert one([0.0000004] * 1000, money_sum("v")) == pytest.approx(0.0004)
    assert one([1e40, 1.0], money_sum("v")) == 1e40


def test_times_outside_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(1793491200000,), (1793491200000000000,)], "ms bigint")
    assert [r[0] for r in rows.select(day_of(F.col("ms"))).collect()] == ["2026-11-01", None]


def test_tokens(spark):
    assert spark.range(1).select(line_tokens(F.lit("abc  \r"))).first()[0] == ["abc", "", "\r"]
    assert query_tokens("二〇二六 Ab-1") == ["二", "〇", "二", "六", "ab", "1"]


def test_kept_tables_merge(spark, tmp_path):
    names = lambda *rows: spark.createDataFrame(rows, "app_id string, app_name string")
    publish_snapshot(spark, f"{tmp_path}/d", names(("1", "a"), ("2", "b")), replace_names)
    again = publish_snapshot(spark, f"{tmp_path}/d", names(("2", "c")), replace_names)
    assert sorted(map(tuple, again.collect())) == [("1", "a"), ("2", "c")]
    cells = lambda *rows: spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string")
    publish_snapshot(spark, f"{tmp_path}/c", cells(("u", "tags", "1", "x"), ("u", "tags", "2", "y")), merge_cells)
    again = publish_snapshot(spark, f"{tmp_path}/c", cells(("u", "tags", "2", "z")), merge_cells)
    assert sorted(r["value"] for r in again.collect()) == ["x", "z"]


def test_kept_tables_after_an_empty_and_a_broken_off_write(spark, tmp_path):
    names = lambda *rows: spark.createDataFrame(rows, "app_id string, app_name string")
    publish_snapshot(spark, str(tmp_path), names(), replace_names)
    publish_snapshot(spark, str(tmp_path), names(("1", "a")), replace_names)
    (tmp_path / "version=2").mkdir()  # what a write leaves that breaks off
    again = publish_snapshot(spark, str(tmp_path), names(("2", "b")), replace_names)
    assert sorted(map(tuple, again.collect())) == [("1", "a"), ("2", "b")]
    assert (tmp_path / "version=3" / "_SUCCESS").exists()


def test_folders_keep_empty_values(spark, tmp_path):
    write_json_partitioned(spark.createDataFrame([("", 1)], "k string, n int"), f"{tmp_path}/j", ["k"])
    assert spark.read.json(f"{tmp_path}/j").select("k").first()[0] == ""


def test_missing_counts_raise_and_null_keys_merge(spark, tmp_path):
    rows = lambda n: spark.createDataFrame([(None, n), ("a", n)], "k string, cnt long")
    sink = changed_rows_sink(str(tmp_path / "s"), "k")
    with pytest.raises(Exception):
        sink(rows(1), 5)
    sink(rows(1), 0)
    sink(rows(2), 1)
    assert sorted(r["cnt"] for r in spark.read.parquet(f"{tmp_path}/s/batch_id=1").collect()) == [2, 2]


def test_broker_records_decode(spark):
    record = spark.createDataFrame([(bytearray(b"7"), bytearray(b"x\ty"), "t", 0, 1)],
                                   "key binary, value binary, topic string, partition int, offset long")
    assert tuple(decode_records(record).first()) == ("7", "x\ty", "t", 0, 1)


def test_text_table_read_by_schema(spark):
    rows = spark.createDataFrame([("7", "1.5", "7"), ("7.0", "x", None), (None, " 2 ", "")], "n string, `d.x` string, s string")
    typed = typed_table(rows, [("n", "int"), ("d.x", "double"), ("absent", "int")])
    assert [tuple(r) for r in typed.collect()] == [(7, 1.5, "7"), (0, 0.0, None), (0, 2.0, "")]


def test_stop_words_from_a_table(spark):
    stop = stopword_list(spark.createDataFrame([("abc",), ("abc",), (None,)], "word string"))
    events = spark.createDataFrame([("abc|abcd|ABC|ab",), (None,)], "keywords string")
    tags = [r[0] for r in events.select(keyword_tags(stop)["tag"]).collect()]
    assert stop == ["abc"] and tags == [["Kabcd", "KABC"], None]
    assert events.select(keyword_tags([])["tag"]).first()[0] == ["Kabc", "Kabcd", "KABC"]
    with pytest.raises(ValueError):
        stopword_list(spark.createDataFrame([("a",), ("b",)], "word string"), most=1)
