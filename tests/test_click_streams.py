"""Click streams over made-up lines that land in several files."""

from logweave.streaming import clicks, jobs, stores


def test_counts_go_on_over_batches_and_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land = lambda name, ads: (landing / name).write_text("".join(f"1793491200000\tp\tc\tu\t{a}\n" for a in ads) + "short\n")
    count = lambda: {r.ad_id: r.cnt for r in clicks.running_ad_counts(
        spark, str(landing), str(tmp_path / "work"), fmt="text", files_per_batch=1).collect()}
    land("a.txt", "xxy")
    land("b.txt", "xz")
    assert count() == {"x": 3, "y": 1, "z": 1}
    land("c.txt", "zz")
    assert count() == {"x": 3, "y": 1, "z": 3}


def test_an_empty_log_has_no_counts(spark, tmp_path):
    spark.createDataFrame([], "line string").write.parquet(f"{tmp_path}/landing")
    jobs_of_the_stream = [clicks.running_ad_counts, clicks.windowed_province_counts, clicks.live_leaderboard]
    for n, job in enumerate(jobs_of_the_stream):
        assert job(spark, f"{tmp_path}/landing", f"{tmp_path}/work{n}").collect() == []


def test_results_are_put_together_over_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    sink, rows = jobs.changed_rows_sink(str(tmp_path), "k"), lambda *r: spark.createDataFrame(r, "k string, cnt long")
    for n, batch in enumerate([[("a", 1)], [("b", 1), (None, 1)], [("a", 2)], [("c", 5)]]):
        sink(rows(*batch), n)
    got = jobs.latest_rows(spark, str(tmp_path), ["k"], rows(("a", 1)).schema)
    assert {r.k: r.cnt for r in got.collect()} == {"a": 2, "b": 1, None: 1, "c": 5}


def test_clicks_sent_again_count_once_after_a_restart(spark, tmp_path):
    """The records are made up."""
    click = b"1793491200000\tp\tc\tu\tad1"
    land = lambda *rows: spark.createDataFrame([(t, p, o, None, None if v is None else bytearray(v)) for t, p, o, v in rows],
                                               "topic string, partition int, offset bigint, key binary, value binary").write.mode(
        "append").parquet(f"{tmp_path}/landing")
    run = lambda: stores.store_clicks(stores.read_records(spark, f"{tmp_path}/landing"), f"{tmp_path}/work")
    land(("click-app", 0, 1, click), ("click-app", 0, 2, None), ("heartbeat", 0, 1, click), ("click-app", 1, 1, b"\xff\t1\t2\t3\t4"))
    assert [r.deliveries for r in run()[0].collect()] == [1]
    land(("click-app", 0, 1, click), ("click-web", 0, 1, click + b"\tmore"), ("click-web", 0, 2, b"1\tp"), ("click-web", 0, 3, b"01\tp\tc\tu\ta"))
    found, rejected = run()
    assert sorted((r.epoch_ms, r.ad_id, r.deliveries) for r in found.collect()) == [(1, "a", 1), (1793491200000, "ad1", 2)]
    assert sorted((r.topic, r.partition, r.offset) for r in rejected.collect()) == [("click-app", 0, 2), ("click-app", 1, 1), ("click-web", 0, 2)]


def test_late_wins_raise_later_totals(spark, tmp_path):
    """The log lines are made up."""
    def line(session, when, price):
        fields = [""] * 85
        fields[0], fields[1], fields[11], fields[30], fields[31], fields[41], fields[42] = session, "7", when, "1", "1", price, "1"
        return (",".join(fields),)
    land = lambda *rows: spark.createDataFrame(rows, "line string").write.mode("append").parquet(f"{tmp_path}/landing")
    run = lambda: stores.spend_pacing(spark.readStream.schema("line string").parquet(f"{tmp_path}/landing"), f"{tmp_path}/work")
    first = line("a", "2026-11-02 10:00:00", "2000")
    land(first, first, line("b", "not a time", "1000"))
    assert [tuple(r) for r in run()[0].collect()] == [(7, "2026-11-02 10", 1, 2.0, 2.0)]
    land(first, line("c", "2026-11-01 23:59:59", "500"))
    spend, undated = run()
    assert sorted(map(tuple, spend.collect())) == [(7, "2026-11-01 23", 1, 0.5, 0.5), (7, "2026-11-02 10", 1, 2.0, 2.5)]
    assert [r.line for r in undated.collect()] == [line("b", "not a time", "1000")[0]]
