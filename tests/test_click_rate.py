"""The click-rate model against a plain Newton solution of the same minimum."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logweave.operators import click_rate
from logweave.operators.click_rate import REQUEST_FIELDS, click_rates
from logweave.plans import adlog, audience

SCHEMA = ("client int, devicetype int, adspacetype int, networkmannername string, ispname string, provincename string, "
          "requestmode int, iseffective int")


def newton_odds(events):
    """Odds of a click for each kind of request, from the minimum found with exact second derivatives."""
    kind = lambda e: tuple(e[f] for f in REQUEST_FIELDS)
    training = [(kind(e), float(e.requestmode == 3)) for e in events if e.iseffective == 1 and e.requestmode in (2, 3)]
    place = {c: n for n, c in enumerate(sorted({(f, v) for k, _ in training for f, v in enumerate(k)}, key=repr), 1)}

    def row(k):
        x = np.zeros(len(place) + 1)
        x[[0, *(place[c] for c in enumerate(k) if c in place)]] = 1
        return x

    x, y = np.array([row(k) for k, _ in training]), np.array([label for _, label in training])
    w, penalty = np.zeros(len(place) + 1), np.r_[0, np.ones(len(place))]
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return {k: np.exp(row(k) @ w) for k in {kind(e) for e in events if e.requestmode == 1}}


def test_click_rates_match_a_newton_solution(spark, data_dir):
    events = adlog.ad_events(spark, data_dir).select(*REQUEST_FIELDS, "requestmode", "iseffective").collect()
    want = newton_odds(events)
    got = {tuple(row)[:6]: row for row in audience.click_rate_model(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert sum(row.requests for row in got.values()) == sum(e.requestmode == 1 for e in events)
    for kind, row in got.items():
        assert row.click_rate == pytest.approx(want[kind], rel=1e-6)


def test_unseen_empty_and_null_categories(spark):
    kind, other = (1, 1, 1, "", None, "a"), (2, 1, 1, "", None, "=")
    rows = [(*kind, 2, 1)] * 6 + [(*kind, 3, 1)] * 2 + [(*other, 2, 1), (*kind, 1, 0), (*kind, 1, 0), (*other, 1, 0), (9, 9, 9, "x", "y", "z", 1, 1)]
    events = spark.createDataFrame(rows, SCHEMA)
    want = newton_odds(events.collect())
    got = {tuple(row)[:6]: (row.requests, row.click_rate) for row in click_rates(events).collect()}
    assert {k: n for k, (n, _) in got.items()} == {kind: 2, other: 1, (9, 9, 9, "x", "y", "z"): 1}
    assert all(rate == pytest.approx(want[k], rel=1e-6) for k, (_, rate) in got.items())


@pytest.mark.parametrize("modes", [[], [1, 2], [1, 3]])
def test_nothing_to_learn_from(spark, modes):
    rows = [(1, 1, 1, "w", "i", "p", mode, 1) for mode in modes]
    assert click_rates(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_rates_in_a_session_that_observed_a_query(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}
    rows = [(1, 1, 1, "w", "i", "p", mode, 1) for mode in (1, 2, 3)]
    (row,) = click_rates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.click_rate == pytest.approx(1, rel=1e-6)


def test_requests_are_scored_without_the_fitted_model(spark, monkeypatch):
    """A function of the fitted model would take the session along to the tasks."""
    plans, store = {}, click_rate.materialize

    def look(df, name, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name, **options)

    monkeypatch.setattr(click_rate, "materialize", look)
    rows = [(1, 1, 1, "w", "i", "p", mode, 1) for mode in (1, 2, 3)]
    assert click_rates(spark.createDataFrame(rows, SCHEMA)).count() == 1
    assert "UDF" not in plans["click-rates"]
