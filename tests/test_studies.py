"""Backtests, price regimes and demand curves against slower, plainer versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reference_sql import duck

from spotgrid.operators import backtest, demand_curve, forecast, regimes
from spotgrid.plans import queries

START = dt.datetime(2026, 1, 1, 14, tzinfo=dt.timezone.utc)  # midnight in market time


def _daily_wave(days: int, noise: float = 2.0) -> list[tuple]:
    """A made-up series with a rising level and a daily season."""
    rng, at = np.random.default_rng(3), np.arange(days * 288) / 288
    y = (100 + 0.5 * at) * (1 + 0.3 * np.sin(2 * np.pi * at)) + noise * rng.normal(size=len(at))
    return [("A", START + dt.timedelta(minutes=5 * i), float(v)) for i, v in enumerate(y)]


def test_rolling_backtest_counts_and_errors(spark):
    rows = _daily_wave(16)
    del rows[1000:1100]
    df = spark.createDataFrame(rows, "region string, ts timestamp, y double")
    got = {r.day: r for r in backtest.rolling_backtest(df).collect()}
    stored = {ts: y for _, ts, y in rows}
    assert len(got) == 16
    for i in range(16):
        start = START + dt.timedelta(days=i)
        own = {t: y for t, y in stored.items() if start <= t < start + dt.timedelta(days=1)}
        naive = [abs(y - stored[t - dt.timedelta(days=1)]) for t, y in own.items() if t - dt.timedelta(days=1) in stored]
        row, n = got[(start + dt.timedelta(hours=10)).date()], sum(t < start for t in stored)
        assert (row.n_train, row.n_scored, row.eligible) == (n, len(naive), n + len(own) >= 576)
        assert row.naive_mae == (pytest.approx(np.mean(naive)) if naive else None)
        assert (row.mae is not None) == (row.eligible and bool(naive))
        if row.mae:
            assert row.mae < 2.1  # the noise alone gives 1.6
    # later days change nothing
    cut = START + dt.timedelta(days=9)
    for row in backtest.rolling_backtest(df.where(F.col("ts") < F.lit(cut))).collect():
        assert row == got[row.day]


def test_rolling_backtest_agrees_with_fitting_anew(spark):
    df = spark.createDataFrame(_daily_wave(12), "region string, ts timestamp, y double")
    cut = START + dt.timedelta(days=11)
    models = forecast.fit_seasonal(df.where(F.col("ts") < F.lit(cut)))
    day = df.where(F.col("ts") >= F.lit(cut)).withColumnRenamed("ts", "ds")
    anew = forecast.predict(day, models).join(day, ["region", "ds"]).agg(F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    last = backtest.rolling_backtest(df).orderBy(F.desc("day")).first()
    assert last.mae == pytest.approx(anew, rel=0.05)


def test_forecasts_of_short_histories_stay_near_the_data(spark):
    """Trend and weekly season need a week; 3 and 6 days still forecast a week of a daily season well."""
    rows = _daily_wave(15)
    for days, most in ((3, 4.0), (6, 4.0), (8, 4.0)):
        df = spark.createDataFrame(rows[: days * 288], "region string, ts timestamp, y double")
        future = {ts: y for _, ts, y in rows[days * 288 :]}
        pred = forecast.seasonal_forecast(df).collect()
        errors = [abs(float(r.yhat) - future[r.ds.astimezone(dt.timezone.utc)]) for r in pred if r.ds.astimezone(dt.timezone.utc) in future]
        assert len(errors) == 2016
        assert np.mean(errors) < most, days


def test_future_time_runs_slower_after_short_histories():
    half = forecast.HORIZON_SECONDS / 2
    assert forecast.flattened(np.array([0.5, 1.0, 3.0]), half).tolist() == [0.5, 1.0, 1.5]
    assert forecast.flattened(np.array([3.0]), 2 * half).tolist() == [3.0]


def test_regions_forecast_in_blocks_as_together(spark, monkeypatch):
    rows = [(r, ts, y + 10 * i) for i, r in enumerate("ABC") for _, ts, y in _daily_wave(3)]
    df = spark.createDataFrame(rows, "region string, ts timestamp, y double")
    together = sorted(map(tuple, forecast.seasonal_forecast(df, steps=5).collect()))
    monkeypatch.setattr(forecast, "REGIONS_AT_ONCE", 1)
    assert sorted(map(tuple, forecast.seasonal_forecast(df, steps=5).collect())) == together


def _all_splits(n: int, least: int):
    for k in range(n // least):
        for inner in itertools.combinations(range(least, n - least + 1), k):
            cuts = [0, *inner, n]
            if all(b - a >= least for a, b in itertools.pairwise(cuts)):
                yield cuts[:-1]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 2)), min_size=1, max_size=12), st.sampled_from([0.5, 2.0]))
def test_best_split_is_the_best_of_all(rows, penalty):
    n, least = len(rows), 2

    def cost(starts: list[int]) -> Fraction:
        total = Fraction(penalty) * len(starts)
        for a, b in zip(starts, [*starts[1:], n]):
            for column in zip(*rows[a:b]):
                total += sum((x - Fraction(sum(column), b - a)) ** 2 for x in column)
        return total

    want = min(_all_splits(n, least), key=lambda s: (cost(s), len(s), s)) if n >= 2 * least else [0]
    assert regimes.best_split(np.array(rows, float), least, penalty) == want


def test_price_regimes(spark):
    levels = [80 + 2 * (i % 2) for i in range(14)] + [120 + 2 * (i % 2) for i in range(14)]
    rows = [(r, START + dt.timedelta(days=i, hours=h), float(p + d)) for r, n in (("A", 28), ("B", 13), ("C", 1))
            for i, p in enumerate(levels[:n]) for h, d in ((1, -1), (2, 0), (3, 0), (4, 1))]
    prices = spark.createDataFrame([*rows, ("D", START, None)], "region string, ts timestamp, price double").withColumn(
        "price", F.col("price").cast("decimal(10,2)"))
    got = [tuple(r) for r in regimes.price_regimes(prices).orderBy("region", "regime_no").collect()]
    day = lambda i: dt.date(2026, 1, 2) + dt.timedelta(days=i)
    assert got[:2] == [("A", 1, day(0), day(13), 14, 81.0, 0.5), ("A", 2, day(14), day(27), 14, 121.0, 0.5)]
    assert [(r[0], r[4]) for r in got[2:]] == [("B", 13), ("C", 1)]


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(0, 30), st.lists(st.integers(-9, 9), min_size=1, max_size=3), min_size=1))
def test_rising_steps_are_the_best_fit(prices):
    xs = sorted(prices)
    mean = lambda a, b: Fraction(sum(sum(prices[x]) for x in xs[a : b + 1]), sum(len(prices[x]) for x in xs[a : b + 1]))
    fit = [max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]
    got = demand_curve.rising_steps([(x, sum(prices[x]), len(prices[x])) for x in xs])
    assert [Fraction(total, n) for first, last, total, n in got for x in xs if first <= x <= last] == fit
    assert all(a[2] * b[3] < b[2] * a[3] for a, b in itertools.pairwise(got))


def test_price_by_demand_curve(spark, sf_dir):
    rows = [("A", START + dt.timedelta(minutes=5 * i), d, p) for i, (d, p) in enumerate([(4, 40), (1, 10), (3, 20), (2, 30)])]
    rows += [("B", START, 5, -0.01), ("B", START + dt.timedelta(hours=1), 5, 0), ("C", START, None, 1), ("C", START, 1, None)]
    prices = spark.createDataFrame([(r, t, *(None if x is None else float(x) for x in v)) for r, t, *v in rows],
                                   "region string, ts timestamp, demand double, price double")
    prices = prices.withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn("demand", F.col("demand").cast("decimal(12,3)"))
    got = demand_curve.price_by_demand_curve(prices).orderBy("region", "min_demand").collect()
    assert [(r.region, r.month, *map(float, r[2:])) for r in got] == [
        ("A", "2026-01", 1, 1, 1, 10), ("A", "2026-01", 2, 3, 2, 25), ("A", "2026-01", 4, 4, 1, 40), ("B", "2026-01", 5, 5, 2, -0.005),
    ]
    counted = queries.price_by_demand_curve(spark, sf_dir).agg(F.sum("n_rows")).first()[0]
    assert counted == duck(sf_dir).execute("SELECT COUNT(*) FROM settled_prices WHERE price IS NOT NULL").fetchone()[0]
