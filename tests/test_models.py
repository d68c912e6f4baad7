"""Anomaly forest and seasonal forecast: oracles, planted signals, laws."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from reference_sql import assert_same_rows, duck
from spotgrid import catalog
from spotgrid.functions.quantile import exact_quantile
from spotgrid.operators import anomaly, forecast, series


def test_standardized_features_sql(spark, sf_dir):
    df = anomaly.standardized_features(catalog.settled_prices(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), anomaly.STANDARDIZED_FEATURES_SQL)


@pytest.mark.parametrize("name", ["REGION_SERIES_SQL", "SERIES_EXTENT_SQL", "HISTORY_GUARD_SQL", "HOLDOUT_SPLIT_SQL"])
def test_series_sql(spark, sf_dir, name):
    s = series.region_series(catalog.settled_prices(spark, sf_dir))
    df = {
        "REGION_SERIES_SQL": s,
        "SERIES_EXTENT_SQL": series.series_extent(s),
        "HISTORY_GUARD_SQL": series.history_guard(s),
        "HOLDOUT_SPLIT_SQL": series.holdout_split(s),
    }[name]
    assert_same_rows(df, duck(sf_dir), getattr(series, name))


def test_future_grid_sql(spark, sf_dir):
    prices = series.price_series(catalog.settled_prices(spark, sf_dir))
    df = forecast.future_grid(forecast.last_instants(prices))
    assert_same_rows(df, duck(sf_dir), series.FUTURE_GRID_SQL)


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=5000), rng.exponential(size=3000), [1.0] * 50])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    for q in (0.0, 0.05, 0.5, 0.999, 1.0):
        assert exact_quantile(df, "v", q, accuracy=500) == pytest.approx(np.percentile(values, 100 * q), abs=1e-12)


def _points(spark):
    # 2,000 clustered points, 10 far outliers and one row with a NULL feature
    rng = random.Random(11)
    t0 = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(2000):
        rows.append((t0 + dt.timedelta(minutes=5 * i), "A", Decimal(f"{rng.gauss(100, 5):.2f}"),
                     Decimal(f"{rng.gauss(5000, 100):.3f}"), None))
    for i in range(10):
        rows.append((t0 + dt.timedelta(minutes=5 * (3000 + i)), "B", Decimal(f"{900 + 50 * i:.2f}"),
                     Decimal(f"{9000 + 100 * i:.3f}"), None))
    rows.append((t0 - dt.timedelta(minutes=5), "A", Decimal("100.00"), None, None))
    return spark.createDataFrame(rows, catalog.SPOT_PRICES_SCHEMA)


def test_planted_outliers_flagged(spark):
    out = anomaly.price_anomalies(_points(spark)).collect()
    flagged = [r for r in out if r.is_anomaly]
    outliers = [r for r in out if r.region == "B"]
    assert all(r.is_anomaly for r in outliers)
    nulls = [r for r in out if r.anomaly_score is None]
    assert len(nulls) == 1 and nulls[0].is_anomaly is None
    valid = [r.anomaly_score for r in out if r.anomaly_score is not None]
    assert abs(len(flagged) - 0.05 * len(valid)) <= 0.01 * len(valid)
    assert max(r.anomaly_score for r in outliers) < np.percentile(valid, 1)


def test_flags_are_exactly_below_the_percentile(spark, small_dir):
    out = anomaly.price_anomalies(catalog.settled_prices(spark, small_dir)).toPandas()
    scores = out["anomaly_score"].to_numpy()
    assert (out["is_anomaly"] == (scores < 0)).all()
    # the cut is the 5th percentile of the raw scores, so the score at that
    # percentile is 0 up to rounding
    assert abs(np.percentile(scores, 5)) < 1e-12


def test_forest_independent_of_partitioning(spark):
    a = {(r.ts, r.region): r.anomaly_score for r in anomaly.price_anomalies(_points(spark)).collect()}
    b = {(r.ts, r.region): r.anomaly_score
         for r in anomaly.price_anomalies(_points(spark).repartition(5).orderBy(F.rand(1))).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a if a[k] is not None)


def _seasonal_series(spark, days=28, noise=2.0, drop=()):
    rng = random.Random(1)
    t0 = dt.datetime(2026, 3, 31, 14, 0)
    rows = []
    for i in range(days * 288):
        if i in drop:
            continue
        day = i / 288
        y = (100 + 0.5 * day) * (1 + 0.3 * math.sin(2 * math.pi * day)) + rng.gauss(0, noise)
        rows.append(("R", t0 + dt.timedelta(minutes=5 * (i + 1)), y))
    return spark.createDataFrame(rows, "region string, ts timestamp, y double")


def test_planted_signal_recovered(spark):
    (row,) = forecast.holdout_backtest(_seasonal_series(spark)).collect()
    assert row.eligible and row.n_train == 6048 and row.n_holdout == 2016 and row.n_matched == 2016
    assert 1.45 < row.mae < 1.8


def test_band_coverage_and_laws(spark):
    s = _seasonal_series(spark)
    cut = dt.datetime(2026, 3, 31, 14, 0) + dt.timedelta(days=21)
    models = forecast.fit_seasonal(s.where(F.col("ts") <= cut))
    hold = s.where(F.col("ts") > cut)
    pred = forecast.predict(hold.select("region", F.col("ts").alias("ds")), models)
    j = hold.join(pred.withColumnRenamed("ds", "ts"), ["region", "ts"]).toPandas()
    inside = ((j.y >= j.yhat_lower) & (j.y <= j.yhat_upper)).mean()
    assert 0.90 <= inside <= 0.99
    assert (j.yhat_lower <= j.yhat).all() and (j.yhat <= j.yhat_upper).all()


def test_forecast_grid_and_order_independence(spark):
    s = _seasonal_series(spark, days=10)
    a = forecast.seasonal_forecast(s).collect()
    b = forecast.seasonal_forecast(s.repartition(3).orderBy(F.rand(7))).collect()
    assert len(a) == 2016
    key = {(r.region, r.ds): r for r in a}
    for r in b:
        o = key[(r.region, r.ds)]
        assert abs(float(r.yhat) - float(o.yhat)) <= 0.0001
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in a)


def test_backtest_guard_and_gaps(spark):
    short = _seasonal_series(spark, days=14)
    four031 = short.orderBy("ts").limit(4031)
    (row,) = forecast.holdout_backtest(four031).collect()
    assert row.eligible is False and row.mae is None and row.n_train is None
    (row,) = forecast.holdout_backtest(short.orderBy("ts").limit(4032)).collect()
    assert row.eligible and row.n_train == 2016 and row.n_holdout == 2016
    gappy = _seasonal_series(spark, days=15, drop=set(range(3500, 3510)))
    (row,) = forecast.holdout_backtest(gappy.orderBy("ts").limit(4090)).collect()
    assert row.n_holdout == 2006 and row.n_matched == 1996


def test_short_region_forecasts_beside_a_long_one(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [("short", t, 50.0), ("short", t + dt.timedelta(minutes=5), 1500.0)]
    rows += [("long", t + dt.timedelta(minutes=5 * i), 50.0 + i % 288) for i in range(3000)]
    out = forecast.seasonal_forecast(spark.createDataFrame(rows, "region string, ts timestamp, y double"))
    counts = {r["region"]: r["count"] for r in out.groupBy("region").count().collect()}
    assert counts == {"short": 2016, "long": 2016}


def test_instants_survive_a_session_zone_with_clock_changes(spark):
    # 1 November 2026, when clocks in New York go back
    rows = [(1793505600 + 300 * i, "A", Decimal(i % 7), Decimal(i)) for i in range(60)]
    prices = spark.createDataFrame(rows, "s long, region string, price decimal(10,2), demand decimal(12,3)")
    prices = prices.select(F.timestamp_seconds("s").alias("ts"), "region", "price", "demand")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        scored = anomaly.price_anomalies(prices).select(F.unix_seconds("ts")).distinct().count()
        series = prices.select("region", "ts", F.col("price").cast("double").alias("y"))
        ahead = forecast.seasonal_forecast(series).select(F.unix_seconds("ds")).distinct().count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (scored, ahead) == (60, 2016)


def test_trees_draw_from_the_whole_table(spark):
    rows = spark.range(200_000).select(
        F.timestamp_seconds(F.col("id") * 300).alias("ts"), F.lit("A").alias("region"),
        (F.col("id") % 1000).cast("decimal(10,2)").alias("price"), F.col("id").cast("decimal(12,3)").alias("demand"),
    )
    scaled = anomaly.with_standardized(rows, anomaly.feature_scaling(rows))
    nodes, psi = anomaly.fit_forest(scaled, anomaly.ForestParams(trees=20))
    assert psi == 256
    # trees that shared one small pool would repeat each other's split points
    splits = nodes.where("feature >= 0").select("threshold")
    assert splits.distinct().count() > 0.99 * splits.count()


def test_anomaly_rate_counts_valid_rows(spark):
    scored = spark.createDataFrame([(True,), (False,), (False,), (False,), (None,)], "is_anomaly boolean")
    assert tuple(anomaly.anomaly_rate(scored).first()) == (4, 1, 25.0)


def test_exact_quantile_narrows_around_many_equal_values(spark, monkeypatch):
    monkeypatch.setattr("spotgrid.functions.quantile.RANKED_VALUES", 20)
    values = [7.0 if i % 3 else i * 0.5 for i in range(5_000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.0, 0.004, 0.05, 0.5, 1.0):
        assert exact_quantile(df, "v", q, accuracy=1_000) == pytest.approx(np.percentile(values, 100 * q), abs=1e-12)
