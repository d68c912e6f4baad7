"""Rolling windows and peak averages: reference SQL and hand-computed windows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reference_sql import assert_same_rows, duck
from spotgrid import catalog
from spotgrid.operators import peak, rolling


def test_rolling_mean_sql(spark, sf_dir):
    df = rolling.rolling_mean(catalog.settled_prices(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), rolling.ROLLING_7D_MEAN_SQL)


def test_rolling_volatility_sql(spark, sf_dir):
    df = rolling.rolling_volatility(catalog.settled_prices(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), rolling.ROLLING_7D_VOLATILITY_SQL)


def test_peak_sql(spark, sf_dir):
    prices = catalog.settled_prices(spark, sf_dir)
    con = duck(sf_dir)
    assert_same_rows(peak.peak_offpeak_monthly(prices), con, peak.PEAK_OFFPEAK_MONTHLY_SQL)
    assert_same_rows(peak.peak_period_avg(prices), con, peak.PEAK_PERIOD_AVG_SQL)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(ts, r, None if p is None else Decimal(p), Decimal("1.000"), None) for ts, r, p in rows],
        catalog.SPOT_PRICES_SCHEMA,
    )


def test_window_excludes_left_edge(spark):
    t = dt.datetime(2026, 5, 1, 0, 0)
    rows = [(t, "A", "10"), (t + dt.timedelta(days=1), "A", "20"), (t + dt.timedelta(days=7), "A", "60")]
    out = sorted(rolling.rolling_price_stats(_prices(spark, rows)).collect(), key=lambda r: r.ts)
    assert [r.rolling_7d_avg for r in out] == [Decimal("10.0000"), Decimal("15.0000"), Decimal("40.0000")]
    assert [r.rolling_7d_vol for r in out] == [None, Decimal("7.0711"), Decimal("28.2843")]


def test_window_sums_across_blocks(spark):
    # a price of 1 every 6 hours and of 101 once a week: any full window holds 28 rows, one of them 101
    start = dt.datetime(2026, 1, 1)
    rows = [(start + dt.timedelta(hours=6 * i), r, "101" if i % 28 == 5 else "1") for i in range(280) for r in ("A", "B")]
    # windows of 7 days straddle the edges of blocks of 8
    got = rolling.rolling_price_stats(_prices(spark, rows), block=dt.timedelta(days=8)).collect()
    assert len(got) == len(rows)
    full = [r for r in got if r.ts >= start + dt.timedelta(hours=6 * 27)]
    # mean (27 + 101) / 28; variance 100 ** 2 / 28
    assert {str(r.rolling_7d_avg) for r in full} == {"4.5714"}
    assert {str(r.rolling_7d_vol) for r in full} == {"18.8982"}



def test_peak_boundaries_and_month(spark):
    # 06:55, 07:00, 21:55, 22:00 market time on Sunday 2026-05-10
    local = [dt.datetime(2026, 5, 10, h, m) for h, m in [(6, 55), (7, 0), (21, 55), (22, 0)]]
    rows = [(t - dt.timedelta(hours=10), "A", "1") for t in local]
    rows.append((dt.datetime(2026, 5, 31, 14, 0), "A", "1"))
    rows.append((dt.datetime(2026, 12, 31, 14, 0), "A", "1"))
    out = sorted(peak.peak_period_avg(_prices(spark, rows)).collect(), key=lambda r: r.ts)
    assert [r.is_peak for r in out[:4]] == [False, True, True, False]
    assert [r.month for r in out[4:]] == ["2026-06", "2027-01"]
