"""Reports and stored-forecast scores: reference SQL and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from reference_sql import assert_same_rows, duck
from spotgrid import catalog
from spotgrid.operators import  reports

REPORT_CASES = [
    ("region_day_summary", reports.REGION_DAY_SUMMARY_SQL),
    ("hourly_price_profile", reports.HOURLY_PRICE_PROFILE_SQL),
    ("region_month_rollup", reports.REGION_MONTH_ROLLUP_SQL),
    ("reserve_margin_daily", reports.RESERVE_MARGIN_DAILY_SQL),
    ("demand_price_correlation", reports.DEMAND_PRICE_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,sql", REPORT_CASES)
def test_price_reports_sql(spark, sf_dir, name, sql):
    df = getattr(reports, name)(catalog.settled_prices(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), sql)


def test_registry_reports_sql(spark, sf_dir):
    prices = catalog.settled_prices(spark, sf_dir)
    regions = catalog.market_regions(spark, sf_dir)
    forecasts = catalog.forecast_history(spark, sf_dir)
    con = duck(sf_dir)
    assert_same_rows(reports.completeness_by_region_month(prices, regions), con,
                     reports.COMPLETENESS_BY_REGION_MONTH_SQL)
    assert_same_rows(reports.orphan_regions(regions, prices, forecasts), con, reports.ORPHAN_REGIONS_SQL)
    assert_same_rows(reports.cross_region_spread(prices, regions), con, reports.CROSS_REGION_SPREAD_SQL)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(ts, r, None if p is None else Decimal(p), Decimal("1.000"), None) for ts, r, p in rows],
        catalog.SPOT_PRICES_SCHEMA,
    )


def _brute_gaps(rows):
    out = set()
    by_region = {}
    for ts, region, _ in rows:
        by_region.setdefault(region, set()).add(ts)
    for region, stamps in by_region.items():
        first, last = min(stamps), max(stamps)
        t, run = first, []
        while t <= last:
            if t in stamps:
                if run:
                    out.add((region, run[0], run[-1], len(run)))
                run = []
            else:
                run.append(t)
            t += dt.timedelta(minutes=5)
        if run:
            out.add((region, run[0], run[-1], len(run)))
    return out


def test_gap_runs_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for region in ("A", "B", "C"):
        t = dt.datetime(2026, 4, 1, 0, 5)
        for _ in range(2500):
            if rng.random() > 0.08:
                rows.append((t, region, "1"))
            if rng.random() < 0.003:
                t += dt.timedelta(hours=rng.randint(1, 30))
            t += dt.timedelta(minutes=5)
    rows.append((rows[10][0], "A", "1"))  # a copy of a stored row
    rows.append((dt.datetime(2026, 4, 1, 3, 2), "A", "1"))  # off the grid
    t_d = dt.datetime(2026, 4, 2)
    rows += [(t_d, "D", "1"), (t_d + dt.timedelta(minutes=5), "D", "1"), (t_d + dt.timedelta(minutes=17), "D", "1")]
    got = {tuple(r) for r in reports.gap_runs(_prices(spark, rows)).collect()}
    assert got == _brute_gaps(rows)


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    prices = catalog.settled_prices(spark, sf_dir)
    got = {r.region: r for r in reports.approx_price_quantiles(prices).collect()}
    values = {}
    for r in prices.where("price IS NOT NULL").select("region", "price").collect():
        values.setdefault(r.region, []).append(r.price)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[region]
        assert row.n_rows == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_price_duration_levels(spark):
    start = dt.datetime(2026, 5, 11)
    rows = [(start + dt.timedelta(minutes=5 * i), "A", Decimal(p), Decimal(1), None) for i, p in enumerate((-5, 0, 50, 120))]
    curve = reports.price_duration_curve(spark.createDataFrame(rows, catalog.SPOT_PRICES_SCHEMA)).collect()
    shares = {int(r.price_level): r.share for r in curve}
    assert len(curve) == 9 and {r.n_rows for r in curve} == {4}
    assert [shares[x] for x in (0, 50, 100, 200, 10000)] == [0.75, 0.5, 0.25, 0, 0]
