"""Property tests of the scalar building blocks against Python's own parsers."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spotgrid.functions.market_time import parse_market_time
from spotgrid.functions.numeric import exact_mean
from spotgrid.sources.landing import folder_date

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["PUBLIC_P5MIN_", "X_", "a_b_", "_"]), st.dates(dt.date(1990, 1, 1))), min_size=20))
def test_folder_names_give_their_dates(spark, named):
    names = [(f"{prefix}{day.year:04d}{day.month:02d}{day.day:02d}",) for prefix, day in named]
    got = spark.createDataFrame(names, "folder string").select(folder_date(F.col("folder")).alias("day")).collect()
    assert [r.day for r in got] == [day for _, day in named]


stamps = st.builds(
    lambda y, mo, d, h, mi, s, pad: (
        f"{y:04d}/{mo:02d}/{d:02d} {h:02d}:{mi:02d}:{s:02d}" if pad else f"{y}/{mo}/{d} {h}:{mi}:{s}"
    ),
    st.integers(2000, 2040), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 24), st.integers(0, 60), st.integers(0, 59), st.booleans(),
)


def _python_market_time(text: str):
    try:
        local = dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None
    return local.replace(tzinfo=ZoneInfo("Australia/Brisbane")).astimezone(dt.timezone.utc).replace(tzinfo=None)


@SETTINGS
@given(st.lists(stamps, min_size=20, max_size=60))
def test_market_time_matches_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_market_time(F.col("t")).alias("ts")).collect()]
    assert got == [_python_market_time(t) for t in texts]


cents = st.integers(-1_000_000, 1_000_000)


@SETTINGS
@given(st.lists(st.lists(cents, min_size=1, max_size=12), min_size=5, max_size=30))
def test_exact_mean_rounds_half_away_from_zero(spark, groups):
    rows = [(g, Decimal(c) / 100) for g, vals in enumerate(groups) for c in vals]
    df = spark.createDataFrame(rows, "g int, p decimal(10,2)")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean(F.sum("p"), F.count("p"), 4).alias("m")).collect()}
    for g, vals in enumerate(groups):
        want = (Decimal(sum(vals)) / 100 / len(vals)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert got[g] == want
