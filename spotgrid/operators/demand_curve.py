"""How price rises with demand: the best curve that never falls."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import market_month
from spotgrid.session import ship_package


def rising_steps(points: list[tuple[int, int, int]]) -> list[list[int]]:
    """Steps ``[first, last, sum, n]`` of the rising curve with the least squared error.

    ``points`` are ``(x, sum, n)`` in rising order of x: n whole numbers with their sum.
    Neighbours pool as long as the later mean is not above the earlier one.
    """
    steps: list[list[int]] = []
    for x, total, n in points:
        step = [x, x, total, n]
        while steps and steps[-1][2] * step[3] >= step[2] * steps[-1][3]:
            before = steps.pop()
            step = [before[0], step[1], before[2] + step[2], before[3] + step[3]]
        steps.append(step)
    return steps


def _curve(points: pa.Table) -> pa.Table:
    points = points.sort_by("demand")
    steps = rising_steps(list(zip(*(points.column(c).to_pylist() for c in ("demand", "cents", "n")))))
    rows = []
    for first, last, cents, n in steps:
        # cents / n in hundredths of a cent, rounded half away from zero
        price = (200 * abs(cents) + n) // (2 * n) * (1 if cents >= 0 else -1)
        rows.append((first, last, n, price))
    month = [points.column(c).slice(0, 1).to_pylist() * len(rows) for c in ("region", "month")]
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
    return pa.table([*(pa.array(c, pa.string()) for c in month), *columns], ["region", "month", "first", "last", "n_rows", "price"])


def price_by_demand_curve(prices: DataFrame) -> DataFrame:
    """Per region and market month, the steps of price over demand that fit best without ever falling.

    A step is a longest range of stored demands with one price, the mean of its rows;
    means are compared exactly and rounded once, half away from zero.  Rows without
    price or demand take no part.  Rows of equal demand are added up before they
    are shuffled, and one task holds one region's month.
    """
    ship_package(prices.sparkSession)
    whole = lambda c, places: (F.col(c) * 10**places).cast("long")
    known = prices.where(F.col("price").isNotNull() & F.col("demand").isNotNull())
    points = known.groupBy("region", market_month("ts").alias("month"), whole("demand", 3).alias("demand")).agg(
        F.sum(whole("price", 2)).alias("cents"), F.count(F.lit(1)).alias("n")
    )
    curve = points.groupBy("region", "month").applyInArrow(
        _curve, "region string, month string, first long, last long, n_rows long, price long"
    )
    part = lambda c, unit, kind: (F.col(c).cast("decimal(18,0)") / F.lit(unit)).cast(kind)
    return curve.select(
        "region", "month", part("first", 1000, "decimal(12,3)").alias("min_demand"),
        part("last", 1000, "decimal(12,3)").alias("max_demand"), "n_rows", part("price", 10000, "decimal(12,4)").alias("price"),
    )
