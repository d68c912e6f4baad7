"""Dates at which a region's usual price, or its spread, changed for good."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import market_date
from spotgrid.session import ship_package

MIN_DAYS = 7
PENALTY = 5.0  # times the log of the number of days, for every regime


def _median(values: Column) -> Column:
    """Exact median of an array of decimals."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return (middle / 2).cast("decimal(14,4)")


def daily_figures(prices: DataFrame) -> DataFrame:
    """``region, day, level, spread``: median price of a market date and median distance from it.

    Null prices do not count; a day without any price gives no row.
    """
    days = prices.where(F.col("price").isNotNull()).groupBy("region", market_date("ts").alias("day"))
    rows = days.agg(F.collect_list("price").alias("prices")).withColumn("level", _median(F.col("prices")))
    spread = _median(F.transform("prices", lambda p: F.abs(p - F.col("level"))))
    return rows.select("region", "day", F.col("level").cast("double"), spread.cast("double").alias("spread"))


def best_split(figures: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where the regimes of a series of days start, for the smallest sum of squares plus penalties.

    ``figures`` has a row per day.  Equal sums go to fewer regimes, then to earlier starts.
    """
    n = len(figures)
    if n < 2 * least:
        return [0]
    centred = figures - figures.mean(axis=0)
    sums = np.vstack([np.zeros(figures.shape[1]), np.cumsum(centred, axis=0)])
    squares = np.concatenate([[0.0], np.cumsum((centred**2).sum(axis=1))])
    # The best way on from each day, the last ones first.
    cost, count, until = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        within = squares[ends] - squares[start] - ((sums[ends] - sums[start]) ** 2).sum(axis=1) / (ends - start)
        total = within + penalty + cost[ends]
        tied = ends[total <= total.min() + 1e-9 * (1 + squares[n])]
        until[start] = tied[np.argmin(count[tied])]
        count[start], cost[start] = count[until[start]] + 1, total[until[start] - start - least]
    starts = [0]
    while until[starts[-1]] < n:
        starts.append(int(until[starts[-1]]))
    return starts


def _regimes(least: int, penalty: float):
    def run(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        figures = np.column_stack([days.column(c).to_numpy() for c in ("level", "spread")])
        scale = np.median(np.abs(np.diff(figures, axis=0)), axis=0) if len(figures) > 1 else np.zeros(2)
        starts = best_split(figures[:, scale > 0] / scale[scale > 0], least, penalty * math.log(len(figures)))
        ends, day = [*starts[1:], len(figures)], days.column("day")
        rows = [
            {"region": days.column("region")[0].as_py(), "regime_no": i, "first_day": day[a].as_py(), "last_day": day[b - 1].as_py(),
             "n_days": b - a, "mean_level": figures[a:b, 0].mean(), "mean_spread": figures[a:b, 1].mean()}
            for i, (a, b) in enumerate(zip(starts, ends), 1)
        ]
        return pa.Table.from_pylist(rows, pa.schema([
            ("region", pa.string()), ("regime_no", pa.int32()), ("first_day", pa.date32()), ("last_day", pa.date32()),
            ("n_days", pa.int64()), ("mean_level", pa.float64()), ("mean_spread", pa.float64()),
        ]))

    return run


def price_regimes(prices: DataFrame, least: int = MIN_DAYS, penalty: float = PENALTY) -> DataFrame:
    """Split each region's market dates into regimes of ``least`` dates or more.

    A date's figures are its median price and the median distance from it, each
    divided by its median change from one date to the next, or left out if that is
    0.  The split has the smallest sum of squared distances from the regimes' means
    plus ``penalty`` times the log of the number of dates per regime.  Means are of the
    figures as they are.  One task holds one region's dates, never its prices.
    """
    ship_package(prices.sparkSession)
    return daily_figures(prices).groupBy("region").applyInArrow(
        _regimes(least, penalty),
        "region string, regime_no int, first_day date, last_day date, n_days long, mean_level double, mean_spread double",
    )
