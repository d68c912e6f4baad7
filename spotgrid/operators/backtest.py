"""Day-ahead forecasts replayed over the whole history, beside repeating yesterday.

Every day is forecast by a seasonal model of all days before it.  Fitting each
anew from its rows would read the history once per day.  Instead every day is
summed up once, in moments of price, season and time of day.  As changes of the
trend's slope lie at day starts, the trend is a straight line within a day, so
the normal equations of any history are sums over its days' moments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import market_date
from spotgrid.functions.plan import materialize
from spotgrid.operators.forecast import ModelSpec, flattened, ridge_step, season_basis, series_features
from spotgrid.session import ship_package

DAY = 86400.0
MIN_ROWS = 2 * 288  # rows up to a day's end that its forecast needs


def _day_rows(series: DataFrame) -> DataFrame:
    """One row per region and day: its start, and its rows in order as an array."""
    before = series.groupBy("region", (F.col("ts") + F.expr("INTERVAL 1 DAY")).alias("ts")).agg(F.max("y").alias("naive"))
    rows = series_features(series).withColumn("day", market_date("ts")).join(before, ["region", "ts"], "left")
    of_day = F.struct("t", "day_phase", "week_phase", "y", "naive")
    return rows.groupBy("region", "day").agg(F.array_sort(F.collect_list(of_day)).alias("rows"))


def _columns(rows: pa.Array) -> dict[str, np.ndarray]:
    flat = rows.flatten()
    return {f.name: flat.field(i).to_numpy(zero_copy_only=False).astype(float) for i, f in enumerate(flat.type)}


def _moments(spec: ModelSpec):
    """Each day's start, row count, extremes and sums of products of its season columns, price and time of day."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = []
            for i in range(batch.num_rows):
                own = _columns(batch.column("rows").slice(i, 1))
                season = np.column_stack([np.ones_like(own["t"]), season_basis(own["day_phase"], own["week_phase"], spec)])
                late, y = own["day_phase"], own["y"]
                squares = [(season * (late**p)[:, None]).T @ season for p in range(3)]
                prices = [season.T @ (y * late**p) for p in range(2)]
                days.append((
                    own["t"][0] - late[0] * DAY, own["t"][0], own["t"][-1], len(y), np.abs(y).max(), y @ y,
                    np.concatenate([np.ravel(x) for x in (*squares, *prices)]),
                ))
            columns = [pa.array(c) for c in list(zip(*days))[:6]] + [pa.array([d[6] for d in days], pa.list_(pa.float64()))]
            names = ["region", "day", "start", "first", "last", "n", "largest", "yy", "sums"]
            yield pa.RecordBatch.from_arrays([batch.column("region"), batch.column("day"), *columns], names)

    return run


MOMENTS = "region string, day date, start double, first double, last double, n long, largest double, yy double, sums array<double>"


class History:
    """The moments of a region's days in order, which give the fit of any first few of them."""

    def __init__(self, days: pa.Table, spec: ModelSpec) -> None:
        self.spec, self.days = spec, {c: days.column(c).to_numpy() for c in ("start", "first", "last", "n", "largest", "yy")}
        k = 1 + spec.n_season
        sums = days.column("sums").combine_chunks().flatten().to_numpy().reshape(days.num_rows, -1)
        self.squares = sums[:, : 3 * k * k].reshape(-1, 3, k, k)
        self.prices = sums[:, 3 * k * k :].reshape(-1, 2, k)

    def fit(self, n: int) -> dict:
        """The model of the first ``n`` days."""
        spec, days = self.spec, {c: v[:n] for c, v in self.days.items()}
        first, span = days["first"][0], (days["last"][-1] - days["first"][0]) or 1.0
        scale = days["largest"].max() or 1.0
        aimed = first + span * np.linspace(0, spec.changepoint_range, spec.changepoints + 1)[1:]
        starts = days["start"][np.maximum(np.searchsorted(days["start"], aimed, side="right") - 1, 0)]
        begun, slope = days["start"][:, None] >= starts, DAY / span
        # every trend column is line[..., 0] + line[..., 1] * (share of the day gone) within a day
        level = np.column_stack([np.ones(n), (days["start"] - first) / span, begun * (days["start"][:, None] - starts) / span])
        rise = np.column_stack([np.zeros(n), np.full(n, slope), begun * slope])
        line = np.stack([level, rise], axis=2)
        moments, prices, yy = self.squares[:n], self.prices[:n] / scale, days["yy"].sum() / scale**2
        trend, season, variance = np.zeros(spec.n_trend), np.zeros(spec.n_season), 1.0
        for stage in ["trend"] + ["joint"] * spec.iterations:
            factor = np.concatenate(([1.0], season))
            part = moments @ factor  # day, power of time, season column
            q = part @ factor
            power = np.stack([q[:, :2], q[:, 1:]], axis=1)
            gram, rhs, squares = np.einsum("dki,dij,dlj->kl", line, power, line), np.einsum("dki,di->k", line, prices @ factor), yy
            current = np.zeros(spec.n_trend)
            if stage == "joint":
                g = np.einsum("dki,k->di", line, trend)
                pairs = np.stack([part[:, :2], part[:, 1:]], axis=1)[..., 1:]
                cross = np.einsum("dki,dm,dimj->kj", line, g, pairs)
                gg = np.stack([g[:, 0] ** 2, 2 * g[:, 0] * g[:, 1], g[:, 1] ** 2], axis=1)
                own = np.einsum("dp,dpij->ij", gg, moments[..., 1:, 1:])
                squares = yy - 2 * trend @ rhs + np.einsum("dp,dp->", gg, q)
                rhs = np.concatenate([rhs - gram @ trend, np.einsum("di,dij->j", g, prices[..., 1:]) - np.einsum("dp,dpj->j", gg, part[..., 1:])])
                gram = np.block([[gram, cross], [cross.T, own]])
                current = np.concatenate([trend, season])
            solved, error = ridge_step(gram, rhs, squares, current, variance, span, spec)
            trend, season = solved[: spec.n_trend], solved[spec.n_trend :] if stage == "joint" else season
            variance = max(error / max(days["n"].sum() - 1, 1), 1e-12)
        return {"first": first, "span": span, "scale": scale, "turns": starts, "trend": trend, "season": season}


MODEL = (
    "region string, day date, n_train long, eligible boolean, first double, span double, scale double, "
    "turns array<double>, trend array<double>, season array<double>"
)


_FIT = pa.schema(
    [("n_train", pa.int64()), ("eligible", pa.bool_()), ("first", pa.float64()), ("span", pa.float64()), ("scale", pa.float64())]
    + [(c, pa.list_(pa.float64())) for c in ("turns", "trend", "season")]
)


def _fits(min_rows: int, spec: ModelSpec):
    """The model that forecasts each day of a region, from the days before it."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        counts = table.column("n").to_numpy()
        history, before, rows = History(table, spec), np.cumsum(counts) - counts, []
        for i, (n, own) in enumerate(zip(before.tolist(), counts.tolist())):
            eligible = n + own >= min_rows and n >= 2
            rows.append({"n_train": n, "eligible": eligible} | (history.fit(i) if eligible else {}))
        fits = pa.Table.from_pylist(rows, _FIT)
        return pa.table([table.column("region"), table.column("day"), *fits.columns], ["region", "day", *_FIT.names])

    return run


def _errors(spec: ModelSpec):
    """Mean errors of the model and of yesterday's prices over the rows that have one a day earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored, maes, naives = [], [], []
            for i, model in enumerate(batch.drop_columns("rows").to_pylist()):
                own = _columns(batch.column("rows").slice(i, 1))
                known = ~np.isnan(own["naive"])
                scored.append(int(known.sum()))
                own = {c: v[known] for c, v in own.items()}
                naives.append(float(np.abs(own["y"] - own["naive"]).mean()) if scored[-1] else None)
                maes.append(None)
                if scored[-1] and model["eligible"]:
                    first, span = model["first"], model["span"]
                    t = flattened((own["t"] - first) / span, span)
                    turns = (np.array(model["turns"]) - first) / span
                    trend = np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - turns, 0.0)]) @ model["trend"]
                    season = season_basis(own["day_phase"], own["week_phase"], spec) @ model["season"]
                    maes[-1] = float(np.abs(own["y"] - trend * (1 + season) * model["scale"]).mean())
            columns = [batch.column(c) for c in ("region", "day", "n_train")] + [
                pa.array(scored, pa.int64()), batch.column("eligible"), pa.array(maes, pa.float64()), pa.array(naives, pa.float64())
            ]
            yield pa.RecordBatch.from_arrays(columns, ["region", "day", "n_train", "n_scored", "eligible", "mae", "naive_mae"])

    return run


def rolling_backtest(series: DataFrame, min_rows: int = MIN_ROWS, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Per region and market date: the error of a forecast made at its start, and of repeating the day before.

    ``series`` is ``region, ts, y``.  ``n_train`` counts the region's rows before the
    date.  Both errors are means over the ``n_scored`` rows that have one exactly a
    day earlier, null without any; ``mae`` is also null where the date is not
    ``eligible``, with fewer than ``min_rows`` rows up to its end.  Rows of later dates
    never change a result.  The model is that of ``seasonal_forecast``, but its
    slope changes at the starts of days.  One task fits all days of a region
    from their moments, 6 KB a day; its rows stay spread over days.
    """
    ship_package(series.sparkSession)
    days = materialize(_day_rows(series.where(F.col("y").isNotNull())), "days")
    fits = days.mapInArrow(_moments(spec), MOMENTS).groupBy("region").applyInArrow(_fits(min_rows, spec), MODEL)
    result = "region string, day date, n_train long, n_scored long, eligible boolean, mae double, naive_mae double"
    return fits.join(days, ["region", "day"]).mapInArrow(_errors(spec), result)
