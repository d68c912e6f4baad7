"""Per-region seasonal forecasts with a 95% band, and their backtest.

Model (after Taylor and Letham, 2018): ``y = g(t) * (1 + s(t)) + noise``
with ``g`` a piecewise-linear trend (changepoints in the first 80% of the
history, slope changes shrunk by a Gaussian prior) and ``s`` daily and
weekly Fourier seasonality in market time.  ``y`` is scaled by its largest
magnitude and time by the training span.

Fitting starts with a ridge least-squares trend (no seasonality), then takes
Gauss-Newton steps on all 41 coefficients of the bilinear model.  Each step
is one pass over the rows: ``mapInArrow`` turns each partition's rows into
small per-region normal equations (at most 41 x 41), and ``applyInPandas``
sums those per region and solves.  The data never moves; only the matrices are
shuffled, and only the coefficients (one short vector per region) return to
the driver between passes.

The band is ``yhat +- z * scale * sqrt(sigma^2 + (1 + s)^2 * var_g(h))``:
residual variance plus the variance of future slope changes at horizon h,
which arrive at the historical changepoint rate with the historical mean
squared magnitude.  It is deterministic.

A history of under 7 days has no weekly season, and future time runs slower for
its trend and band (``flattened``): its slope says little about the next seven.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotgrid.functions.market_time import local_time
from spotgrid.functions.plan import broadcast_if_small
from spotgrid.session import ship_package

STEP = dt.timedelta(minutes=5)
HORIZON_STEPS = 2016
HORIZON_SECONDS = HORIZON_STEPS * STEP.total_seconds()
HOLDOUT = dt.timedelta(days=7)
MIN_BACKTEST_ROWS = 2 * 7 * 288
REGIONS_AT_ONCE = 50_000


@dataclasses.dataclass(frozen=True)
class ModelSpec:
    changepoints: int = 25
    changepoint_range: float = 0.8
    daily_order: int = 4
    weekly_order: int = 3
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    iterations: int = 2
    interval: float = 0.95

    @property
    def n_trend(self) -> int:
        return 2 + self.changepoints

    @property
    def n_season(self) -> int:
        return 2 * (self.daily_order + self.weekly_order)


def series_features(series: DataFrame) -> DataFrame:
    """``region, t, day_phase, week_phase, y`` from ``region, ts, y``.

    ``t`` is epoch seconds of the instant; phases use the market-time wall
    clock, so a day starts at local midnight.
    """
    loc = local_time("ts")
    sod = F.hour(loc) * 3600 + F.minute(loc) * 60 + F.second(loc)
    dow = (F.dayofweek(loc) + 5) % 7
    return series.select(
        "region",
        "ts",
        (F.unix_micros("ts").cast("double") / 1e6).alias("t"),
        (sod / 86400.0).alias("day_phase"),
        ((dow * 86400 + sod) / 604800.0).alias("week_phase"),
        F.col("y").cast("double").alias("y"),
    )


def _trend_basis(tt: np.ndarray, spec: ModelSpec) -> np.ndarray:
    cps = np.linspace(0, spec.changepoint_range, spec.changepoints + 1)[1:]
    hinge = np.maximum(tt[:, None] - cps[None, :], 0.0)
    return np.column_stack([np.ones_like(tt), tt, hinge])


def season_basis(day: np.ndarray, week: np.ndarray, spec: ModelSpec) -> np.ndarray:
    cols = []
    for phase, order in ((day, spec.daily_order), (week, spec.weekly_order)):
        for k in range(1, order + 1):
            cols.append(np.sin(2 * np.pi * k * phase))
            cols.append(np.cos(2 * np.pi * k * phase))
    return np.column_stack(cols)


def _scaled(g: pd.DataFrame, region_scale: tuple[float, float, float]):
    """Scaled time of one region's rows, and the region's y scale."""
    t0, span, ys = region_scale
    return (g["t"].to_numpy(dtype=float) - t0) / span, ys


PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("gram", T.ArrayType(T.DoubleType())),
        T.StructField("rhs", T.ArrayType(T.DoubleType())),
        T.StructField("tss", T.DoubleType()),
    ]
)

_PARTIAL_ARROW = pa.schema(
    [
        pa.field("region", pa.string()),
        pa.field("n", pa.int64()),
        pa.field("gram", pa.list_(pa.float64())),
        pa.field("rhs", pa.list_(pa.float64())),
        pa.field("tss", pa.float64()),
    ]
)


def _partials(stage: str, model, spec: ModelSpec):
    """Per-partition, per-region normal equations for one fitting stage.

    ``model`` is a broadcast of ``(coefs, scale)``: a few floats per region.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coefs, scale = model.value
        acc: dict[str, list] = {}
        for batch in batches:
            pdf = batch.to_pandas()
            if pdf.empty:
                continue
            pdf = pdf[pdf["region"].isin(scale.keys())]
            for region, g in pdf.groupby("region", sort=False):
                tt, ys = _scaled(g, scale[region])
                y = g["y"].to_numpy(dtype=float) / ys
                trend = _trend_basis(tt, spec)
                season = season_basis(g["day_phase"].to_numpy(float), g["week_phase"].to_numpy(float), spec)
                a, b = coefs[region]
                s = season @ b
                if stage == "trend":
                    x = trend * (1.0 + s)[:, None]
                    target = y
                else:
                    gt = trend @ a
                    x = np.column_stack([trend * (1.0 + s)[:, None], season * gt[:, None]])
                    target = y - gt * (1.0 + s)
                slot = acc.setdefault(region, [0, 0.0, 0.0, 0.0])
                slot[0] += len(y)
                slot[1] = slot[1] + x.T @ x
                slot[2] = slot[2] + x.T @ target
                slot[3] += float(target @ target)
        if acc:
            regions = list(acc)
            yield pa.RecordBatch.from_pydict(
                {
                    "region": regions,
                    "n": [acc[r][0] for r in regions],
                    "gram": [np.ravel(acc[r][1]).tolist() for r in regions],
                    "rhs": [np.ravel(acc[r][2]).tolist() for r in regions],
                    "tss": [acc[r][3] for r in regions],
                },
                schema=_PARTIAL_ARROW,
            )

    return run


SOLVED_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("sse", T.DoubleType()),
    ]
)


# Groups in which a region's partial sums are added up before its last sum.
SUM_GROUPS = 256


def _add_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    """One partial for all those of a region and group."""
    return pd.DataFrame({
        "region": pdf["region"].iloc[:1], "n": [pdf["n"].sum()],
        "gram": [np.sum(np.stack(pdf["gram"]), axis=0)], "rhs": [np.sum(np.stack(pdf["rhs"]), axis=0)],
        "tss": [pdf["tss"].sum()],
    })


def ridge_step(
    gram: np.ndarray, rhs: np.ndarray, tss: float, current: np.ndarray, variance: float, span: float, spec: ModelSpec
) -> tuple[np.ndarray, float]:
    """Coefficients after one step from ``current``, and their sum of squared residuals.

    The first ``n_trend`` belong to the trend, of which level and slope are free.
    A history whose ``span`` is under 7 days has not seen every weekday, so its
    weekly season stays at 0.
    """
    ridge = np.full(len(current), variance / spec.changepoint_prior**2)
    ridge[:2] = 1e-9
    ridge[spec.n_trend:] = variance / spec.seasonality_prior**2
    if span < HORIZON_SECONDS:
        ridge[spec.n_trend + 2 * spec.daily_order:] = 1e12
    step = np.linalg.solve(gram + np.diag(ridge) + 1e-12 * np.eye(len(current)), rhs - ridge * current)
    return current + step, max(tss - 2.0 * float(step @ rhs) + float(step @ gram @ step), 0.0)


def _solver(stage: str, coefs: dict, sigma2: dict, scale: dict, spec: ModelSpec):
    """Sum a region's partial normal equations and solve one ridge step.

    ``trend`` solves the trend with the seasonality held fixed.  ``joint``
    is a Gauss-Newton step for all coefficients of the bilinear model; the
    Gaussian prior is on the coefficients themselves, so the step solves
    ``(J'J + L) d = J'r - L c``.  The residual sum of squares after the step
    follows from the same sums, so no extra pass over the rows is needed.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        region = pdf["region"].iloc[0]
        n = int(pdf["n"].sum())
        tss = float(pdf["tss"].sum())
        k = spec.n_trend if stage == "trend" else spec.n_trend + spec.n_season
        gram = np.sum(np.stack([np.asarray(g) for g in pdf["gram"]]), axis=0).reshape(k, k)
        rhs = np.sum(np.stack([np.asarray(r) for r in pdf["rhs"]]), axis=0)
        s2 = sigma2.get(region, 1.0)
        current = np.zeros(k) if stage == "trend" else np.concatenate(coefs[region])
        solved, sse = ridge_step(gram, rhs, tss, current, s2, scale[region][1], spec)
        return pd.DataFrame({"region": [region], "n": [n], "coef": [solved.tolist()], "sse": [sse]})

    return solve


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("t_start", T.TimestampType()),
        T.StructField("t_end", T.TimestampType()),
        T.StructField("y_scale", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("trend_coef", T.ArrayType(T.DoubleType())),
        T.StructField("season_coef", T.ArrayType(T.DoubleType())),
        T.StructField("slope_change_var", T.DoubleType()),
    ]
)


@dataclasses.dataclass
class FittedModels:
    """Coefficients per region; a few floats each, so they live on the driver."""

    spec: ModelSpec
    scale: dict  # region -> (t0 seconds, span seconds, y scale)
    coefs: dict  # region -> (trend coefficients, seasonal coefficients)
    sigma2: dict  # region -> residual variance in scaled units
    counts: dict  # region -> training rows

    def to_frame(self, spark) -> DataFrame:
        rows = []
        for r, (t0, span, ys) in self.scale.items():
            a, b = self.coefs[r]
            delta = np.asarray(a[2:])
            rows.append((
                r, int(self.counts[r]),
                dt.datetime.fromtimestamp(t0, dt.timezone.utc),
                dt.datetime.fromtimestamp(t0 + span, dt.timezone.utc),
                float(ys), float(np.sqrt(self.sigma2[r]) * ys),
                [float(v) for v in a], [float(v) for v in b], float(np.mean(delta**2)) if delta.size else 0.0,
            ))
        return spark.createDataFrame(rows, MODEL_SCHEMA)


def fit_seasonal(series: DataFrame, spec: ModelSpec = ModelSpec(), min_rows: int = 2) -> FittedModels:
    """Fit every region of ``series`` (``region, ts, y``) with ``min_rows`` rows."""
    feats = series_features(series.where(F.col("y").isNotNull()))
    extent = feats.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("t0"),
        F.max("t").alias("t1"),
        F.max(F.abs("y")).alias("ys"),
    ).where(F.col("n") >= min_rows)
    scale, counts = {}, {}
    for r in extent.collect():
        scale[r.region] = (r.t0, (r.t1 - r.t0) or 1.0, r.ys or 1.0)
        counts[r.region] = r.n
    coefs = {r: (np.zeros(spec.n_trend), np.zeros(spec.n_season)) for r in scale}
    sigma2 = {r: 1.0 for r in scale}
    if not scale:
        return FittedModels(spec, scale, coefs, sigma2, counts)
    rows = feats.select("region", "t", "day_phase", "week_phase", "y")
    ship_package(series.sparkSession)

    sc = series.sparkSession.sparkContext

    def run(stage: str) -> dict:
        model = sc.broadcast((coefs, scale))
        partial = rows.mapInArrow(_partials(stage, model, spec), PARTIAL_SCHEMA)
        # every input partition sends a matrix for each of its regions: too many for one task at a large scale
        group = (F.spark_partition_id() % SUM_GROUPS).alias("_group")
        summed = partial.groupBy("region", group).applyInPandas(_add_partials, PARTIAL_SCHEMA)
        solved = summed.groupBy("region").applyInPandas(_solver(stage, coefs, sigma2, scale, spec), SOLVED_SCHEMA)
        out = {r.region: r for r in solved.collect()}
        model.unpersist()
        return out

    for stage in ["trend"] + ["joint"] * spec.iterations:
        for r, res in run(stage).items():
            c = np.asarray(res.coef)
            coefs[r] = (c, coefs[r][1]) if stage == "trend" else (c[: spec.n_trend], c[spec.n_trend:])
            sigma2[r] = max(res.sse / max(res.n - 1, 1), 1e-12)
    return FittedModels(spec, scale, coefs, sigma2, counts)


def future_grid(last: DataFrame, steps: int = HORIZON_STEPS, step: dt.timedelta = STEP) -> DataFrame:
    """``region, step, ds``: the instants after each region's last ``ts``."""
    step_us = int(step.total_seconds() * 1_000_000)
    return last.select(
        "region", F.col("last_ts"), F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    ).select(
        "region",
        F.col("step").cast("int").alias("step"),
        F.timestamp_micros(F.unix_micros("last_ts") + F.col("step").cast("bigint") * F.lit(step_us)).alias("ds"),
    )


def flattened(tt: np.ndarray, span: float) -> np.ndarray:
    """Scaled times whose future part runs slower after a history of under 7 days.

    The slope of a short history is mostly noise.  The trend goes on by the square of
    the history's share of 7 days, so by a quarter of its slope after 3.5 days, and in
    full from 7 days on.
    """
    known = min(1.0, span / HORIZON_SECONDS)
    return np.where(tt > 1.0, 1.0 + (tt - 1.0) * known**2, tt)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("ds_us", T.LongType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
    ]
)


def predict(grid: DataFrame, models: FittedModels) -> DataFrame:
    """Predictions with the band for ``region, ds`` rows of fitted regions."""
    spec = models.spec
    z = NormalDist().inv_cdf(0.5 + spec.interval / 2)
    rate = spec.changepoints / spec.changepoint_range
    ship_package(grid.sparkSession)
    model = grid.sparkSession.sparkContext.broadcast((models.scale, models.coefs, models.sigma2))
    feats = series_features(
        grid.where(F.col("region").isin(list(models.scale))).select("region", F.col("ds").alias("ts"), F.lit(0.0).alias("y"))
    ).withColumn("ds_us", F.unix_micros("ts")).drop("ts")  # instants pass Python as numbers, whatever the session zone

    def run(batches):
        scale, coefs, sigma2 = model.value
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for region, g in pdf.groupby("region", sort=False):
                tt, ys = _scaled(g, scale[region])
                tt = flattened(tt, scale[region][1])
                a, b = coefs[region]
                trend = _trend_basis(tt, spec) @ a
                s = season_basis(g["day_phase"].to_numpy(float), g["week_phase"].to_numpy(float), spec) @ b
                yhat = trend * (1.0 + s)
                horizon = np.maximum(tt - 1.0, 0.0)
                delta_var = float(np.mean(np.asarray(a[2:]) ** 2)) if len(a) > 2 else 0.0
                trend_var = rate * delta_var * horizon**3 / 3.0
                half = z * np.sqrt(sigma2[region] + (1.0 + s) ** 2 * trend_var)
                out.append(pd.DataFrame({
                    "region": region, "ds_us": g["ds_us"].to_numpy(),
                    "yhat": yhat * ys, "yhat_lower": (yhat - half) * ys, "yhat_upper": (yhat + half) * ys,
                }))
            if out:
                yield pd.concat(out, ignore_index=True)

    return feats.mapInPandas(run, PREDICTION_SCHEMA).select(
        "region", F.timestamp_micros("ds_us").alias("ds"), "yhat", "yhat_lower", "yhat_upper"
    )


def last_instants(series: DataFrame, min_rows: int = 2) -> DataFrame:
    return (
        series.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts"))
        .where(F.col("n") >= min_rows)
        .select("region", "last_ts")
    )


def to_decimal_forecast(pred: DataFrame) -> DataFrame:
    return pred.select(
        "region",
        "ds",
        *[F.round(c, 4).cast("decimal(10,4)").alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")],
    )


def _in_region_blocks(series: DataFrame, forecast: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``forecast`` of all regions, at most about ``REGIONS_AT_ONCE`` of them together.

    Fitted coefficients pass through Spark's driver and are broadcast: 400 bytes a region.
    """
    blocks = -(-series.select("region").distinct().count() // REGIONS_AT_ONCE)
    if blocks <= 1:
        return forecast(series)
    block = F.pmod(F.xxhash64("region"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [forecast(series.where(block == b)) for b in range(blocks)])


def seasonal_forecast(
    series: DataFrame, spec: ModelSpec = ModelSpec(), steps: int = HORIZON_STEPS
) -> DataFrame:
    """Forecast every region with 2 or more rows ``steps`` intervals ahead.

    ``series`` is ``region, ts, y`` (instants).
    """

    def forecast(part: DataFrame) -> DataFrame:
        grid = future_grid(broadcast_if_small(last_instants(part)), steps)
        return to_decimal_forecast(predict(grid, fit_seasonal(part, spec)))

    return _in_region_blocks(series, forecast)


def holdout_backtest(
    series: DataFrame,
    spec: ModelSpec = ModelSpec(),
    holdout: dt.timedelta = HOLDOUT,
    min_rows: int = MIN_BACKTEST_ROWS,
    step: dt.timedelta = STEP,
) -> DataFrame:
    """Fit all but the last ``holdout`` per eligible region and score it.

    The grid has as many steps as the holdout has rows, starting one step
    after the last training instant, so with gaps it ends early and the tail
    goes unscored.
    """
    return _in_region_blocks(series, lambda part: _backtest(part, spec, holdout, min_rows, step))


def _backtest(series: DataFrame, spec: ModelSpec, holdout: dt.timedelta, min_rows: int, step: dt.timedelta) -> DataFrame:
    hold_us = int(holdout.total_seconds() * 1_000_000)
    ext = series.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"), F.max("ts").alias("_last"))
    ext = broadcast_if_small(ext.withColumn("eligible", F.col("n_rows") >= min_rows))
    tagged = series.join(ext, "region").withColumn(
        "_train", F.unix_micros("ts") <= F.unix_micros("_last") - F.lit(hold_us)
    )
    eligible = tagged.where("eligible")
    train = eligible.where("_train").select("region", "ts", "y")
    hold = eligible.where(~F.col("_train")).select("region", "ts", "y")
    counts = eligible.groupBy("region").agg(
        F.count_if("_train").alias("n_train"),
        F.count_if(~F.col("_train")).alias("n_holdout"),
        F.max(F.when(F.col("_train"), F.col("ts"))).alias("last_ts"),
    )
    models = fit_seasonal(train, spec)
    step_us = int(step.total_seconds() * 1_000_000)
    grid = counts.where(F.col("n_holdout") > 0).select(
        "region", "last_ts", F.explode(F.sequence(F.lit(1), F.col("n_holdout").cast("int"))).alias("step")
    ).select(
        "region", F.timestamp_micros(F.unix_micros("last_ts") + F.col("step").cast("bigint") * F.lit(step_us)).alias("ds")
    )
    pred = predict(grid, models)
    matched = hold.join(pred.select("region", F.col("ds").alias("ts"), "yhat"), ["region", "ts"])
    scores = matched.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
    )
    return (
        ext.select("region", "n_rows", "eligible")
        .join(counts, "region", "left")
        .join(scores, "region", "left")
        .select(
            "region",
            "n_rows",
            "eligible",
            F.when(F.col("eligible"), F.col("n_train")).alias("n_train"),
            F.when(F.col("eligible"), F.col("n_holdout")).alias("n_holdout"),
            F.when(F.col("eligible"), F.coalesce("n_matched", F.lit(0))).cast("bigint").alias("n_matched"),
            F.when(F.col("eligible"), F.col("mae")).cast("double").alias("mae"),
        )
    )
