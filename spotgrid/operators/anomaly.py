"""Isolation-forest anomaly scores over price and demand of all regions.

Follows Liu, Ting and Zhou (2008).  Features are centred and scaled with the
population deviation over all valid rows.  Each of the trees is grown on
``psi = min(256, n)`` rows drawn without replacement; every random choice
derives from the seed, the tree and the row key or node, so the forest does
not depend on partitioning.

Plan.  Every valid row can enter every tree: a tree takes the ``psi`` rows with
the lowest hash of row and tree.  Only hashes in the lowest ``4 * psi / n``
share are ranked, which leaves each tree about ``4 * psi`` rows.  Trees are
grown in ``applyInPandas``, one small group per tree.  The node table has at
most ``trees * (2 ** (depth + 1) - 1)`` rows (51,100 by default), a bound
fixed by the parameters, so it is shipped to the scoring tasks, which
traverse all trees with vectorised NumPy and see the two features alone.  The 5% cut is
an exact percentile found by bracketing (``exact_quantile``).
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotgrid.functions.plan import materialize
from spotgrid.functions.quantile import exact_quantile
from spotgrid.session import ship_package

FEATURES = ("price", "demand")
EULER = 0.5772156649


@dataclasses.dataclass(frozen=True)
class ForestParams:
    trees: int = 100
    max_samples: int = 256
    contamination: float = 0.05
    seed: int = 42


def valid_rows(rows: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return rows.where(cond)


def feature_scaling(rows: DataFrame) -> dict:
    """Mean and population deviation of each feature over the valid rows.

    Four numbers from one aggregate, kept on the driver and used as
    literals, so later plans do not re-run the aggregate.
    """
    stats = valid_rows(rows).agg(
        *[F.avg(F.col(f).cast("double")).alias(f"{f}_m") for f in FEATURES],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"{f}_s") for f in FEATURES],
    ).first()
    return stats.asDict()


def with_standardized(rows: DataFrame, scaling: dict | None = None) -> DataFrame:
    """Add ``price_z`` and ``demand_z``; NULL unless both features exist.

    ``scaling`` comes from ``feature_scaling`` (default: of ``rows``).  A
    feature with zero deviation scales to 0.
    """
    s = feature_scaling(rows) if scaling is None else scaling
    valid = F.lit(True)
    for f in FEATURES:
        valid = valid & F.col(f).isNotNull()
    out = rows
    for f in FEATURES:
        m, sd = s[f"{f}_m"], s[f"{f}_s"]
        if m is None:
            z = F.lit(None).cast("double")
        elif not sd:
            z = F.lit(0.0)
        else:
            z = (F.col(f).cast("double") - F.lit(m)) / F.lit(sd)
        out = out.withColumn(f"{f}_z", F.when(valid, z))
    return out


def standardized_features(prices: DataFrame) -> DataFrame:
    return valid_rows(with_standardized(prices)).select("ts", "region", "price_z", "demand_z")


def average_path(m):
    """c(m): mean path length of an unsuccessful search in a BST of m keys."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("path", T.DoubleType()),
    ]
)


def grow_tree(tree: int, x: np.ndarray, seed: int, limit: int) -> list[tuple]:
    """Nodes of one isolation tree over sample ``x`` (rows already in key order)."""
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append([tree, node, -1, 0.0, -1, -1, 0.0])
        sub = x[idx]
        if depth >= limit or len(idx) <= 1:
            nodes[node][6] = depth + float(average_path([len(idx)])[0])
            return node
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[node][6] = depth + float(average_path([len(idx)])[0])
            return node
        f = int(usable[rng.integers(usable.size)])
        split = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < split
        nodes[node][2] = f
        nodes[node][3] = split
        nodes[node][4] = build(idx[go_left], depth + 1)
        nodes[node][5] = build(idx[~go_left], depth + 1)
        return node

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def fit_forest(rows: DataFrame, params: ForestParams = ForestParams()) -> tuple[DataFrame, int]:
    """Grow the forest on standardized valid rows; returns (nodes, psi)."""
    valid = rows.where(F.col("price_z").isNotNull() & F.col("demand_z").isNotNull())
    n = valid.count()
    psi = min(params.max_samples, n)
    if psi == 0:
        return rows.sparkSession.createDataFrame([], NODE_SCHEMA), 0
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    # draws hash the stored values, never the scaled doubles, whose last
    # bits depend on the order in which partial sums meet
    key = [F.col("ts"), F.col("region"), F.col("price"), F.col("demand")]
    # each row draws its trees first, then is copied for those alone: about 4 * psi copies a tree in all
    unit = lambda tree: F.pmod(F.xxhash64(F.lit(params.seed), tree, *key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    trees = F.filter(F.sequence(F.lit(0), F.lit(params.trees - 1)), lambda t: unit(t) < F.lit(min(1.0, 4.0 * psi / n)))
    drawn = valid.select(*key, "price_z", "demand_z", F.explode(trees).alias("tree"))
    ranked = drawn.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy(unit(F.col("tree")), "ts", "region")))
    sample = ranked.where(F.col("_r") <= psi).select("tree", "_r", "price_z", "demand_z")
    seed = params.seed
    ship_package(rows.sparkSession)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_r")
        x = pdf[["price_z", "demand_z"]].to_numpy(dtype=float)
        nodes = grow_tree(int(pdf["tree"].iloc[0]), x, seed, limit)
        return pd.DataFrame(nodes, columns=NODE_SCHEMA.fieldNames())

    nodes = sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
    return materialize(nodes), psi


def _forest_arrays(nodes: DataFrame):
    """Node table (bounded by the forest parameters) as padded NumPy arrays."""
    pdf = nodes.toPandas().sort_values(["tree", "node"])
    trees = sorted(pdf["tree"].unique())
    width = int(pdf.groupby("tree")["node"].max().max()) + 1
    shape = (len(trees), width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    path = np.zeros(shape)
    pos = {t: i for i, t in enumerate(trees)}
    ti = pdf["tree"].map(pos).to_numpy()
    ni = pdf["node"].to_numpy()
    feature[ti, ni] = pdf["feature"].to_numpy()
    threshold[ti, ni] = pdf["threshold"].to_numpy()
    left[ti, ni] = pdf["left"].to_numpy()
    right[ti, ni] = pdf["right"].to_numpy()
    path[ti, ni] = pdf["path"].to_numpy()
    return feature, threshold, left, right, path


def mean_path_length(x: np.ndarray, forest) -> np.ndarray:
    feature, threshold, left, right, path = forest
    n = len(x)
    total = np.zeros(n)
    rows = np.arange(n)
    for t in range(feature.shape[0]):
        node = np.zeros(n, dtype=np.int64)
        while True:
            f = feature[t, node]
            inner = f >= 0
            if not inner.any():
                break
            fi = np.where(inner, f, 0)
            go_left = x[rows, fi] < threshold[t, node]
            node = np.where(inner, np.where(go_left, left[t, node], right[t, node]), node)
        total += path[t, node]
    return total / feature.shape[0]


def score_rows(rows: DataFrame, nodes: DataFrame, psi: int) -> DataFrame:
    """Add ``_raw`` = -2^(-E[h] / c(psi)); NULL for rows with a NULL feature."""
    if psi == 0:
        return rows.withColumn("_raw", F.lit(None).cast("double"))
    # the forest's size is fixed by its parameters; a broadcast variable
    # ships it once per executor instead of once per task
    forest = rows.sparkSession.sparkContext.broadcast(_forest_arrays(nodes))
    ship_package(rows.sparkSession)
    norm = float(average_path([psi])[0]) or 1.0

    @F.pandas_udf(T.DoubleType())
    def raw(price: pd.Series, demand: pd.Series) -> pd.Series:
        x = np.column_stack([price.to_numpy(dtype=float), demand.to_numpy(dtype=float)])
        return pd.Series(-np.power(2.0, -mean_path_length(x, forest.value) / norm))

    valid = F.col("price_z").isNotNull() & F.col("demand_z").isNotNull()
    return rows.withColumn("_raw", F.when(valid, raw("price_z", "demand_z")))


def with_anomaly_scores(
    rows: DataFrame, params: ForestParams = ForestParams(), training: DataFrame | None = None
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` to every row of ``rows``.

    ``rows`` needs ``ts, region, price, demand``.  The scaling and the forest
    are fitted on ``training`` (default ``rows``), which should hold the
    same rows; passing the bare fact columns keeps a costly upstream plan
    from being recomputed for the fit.  Scores are raw scores minus their
    ``contamination`` percentile over the valid rows, so negative means
    anomalous; rows with a NULL feature get NULLs.
    """
    training = rows if training is None else training.select("ts", "region", "price", "demand")
    scaling = feature_scaling(training)
    nodes, psi = fit_forest(with_standardized(training, scaling), params)
    z = with_standardized(rows, scaling)
    scored = materialize(score_rows(z, nodes, psi).drop("price_z", "demand_z"))
    cut = exact_quantile(scored, "_raw", params.contamination)
    score = F.col("_raw") - F.lit(cut) if cut is not None else F.lit(None).cast("double")
    return scored.withColumn("anomaly_score", score.cast("double")).withColumn(
        "is_anomaly", F.col("anomaly_score") < 0
    ).drop("_raw")


def price_anomalies(prices: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    return with_anomaly_scores(prices.select("ts", "region", "price", "demand"), params).select(
        "ts", "region", "anomaly_score", "is_anomaly"
    )


def anomaly_rate(scored: DataFrame) -> DataFrame:
    """Valid rows, flagged rows and their percentage."""
    return scored.agg(
        F.count("is_anomaly").alias("n_valid"),
        F.count_if(F.col("is_anomaly")).alias("n_flagged"),
    ).withColumn("pct_flagged", F.try_divide(100.0 * F.col("n_flagged"), F.col("n_valid")).cast("double"))


STANDARDIZED_FEATURES_SQL = """
WITH v AS (SELECT ts, region, CAST(price AS DOUBLE) AS p, CAST(demand AS DOUBLE) AS d
           FROM settled_prices WHERE price IS NOT NULL AND demand IS NOT NULL),
s AS (SELECT AVG(p) AS pm, STDDEV_POP(p) AS ps, AVG(d) AS dm, STDDEV_POP(d) AS ds FROM v)
SELECT ts, region,
       CASE WHEN ps = 0 THEN 0.0 ELSE (p - pm) / ps END AS price_z,
       CASE WHEN ds = 0 THEN 0.0 ELSE (d - dm) / ds END AS demand_z
FROM v, s
"""
