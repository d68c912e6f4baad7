"""Exact quantiles without gathering a column into one task.

``percentile`` keeps every distinct value of its input in one buffer, which
does not scale.  Here ``percentile_approx`` narrows a bracket around the
wanted ranks until few values lie inside it; only those are ranked exactly,
equal ones as a count.  The result equals NumPy's linear-interpolation percentile.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values that one task may rank.
RANKED_VALUES = 100_000


def exact_quantile(df: DataFrame, col: str, q: float, accuracy: int = 100_000) -> float | None:
    """Linear-interpolation quantile ``q`` of the non-NULL values of ``col``."""
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k = int(math.floor(pos))
    wanted = [k, min(k + 1, n - 1)]
    v = F.col("v")
    lo, hi = float("-inf"), float("inf")
    below, inside, between, slack = 0, n, n, 2
    while between > RANKED_VALUES:
        margin = slack * (1 + inside / accuracy)
        at = [max(0.0, (k - below - margin) / inside), min(1.0, (k - below + 2 + margin) / inside)]
        new_lo, new_hi = values.where(v.between(lo, hi)).agg(F.percentile_approx("v", at, accuracy)).first()[0]
        counts = values.agg(
            F.count_if(v < new_lo).alias("below"),
            F.count_if(v.between(new_lo, new_hi)).alias("inside"),
            F.count_if((v > new_lo) & (v < new_hi)).alias("between"),
        ).first()
        if counts.below <= wanted[0] and counts.below + counts.inside > wanted[1]:
            lo, hi, slack = new_lo, new_hi, 2
            below, inside, between = counts
        else:
            slack *= 4
    by_value = values.where(v.between(lo, hi)).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    # ranks end before this running total: one row a value, at most RANKED_VALUES + 2 of them
    end = F.sum("n").over(Window.orderBy("v")) + F.lit(below)
    ranked = by_value.select("v", (end - F.col("n")).alias("start"), end.alias("end"))
    hit = [(F.col("start") <= r) & (F.col("end") > r) for r in wanted]
    a, b = ranked.agg(*[F.max(F.when(h, v)) for h in hit]).first()
    return a + (pos - k) * (b - a)
