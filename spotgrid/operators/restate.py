"""Published prices against later ones: corrections of the store, and how early figures fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.numeric import mean_of
from spotgrid.sources.landing import DEFAULT_ROOT
from spotgrid.sources.records import latest_published

VALUES = ["price", "demand", "available_gen"]


def latest_prices(records: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per interval and region the values published last, of records whose price and demand fit the store."""
    usable = records.where(F.col("price").isNotNull() & F.col("demand").isNotNull())
    return latest_published(usable, ["ts", "region"], VALUES, root)


def restated_rows(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Every stored row with its latest values, the old ones as ``old_*``, and whether any differ.

    A latest record without ``available_gen`` keeps the stored figure; keys
    that only ``latest`` has are left out.
    """
    new = latest.select("ts", "region", *[F.col(c).alias(f"_{c}") for c in VALUES])
    joined = stored.withColumnsRenamed({c: f"old_{c}" for c in VALUES}).join(new, ["ts", "region"], "left")
    out = joined.withColumns({c: F.coalesce(f"_{c}", f"old_{c}") for c in VALUES})
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return out.withColumn("restated", ~same).drop(*[f"_{c}" for c in VALUES])


def predispatch_accuracy(records: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Error of prices published ahead of their interval, per region and lead time.

    The final price of an interval is that of the run at the interval itself.
    Copies of a record are first reduced to one per run, so that re-sent files
    count once and no window holds more rows than an interval has runs.
    """
    usable = records.where(F.col("price").isNotNull() & F.col("run").isNotNull())
    once = latest_published(usable, ["run", "ts", "region"], ["price"], root, by_run=False)
    final = F.max(F.when(F.col("run") == F.col("ts"), F.col("price"))).over(Window.partitionBy("ts", "region"))
    ahead = once.withColumn("_final", final).where((F.col("run") < F.col("ts")) & F.col("_final").isNotNull())
    lead = F.floor((F.unix_micros("ts") - F.unix_micros("run")) / F.lit(60_000_000)).cast("int")
    error = F.col("price") - F.col("_final")
    return ahead.groupBy("region", lead.alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("n_matched"),
        mean_of(F.abs(error), 4, 13).alias("mae"),
        mean_of(error, 4, 13).alias("bias"),
    )
