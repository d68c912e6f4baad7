"""Operational reports on the stored fact table and the region registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import is_weekend, market_date, market_hour, market_month
from spotgrid.functions.numeric import mean_of
from spotgrid.functions.plan import broadcast_if_small
from spotgrid.functions.series import dense_rank_in_series, micros
from spotgrid.operators.quality import INTERVALS_PER_DAY, price_spikes

STEP = dt.timedelta(minutes=5)


# $/MWh levels of the duration curve.
PRICE_LEVELS = (0, 50, 100, 200, 300, 500, 1000, 5000, 10000)


def gap_runs(prices: DataFrame, step: dt.timedelta = STEP) -> DataFrame:
    """Maximal runs of missing grid instants inside each region's series.

    The grid runs every ``step`` from the region's first ts up to its last.
    Distinct grid indices are ranked per region; index i and the index ranked next form a
    gap when they differ by more than one.  Pairing ranks is an equi-join on
    ``(region, rank)``, which spreads evenly however large a region is.
    """
    step_us = micros(step)
    t = F.unix_micros(F.col("ts"))
    span = broadcast_if_small(
        prices.groupBy("region").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    on_grid = (
        prices.select("region", "ts")
        .join(span, "region")
        .withColumn("_d", t - F.unix_micros(F.col("_first")))
        .where(F.col("_d") % step_us == 0)
        .select("region", "_first", (F.col("_d") / step_us).cast("bigint").alias("_g"))
    )
    # an off-grid last row still closes the grid: its instants up to that row
    # count, so one index past them stands in as a present end marker
    last_d = F.unix_micros(F.col("_last")) - F.unix_micros(F.col("_first"))
    end_marker = span.where(last_d % step_us != 0).select(
        "region", "_first", (F.floor(last_d / step_us) + 1).cast("bigint").alias("_g")
    )
    on_grid = on_grid.unionByName(end_marker).distinct()
    ranked = dense_rank_in_series(on_grid, "region", F.col("_g") * step_us)
    nxt = ranked.select("region", (F.col("_rank") - 1).alias("_rank"), F.col("_g").alias("_next"))
    gaps = ranked.join(nxt, ["region", "_rank"]).where(F.col("_next") - F.col("_g") > 1)

    def at(index):
        return F.timestamp_micros(F.unix_micros(F.col("_first")) + index * F.lit(step_us))

    return gaps.select(
        "region",
        at(F.col("_g") + 1).alias("gap_start"),
        at(F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_g") - 1).cast("bigint").alias("missing_slots"),
    )


def spike_episodes(prices: DataFrame, step: dt.timedelta = STEP) -> DataFrame:
    """Chains of a region's spikes that follow each other every ``step``.

    With r the dense rank of a spike's instant in its region, instants that
    are exactly one step apart share ``t - r * step``; that value labels the
    episode, and one aggregate per label builds it.
    """
    step_us = micros(step)
    spikes = price_spikes(prices)
    t = F.unix_micros(F.col("ts"))
    ranked = dense_rank_in_series(spikes, "region", t)
    return (
        ranked.withColumn("_episode", t - F.col("_rank") * step_us)
        .groupBy("region", "_episode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_spikes"),
            F.max("price").alias("max_price"),
            F.max(F.abs("z_score")).cast("decimal(10,2)").alias("max_abs_z"),
        )
        .drop("_episode")
    )


def region_day_summary(prices: DataFrame) -> DataFrame:
    """Per market date and region: count, price range and mean, negatives, spikes."""
    daily = prices.groupBy(market_date("ts").alias("day"), "region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_of("price", 4).alias("avg_price"),
        F.count_if(F.col("price") < 0).alias("negative_rows"),
    )
    spikes = price_spikes(prices).groupBy(market_date("ts").alias("day"), "region").agg(
        F.count(F.lit(1)).alias("spike_rows")
    )
    return daily.join(spikes, ["day", "region"], "left").withColumn(
        "spike_rows", F.coalesce("spike_rows", F.lit(0)).cast("bigint")
    )


def completeness_by_region_month(
    prices: DataFrame, regions: DataFrame, intervals: int = INTERVALS_PER_DAY
) -> DataFrame:
    """Stored share of expected intervals per registered region and month.

    The months are those touching the span of stored market dates; their
    list (one entry per month) is a scalar array that every registry row
    explodes, so no join of the two tables is needed.
    """
    span = prices.agg(F.min(market_date("ts")).alias("f"), F.max(market_date("ts")).alias("l"))
    months = (
        span.select(F.explode(F.sequence("f", "l")).alias("d"))
        .groupBy(F.date_format("d", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_days"))
        .agg(F.collect_list(F.struct("month", "n_days")).alias("months"))
        .select("months")
        .scalar()
    )
    grid = regions.select(F.col("region_id").alias("region"), F.explode(months).alias("m")).select(
        "region", "m.month", (F.col("m.n_days") * intervals).cast("bigint").alias("expected")
    )
    counts = prices.groupBy("region", market_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return (
        grid.join(counts, ["region", "month"], "left")
        .select(
            "region",
            "month",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            "expected",
        )
        .withColumn("completeness", F.col("n_rows") / F.col("expected"))
    )


def orphan_regions(regions: DataFrame, prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Regions missing from the registry, or registered without prices."""
    registry = regions.select(F.col("region_id").alias("region")).distinct()
    price_counts = prices.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    forecast_counts = forecasts.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    unregistered_price = price_counts.join(registry, "region", "left_anti").withColumn(
        "issue", F.lit("unregistered_price")
    )
    unregistered_forecast = forecast_counts.join(registry, "region", "left_anti").withColumn(
        "issue", F.lit("unregistered_forecast")
    )
    no_prices = (
        registry.join(price_counts, "region", "left_anti")
        .withColumn("issue", F.lit("no_prices"))
        .withColumn("n_rows", F.lit(0).cast("bigint"))
    )
    cols = ["region", "issue", "n_rows"]
    return (
        unregistered_price.select(cols)
        .unionByName(unregistered_forecast.select(cols))
        .unionByName(no_prices.select(cols))
    )


def cross_region_spread(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Per market and interval: cheapest and dearest region and the spread.

    The registry is a dimension table joined by region code; ties go to the
    smallest code through ``min`` of ``(price, region)`` structs.
    """
    registry = regions.select(F.col("region_id").alias("region"), "market_code")
    priced = prices.where(F.col("price").isNotNull()).join(registry, "region")
    return (
        priced.groupBy("market_code", "ts")
        .agg(
            F.count_distinct("region").alias("n_regions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min(F.struct(F.col("price"), F.col("region")))["region"].alias("cheapest_region"),
            F.min(F.struct(F.negative("price"), F.col("region")))["region"].alias("dearest_region"),
        )
        .select(
            "market_code",
            "ts",
            "n_regions",
            "min_price",
            "max_price",
            (F.col("max_price") - F.col("min_price")).cast("decimal(11,2)").alias("spread"),
            "cheapest_region",
            "dearest_region",
        )
    )


def hourly_price_profile(prices: DataFrame) -> DataFrame:
    """Mean price by market-time hour per region, weekdays and weekends apart."""
    return prices.groupBy(
        "region", market_hour("ts").alias("hour"), is_weekend("ts").alias("is_weekend")
    ).agg(
        F.count("price").alias("n_rows"),
        mean_of("price", 4).alias("avg_price"),
        F.try_divide(F.count_if(F.col("price") < 0), F.count("price")).cast("double").alias("negative_share"),
    )


def region_month_rollup(prices: DataFrame) -> DataFrame:
    """Counts and mean price for (region, month), (region), (month) and ()."""
    level = F.grouping_id()
    return (
        prices.withColumn("month", market_month("ts"))
        .cube("region", "month")
        .agg(
            level.alias("_level"),
            F.count(F.lit(1)).alias("n_rows"),
            mean_of("price", 4).alias("avg_price"),
        )
        .select(
            F.element_at(
                F.array(F.lit("region_month"), F.lit("region"), F.lit("month"), F.lit("all")),
                (F.col("_level") + 1).cast("int"),
            ).alias("level"),
            "region",
            "month",
            "n_rows",
            "avg_price",
        )
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of price per region.

    ``percentile_approx`` keeps a bounded sketch per region, merged across
    partitions; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "region",
            "n_rows",
            F.col("_q")[0].cast("decimal(10,2)").alias("p05"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p95"),
        )
    )


def reserve_margin_daily(prices: DataFrame, low: float = 0.10) -> DataFrame:
    """Per market date and region: generation margin over demand.

    The margin of an interval is ``(available_gen - demand) / demand``;
    intervals without both values, or with zero demand, are left out.
    ``n_low`` counts intervals whose margin is below ``low``.
    """
    margin = F.try_divide(
        F.col("available_gen").cast("double") - F.col("demand").cast("double"),
        F.when(F.col("demand") != 0, F.col("demand").cast("double")),
    )
    return (
        prices.select("ts", "region", margin.alias("margin"))
        .where(F.col("margin").isNotNull())
        .groupBy(market_date("ts").alias("day"), "region")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("margin").alias("min_margin"),
            F.avg("margin").alias("avg_margin"),
            F.count_if(F.col("margin") < low).alias("n_low"),
        )
    )


def price_duration_curve(prices: DataFrame, levels: tuple[int, ...] = PRICE_LEVELS) -> DataFrame:
    """Per region and market month, the share of intervals priced at or above each level.

    One row per level, also where no price reaches it.
    """
    months = prices.groupBy("region", market_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*[
            F.struct(F.lit(x).cast("decimal(10,2)").alias("price_level"), F.count_if(F.col("price") >= x).alias("n_reached"))
            for x in levels
        ]).alias("levels"),
    )
    return months.select("region", "month", "n_rows", F.inline("levels")).select(
        "region", "month", "price_level", "n_rows", "n_reached", (F.col("n_reached") / F.col("n_rows")).alias("share")
    )


def demand_price_correlation(prices: DataFrame) -> DataFrame:
    """Pearson correlation of price with demand per region and market month.

    NULL where it is undefined: fewer than 2 intervals or a constant series.
    """
    both = prices.where(F.col("price").isNotNull() & F.col("demand").isNotNull())
    return both.groupBy("region", market_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.corr(F.col("price").cast("double"), F.col("demand").cast("double")).alias("correlation"),
    )


_MEAN4 = (
    "CAST(SIGN(SUM(price)) * ((200 * ABS(SUM(CAST(price * 100 AS BIGINT))) + COUNT(price))"
    " // (2 * COUNT(price))) / 10000.0 AS DECIMAL(10,4))"
)

REGION_DAY_SUMMARY_SQL = f"""
WITH stats AS (
    SELECT region, AVG(CAST(price AS DOUBLE)) AS m, STDDEV_SAMP(CAST(price AS DOUBLE)) AS s
    FROM settled_prices GROUP BY region
), spikes AS (
    SELECT CAST(timezone('Australia/Brisbane', p.ts) AS DATE) AS day, p.region, COUNT(*) AS spike_rows
    FROM settled_prices p JOIN stats USING (region)
    WHERE p.price IS NOT NULL AND ABS(ROUND((CAST(p.price AS DOUBLE) - m) / NULLIF(s, 0), 2)) > 3
    GROUP BY 1, 2
), daily AS (
    SELECT CAST(timezone('Australia/Brisbane', ts) AS DATE) AS day, region, COUNT(*) AS n_rows,
           MIN(price) AS min_price, MAX(price) AS max_price, {_MEAN4} AS avg_price,
           COUNT(*) FILTER (WHERE price < 0) AS negative_rows
    FROM settled_prices GROUP BY 1, 2
)
SELECT d.*, COALESCE(s.spike_rows, 0) AS spike_rows
FROM daily d LEFT JOIN spikes s USING (day, region)
"""

COMPLETENESS_BY_REGION_MONTH_SQL = """
WITH span AS (
    SELECT MIN(CAST(timezone('Australia/Brisbane', ts) AS DATE)) AS f,
           MAX(CAST(timezone('Australia/Brisbane', ts) AS DATE)) AS l
    FROM settled_prices
), months AS (
    SELECT strftime(d, '%Y-%m') AS month, COUNT(*) AS n_days
    FROM (SELECT unnest(generate_series(f, l, INTERVAL 1 DAY)) AS d FROM span) s
    GROUP BY 1
), counts AS (
    SELECT region, strftime(timezone('Australia/Brisbane', ts), '%Y-%m') AS month, COUNT(*) AS n_rows
    FROM settled_prices GROUP BY 1, 2
)
SELECT r.region_id AS region, m.month, COALESCE(c.n_rows, 0) AS n_rows, m.n_days * 288 AS expected,
       COALESCE(c.n_rows, 0) / (m.n_days * 288.0) AS completeness
FROM market_regions r CROSS JOIN months m
LEFT JOIN counts c ON c.region = r.region_id AND c.month = m.month
"""

ORPHAN_REGIONS_SQL = """
SELECT region, 'unregistered_price' AS issue, COUNT(*) AS n_rows FROM settled_prices
WHERE region NOT IN (SELECT region_id FROM market_regions) GROUP BY region
UNION ALL
SELECT region, 'unregistered_forecast', COUNT(*) FROM forecast_history
WHERE region NOT IN (SELECT region_id FROM market_regions) GROUP BY region
UNION ALL
SELECT DISTINCT region_id, 'no_prices', 0 FROM market_regions
WHERE region_id NOT IN (SELECT region FROM settled_prices)
"""

CROSS_REGION_SPREAD_SQL = """
SELECT market_code, ts, COUNT(DISTINCT region) AS n_regions, MIN(price) AS min_price,
       MAX(price) AS max_price, CAST(MAX(price) - MIN(price) AS DECIMAL(11,2)) AS spread,
       arg_min(region, (price, region)) AS cheapest_region,
       arg_min(region, (-price, region)) AS dearest_region
FROM settled_prices p JOIN market_regions r ON p.region = r.region_id
WHERE price IS NOT NULL
GROUP BY market_code, ts
"""

HOURLY_PRICE_PROFILE_SQL = f"""
SELECT region, CAST(hour(timezone('Australia/Brisbane', ts)) AS INTEGER) AS hour,
       dayofweek(timezone('Australia/Brisbane', ts)) IN (0, 6) AS is_weekend,
       COUNT(price) AS n_rows, {_MEAN4} AS avg_price,
       (COUNT(*) FILTER (WHERE price < 0)) / CAST(COUNT(price) AS DOUBLE) AS negative_share
FROM settled_prices GROUP BY 1, 2, 3
"""

REGION_MONTH_ROLLUP_SQL = f"""
SELECT CASE GROUPING(region, month) WHEN 0 THEN 'region_month' WHEN 1 THEN 'region'
            WHEN 2 THEN 'month' ELSE 'all' END AS level,
       region, month, COUNT(*) AS n_rows, {_MEAN4} AS avg_price
FROM (SELECT region, price, strftime(timezone('Australia/Brisbane', ts), '%Y-%m') AS month FROM settled_prices) t
GROUP BY CUBE (region, month)
"""

RESERVE_MARGIN_DAILY_SQL = """
SELECT CAST(timezone('Australia/Brisbane', ts) AS DATE) AS day, region, COUNT(*) AS n_rows,
       MIN(m) AS min_margin, AVG(m) AS avg_margin, COUNT(*) FILTER (WHERE m < 0.1) AS n_low
FROM (SELECT ts, region,
             (CAST(available_gen AS DOUBLE) - CAST(demand AS DOUBLE)) / CAST(demand AS DOUBLE) AS m
      FROM settled_prices WHERE available_gen IS NOT NULL AND demand IS NOT NULL AND demand <> 0) t
GROUP BY 1, 2
"""

DEMAND_PRICE_CORRELATION_SQL = """
SELECT region, strftime(timezone('Australia/Brisbane', ts), '%Y-%m') AS month, COUNT(*) AS n_rows,
       CASE WHEN isnan(CORR(CAST(price AS DOUBLE), CAST(demand AS DOUBLE))) THEN NULL
            ELSE CORR(CAST(price AS DOUBLE), CAST(demand AS DOUBLE)) END AS correlation
FROM settled_prices WHERE price IS NOT NULL AND demand IS NOT NULL
GROUP BY 1, 2
"""
