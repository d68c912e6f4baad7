"""Alerts for prices that have not arrived by the end of their interval.

A region's price is due every 5 minutes from its first one on, up to the clock:
the latest delivery time of any report so far.  Each batch of reports adds the
arrivals it brings and alerts once for every interval that fell due with it and
whose price is still missing.  All that a batch writes replaces its own folder, and what
fell due before it is read from the batch before, so a restart neither repeats
nor skips an alert.

Files may be read in any order.  An alert says what was known at the time;
``overdue_runs`` judges by delivery times alone, after all that has been read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotgrid.functions.plan import materialize
from spotgrid.functions.series import dense_rank_in_series, micros
from spotgrid.sources import records as rec
from spotgrid.sources.landing import DEFAULT_ROOT, with_listing

STEP_US = micros(dt.timedelta(minutes=5))
DAY_STEPS = 288
ARRIVALS = "region string, ts timestamp, arrived_at timestamp"
PROGRESS = "region string, first_ts timestamp, clock timestamp"


def arrivals(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """When the price of each interval first came, in the report of the interval's own run."""
    parsed = rec.parse_price_records(files, root)
    on_grid = F.unix_micros("ts") % STEP_US == 0
    priced = rec.typed_records(parsed).where(F.col("price").isNotNull() & (F.col("run") == F.col("ts")) & on_grid)
    delivered = files.select("file_path", "modified_at")
    found = priced.select("file_path", "region", "ts").join(delivered, "file_path")
    return found.groupBy("region", "ts").agg(F.min("modified_at").alias("arrived_at"))


def _due(spans: DataFrame) -> DataFrame:
    """Every interval from ``first_us`` to ``last_us`` of each row, made a day at a time."""
    first, last = F.col("first_us"), F.floor(F.col("last_us") / STEP_US) * STEP_US
    days = spans.where(first <= last).select(
        "region", last.alias("last_us"), F.explode(F.sequence(first, last, F.lit(DAY_STEPS * STEP_US))).alias("us")
    )
    ends = F.least(F.col("us") + (DAY_STEPS - 1) * STEP_US, "last_us")
    due = days.select("region", F.explode(F.sequence("us", ends, F.lit(STEP_US))).alias("us"))
    return due.select("region", F.timestamp_micros("us").alias("ts"))


def _still_missing(due: DataFrame, arrived: DataFrame) -> DataFrame:
    """Intervals without a price delivered by their end, with when it came later."""
    first = arrived.groupBy("region", "ts").agg(F.min("arrived_at").alias("arrived_at"))
    late = F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("ts"))
    return due.join(first, ["region", "ts"], "left").where(late)


class OverdueTables:
    """What the alert stream keeps below one work folder, a folder for each batch."""

    def __init__(self, spark: SparkSession, work: str) -> None:
        self.spark, self.work = spark, work

    def _path(self, name: str, epoch: int) -> str:
        return f"{self.work}/{name}/epoch={epoch}"

    def write(self, df: DataFrame, name: str, epoch: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(name, epoch))
        return self.spark.read.schema(df.schema).parquet(self._path(name, epoch))

    def progress(self, epoch: int) -> DataFrame:
        """First interval of every region, and the clock in the row without one, after a batch."""
        if epoch < 0:
            return self.spark.createDataFrame([], PROGRESS)
        return self.spark.read.schema(PROGRESS).parquet(self._path("progress", epoch))

    def read(self, name: str, schema: str, upto: int | None = None) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, epoch int").parquet(f"{self.work}/{name}")
        return df if upto is None else df.where(F.col("epoch") <= upto)

    def alerts(self) -> DataFrame:
        """``region, ts, epoch`` of every alert raised, with the batch that raised it."""
        return self.read("alerts", "region string, ts timestamp")


def _clock(progress: DataFrame) -> Column:
    clock = progress.where("region IS NULL").agg(F.max(F.unix_micros("clock"))).first()[0]
    return F.lit(clock).cast("long")


def _add_batch(batch: DataFrame, epoch: int, tables: OverdueTables, root: str) -> None:
    new = tables.write(arrivals(batch, root), "arrivals", epoch)
    before = tables.progress(epoch - 1)
    delivered = with_listing(batch.select("file_path", "modified_at"), root).agg(F.max("modified_at").alias("clock"))
    none = F.lit(None).cast("timestamp")
    found = before.unionByName(new.select("region", F.col("ts").alias("first_ts"), none.alias("clock"))).unionByName(
        delivered.select(F.lit(None).cast("string").alias("region"), none.alias("first_ts"), "clock")
    )
    now = tables.write(
        found.groupBy("region").agg(F.min("first_ts").alias("first_ts"), F.max("clock").alias("clock")), "progress", epoch
    )
    # What fell due with this batch: intervals since the clock before, and those before a region's first one so far.
    old_clock, clock = _clock(before), _clock(now)
    old = before.where("region IS NOT NULL").select("region", F.unix_micros("first_ts").alias("old_us"))
    starts = now.where("region IS NOT NULL").select("region", F.unix_micros("first_ts").alias("us")).join(old, "region", "left")
    next_us = (F.floor(old_clock / STEP_US) + 1) * STEP_US
    late_start = starts.where("us < old_us").select(
        "region", F.col("us").alias("first_us"), F.least(F.col("old_us") - STEP_US, clock).alias("last_us")
    )
    since = F.when(F.col("old_us").isNull(), F.col("us")).otherwise(F.greatest(F.col("old_us"), next_us))
    due = materialize(_due(starts.select("region", since.alias("first_us"), clock.alias("last_us")).unionByName(late_start)), "due")
    earliest = due.agg(F.min(F.unix_micros("ts"))).first()[0]
    known = tables.read("arrivals", ARRIVALS, epoch).where(F.col("ts") >= F.timestamp_micros(F.lit(earliest).cast("long")))
    tables.write(_still_missing(due, known).select("region", "ts"), "alerts", epoch)


def start_overdue_stream(
    source: DataFrame, tables: OverdueTables, checkpoint: str, root: str = DEFAULT_ROOT,
    available_now: bool = True, stop_after: int | None = None,
) -> StreamingQuery:
    """Watch a stream of report files; returns the running query.

    ``stop_after`` makes the query fail after the writes of that batch but before
    its end is recorded, as a crash would (used to test restarts).
    """

    def add(batch: DataFrame, epoch: int) -> None:
        _add_batch(batch, epoch, tables, root)
        if stop_after is not None and epoch >= stop_after:
            raise RuntimeError(f"stopping in epoch {epoch}")

    writer = source.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def overdue_runs(tables: OverdueTables) -> DataFrame:
    """Unbroken runs of overdue intervals per region, by all reports read so far.

    ``n_late`` counts prices that came after their interval, ``n_missing`` those that have not come.
    """
    last = tables.read("progress", PROGRESS).agg(F.max("epoch")).first()[0]
    now = tables.progress(-1 if last is None else last)
    spans = now.where("region IS NOT NULL").select(
        "region", F.unix_micros("first_ts").alias("first_us"), _clock(now).alias("last_us")
    )
    late = _still_missing(_due(spans), tables.read("arrivals", ARRIVALS).drop("epoch"))
    ranked = dense_rank_in_series(late, "region", F.unix_micros("ts"), out="rank")
    run = F.unix_micros("ts") - F.col("rank") * STEP_US  # the same for intervals that follow each other
    return ranked.groupBy("region", run.alias("run")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count("arrived_at").alias("n_late"), F.count_if(F.col("arrived_at").isNull()).alias("n_missing"),
    ).drop("run")
