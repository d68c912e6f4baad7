"""Continuous loading of report files as they land.

``readStream`` over the landing zone (``binaryFile`` on a folder tree, or
any stream with the landing-zone columns) feeds ``foreachBatch``.  Each
micro-batch runs the batch load on its files: listing, decoding, header
binding, first-published deduplication and the constraint check, then an
anti-join against the stored table.

Exactly-once.  The file source's checkpoint records which files were
handed to which epoch.  Each epoch first writes its new rows to
``<work>/epochs/epoch=N``; a replayed epoch finds that folder complete and
reuses it instead of recomputing against a table it may already have
changed.  Everything published from the staged rows is idempotent: alerts
and count deltas overwrite their epoch's folder, and the append to the
fact table drops keys that are already stored.  Stopping at any point and
restarting from the checkpoint therefore gives the same final tables, with
no key written twice and no file skipped.

Folders whose day was fully loaded when the stream started are skipped, as
in the batch load; the spike statistics are also fixed at start.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spotgrid.catalog import REPORT_FILES_SCHEMA
from spotgrid.functions.market_time import market_date, market_month
from spotgrid.functions.plan import broadcast_if_small, materialize
from spotgrid.operators import ingest as ing
from spotgrid.operators import quality, rolling
from spotgrid.sources import records as rec
from spotgrid.sources.landing import DEFAULT_ROOT, URI_PREFIX, with_listing
from spotgrid.sources.store import MonthTable, with_month_field

log = logging.getLogger(__name__)

ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("rolling_7d_avg", T.DecimalType(10, 4)),
        T.StructField("rolling_7d_vol", T.DecimalType(10, 4)),
    ]
)


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the report files of a folder tree as they land."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            T.StructType(
                [
                    T.StructField("path", T.StringType()),
                    T.StructField("modificationTime", T.TimestampType()),
                    T.StructField("length", T.LongType()),
                    T.StructField("content", T.BinaryType()),
                ]
            )
        )
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{root.rstrip('/')}/*/*")
    )
    return files.select(
        F.regexp_replace("path", URI_PREFIX, "").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landing-zone rows kept as Parquet: a folder or pattern of files, or one file.

    By default a batch takes all files that have arrived, so the first
    published record of a backlog wins whatever file holds it.
    """
    reader = spark.readStream.schema(REPORT_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # the file source watches folders only
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


@dataclasses.dataclass
class StreamTables:
    """Where a report stream keeps its outputs, below one work folder."""

    spark: SparkSession
    work: str

    @property
    def epochs(self) -> str:
        return f"{self.work}/epochs"

    @property
    def alerts(self) -> str:
        return f"{self.work}/alerts"

    @property
    def day_deltas(self) -> str:
        return f"{self.work}/day_deltas"

    @property
    def quarantine(self) -> str:
        return f"{self.work}/quarantine"

    def rolling_table(self) -> MonthTable:
        return MonthTable(self.spark, f"{self.work}/rolling", ROLLING_SCHEMA, ["ts", "region"], "ts")

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).select(*schema.fieldNames())

    def read_alerts(self) -> DataFrame:
        return self._read(self.alerts, ALERT_SCHEMA)

    def read_day_deltas(self) -> DataFrame:
        return self._read(self.day_deltas, DAY_DELTA_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        return self._read(self.quarantine, QUARANTINE_SCHEMA)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("z_score", T.DecimalType(10, 2)),
    ]
)

DAY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("reason", T.StringType())]
)


def _fs_path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath)


def _overwrite_epoch(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _kept_from_start(state: DataFrame, path: str) -> DataFrame:
    """``state`` as the first start wrote it to ``path``."""
    if not _exists(state.sparkSession, f"{path}/_SUCCESS"):
        state.write.mode("append").parquet(path)
    return state.sparkSession.read.schema(state.schema).parquet(path)


def start_report_stream(
    source: DataFrame,
    store: MonthTable,
    regions: DataFrame,
    tables: StreamTables,
    checkpoint: str,
    root: str = DEFAULT_ROOT,
    available_now: bool = True,
    stop_after: int | None = None,
) -> StreamingQuery:
    """Start loading ``source`` into ``store``; returns the running query.

    ``stop_after`` makes the batch function fail after that many epochs,
    which stops the query as a crash would (used to test restarts).
    """
    spark = source.sparkSession
    stored = store.read()
    # a restart must skip the days and use the statistics of the first start: its own rows are in the store by now
    days = _kept_from_start(quality.fully_loaded_days(stored, regions).select("day"), f"{tables.work}/start/loaded_days")
    loaded_days = [r.day for r in days.distinct().collect()]
    stats = broadcast_if_small(_kept_from_start(quality.region_price_stats(stored), f"{tables.work}/start/spike_stats"))
    rolling_table = tables.rolling_table()
    if not rolling_table.exists():
        rolling_table.create(rolling.rolling_price_stats(stored))
    seen = {"epochs": 0}

    def load_batch(batch: DataFrame, epoch: int) -> None:
        if stop_after is not None and seen["epochs"] >= stop_after:
            raise RuntimeError(f"stopping before epoch {epoch}")
        staged = f"{tables.epochs}/epoch={epoch}"
        if not _exists(spark, f"{staged}/_SUCCESS"):
            files = with_listing(batch.select("file_path", "content"), root)
            if loaded_days:
                files = files.where(~F.col("day").isin(loaded_days))
            parsed = materialize(rec.parse_price_records(batch, root, files=files))
            typed = rec.typed_records(parsed)
            violations = ing.constraint_violations(typed)
            if not violations.isEmpty():
                sample = [tuple(r) for r in violations.limit(5).collect()]
                raise RuntimeError(f"epoch {epoch}: records break table constraints, e.g. {sample}")
            first = rec.first_published(typed.select(*rec.RECORD_COLUMNS), root).withColumn(
                "month", market_month("ts")
            )
            months = [r.month for r in first.select("month").distinct().collect()]
            new = ing.new_price_keys(first, store.read(months).select("ts", "region"))
            _overwrite_epoch(rec.rejected_files(parsed), tables.quarantine, epoch)
            new.drop("file_path").write.mode("overwrite").parquet(staged)
        rows = spark.read.schema(with_month_field(store.schema)).parquet(staged)
        publish_batch(rows, epoch, store, stats, tables)
        seen["epochs"] += 1

    writer = source.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def publish_batch(rows: DataFrame, epoch: int, store: MonthTable, stats: DataFrame, tables: StreamTables) -> None:
    """Alerts, day-count deltas, the fact-table append and the rolling refresh.

    Every step is idempotent for a replayed epoch.
    """
    alerts = (
        quality.score_prices(rows, stats)
        .where(F.abs(F.col("z_score")) > quality.SPIKE_THRESHOLD)
        .select("region", "ts", "price", "z_score")
    )
    _overwrite_epoch(alerts, tables.alerts, epoch)
    deltas = rows.groupBy(market_date("ts").alias("day"), "region").agg(F.count(F.lit(1)).alias("n_rows"))
    _overwrite_epoch(deltas, tables.day_deltas, epoch)
    months = [r.month for r in rows.select("month").distinct().collect()]
    if not months:
        return
    fresh = rows.join(store.read(months).select("ts", "region"), ["ts", "region"], "left_anti")
    store.append(materialize(fresh).drop("month"))
    refresh_rolling(rows, store, tables.rolling_table())


def refresh_rolling(rows: DataFrame, store: MonthTable, table: MonthTable, span: dt.timedelta = rolling.SPAN) -> None:
    """Recompute the windows that new rows fall into and upsert them.

    A row at t changes the windows ending in ``[t, t + span)``, so per region
    the rows from ``min - span`` to ``max + span`` are re-read and the
    windows ending from ``min`` on are rewritten.
    """
    span_us = int(span.total_seconds() * 1_000_000)
    bounds = rows.groupBy("region").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    bounds = broadcast_if_small(bounds)
    lo, hi = bounds.agg(F.min("_lo"), F.max("_hi")).first()
    months = (
        bounds.sparkSession.range(1)
        .select(
            F.explode(
                F.sequence(
                    F.to_date(F.lit(lo - span - dt.timedelta(days=1))),
                    F.to_date(F.lit(hi + span + dt.timedelta(days=1))),
                )
            ).alias("d")
        )
        .select(F.date_format("d", "yyyy-MM").alias("m"))
        .distinct()
    )
    month_list = [r.m for r in months.collect()]
    context = store.read(month_list).join(bounds, "region").where(
        (F.unix_micros("ts") > F.unix_micros("_lo") - F.lit(span_us))
        & (F.unix_micros("ts") < F.unix_micros("_hi") + F.lit(span_us))
    )
    stats = rolling.rolling_price_stats(context.drop("_lo", "_hi"))
    changed = stats.join(bounds, "region").where(F.col("ts") >= F.col("_lo")).drop("_lo", "_hi")
    table.upsert(changed)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query, re-raising a failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def day_completeness(start_counts: DataFrame, tables: StreamTables, intervals: int = quality.INTERVALS_PER_DAY) -> DataFrame:
    """Per-day counts of the stored table: counts at start plus every epoch's delta."""
    counts = (
        start_counts.select("day", "region", "n_rows")
        .unionByName(tables.read_day_deltas())
        .groupBy("day", "region")
        .agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    )
    return counts.withColumn("missing", F.lit(intervals).cast("bigint") - F.col("n_rows")).withColumn(
        "complete", F.col("n_rows") >= intervals
    )
