"""Table names, schemas and readers.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers always pass an explicit schema: no type is inferred, and columns an
older file lacks (``available_gen`` in early fact files) read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPOT_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("demand", T.DecimalType(12, 3)),
        T.StructField("available_gen", T.DecimalType(12, 3)),
    ]
)

MARKET_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("interval_minutes", T.IntegerType()),
        T.StructField("active_from", T.DateType()),
    ]
)

REPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("yhat", T.DecimalType(10, 4)),
        T.StructField("yhat_lower", T.DecimalType(10, 4)),
        T.StructField("yhat_upper", T.DecimalType(10, 4)),
        T.StructField("run_ts", T.TimestampType()),
    ]
)

ANALYTICS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("price", T.DecimalType(10, 4)),
        T.StructField("demand", T.DecimalType(12, 4)),
        T.StructField("rolling_7d_avg", T.DecimalType(10, 4)),
        T.StructField("rolling_7d_vol", T.DecimalType(10, 4)),
        T.StructField("is_peak", T.BooleanType()),
        T.StructField("peak_period_avg", T.DecimalType(10, 4)),
        T.StructField("anomaly_score", T.DecimalType(10, 6)),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("interconnector", T.StringType()),
        T.StructField("flow", T.DecimalType(12, 3)),
        T.StructField("export_limit", T.DecimalType(12, 3)),
        T.StructField("import_limit", T.DecimalType(12, 3)),
        T.StructField("at_limit", T.BooleanType()),
    ]
)

FORECAST_RUNS_SCHEMA = T.StructType([FORECAST_SCHEMA[c] for c in ("run_ts", "region", "ds", "yhat", "yhat_lower", "yhat_upper")])

SCHEMAS = {
    "settled_prices": SPOT_PRICES_SCHEMA,
    "market_regions": MARKET_REGIONS_SCHEMA,
    "report_files": REPORT_FILES_SCHEMA,
    "forecast_history": FORECAST_SCHEMA,
    "forecast_runs": FORECAST_RUNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def settled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "settled_prices")


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_regions")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_history")


def forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_runs")
