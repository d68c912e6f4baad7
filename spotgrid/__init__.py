"""spotgrid: Spark-native analytics for 5-minute electricity spot prices.

The package loads multi-table market reports into a month-partitioned fact
table, checks the table for gaps, spikes and negative prices, enriches every
interval with rolling statistics and anomaly scores, and forecasts each
region a week ahead.  Every operator is a function from DataFrames to a
DataFrame, so the pieces compose with ``DataFrame.transform`` and run on any
Spark cluster.
"""

__all__ = ["catalog", "session"]
