"""Flows between regions, from the interconnector records of market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.numeric import parse_decimal
from spotgrid.sources.landing import DEFAULT_ROOT
from spotgrid.sources.records import accepted, latest_published, listed_files, parse_records

FLOW_TABLE = "INTERCONNECTORSOLN"

# Header columns a flow record needs beside its time, and the output each gives.
FLOW_COLUMNS = {
    "INTERCONNECTORID": "interconnector",
    "MWFLOW": "flow",
    "EXPORTLIMIT": "export_limit",
    "IMPORTLIMIT": "import_limit",
}


def parse_flow_records(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """All interconnector records of the listed files, measures as text."""
    return parse_records(listed_files(landing, root), FLOW_TABLE, FLOW_COLUMNS)


def latest_flows(parsed: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per interval and interconnector the flow published last, with its limits.

    ``at_limit`` tells whether the flow reaches the export limit or the
    (negative) import limit; an unknown flow or limit reaches nothing.
    """
    measures = ["flow", "export_limit", "import_limit"]
    typed = accepted(parsed).withColumns({c: parse_decimal(F.col(c), 12, 3) for c in measures})
    full = (F.col("flow") >= F.col("export_limit"), F.col("flow") <= F.col("import_limit"))
    return latest_published(typed, ["ts", "interconnector"], measures, root).withColumn(
        "at_limit", F.coalesce(full[0], F.lit(False)) | F.coalesce(full[1], F.lit(False))
    )
