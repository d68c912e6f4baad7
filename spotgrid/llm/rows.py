"""Which row is which: joins from per-document results back to the documents.

A row is known by its id and the hash of its text, so that repeated or missing
ids never mix two texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spare_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def matching_rows(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, once: bool = False
) -> DataFrame:
    """Rows of ``docs`` whose ``(doc_id, text_hash)`` is in ``keys``; with ``once``, equal keys give one row."""
    name = spare_name(docs, "text_hash")
    keys = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_hash").alias("_key_hash"))
    tagged = docs.withColumn(name, F.xxhash64(F.col(text_col)))
    on = tagged[id_col].cast("long").eqNullSafe(keys["_key_id"]) & (tagged[name] == keys["_key_hash"])
    kept = tagged.join(keys, on, "left_semi")
    return (kept.dropDuplicates([id_col, name]) if once else kept).drop(name)
