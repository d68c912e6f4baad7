"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
three.  Of two 32-bit halves one then differs in at most one bit, so looking up
each half's values within one bit of it finds every link.  Documents that links
join, directly or through others, form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.plan import materialize
from spotgrid.llm.components import connected_components
from spotgrid.llm.rows import matching_rows
from spotgrid.session import ship_package

SEED = 42
_CHUNK = 1 << 16  # shingles hashed at a time, which bounds memory on long texts


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Every
    shingle counts as often as it occurs; a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: len(words) - shingle]))
    stops = ends[shingle - 1 :] - 1
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        spans = zip(starts[i : i + _CHUNK].tolist(), stops[i : i + _CHUNK].tolist())
        raw = b"".join([digest(joined[a:b], SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(raw, np.uint8)).reshape(-1, 64).astype(np.float32)
        ones += (np.ones(len(bits), np.float32) @ bits).astype(np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fp)`` of every row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            fps = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fps], ["doc_id", "text_hash", "fp"])

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        F.col(text_col).cast("string").alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _half(fp: Column, upper: bool) -> Column:
    """One half of a fingerprint; bit 32 tells upper from lower."""
    low = F.lit(0xFFFFFFFF)
    if upper:
        return F.shiftrightunsigned(fp, 32).bitwiseOR(F.lit(1 << 32))
    return fp.bitwiseAND(low)


def near_pairs(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints ``fp`` at most ``max_bits`` (0 to 3) apart.

    Each half is stored once.  Probes are the half itself and, of the values
    one bit away, those that set a bit: the other side of such a pair would
    only find it again.  The hint keeps both sides out of the driver: Spark's
    size estimate leaves out that each node gives some 35 probes, so it would
    broadcast them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with balls of one bit find distances of at most 3 bits")
    halves = F.explode(F.array(_half(F.col("fp"), False), _half(F.col("fp"), True)))
    table = nodes.select(F.col("fp").alias("b"), halves.alias("key"))
    bit = F.col("bit")
    flipped = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    probes = (
        table.select(F.col("b").alias("a"), "key", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("bit"))
        .where((bit < 0) | (F.col("key").bitwiseAND(flipped) == 0))
        .select("a", F.when(bit < 0, F.col("key")).otherwise(F.col("key").bitwiseOR(flipped)).alias("key"),
                (bit < 0).alias("same"))
    )
    return (
        probes.join(table.hint("merge"), "key")
        .where(~F.col("same") | (F.col("a") < F.col("b")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, first)`` of every row.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the
    smallest doc_id that links reach.  ``first`` marks the row that stands for
    its component: the one with that doc_id (with repeated ids, the one with
    the smallest text_hash).  Rows without a doc_id come last in that order; a
    component of only such rows has a null component_id.  Every join is between
    tables that grow with ``docs``, so none is left to a broadcast.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = materialize(prints.groupBy("fp").agg(F.min(order).alias("first")), "nodes")
    roots = connected_components(near_pairs(nodes.select("fp"), max_bits))
    rooted = nodes.join(roots.hint("merge"), nodes.fp == roots.node, "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first"
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("head"))
    heads = materialize(rooted.join(least.hint("merge"), "root").select("fp", "head"), "heads")
    here = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    return prints.join(heads.hint("merge"), "fp").select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        here.eqNullSafe(F.col("head")).alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stand for their component, each once, with all their columns."""
    heads = near_duplicates(docs, shingle, max_bits, id_col, text_col).where("first")
    return matching_rows(docs, heads.select("doc_id", "text_hash").distinct(), id_col, text_col, once=True)
