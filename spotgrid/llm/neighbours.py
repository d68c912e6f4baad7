"""Nearest vectors by inner product from a hash-prefix forest.

Every tree hashes a vector to a string of bits, one per random direction, and
keeps its strings sorted, so vectors that share a prefix lie together.  A query
starts in all trees at its longest matches and goes up one bit in all of them
at a time until enough entries share its prefixes; those are compared exactly.
Rows are dealt over blocks with a forest each, and every query visits all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotgrid.functions.plan import materialize
from spotgrid.session import ship_package

BLOCK = 4096  # rows of a block
QUERIES = 4096  # queries that visit a block together
TREES, BITS = 40, 12
# Entries that prefixes must share with a query, counted in every tree, as a part of the block's vectors.
SHARE = 1.0


class Forest:
    """The forest of one block of distinct vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 1) -> None:
        self.trees, self.bits, self.n = trees, bits, len(vectors)
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits)).astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        # Where each prefix of full length starts in a tree's sorted strings; shorter ones start where their first does.
        ends = np.arange((1 << bits) + 1)
        self.starts = np.stack([np.searchsorted(s[o], ends) for s, o in zip(strings, self.order)]).astype(np.int32)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings as numbers, one row per tree."""
        signs = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return (signs @ (1 << np.arange(self.bits)[::-1])).T.astype(np.int32)

    def candidates(self, queries: np.ndarray, least: int = 0, share: float = SHARE):
        """Yield the places of the vectors that each query should be compared with, ``least`` or all of them."""
        enough = max(share * self.n, least * self.trees)  # a vector can count once in every tree
        strings, rows = self.strings(queries).T, np.arange(self.trees)
        low = np.zeros(strings.shape, np.int32)
        high = np.full(strings.shape, self.n, np.int32)
        open_ = np.ones(len(queries), bool)
        for cut in range(self.bits + 1):  # from whole strings up to the root
            prefix = strings[open_] >> cut
            low[open_] = self.starts[rows, prefix << cut]
            high[open_] = self.starts[rows, (prefix + 1) << cut]
            open_ &= (high - low).sum(axis=1) < enough
            if not open_.any():
                break
        seen = np.zeros(self.n, bool)
        for a, b in zip(low, high):
            seen[:] = False
            for order, i, j in zip(self.order, a.tolist(), b.tolist()):
                seen[order[i:j]] = True
            yield np.flatnonzero(seen)


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(-1, width)


def search_block(ids, vectors, query_ids, queries, k: int, **forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores of the best ``k`` rows of a block per query, itself left out.

    Equal vectors are one entry of the forest; each of them gives its smallest ids.
    """
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    members = np.argsort(group.ravel(), kind="stable")
    starts = np.concatenate((np.searchsorted(group.ravel()[members], np.arange(len(first))), [len(ids)]))
    distinct, found = vectors[first], []
    # Single precision finds the rows worth an exact score; slack is more than it can be off by.
    rough, slack = distinct.astype(np.float32), 1e-5 * np.linalg.norm(distinct, axis=1).max()
    for query_id, query, near in zip(query_ids, queries, Forest(distinct, **forest).candidates(queries, k + 1)):
        if len(near) > k + 1:  # one may hold the query alone
            scores = rough[near] @ query.astype(np.float32)
            edge = np.partition(scores, len(near) - k - 1)[len(near) - k - 1]
            near = near[scores >= edge - slack * np.linalg.norm(query)]
        rows = np.concatenate([members[starts[g] : min(starts[g + 1], starts[g] + k + 1)] for g in near])
        # Summed in one fixed way, so that equal vectors have equal scores in every block.
        scores = (vectors[rows] * query).sum(axis=1)
        rows, scores = rows[ids[rows] != query_id], scores[ids[rows] != query_id]
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", **forest
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each of ``queries``: ``(query_id, rank, vec_id, score)``.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a row with the query's own id is no match.  Vectors that are null,
    zero, of another length than most or that hold a null, NaN or infinity take
    no part, nor do rows without an id; of repeated ids one row counts.
    ``forest`` may set ``trees`` and ``bits``.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(v, lambda x: x != 0)
        rows = df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(good & F.col("id").isNotNull())
        return rows.groupBy("id").agg(F.min("v").alias("v"))

    rows, asked = materialize(clean(vectors), "vectors"), materialize(clean(queries), "queries")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = lengths["n"] if lengths else 0
    rows, asked = rows.where(F.size("v") == width), asked.where(F.size("v") == width)
    blocks, chunks = -(-rows.count() // BLOCK), -(-asked.count() // QUERIES)
    hashed = F.xxhash64("id")
    dealt = rows.select(
        F.pmod(hashed, F.lit(max(blocks, 1))).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(max(chunks, 1) - 1))).alias("chunk"), F.lit(False).alias("asks"), "id", "v",
    )
    asking = asked.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))).alias("block"),
        F.pmod(hashed, F.lit(max(chunks, 1))).cast("int").alias("chunk"), F.lit(True).alias("asks"), "id", "v",
    )

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").combine_chunks()
        own, theirs = table.filter(pa.compute.invert(asks)), table.filter(asks)
        columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if own.num_rows and theirs.num_rows:
            columns = search_block(
                own.column("id").to_numpy(), _vectors(own.column("v"), width),
                theirs.column("id").to_numpy(), _vectors(theirs.column("v"), width), k, **forest,
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = dealt.unionByName(asking).groupBy("block", "chunk").applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
