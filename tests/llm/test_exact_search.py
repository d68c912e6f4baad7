"""Exact vector searches against comparing all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reference_sql import normalize
from spotgrid.llm import hard_negatives as hard
from spotgrid.llm import top_vectors as top

SCHEMA = "vec_id long, embedding array<double>, label string, score string"


def _rows(n: int = 300, clusters: int = 6, width: int = 8) -> list[tuple]:
    """Clustered vectors with many ties, repeated rows and every kind of unusable one."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(clusters, width))
    rows = [(i, (centres[i % clusters] * (1 + i % 3) + rng.normal(size=width) / 9).round(2).tolist(), f"l{i % 4}", "x") for i in range(n)]
    rows += [(n + i, rows[i % 5][1], f"l{i % 2}", "x") for i in range(40)]  # equal vectors
    rows += rows[:3]  # repeated rows
    bad = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [1.0], []]
    rows += [(1000 + i, v, "l0", "x") for i, v in enumerate(bad)]
    return rows + [(None, rows[0][1], "l0", "x"), (1100, [0.0] * width, "l1", "x"), (1101, rows[1][1], None, "x")]


def _whole(rows: list[tuple], scale: int, labelled: bool) -> dict:
    """Usable vectors as Python integers."""
    def good(i, v, label):
        return i is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and (label or not labelled)

    return {i: ([math.floor(scale * x) for x in v], label) for i, v, label, _ in rows if good(i, v, label)}


def _inner(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("shard_rows", [20, 1000])
def test_best_vectors_are_those_of_all_pairs(spark, shard_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = top.top_vectors(df, df.where("vec_id % 9 = 1 or vec_id = 1100"), k=7, shard_rows=shard_rows)
    whole, want = _whole(rows, 1024, False), []
    for q in [i for i in whole if i % 9 == 1 or i == 1100]:
        scored = sorted((-_inner(whole[q][0], v), i) for i, (v, _) in whole.items() if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert normalize(got.collect()) == normalize(want)


def test_scores_beyond_doubles_are_exact(spark):
    big = 2.0**41
    rows = [(0, [big, 1.0]), (1, [1.0, 3.0]), (2, [1.0, 2.0]), (3, [1e300, 0.0]), (4, [-1e300, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in top.top_vectors(df, df.where("vec_id = 0"), k=4, scale=1).orderBy("rank").collect()]
    assert got == [(3, 2**63 - 1), (1, 2**41 + 3), (2, 2**41 + 2), (4, -(2**63))]


def test_balls_far_from_a_query_stay_closed():
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(40, 1, 16)) * 3000 + rng.normal(size=(40, 500, 16)) * 30).reshape(-1, 16).astype(np.int64)
    tree = top.BallTree(np.arange(len(rows)), rows)
    seen, score = [], tree.products
    tree.products = lambda start, end, query: seen.append(end - start) or score(start, end, query)
    tree.best(0, rows[0], tree.bounds(rows[:1])[0], 10, top.LONG_MIN)
    assert sum(seen) < len(rows) / 4


@pytest.mark.parametrize("shard_rows", [30, 1000])
def test_hard_negatives_are_those_of_all_pairs(spark, shard_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    asked = df.where("vec_id % 9 = 1 or vec_id = 1100")
    got = hard.hard_negatives(df, asked, positives=4, negatives=3, percent=70, shard_rows=shard_rows)
    whole, want = _whole(rows, 256, True), []
    for a in [i for i in whole if i % 9 == 1 or i == 1100]:
        scored = sorted((-_inner(whole[a][0], v), i) for i, (v, _) in whole.items() if i != a)
        for s, p in [x for x in scored if whole[x[1]][1] == whole[a][1]][:4]:
            near = [(t, n) for t, n in scored if whole[n][1] != whole[a][1] and 70 * -s <= 100 * -t <= 100 * -s][:3]
            want += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(near, 1)]
    assert len(want) > 300
    assert normalize(got.collect()) == normalize(want)


def test_nodes_outside_the_windows_stay_closed():
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(40, 1, 16)) * 3000 + rng.normal(size=(40, 500, 16)) * 30).reshape(-1, 16).astype(np.int64)
    tree = hard.CoverTree(np.arange(len(rows)), np.arange(len(rows)) % 2, rows)
    seen, score = [], tree.products
    tree.products = lambda start, end, query: seen.append(end - start) or score(start, end, query)
    low, high = tree.bounds(rows[:1])
    most = int(score(0, len(rows), rows[0]).max())
    tree.best({"id": 0, "label": 0}, rows[0], low[0], high[0], [(most * 8 // 10, most)], 5, False)
    assert sum(seen) < len(rows) / 10


def test_empty_tables_give_no_rows(spark):
    df = spark.createDataFrame(_rows(20), SCHEMA)
    none = df.where("false")
    assert top.top_vectors(none, none).count() == top.top_vectors(df, none).count() == top.top_vectors(none, df).count() == 0
    assert hard.hard_negatives(none, none).count() == hard.hard_negatives(df, none).count() == 0
