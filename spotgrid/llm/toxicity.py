"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over the words that set toxic examples apart from
others.  An inverted index of the examples keeps the largest weight of every
block of postings, so a search skips blocks that cannot hold one of the nearest
by cosine.  Those vote by their similarity.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.plan import materialize
from spotgrid.session import ship_package

EXAMPLES = 20_000  # labelled texts learned from, at most
TERMS = 4_096  # words of the vectors, at most
NEAREST = 15
_WORD = re.compile(r"\w+")
_BLOCK = 64  # examples of an index block


def words(text: str | None) -> list[str]:
    """Lower-case words, and for long ones their first five letters with a star."""
    found = _WORD.findall((text or "").lower())
    return found + [w[:5] + "*" for w in found if len(w) > 6]


class ExampleIndex:
    """Labelled TF-IDF vectors in an inverted index with block maxima.

    ``idf`` maps a term to its weight; ``examples`` are ``(id, label, counts)``
    with counts by term.  Examples without a term lie at no angle to any text:
    their labels give ``prior``, the score of a text without a term.
    """

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, dict[str, int]]]) -> None:
        self.place = {t: i for i, t in enumerate(sorted(idf))}
        self.idf = np.array([idf[t] for t in sorted(idf)])
        vectors, blank = [], []
        for example, label, counts in examples:
            at, weights = self.vector(counts)
            if len(at):
                vectors.append((example, label, at, weights))
            else:
                blank.append(label)
        # Like examples share blocks, which keeps most blocks' maxima low for any one text.
        vectors.sort(key=lambda v: (v[2][np.argmax(v[3])], v[0]))
        self.prior = (sum(blank) + 0.5 * bool(vectors)) / (len(blank) + 1)
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], np.float64)
        rows = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        terms = np.concatenate([v[2] for v in vectors]) if vectors else np.zeros(0, np.int64)
        weights = np.concatenate([v[3] for v in vectors]) if vectors else np.zeros(0)
        order = np.lexsort((rows, terms))
        self.rows, self.weights = rows[order], weights[order]
        blocks = -(-len(vectors) // _BLOCK)
        # Where the postings of a term in a block start, term by term.
        cells = terms[order] * blocks + self.rows // _BLOCK
        self.starts = np.searchsorted(cells, np.arange(len(idf) * blocks + 1)).astype(np.int32)
        self.most = np.zeros((len(idf), blocks), np.float32)
        np.maximum.at(self.most, (terms, rows // _BLOCK), np.nextafter(weights.astype(np.float32), np.float32(2)))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and unit-length weights of the known terms in ``counts``."""
        known = sorted((self.place[t], n) for t, n in counts.items() if t in self.place)
        at = np.array([p for p, _ in known], np.int64)
        weights = (1 + np.log(np.array([n for _, n in known], np.float64))) * self.idf[at]
        return at, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, counts: dict[str, int], k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples; ties go to the earlier place."""
        at, weights = self.vector(counts)
        bound = weights @ self.most[at] if len(at) else np.zeros(0)
        blocks = np.argsort(-bound, kind="stable")
        blocks = blocks[bound[blocks] > 0]
        places, cosines, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 8
        while done < len(blocks) and (len(places) < k or bound[blocks[done]] * (1 + 1e-6) >= cosines[-1]):
            own = blocks[done : done + step]
            cells = (at[:, None] * self.most.shape[1] + own).ravel()
            sizes = self.starts[cells + 1] - self.starts[cells]
            ends = np.cumsum(sizes)
            postings = np.arange(ends[-1]) + np.repeat(self.starts[cells] - ends + sizes, sizes)
            local = np.repeat(np.tile(np.arange(len(own)) * _BLOCK, len(at)), sizes) + self.rows[postings] % _BLOCK
            shares = np.repeat(np.repeat(weights, len(own)), sizes) * self.weights[postings]
            sums = np.bincount(local, shares, len(own) * _BLOCK)
            rows = (own[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()
            places, cosines = np.append(places, rows[sums > 0]), np.append(cosines, sums[sums > 0])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
            done, step = done + step, step * 2
        return places, cosines

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Chance that a text is toxic, and the examples that say so: the nearest three.

        Votes count by cosine, beside half a vote for the prior.
        """
        counts = Counter(t for t in words(text) if t in self.place)
        places, cosines = self.nearest(counts)
        toxic = (cosines @ self.labels[places] + 0.5 * self.prior) / (cosines.sum() + 0.5)
        evidence = zip(self.ids[places[:3]].tolist(), cosines[:3].tolist(), self.labels[places[:3]].astype(int).tolist())
        return min(float(toxic), 1.0), [{"doc_id": i, "cosine": c, "toxic": y} for i, c, y in evidence]


def _count_terms(docs: DataFrame, keep: frozenset[str] | None = None) -> DataFrame:
    """``(toxic, term, n)``: texts of ``docs(toxic, text)`` that hold a term, summed by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = set(words(text.as_py()))
                counts.update((label, t) for t in (found if keep is None else found & keep))
            labels, terms = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())],
                ["toxic", "term", "n"],
            )

    parts = docs.mapInArrow(run, "toxic int, term string, n long")
    return parts.groupBy("toxic", "term").agg(F.sum("n").alias("n"))


def _telling_terms(examples: DataFrame, n_terms: int) -> list[str]:
    """Terms whose share differs most surely between toxic and other examples, by a z-score of at least 5."""
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, other = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    by_term = _count_terms(examples.select("toxic", "text")).groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"),
    )
    share = (F.col("a") + F.col("b") + 1) / float(toxic + other + 2)
    z = (F.col("a") / float(toxic) - F.col("b") / float(other)) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / other))
    # A term must also be several times as frequent in one class: length alone sets no text apart.
    ratio = (F.col("a") + 0.5) / float(toxic) / ((F.col("b") + 0.5) / float(other))
    telling = by_term.where((F.col("a") + F.col("b") >= 3) & (z >= 5) & (ratio >= 4))
    return [r["term"] for r in telling.orderBy(z.desc(), "term").limit(n_terms).select("term").collect()]


def fit_examples(
    docs: DataFrame, labels: DataFrame, n_examples: int = EXAMPLES, n_terms: int = TERMS,
    id_col: str = "doc_id", text_col: str = "text",
) -> ExampleIndex:
    """An index of labelled texts from ``labels(doc_id, toxic)``.

    At most ``n_examples`` labels are learned from, chosen by a hash of their
    id.  Term weights count the texts of all of ``docs``.
    """
    ship_package(docs.sparkSession)
    chosen = materialize(
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_examples), "labels",
    )
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chosen = F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic")))  # n_examples rows at most
    examples = materialize(rows.join(chosen, "doc_id"), "examples")
    terms = frozenset(_telling_terms(examples, n_terms))
    total = docs.count()
    everywhere = _count_terms(rows.select(F.lit(0).alias("toxic"), "text"), terms)
    idf = {r["term"]: math.log((1 + total) / (1 + r["n"])) + 1 for r in everywhere.collect()}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [list(Counter(t for t in words(x.as_py()) if t in terms).items()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.map_(pa.string(), pa.int32()))],
                ["doc_id", "toxic", "counts"],
            )

    held = examples.select("doc_id", "toxic", "text").mapInArrow(
        vectors, "doc_id long, toxic int, counts map<string,int>"
    )
    return ExampleIndex(idf, [(r["doc_id"], r["toxic"], r["counts"]) for r in held.collect()])


def score_texts(docs: DataFrame, index: ExampleIndex, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with ``out``: ``score``, the chance of being toxic, and ``evidence``, the nearest examples.

    Null, empty and wordless texts get the share of toxic ones among examples
    without a telling word.  A column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the numbers of examples and terms
    kind = pa.struct([
        ("score", pa.float64()),
        ("evidence", pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))),
    ])

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:bigint,cosine:double,toxic:int>>>")
    def score(texts: pa.Array) -> pa.Array:
        results = (shared.value.score(t.as_py()) for t in texts)
        return pa.array([{"score": s, "evidence": e} for s, e in results], kind)

    return docs.withColumn(out, score(F.col(text_col)))
