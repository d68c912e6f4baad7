"""Remove passages that repeat across documents, wherever in a line they begin.

A passage is ``MIN_WORDS`` words in a row, with case and white space
normalised; longer ones are chains of these.  The first place of each, by
doc_id and position, keeps its text, and every later one goes word by word.  Of
words that go on repeating themselves, the first round stays.

Hashing the passage at every word would be many times the text.  So each
passage names the short run of words in it with the smallest hash, which copies
agree on whatever text surrounds them, and neighbours mostly share.  Only
passages whose named run occurs more than once are hashed and compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotgrid.functions.plan import discard, materialize
from spotgrid.llm.rows import spare_name
from spotgrid.session import ship_package

MIN_WORDS = 25  # of a passage that is removed
_PLACE_BITS = 30  # a text has under 2^30 words, as its size is under 2^31 bytes
_WORD = re.compile(r"\S+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on, from the words' hashes."""
    size = max(0, len(words) - n + 1)
    found = np.zeros(size, np.uint64)
    for i in range(n if size else 0):
        found = found * _FACTOR + words[i : i + size]
    return found


def _named_runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of the short runs in a text, and the place of the run that each passage names."""
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    short = (2 * min_words + 4) // 5
    runs, choice = _run_hashes(words, short), min_words - short + 1
    if len(runs) < choice:
        return words, runs, np.zeros(0, np.int64)
    named = np.lib.stride_tricks.sliding_window_view(runs, choice).argmin(axis=1)
    return words, runs, named + np.arange(len(named))


def _hashed(docs: DataFrame, keys: str, find: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Place and digest of what ``find`` gives for each text, beside the columns ``keys``.

    ``docs`` has those first, then the text and what else ``find`` takes.
    """
    kept = len(keys.split(","))
    names = [*docs.columns[:kept], "place", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests, size = [], [], [], 0
            for row in range(batch.num_rows):
                place, digest = find(*[c[row].as_py() for c in batch.columns[kept:]])
                rows.append(np.full(len(place), row, np.int32))
                places.append(place.astype(np.int32))
                digests.append(digest.view(np.int64))
                size += len(place)
                if size > 100_000 or row == batch.num_rows - 1:
                    at = pa.array(np.concatenate(rows))
                    found = [pa.array(np.concatenate(places)), pa.array(np.concatenate(digests))]
                    yield pa.RecordBatch.from_arrays([*[c.take(at) for c in batch.columns[:kept]], *found], names)
                    rows, places, digests, size = [], [], [], 0

    return docs.mapInArrow(run, f"{keys}, place int, digest long")


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs(doc_id, text_hash, ...)`` with ``doc``, their number from 0 in the order of these, and the table behind it.

    Null ids come last.
    """
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), "text_hash")
    ordered = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "repeating_texts")
    part = F.shiftright("row", 33)  # the id holds the partition above 33 bits of row number
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = [], 0
    for r in sizes:
        starts.append((r["part"], total))
        total += r["count"]
    starts = docs.sparkSession.createDataFrame(starts, "part long, start long")
    doc = F.col("start") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(F.broadcast(starts), part == F.col("part")).withColumn("doc", doc).drop("row", "part", "start"), ordered


def _with_key(rows: DataFrame, keys: DataFrame, total: int) -> DataFrame:
    """``rows`` joined to ``keys(digest, n, ...)``, each of which ``n`` of ``total`` rows have.

    Rows of one key meet in one task.  Keys with over a thousandth of the rows, under a
    thousand of them, are broadcast instead, so a passage in every text holds nothing up.
    """
    frequent = F.col("n") * 1000 > total
    few = materialize(keys.where(frequent), "frequent")
    rest = rows.join(F.broadcast(few), "digest", "left_anti").join(keys.where(~frequent), "digest")
    return rest.unionByName(rows.join(F.broadcast(few), "digest")).drop("n")


def _later_places(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, text_hash, places)``: where passages of ``docs(doc_id, text_hash, text)`` begin that occur before."""

    def named(text: str) -> tuple[np.ndarray, np.ndarray]:
        _, runs, at = _named_runs(text, min_words)
        at = np.unique(at)
        return at, runs[at]

    def passages(text: str, repeated: list[int]) -> tuple[np.ndarray, np.ndarray]:
        words, _, at = _named_runs(text, min_words)
        places = np.flatnonzero(np.isin(at, repeated))
        return places, _run_hashes(words, min_words)[places]

    runs = materialize(_hashed(docs, "doc_id long, text_hash long", named), "runs")
    often = materialize(runs.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1"), "repeated_runs")
    shared = _with_key(runs, often, runs.count())
    texts, numbered = _numbered(shared.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))
    discard(runs, often)
    keys = texts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "doc", "places")
    on = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    found = _hashed(docs.join(keys, on).select("doc", "text", "places"), "doc long", passages)
    # Document and place in one number, which ranks passages and is quick to compare.
    at = F.shiftleft("doc", _PLACE_BITS) + F.col("place")
    found = materialize(found.select("digest", at.alias("at")), "passages")
    first = found.groupBy("digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = materialize(first, "first_places")
    later = _with_key(found, first, found.count()).where("at > first")
    place = F.col("at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")
    later = later.groupBy(F.shiftright("at", _PLACE_BITS).alias("doc")).agg(F.collect_set(place).alias("places"))
    places = materialize(texts.select("doc", "doc_id", "text_hash").join(later, "doc").drop("doc"), "later_places")
    discard(found, first, numbered)
    return places


def stretches(text: str, repeated: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Spans of ``text`` that the passages from the ``repeated`` words on cover."""
    words = [m.span() for m in _WORD.finditer(text)]
    runs: list[list[int]] = []
    for place in sorted(repeated):
        if runs and place <= runs[-1][1]:
            runs[-1][1] = place + min_words
        else:
            runs.append([place, place + min_words])
    return [(words[first][0], words[end - 1][1]) for first, end in runs]


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join(kept) + text[at:]


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text", out: str = "removed"
) -> DataFrame:
    """``docs`` with repeated passages cut from the text and ``out`` added.

    ``out`` lists the ``start`` and ``end`` of each removed passage in the text
    as it was, in characters.  A text that repeats earlier ones as a whole keeps
    the white space around it at most.  Rows with the same id and text count as
    one document and stay alike.  A null text stays null; a null id ranks last.
    A column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    text = F.col(text_col)
    places = _later_places(docs.where(F.length(text) > 0).select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    ), min_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for value, places in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                value, places = value.as_py(), places.as_py()
                found = stretches(value, places, min_words) if places else []
                texts.append(_without(value, found) if found else value)
                spans.append([{"start": a, "end": b} for a, b in found])
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, span_type)], [*names, out])

    docs = docs.drop(out)
    names, at = docs.columns, docs.columns.index(text_col)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    key, hashed, at_words = (spare_name(docs, c) for c in ("key", "hashed", "places"))
    keys = places.select(F.col("doc_id").alias(key), F.col("text_hash").alias(hashed), F.col("places").alias(at_words))
    on = F.col(id_col).cast("long").eqNullSafe(F.col(key)) & (F.xxhash64(text) == F.col(hashed))
    joined = docs.join(keys, on, "left").select(*names, at_words)
    span = T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
    schema = docs.select(*names).schema.add(out, T.ArrayType(span))
    return joined.mapInArrow(cut, schema)
