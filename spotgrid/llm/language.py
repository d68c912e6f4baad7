"""Language of web pages from several kinds of evidence.

A byte-trigram model, trained on labelled texts, gives each page's text
likelihoods.  The declared markup language, the address suffix and the host add
to them.  What each of those says is counted over all pages: how often a
declaration goes with a language, and the language shares of a suffix and a
host, where a host with few pages leans on its suffix and that on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.plan import broadcast_if_small, materialize
from spotgrid.llm.urls import host_of
from spotgrid.session import ship_package

EXAMPLES = 5_000  # labelled texts learned from for each language, about
BUCKETS = 1 << 16  # trigram hashes
TEXT_WEIGHT = 100  # trigrams that a long text counts as: neighbours are not independent
PRIOR_PAGES = 5.0  # pages that a host's suffix, or a suffix's share of all pages, counts as
# What is not closed runs to the end, so that a page is read once however many tags it opens.
_MARKUP = re.compile(rb"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*(?:>|\Z)|\s+")


def trigrams(text: bytes) -> np.ndarray:
    """Hash buckets of the byte trigrams of a text, A-Z lower-cased."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    return (b[:-2] * 40503 ^ b[1:-1] * 1031 ^ b[2:] * 7) % BUCKETS if len(b) > 2 else np.zeros(0, np.uint32)


def fit_trigrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages of labelled ``docs`` and the log probability of each trigram bucket in them.

    Every language with labelled texts is told apart.  All its texts are learned
    from, or about ``EXAMPLES`` chosen by a hash if it has more.  Rows without a
    language or text do not count.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text != ''")
    found = sorted(tuple(r) for r in rows.groupBy("lang").count().collect())
    langs = [lang for lang, _ in found]
    place = {lang: i for i, lang in enumerate(langs)}
    limits = [(lang, int(min(1.0, EXAMPLES / n) * (1 << 30))) for lang, n in found]
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, below long"))  # a row per language
    chosen = rows.join(limits, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("below")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(langs), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                sums[place[lang.as_py()]] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
        lang, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(sums[lang, bucket])], ["l", "b", "n"])

    counts = np.full((BUCKETS, len(langs)), 0.5)
    sums = chosen.mapInArrow(count, "l long, b long, n long").groupBy("l", "b").agg(F.sum("n").alias("n")).toArrow()
    counts[sums["b"].to_numpy(), sums["l"].to_numpy()] += sums["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _text_shares(langs: list[str], table, html: Column) -> Column:
    """Probability of each language by a page's text alone, all alike without text."""

    @F.arrow_udf("array<double>")
    def shares(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages.cast(pa.binary()):
            grams = trigrams(_MARKUP.sub(b" ", page.as_py() or b""))
            odds = table.value[grams].sum(axis=0, dtype=np.float64) * min(1.0, TEXT_WEIGHT / max(1, len(grams)))
            odds = np.exp(odds - odds.max())
            found.append(odds / odds.sum())
        return pa.array(found, pa.list_(pa.float64()))

    return shares(html)


def _sums(n: int, shares: str = "p") -> Column:
    """Language shares summed over a group's rows, as an array."""
    return F.array(*[F.sum(F.element_at(shares, i + 1)) for i in range(n)])


def page_languages(
    pages: DataFrame, langs: list[str], model: np.ndarray, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id``, ``lang`` and its ``probability``, and what ``text_lang`` and ``declared`` alone say.

    Every row of ``pages`` gives one.  Missing html, URL or declaration is no
    evidence.  Without any languages to choose from, all are null.
    """
    spark, n = pages.sparkSession, len(langs)
    ship_package(spark)
    page_id = F.col(id_col).cast("long").alias("page_id")
    if not n:
        null = F.lit(None)
        return pages.select(page_id, null.cast("string").alias("lang"), null.cast("double").alias("probability"),
                            null.cast("string").alias("text_lang"), null.cast("string").alias("declared"))
    table = spark.sparkContext.broadcast(model)  # BUCKETS numbers for each language
    host, html = host_of(F.col(url_col)), F.col(html_col)
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,8})""", 1))
    seen = materialize(
        pages.select(page_id, host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
                     F.coalesce(declared, F.lit("")).alias("declared"), _text_shares(langs, table, html).alias("p")),
        "languages",
    )

    def blend(counts: Column, total: Column, base: Column) -> Column:
        return F.zip_with(counts, base, lambda c, b: (c + b * PRIOR_PAGES) / (total + PRIOR_PAGES))

    even = F.array(*[F.lit(1.0 / n)] * n)
    by_host = materialize(seen.groupBy("host", "suffix").agg(_sums(n).alias("sums"), F.count("*").alias("n")), "hosts")
    by_suffix = by_host.groupBy("suffix").agg(_sums(n, "sums").alias("sums"), F.sum("n").alias("n"))
    whole = by_suffix.agg(_sums(n, "sums").alias("sums"), F.sum("n").alias("n")).select(
        blend(F.col("sums"), F.col("n"), even).alias("base")
    )
    base = F.array(*[F.lit(x) for x in (whole.first()["base"] or [1.0 / n] * n)])
    suffixes = by_suffix.select("suffix", blend(F.col("sums"), F.col("n"), base).alias("suffix_share"))
    hosts = by_host.join(broadcast_if_small(materialize(suffixes, "suffixes")), "suffix").select(
        "host", F.col("sums").alias("host_sums"), F.col("n").alias("host_n"), "suffix_share"
    )
    # How likely a page in each language makes this declaration.
    by_declared = materialize(seen.groupBy("declared").agg(_sums(n).alias("sums")), "declared")
    kinds = by_declared.count()
    totals = by_declared.agg(_sums(n, "sums").alias("t")).first()["t"]
    said = by_declared.select("declared", F.when(F.col("declared") == "", F.array_repeat(F.lit(1.0), n)).otherwise(
        F.array(*[(F.element_at("sums", i + 1) + 0.1) / ((totals[i] or 0.0) + 0.1 * kinds) for i in range(n)])
    ).alias("likely"))
    rows = seen.join(broadcast_if_small(said), "declared").join(broadcast_if_small(materialize(hosts, "host_shares")), "host")
    # A page does not vote on its own host.
    others = F.zip_with("host_sums", "p", lambda s, p: F.greatest(s - p, F.lit(0.0)))
    prior = blend(others, F.col("host_n") - 1, F.col("suffix_share"))
    joint = F.zip_with(F.zip_with("p", "likely", lambda a, b: a * b), prior, lambda a, b: a * b)
    names = F.array(*[F.lit(x) for x in langs])
    best = lambda c: F.element_at(names, F.array_position(c, F.array_max(c)).cast("int"))
    rows = rows.withColumn("joint", joint)
    total = reduce(lambda a, b: a + b, [F.element_at("joint", i + 1) for i in range(n)])
    return rows.select("page_id", best(F.col("joint")).alias("lang"), (F.array_max("joint") / total).alias("probability"),
                       best(F.col("p")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))
