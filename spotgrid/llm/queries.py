"""The corpus operators over a data folder's tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions.plan import materialize
from spotgrid.llm import language, mixing, neighbours, pieces, quality, repeats, simhash, token_alignment, top_vectors
from spotgrid.llm import toxicity, urls, warc
from spotgrid.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document."""
    dealt = mixing.mix(_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", "fingerprint", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    index = toxicity.fit_examples(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), index)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.evidence",
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, whether it fails basic limits, and whether it is kept."""
    judged = quality.quality(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, pieces.load_unigram())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold, and where those were."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth."""
    rows = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=20)


def best_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the largest inner products for every hundredth, exactly."""
    rows = _table(spark, data_dir, "embeddings")
    return top_vectors.top_vectors(rows, rows.where("vec_id % 100 = 0"), k=10, scale=1024)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie in each document, and how usual their links are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = token_alignment.align_texts(docs, token_alignment.load_pair())
    kept = materialize(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned")
    return token_alignment.link_strengths(kept).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


# Hosts and paths that the page filter blocks or allows.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC records and read back: payload size and digest, and what revisits refer to."""
    path = scratch_path(spark, "warc")
    warc.write_pages(_table(spark, data_dir, "pages"), path, date="2026-01-01T00:00:00Z")
    page = lambda c: F.regexp_extract(c, r"(\d+)>$", 1)
    return warc.read_warc(spark, path).select(
        F.nullif(page("record_id"), F.lit("")).cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.replace("payload_digest", F.lit("sha256:"), F.lit(""))).alias("payload_digest"),
        "record_type",
        page("refers_to").cast("long").alias("refers_to"),
    )


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each page, with text likelihoods learned from labelled documents."""
    langs, model = language.fit_trigrams(_table(spark, data_dir, "documents"))
    return language.page_languages(_table(spark, data_dir, "pages"), langs, model)
