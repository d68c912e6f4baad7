"""Build a training corpus from a folder's documents, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the
one before it kept.  ``run`` writes each stage's result to the shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.

In every stage a null or empty text is a text without words: it is not toxic, is
like all other such texts, repeats nothing, has size 0 for the mix, which takes none of
it, and has no pieces.  Rows with the same id and text are treated alike, ties go to the
smaller id, an empty table stays empty, and further columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions.plan import materialize
from spotgrid.llm import mixing, pieces, repeats, simhash, toxicity
from spotgrid.llm.rows import spare_name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, by their nearest labelled examples."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    out = spare_name(docs, "toxicity")
    scored = toxicity.score_texts(docs, toxicity.fit_examples(docs, labels), out=out)
    return scored.where(F.col(out)["score"] < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those left empty go."""
    out = spare_name(docs, "removed")
    cut = repeats.remove_repeats(docs, out=out)
    emptied = (F.size(out) > 0) & (F.trim("text") == "")
    left = cut.where(~F.coalesce(emptied, F.lit(False)))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' SentencePiece ids in place of their text."""
    return pieces.encode_texts(docs, pieces.load_unigram())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("piece_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
