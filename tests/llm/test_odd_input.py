"""Columns, texts, pages and addresses that real exports hold and that once stopped an operator."""

from __future__ import annotations

import re

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from test_texts import ODD, docs_of, prose

from spotgrid.functions.plan import materialize
from spotgrid.llm import language, mixing, pieces, quality, repeats, urls
from spotgrid.session import scratch_path

TAKEN = ["_id", "_hash", "_n", "_rule", "_toxic", "_removed", "key", "hashed", "times", "places", "judged", "toxicity", "removed"]


def _crowded(df, *without):
    return df.withColumns({c: F.lit("own") for c in TAKEN if c not in without})


def test_columns_with_the_operators_names_survive(spark):
    docs = _crowded(docs_of(spark, [prose(1, 40), prose(1, 40) + " more", None, ""]), "removed")
    cut = repeats.remove_repeats(docs)
    assert {r._id for r in cut.collect()} == {"own"} and set(docs.columns) < set(cut.columns)
    mixed = mixing.mixed_documents(_crowded(docs)).collect()
    assert mixed and {(r._n, r.times, r.key) for r in mixed} == {("own",) * 3}
    judged = urls.judge_urls(_crowded(spark.createDataFrame([("http://a.net/",)], "url string")), [("block", "net", "/")]).first()
    assert (judged.verdict, judged._rule, judged.judged) == ("block", "own", "own")


def test_long_hosts_and_unclosed_markup(spark):
    host = "a." * 100_000 + "example.net"
    pages = spark.createDataFrame([(f"http://{host}/x",), ("http://notexample.net/",), ("http://example.net/",)], "url string")
    got = [r.rule for r in urls.judge_urls(pages, [("block", "example.net", "/")]).collect()]
    assert got == ["example.net/", None, "example.net/"]
    for page in (b"<" * 1_000_000, b"<!--" * 250_000, b"<script>" * 125_000):
        assert language._MARKUP.sub(b" ", page) == b" "
    assert re.sub(rb" +", b" ", language._MARKUP.sub(b" ", b"<p>a<!-- b > c -->d<style>e</style>f<b")) == b" a d f "


def test_long_runs_are_cut_only_where_no_piece_reaches(spark):
    rng = np.random.default_rng(2)
    model = pieces.load_unigram()
    text = "".join(chr(c) for c in rng.integers(0x4E00, 0x9FFF, 300)) + "Internationalisation" * 20
    text = (" " + text).encode()
    assert len(model.parts(text)) > 100 and b"".join(model.parts(text)) == text
    apart = [i for ids in model.best(model.parts(text)[:50]) for i in ids]
    assert apart == model.best([b"".join(model.parts(text)[:50])])[0]
    long = "".join(chr(c) for c in rng.integers(0x4E00, 0x9FFF, 100_000)).encode()
    assert model.decode(model.encode([long])[0]) == long


def test_rule_accuracies_are_recovered():
    rng = np.random.default_rng(4)
    sound = rng.random(200_000) < 0.85
    chances = [(0.99, 0.9), (0.97, 0.8), (0.75, 0.7)]  # right if sound, right if faulty
    votes = np.column_stack([np.where(rng.random(len(sound)) < np.where(sound, a, b), 1, -1) * np.where(sound, 1, -1) for a, b in chances])
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    fitted = quality.fit_votes(patterns, times)
    assert np.allclose(np.column_stack((fitted.if_sound, fitted.if_faulty)), chances, atol=0.03)
    assert fitted.sound == pytest.approx(0.85, abs=0.02)


def test_a_lone_objection_is_outvoted(spark):
    texts = [" ".join(f"w{(s * 7919 + i * i) % 5000}" for i in range(100)) for s in range(300)]
    line = "\nThe same short line."
    texts += [texts[0] + " " + " ".join(f"v{i * i}" for i in range(300)) + line * 4]  # repeats three lines among 400 other words
    texts += [line * 30]
    rows = {r.doc_id: r for r in quality.quality(docs_of(spark, texts)).collect()}
    assert rows[300].vote_lines == -1 and rows[300].good > 0.5
    assert rows[301].vote_lines == -1 and rows[301].good < 0.5


def test_all_stages_take_odd_documents(spark):
    folder = scratch_path(spark, "odd-tables")
    texts = [prose(i, 60 + i) for i in range(40)] + ODD + [prose(3, 63), prose(5, 65) + " " + prose(99, 80)]
    docs = _crowded(docs_of(spark, texts, ["s", "t", None] * 17)).unionByName(_crowded(docs_of(spark, texts[:3], ["s", "t", None])))
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(20)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    for given in (docs, docs.limit(0)):
        kept = given
        for name, stage in corpus_pipeline.STAGES:
            done = materialize(stage(spark, kept, folder), name)
            if name != "piece_ids":
                assert done.columns == docs.columns, name
            if given is docs:
                assert not done.isEmpty(), name
            else:
                assert done.isEmpty(), name
            kept = done
