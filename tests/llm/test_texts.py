"""Text operators on small made-up documents, odd rows included."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spotgrid.llm import components, language, mixing, pieces, quality, repeats, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, score double"


def docs_of(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else "s", None, "own", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dor", "fel", "gus", "hin", "jov")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [None, "", " \n ", "one", "x" * 200_000, "a b", "a b"]


def plain_simhash(text, k=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    sums = [sum(xxhash.xxh64_intdigest(g, 42) >> bit & 1 for g in grams) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * sums[bit] > len(grams))


def test_simhash_groups_match_all_pairs(spark):
    base = prose(1, 900).split()
    edited = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 900, 90)]
    texts = [*ODD, " ".join(base), *edited, *(prose(s, 40) for s in range(20)), "A  B"]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
    assert [got[i].component_id for i in range(len(texts))] == component
    assert len(set(component)) < len(texts) - 8
    kept = simhash.drop_near_duplicates(docs_of(spark, texts).union(docs_of(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))
    assert kept.columns == docs_of(spark, []).columns


def test_near_pairs_find_every_distance_up_to_three(spark):
    rng = random.Random(5)
    nodes = {rng.getrandbits(64) for _ in range(20)}
    for n in list(nodes):
        nodes |= {n ^ sum(1 << b for b in rng.sample(range(64), d)) for d in (1, 2, 3, 4)}
    signed = {n - (1 << 64) if n >> 63 else n for n in nodes}
    found = simhash.near_pairs(spark.createDataFrame([(n,) for n in signed], "fp long")).collect()
    want = {frozenset(p) for p in itertools.combinations(signed, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 3}
    assert {frozenset((r.a, r.b)) for r in found} == want


def test_near_duplicates_are_never_joined_by_broadcast(spark):
    nodes = spark.createDataFrame([(n,) for n in range(9)], "fp long")
    links = nodes.selectExpr("fp as a", "fp + 1 as b")
    texts = docs_of(spark, [prose(k, 20) for k in range(9)])
    for rows in (simhash.near_pairs(nodes), components._attach(links, only_smaller=True), simhash.near_duplicates(texts)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mix_comes_near_targets_and_repeats_itself(spark):
    texts = [*ODD, *(prose(s, 5 + s % 90) for s in range(600))]
    sources = [None if i % 7 == 0 else f"s{i * i % 5}" for i in range(len(texts))]
    docs = docs_of(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts)
    size = Counter()
    for text, source in zip(texts, sources):
        size[source] += len((text or "").split())
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert r.source_size == size[sources[r.doc_id]]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, due in target.items():
        assert due <= 3 * size[source] + 1e-6 and abs(taken[source] - due) <= 0.05 * due
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= sum(1 for r in rows if r.copies)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_repeated_passages_go_from_later_texts(spark):
    passage = ". ".join(prose(s, 12).capitalize() for s in (101, 102, 103, 104, 105)) + "."
    texts = [*ODD, f"Own start here. {passage}", f"{prose(7, 30)}.*** {passage.upper()}", prose(8, 60), "Thank you. Bye."]
    texts += ["Thank you. Bye."]
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = rows[i].removed
        if i == len(ODD) + 1:
            assert rows[i].text.strip() == f"{prose(7, 30)}.***"
            assert [text[s.start : s.end] for s in spans] == [passage.upper()]
        else:
            assert rows[i].text == text and spans == []
    assert repeats.remove_repeats(docs_of(spark, [])).count() == 0


def test_repeated_passages_go_from_the_middle_of_lines(spark):
    """Passages of 51 to 60 words amid other text, without a full stop before them or in them."""
    passages = [prose(300 + n, n) for n in range(51, 61)]
    texts = [f"{prose(400 + i, 9 + i)} {p} {prose(500 + i, 14)}" for i, p in enumerate(passages)]
    around = [(prose(600 + i, 20 + i), prose(700 + i, 7)) for i in range(len(passages))]
    texts += [f"{before} {p} {after}" for p, (before, after) in zip(passages, around)]
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    for i, (passage, (before, after)) in enumerate(zip(passages, around)):
        assert rows[i].text == texts[i]
        (span,) = rows[len(passages) + i].removed
        # Words beside a passage can be alike by chance.
        assert passage in texts[len(passages) + i][span.start : span.end]
        assert span.end - span.start <= len(passage) + 20


@pytest.fixture(scope="module")
def toy_pieces():
    found = [" ", "a", "b", "ab", " ab", "ba", " b", "aba", "é", "  "]
    table = {p.encode(): (300 + i, -1.5 - 0.37 * i) for i, p in enumerate(found)}
    return pieces.Unigram(table, bytes_at=3)


def test_best_cut_matches_all_cuts(toy_pieces):
    scores = {p: s for p, (_, s) in {t: (i, toy_pieces.scores[i]) for t, i in
              ((toy_pieces.text[i], i) for i in range(300, 310))}.items()}

    def best(text: bytes) -> float:
        if not text:
            return 0.0
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores), default=-math.inf)

    for text in ("ab", "abab", "baba ab", "a  b", "é ab", "abaabab bab"):
        (ids,) = toy_pieces.encode([text.encode()])
        assert sum(toy_pieces.scores[i] for i in ids) == pytest.approx(best(b" " + text.encode()))


def test_piece_ids_decode_to_the_text(spark, toy_pieces):
    texts = [*ODD, "ab ▁ 你好 \x00\n\n  aba", " lead", "tail \n"]
    for model in (toy_pieces, pieces.load_unigram()):
        rows = {r.doc_id: r for r in pieces.encode_texts(docs_of(spark, texts), model).collect()}
        assert rows[0].tokens is None and rows[1].tokens == []
        for i, text in enumerate(texts[1:], 1):
            assert rows[i].exact and model.decode(np.array(rows[i].tokens, np.int32)) == text.encode()


def test_nearest_examples_match_all_cosines():
    rng = random.Random(3)
    terms = {f"t{i}": rng.uniform(1, 6) for i in range(50)}
    examples = [(i, i % 2, Counter(rng.choices(list(terms), k=rng.randint(0, 9)))) for i in range(1500)]
    index = toxicity.ExampleIndex(terms, examples)
    dense = np.zeros((len(index.ids), 50))
    for row, i in enumerate(index.ids):
        at, weights = index.vector(examples[i][2])
        dense[row, at] = weights
    for _ in range(50):
        counts = Counter(rng.choices(list(terms), k=5))
        at, weights = index.vector(counts)
        _, cosines = index.nearest(counts)
        assert np.allclose(cosines, np.sort(dense[:, at] @ weights)[::-1][: len(cosines)]) and len(cosines) == 15


def test_toxicity_of_held_out_texts(spark):
    # "grumbo" and "fnark" are insults made up for the test
    texts = [prose(s, 60) + (" grumbo you fnark" if s % 5 == 0 else "") for s in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = docs_of(spark, texts)
    rows = toxicity.score_texts(docs, toxicity.fit_examples(docs, labels)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert 0 <= r.toxicity.score <= 1
        assert (r.toxicity.score >= 0.5) == (r.doc_id < 400 and r.doc_id % 5 == 0)
    none = toxicity.fit_examples(docs, labels.limit(0))
    assert toxicity.score_texts(docs, none).where("toxicity.score < 0.5").count() == len(texts)


def test_quality_counts_and_verdicts(spark):
    assert quality.text_counts("a b c a b c x\nline two\n\nline two é#".encode()) == (12, 23, 1, 0, 6, 7)
    assert quality.text_counts(None) == (0,) * 6
    good = [" ".join(f"w{(s * 7919 + i * i) % 5000}" for i in range(100)) for s in range(60)]
    bad = [" ".join(f"{w}###" for w in g.split()) for g in good[:8]] + [prose(s, 4) * 30 for s in range(8)]
    rows = {r.doc_id: r.good for r in quality.quality(docs_of(spark, good + bad + ODD)).collect()}
    assert all(rows[i] >= 0.5 for i in range(60)) and all(rows[60 + i] < 0.5 for i in range(16))
    assert quality.quality(docs_of(spark, [])).count() == 0


def test_language_leans_on_other_evidence_without_text(spark):
    texts = {"aa": "lorem ipsum dolor sit amet ", "bb": "zwx qvk jjy wzz kxq "}
    labelled = spark.createDataFrame([(t * 5, k) for k, t in texts.items() for _ in range(5)], "text string, lang string")
    langs, model = language.fit_trigrams(labelled)
    pages = [(i, f"http://h{i % 2}.example.org/{i}", f"<html><p>{texts['ab'[i % 2] * 2] * 9}</p></html>") for i in range(40)]
    pages += [(40, "http://h1.example.org/x", None), (41, None, ""), (None, "no url", "<html lang='bb'>")]
    rows = {r.page_id: r for r in language.page_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), langs, model).collect()}
    assert len(rows) == 43
    assert all(rows[i].lang == "ab"[i % 2] * 2 for i in range(40))
    assert rows[40].lang == "bb" and 0.5 < rows[40].probability < 1
    empty = language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), [], model)
    assert empty.where(F.col("lang").isNull()).count() == 43


def test_every_labelled_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "EXAMPLES", 20)
    rows = [(f"{prose(i, 9)} {i}", f"l{i % 70:02}") for i in range(700)] + [("zwx qvk jjy", "rare")]
    rows += [(prose(i, 9), "l00") for i in range(2000)]
    langs, model = language.fit_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    assert langs == [f"l{i:02}" for i in range(70)] + ["rare"]
    seen = model[language.trigrams(b"zwx qvk jjy")].sum(axis=0)
    assert seen.argmax() == langs.index("rare") and np.ptp(model[:, -1]) > 0
