"""Token alignment against walking all bytes of small made-up texts with the tokenizers' own libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from reference_sql import normalize
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spotgrid.functions.plan import materialize
from spotgrid.llm import token_alignment as ta

TEXTS = [
    "Prices rose again. Prices fell, again.", "Prices rose again. Prices fell, again.", "naïve café — 東京の電力価格 \U0001f600\U0001f600",
    "", None, " ", "\n\n  two  spaces\tand a tab ", "a ▁ mark that pieces take for a space", "<|endoftext|> <s> <0x41> </s>",
    "x" * 3000, "東京" * 2000, "word " * 2000, "é is not é", " 　​ wide", "1234567 99,50 $/MWh", "\x00\x01",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def _tokens(folder: str):
    """Ids and bytes of both tokenizers' tokens of a text."""
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), ta.byte_letters()

    def both(text: str) -> list[list[tuple[int, bytes]]]:
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        return [[(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a], [(i, piece(i)) for i in b]]

    return both


def _expected(both, texts: list[str | None]) -> list[tuple]:
    rows, counts = [], Counter()
    for text in texts:
        tokens = both(text) if text else [[], []]
        if any(b"".join(t for _, t in own) != b" " + (text or "").encode() for own in tokens):
            tokens = [[], []]
        ends = []
        for own in tokens:
            at, places = 0, {}
            for n, (_, t) in enumerate(own):
                at += len(t)
                places[at] = n
            ends.append(places)
        groups, links, a, b = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(x) for x, _ in tokens[0][a:i]) + "|" + ",".join(str(x) for x, _ in tokens[1][b:j]))
            links.append((tokens[0][i - 1][0], tokens[1][j - 1][0]))
            a, b = i, j
        counts.update(links)
        rows.append((len(tokens[0]), len(tokens[1]), len(groups), len(links), ";".join(groups), links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*row, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for *row, links in rows]


@pytest.mark.parametrize("max_pairs", [ta.PAIRS, 0])
def test_groups_and_links_are_those_of_the_bytes(spark, folder, max_pairs):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "id long, text string, links string")
    aligned = materialize(ta.align_texts(docs.repartition(3), ta.load_pair()))
    got = ta.link_strengths(aligned, max_pairs).drop("row")
    assert got.columns == ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    want = [(i, *row) for i, row in enumerate(_expected(_tokens(folder), TEXTS))]
    assert normalize(got.collect()) == normalize(want)


def test_repeated_rows_stay_apart_and_empty_tables_are_empty(spark):
    docs = spark.createDataFrame([(1, "same text")] * 3, "id long, text string")
    got = ta.link_strengths(materialize(ta.align_texts(docs, ta.load_pair()))).collect()
    assert [(r.n_a, r.n_best, r.count_sum) for r in got] == [(2, 2, 6)] * 3
    assert ta.link_strengths(ta.align_texts(docs.where("false"), ta.load_pair())).count() == 0
