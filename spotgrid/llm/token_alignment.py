"""Align the tokens that two tokenizers make of the same text.

Both encode a text whole.  Where both start a token with a space at the same
byte, both have ended one there, so the text falls into windows that can be
aligned alone.  Most windows are words seen before: a task remembers each pair
of id tuples with its alignment.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spotgrid.functions.plan import broadcast_if_small
from spotgrid.session import ship_package

_KNOWN = 600_000  # windows that a task remembers
_LONGEST = 400  # bytes of the ids of a window worth remembering
_BYTES = 4_000_000  # text turned into one Arrow batch
# Linked pairs of ids that may be broadcast.
PAIRS = 1_000_000

# How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the rest for the letters from code point 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pair(dict):
    """Two tokenizers, and the windows that they have aligned so far.

    ``byte_level`` is the JSON file of a byte-level BPE vocabulary whose ids follow
    its merges, ``pieces`` a SentencePiece model file with byte pieces.  A window is
    known by its ids of both, the second ones inverted, as the bytes of 32-bit numbers;
    its value is its groups as text.
    """

    def __init__(self, byte_level: str, pieces: str) -> None:
        super().__init__()
        file = json.loads(Path(byte_level).read_text(encoding="utf-8"))
        letters, special = byte_letters(), {t["content"] for t in file["added_tokens"]}
        self.ranks = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in file["model"]["merges"]]
        ids = [file["model"]["vocab"][m] for m in merged]
        if ids != sorted(ids) or file["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{byte_level} is not a byte-level vocabulary in the order of its merges")
        self.model = Path(pieces).read_bytes()

    def __reduce__(self):  # tasks start without windows and load the tokenizers themselves
        return _unpack, (self.ranks, self.model)

    @cached_property
    def byte_level(self):
        import tiktoken

        return tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of every id of both."""
        first = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            first[i] = token
        pieces = [(i, self.pieces.id_to_piece(i)) for i in range(len(self.pieces))]
        second = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        return first, second

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes every id of both has."""
        return tuple(np.array([len(t) for t in tokens], np.int32) for tokens in self.tokens)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Which ids of both start with a space."""
        return tuple(np.array([t.startswith(b" ") for t in tokens]) for tokens in self.tokens)

    def __missing__(self, window: bytes) -> str:
        (tokens_a, tokens_b), ids = self.tokens, array("i", window)
        groups, own_a, own_b, ahead = [], "", "", 0
        a, b = [i for i in ids if i >= 0], [~i for i in ids if i < 0]
        others = iter(b)
        for i in a:
            own_a, ahead = f"{own_a},{i}" if own_a else str(i), ahead + len(tokens_a[i])
            while ahead > 0:
                j = next(others)
                own_b, ahead = f"{own_b},{j}" if own_b else str(j), ahead - len(tokens_b[j])
            if not ahead:
                groups.append(f"{own_a}|{own_b}")
                own_a = own_b = ""
        value = ";".join(groups)
        if len(window) <= _LONGEST:
            if len(self) >= _KNOWN:
                self.clear()
            self[window] = value
        return value

    def align(self, raw: bytes | None) -> tuple[int, int, str, np.ndarray]:
        """Token counts of both, groups as text, and links as rows of two ids."""
        nothing = 0, 0, "", np.zeros((0, 2), np.int32)
        if not raw:
            return nothing
        text = raw.decode(errors="replace")
        pieces, tokens = self.pieces.encode(text), self.tokens[1]
        if b"".join([tokens[i] for i in pieces]) != b" " + raw:  # bytes of the other always give the text
            return nothing
        ids = np.array(self.byte_level.encode_ordinary(" " + text), np.int32), np.array(pieces, np.int32)
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids)]
        marks = np.zeros((2, len(raw) + 2), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        a, b = (np.flatnonzero(marks[1 - i, ends[i]]) for i in (0, 1))  # tokens of both that end together
        before_space = self.spaced[0][ids[0][a[:-1] + 1]] & self.spaced[1][ids[1][b[:-1] + 1]]
        cuts = [[0, *(4 * (last[:-1][before_space] + 1)).tolist(), 4 * len(own)] for last, own in zip((a, b), ids)]
        first, second = ids[0].tobytes(), (~ids[1]).tobytes()
        windows = [self[first[i:k] + second[j:m]] for i, k, j, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        return len(ids[0]), len(ids[1]), ";".join(windows), np.column_stack((ids[0][a], ids[1][b]))


def _unpack(ranks: dict[bytes, int], model: bytes) -> Pair:
    pair = Pair.__new__(Pair)
    pair.ranks, pair.model = ranks, model
    return pair


def load_pair(byte_level: str | None = None, pieces: str | None = None) -> Pair:
    """The tokenizers of two vocabulary files, by default those in the folder that TOKENIZER_DIR names."""
    folder = Path(os.environ.get("TOKENIZER_DIR", "."))
    return Pair(byte_level or str(folder / "byte_bpe_50k.json"), pieces or str(folder / "piece_bpe_32k.model"))


LINK = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()), T.StructField("times", T.IntegerType())])
ALIGNED = {
    "row": T.LongType(), "n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "n_links": T.LongType(),
    "groups": T.StringType(), "links": T.ArrayType(LINK),
}


def align_texts(docs: DataFrame, pair: Pair, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by how the tokens of both tokenizers lie in it.

    - ``n_a``, ``n_b``: tokens of the byte-level vocabulary and of the pieces,
    - ``groups``: ids between places where both end a token, as ``a1,a2|b1;a3|b2,b3``; ``n_groups`` counts them,
    - ``links``: ids of both that end together, and how often they do in the text; ``n_links`` is the sum,
    - ``row``: a number of the row's own, for later joins.

    Both encode the text with a space before it, without special tokens.  A text
    that is null or empty, or that the ids of either do not give back exactly,
    has no tokens: zeros, an empty text and no links.  Columns of ``docs`` that
    have one of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pair)  # as large as the vocabularies, whatever the input
    kept = [c for c in docs.columns if c not in (text_col, *ALIGNED)]

    def build(columns: list[pa.Array], found: list[tuple], first: int) -> pa.RecordBatch:
        pairs = [np.unique(f[3].view(np.int64), return_counts=True) for f in found]
        flat = np.concatenate([p for p, _ in pairs]).view(np.int32).reshape(-1, 2)
        times = np.concatenate([t for _, t in pairs]).astype(np.int32)
        ends = np.cumsum([0, *(len(p) for p, _ in pairs)]).astype(np.int32)
        link = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1]), pa.array(times)], ["a", "b", "times"])
        counts = [(a, b, groups.count(";") + (groups != ""), len(links)) for a, b, groups, links in found]
        numbers = [np.arange(first, first + len(found)), *np.array(counts, np.int64).T]
        arrays = [*columns, *map(pa.array, numbers), pa.array([f[2] for f in found]), pa.ListArray.from_arrays(ends, link)]
        return pa.RecordBatch.from_arrays(arrays, [*kept, *ALIGNED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            *columns, texts = batch.columns
            start, size, found = 0, 0, []
            for end, text in enumerate(texts.cast(pa.binary()), 1):
                raw = text.as_py()
                found.append(pair.align(raw))
                size += len(raw or b"")
                if size > _BYTES or end == len(texts):
                    yield build([c.slice(start, end - start) for c in columns], found, row)
                    row, start, size, found = row + len(found), end, 0, []

    schema = docs.select(*kept).schema
    for name, kind in ALIGNED.items():
        schema = schema.add(name, kind)
    return docs.select(*kept, text_col).mapInArrow(run, schema)


def link_strengths(aligned: DataFrame, max_pairs: int = PAIRS) -> DataFrame:
    """``aligned`` without its links, with how common these are in all texts.

    A pair of ids counts as often as it is linked in all rows.  ``n_best``
    counts a row's links whose pair is the most frequent one of its second id, ties
    included; ``count_sum`` adds up the counts of its links.  Both are 0 without
    links.  ``aligned``, from ``align_texts``, should be a written table: it is read
    twice.
    """
    others = [c for c in aligned.columns if c != "links"]
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("linked"))
    most = F.max("linked").over(Window.partitionBy("b"))
    counts = broadcast_if_small(counts.withColumn("best", F.col("linked") == most), max_pairs)
    links = aligned.select(F.struct(*others).alias("own"), F.inline_outer("links"))
    return links.join(counts, ["a", "b"], "left").groupBy("own").agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).cast("long").alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("linked")), F.lit(0)).cast("long").alias("count_sum"),
    ).select("own.*", "n_best", "count_sum")
