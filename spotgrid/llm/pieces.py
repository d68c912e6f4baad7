"""Encode texts as SentencePiece ids and decode them again.

Of all ways to cut a text into pieces of a vocabulary, the unigram model takes
the one with the largest sum of log scores.  A double-array trie of the pieces
gives every piece that starts at a byte, and a Viterbi pass over the bytes the
best cut.  What no piece covers becomes byte pieces, so decoding returns the
text exactly.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spotgrid.session import ship_package

MARK = "▁"  # stands for a space in pieces
_CACHED = 600_000  # words whose pieces a task remembers at a time
_TRIES = 64  # places tried for a trie node's children
_LONG = 60  # bytes without a space from which characters are looked at
_ROWS = 500  # texts turned into one Arrow batch
_CELLS = 100_000  # words times bytes solved at a time
# Bytes of the character that a byte begins.
_CHAR_BYTES = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)


@dataclass
class Trie:
    """A double-array trie: node ``n`` has child ``base[n] + byte`` where ``check`` of that is ``n``."""

    base: list[int] = field(default_factory=lambda: [1])
    check: list[int] = field(default_factory=lambda: [-1])
    value: list[int] = field(default_factory=lambda: [-1])

    @classmethod
    def of(cls, keys: dict[bytes, int]) -> Trie:
        """The trie of ``keys``; a key's value is found at its last node."""
        trie, order = cls(), sorted(keys)
        free, todo = 257, [(0, 0, len(order), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            if len(order[low]) == depth:
                trie.value[node] = keys[order[low]]
                low += 1
            groups: list[list[int]] = []
            for i in range(low, high):
                if not groups or order[i][depth] != groups[-1][0]:
                    groups.append([order[i][depth], i, i])
                groups[-1][2] = i + 1
            if not groups:
                continue
            while free < len(trie.check) and trie.check[free] >= 0:
                free += 1
            # Children go to the first free places they fit, or to the end if none of a few tries does.
            tries = range(free - groups[0][0], free - groups[0][0] + _TRIES)
            fits = (b for b in tries if all(b + g[0] >= len(trie.check) or trie.check[b + g[0]] < 0 for g in groups))
            base = next(fits, len(trie.check))
            grow = base + 256 - len(trie.check)
            if grow > 0:
                trie.base += [0] * grow
                trie.check += [-1] * grow
                trie.value += [-1] * grow
            trie.base[node] = base
            for byte, start, end in groups:
                trie.check[base + byte] = node
                todo.append((base + byte, start, end, depth + 1))
        return trie


class Unigram:
    """Cuts UTF-8 texts by the best sum of log scores.

    ``pieces`` maps a piece, with plain spaces, to its id and log score;
    ``bytes_at`` is the id of the piece for byte 0, which the other 255 follow.
    """

    def __init__(self, pieces: dict[bytes, tuple[int, float]], bytes_at: int, prefix: bool = True) -> None:
        trie, more = Trie.of({p: i for p, (i, _) in pieces.items()}), 256  # a step from any node stays inside
        self.base, self.check = np.array(trie.base + [0] * more, np.int32), np.array(trie.check + [-1] * more, np.int32)
        self.value = np.array(trie.value + [-1] * more)
        self.scores = np.full(max((i for i, _ in pieces.values()), default=0) + 2, -np.inf)
        for i, score in pieces.values():
            self.scores[i] = score
        self.unknown = min((s for _, s in pieces.values()), default=0.0) - 10
        self.text = {i: p for p, (i, _) in pieces.items()} | {bytes_at + b: bytes([b]) for b in range(256)}
        self.bytes_at, self.prefix = bytes_at, prefix
        # Text is cut where no piece can reach over, and each part is solved once.
        whole = any(b" " in p.lstrip(b" ") or b"\n" in p for p in pieces)
        self.part = re.compile(rb"(?s).+" if whole else rb" +[^ \n]*|[^ \n]+|\n+")
        self.joined = {t[i : i + 2] for t in (p.decode() for p in pieces) for i in range(len(t) - 1)}
        self.known: dict[bytes, bytes] = {}

    def parts(self, text: bytes) -> list[bytes]:
        """``text`` cut where no piece can reach over; long runs also between characters that no piece joins."""
        found: list[bytes] = []
        for part in self.part.findall(text):
            try:
                run = part.decode() if len(part) > _LONG else ""
            except UnicodeDecodeError:
                run = ""
            start = 0
            for i in range(1, len(run)):
                if run[i - 1 : i + 1] not in self.joined:
                    found.append(run[start:i].encode())
                    start = i
            found.append(run[start:].encode() if run else part)
        return found

    def best(self, parts: list[bytes]) -> list[list[int]]:
        """Ids of the best cut of every part; of equal ones, that whose last piece starts first.

        All parts take each step of the Viterbi pass together.
        """
        size = np.array([len(p) for p in parts])
        width, n = int(size.max()), len(parts)
        text = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in parts]), np.uint8).reshape(n, width).T.astype(np.int32)
        total = np.full((width + 1, n), -np.inf)
        start, piece = np.zeros((width + 1, n), np.int32), np.full((width + 1, n), -1, np.int32)
        total[0] = 0.0
        for i in range(width):
            live = np.flatnonzero((total[i] > -np.inf) & (size > i))
            here, node = total[i, live], np.zeros(len(live), np.int32)
            ends = np.minimum(i + _CHAR_BYTES[text[i, live]], size[live])
            worse = here + self.unknown > total[ends, live]
            total[ends[worse], live[worse]] = here[worse] + self.unknown
            start[ends[worse], live[worse]], piece[ends[worse], live[worse]] = i, -1
            for j in range(i, width):
                step = self.base[node] + text[j, live]
                on = (self.check[step] == node) & (size[live] > j)
                live, node, here = live[on], step[on], here[on]
                if not len(live):
                    break
                found = self.value[node]
                sums = here + self.scores[found]
                up = sums > total[j + 1, live]
                at = live[up]
                total[j + 1, at], start[j + 1, at], piece[j + 1, at] = sums[up], i, found[up]
        cuts = []
        for part, end, starts, pieces in zip(parts, size.tolist(), start.T.tolist(), piece.T.tolist()):
            ids: list[int] = []
            while end:
                i = starts[end]
                ids += [pieces[end]] if pieces[end] >= 0 else [self.bytes_at + b for b in reversed(part[i:end])]
                end = i
            cuts.append(ids[::-1])
        return cuts

    def learn(self, parts: list[bytes]) -> None:
        """Remember the best cut of parts, solved in groups of like length and bounded size."""
        parts.sort(key=len)
        done = 0
        while done < len(parts):
            most = len(parts[done]) * 5 // 4 + 1
            end = bisect_right(parts, most, done, min(len(parts), done + max(1, _CELLS // most)), key=len)
            group, done = parts[done:end], end
            cuts = self.best(group)
            flat = np.array([i for ids in cuts for i in ids], np.int32).tobytes()
            at = 0
            for part, ids in zip(group, cuts):
                self.known[part] = flat[at : at + 4 * len(ids)]
                at += 4 * len(ids)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of every text; none for an empty one."""
        cut = [self.parts(b" " + t if self.prefix and t else t) for t in texts]
        if len(self.known) > _CACHED:
            self.known.clear()
        known = self.known
        self.learn([*{p for parts in cut for p in parts if p not in known}])
        return [np.frombuffer(b"".join([known[p] for p in parts]), np.int32) for parts in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that gave these ids."""
        text = b"".join([self.text.get(i, b"") for i in ids.tolist()])
        return text[1:] if self.prefix else text


def load_unigram(model: str | None = None) -> Unigram:
    """The pieces of a SentencePiece model file with byte pieces.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.  A unigram model has log scores.  A BPE model has
    merge ranks r, counted down from 0, which stand for piece frequencies
    near 1 / (1 + r) and so for log scores of -log(1 + r).
    """
    import sentencepiece

    model = model or str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [i for i in range(len(sp)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    scores = {i: sp.get_score(i) for i in plain}
    if all(s == round(s) for s in scores.values()):
        scores = {i: -math.log1p(-s) for i, s in scores.items()}
    pieces = {sp.id_to_piece(i).replace(MARK, " ").encode(): (i, s) for i, s in scores.items()}
    return Unigram(pieces, sp.piece_to_id("<0x00>"), sp.encode("a", out_type=str)[0].startswith(MARK))


def encode_texts(docs: DataFrame, model: Unigram, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with the text replaced by ``out``, its piece ids, and ``exact``, whether they decode to it.

    An empty text has no ids; a null text has null for both.  Columns already
    named ``out`` or ``exact`` are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # as large as the vocabulary, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                texts = [t.as_py() for t in batch.column(batch.num_columns - 1).cast(pa.binary())]
                ids = unigram.encode([t or b"" for t in texts])
                exact = [None if t is None else unigram.decode(i) == t for t, i in zip(texts, ids)]
                ids = [None if t is None else i for t, i in zip(texts, ids)]
                arrays = [*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(arrays, [*kept, out, "exact"])

    kept = [c for c in docs.columns if c not in (text_col, out, "exact")]
    schema = docs.select(*kept).schema.add(out, T.ArrayType(T.IntegerType())).add("exact", T.BooleanType())
    return docs.select(*kept, text_col).mapInArrow(run, schema)
