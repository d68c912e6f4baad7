"""Text quality by weak supervision.

Rules look at counts of a text and vote good, vote bad or abstain on whether it
has a kind of fault.  Expectation-maximisation over the vote patterns of all texts
estimates how often each rule is right on sound and on faulty texts, and from
that every text's probability of being free of the fault, without any labels.  So a
lone objection that other rules contradict does not reject a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.plan import materialize
from spotgrid.session import ship_package

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words"]


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside three-word windows that occur at least twice.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    repeated = np.zeros(len(ids), bool)
    if len(ids) > 3:
        _, pairs = np.unique(ids[:-2] * len(ids) + ids[1:-1], return_inverse=True)
        _, window, times = np.unique(pairs * len(ids) + ids[2:], return_inverse=True, return_counts=True)
        again = times[window] > 1
        for shift in range(3):
            repeated[shift : len(ids) - 2 + shift] |= again
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
        len(number),
    )


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every row; a null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(t.as_py()) for t in batch.column(1).cast(pa.binary())]
            columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *COUNTS])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def rule_votes() -> dict[str, dict[str, Column]]:
    """For each fault that texts can have, its rules' votes on a row of ``COUNTS``: -1 bad, 1 good, 0 to abstain.

    The rules of a fault measure it in different ways, so that they can confirm or outvote each other.
    """
    n, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars"))
    by_word, by_char, length = F.col("n_symbols") / n, F.col("n_symbols") / chars, F.col("word_chars") / n
    repeats, lines = F.col("n_repeat_words") / n, F.col("n_dup_lines")
    # Long texts use words again: the share of distinct ones falls slowly with length.
    variety = F.col("n_distinct_words") / n * F.pow(F.greatest(n / 500.0, F.lit(1.0)), F.lit(0.2))
    vote = lambda bad, good: F.when(bad, -1).when(good, 1).otherwise(0)
    return {
        "noise": {
            "symbols": vote(by_word > 0.1, by_word < 0.02),
            "symbol_share": vote(by_char > 0.02, by_char < 0.004),
            "word_length": vote((length < 3.5) | (length > 7), length.between(4, 6.5)),
        },
        "repetition": {
            "repeats": vote(repeats > 0.3, repeats < 0.15),
            "variety": vote((F.col("n_words") >= 20) & (variety < 0.5), variety > 0.65),
            "lines": vote((lines >= 3) | (lines * 20 > n), lines == 0),
        },
    }


# What is assumed of rules and texts before any vote, and for how large a part of the texts this counts.
RIGHT_IF_SOUND, RIGHT_IF_FAULTY, SOUND, WEIGHT = 0.9, 0.8, 0.9, 0.01


@dataclass
class Accuracies:
    """How often each rule's votes are right on sound and on faulty texts, and the share of sound texts."""

    if_sound: np.ndarray
    if_faulty: np.ndarray
    sound: float

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Log odds of a sound text before any vote, and what each rule's good and bad votes add to them."""
        return (
            math.log(self.sound / (1 - self.sound)),
            np.log(self.if_sound / (1 - self.if_faulty)),
            np.log((1 - self.if_sound) / self.if_faulty),
        )


def fit_votes(votes: np.ndarray, times: np.ndarray, rounds: int = 500) -> Accuracies:
    """Expectation-maximisation over vote patterns, ``times`` texts having each row of ``votes``.

    A rule that others contradict on sound texts loses weight there, whatever it finds in faulty ones.
    """
    total, k = times.sum(), votes.shape[1]
    own = WEIGHT * total + 2
    now = Accuracies(np.full(k, RIGHT_IF_SOUND), np.full(k, RIGHT_IF_FAULTY), SOUND)
    for _ in range(rounds):
        start, up, down = now.weights()
        sound = 1 / (1 + np.exp(-np.clip(start + (votes > 0) @ up + (votes < 0) @ down, -50, 50)))

        def right(sign: int, texts: np.ndarray, assumed: float) -> np.ndarray:
            good, cast = ((kind * (texts * times)[:, None]).sum(axis=0) for kind in (votes == sign, votes != 0))
            return np.clip((good + own * assumed) / (cast + own), 0.001, 0.999)

        share = float((sound @ times + own * SOUND) / (total + own))
        last, now = now, Accuracies(right(1, sound, RIGHT_IF_SOUND), right(-1, 1 - sound, RIGHT_IF_FAULTY), share)
        moved = [now.if_sound - last.if_sound, now.if_faulty - last.if_faulty, [now.sound - last.sound]]
        if np.abs(np.concatenate(moved)).max() < 1e-7:
            break
    return now


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``COUNTS``, a vote per rule and ``good``, the probability that a text has no fault, of every row.

    Every kind of fault is judged by its own rules, and ``good`` multiplies the
    probabilities that a text is free of each.  The vote patterns, at most 27 for each
    kind, are all that reaches Spark's driver.
    """
    kinds = rule_votes()
    votes = {f"vote_{rule}": vote for rules in kinds.values() for rule, vote in rules.items()}
    voted, good = materialize(count_texts(docs, id_col, text_col).withColumns(votes), "votes"), F.lit(1.0)
    for rules in kinds.values():
        names = [f"vote_{rule}" for rule in rules]
        patterns = np.array([tuple(r) for r in voted.groupBy(*names).count().orderBy(*names).collect()], np.int64)
        patterns = patterns.reshape(-1, len(names) + 1)
        start, up, down = fit_votes(patterns[:, :-1], patterns[:, -1]).weights()
        odds = F.lit(start)
        for name, if_good, if_bad in zip(names, up.tolist(), down.tolist()):
            odds += F.when(F.col(name) > 0, if_good).when(F.col(name) < 0, if_bad).otherwise(0.0)
        good *= 1 / (1 + F.exp(-odds))
    return voted.withColumn("good", good)
