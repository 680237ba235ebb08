"""Quality rules: fixed limits on length and repetition, then a learned verdict.

The learned part is a logistic regression on hashed words and hashed character 4-grams. It is
fitted on a bounded sample of labelled documents, calibrated to probabilities on a fifth of
them that the fit never saw, and applied to whole texts in Arrow batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from recoflow.llm.text import columns_except, repeated_line_count, repeated_word_count, unused_name, utf8, word_numbers

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_PROBABILITY = 0.5
SAMPLE_PER_LABEL = 2_000
SAMPLE_BYTES = 128 << 20
SLOTS = 1 << 15                 # per feature family: words, then character 4-grams
SYMBOLS = b"#*$%&|<>"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


class RuleCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or self.n_repeat_words > MAX_REPEATED_SHARE * self.n_words


def hashed_features(data: bytes, numbers: np.ndarray, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The feature slot of every word and of every character 4-gram, repeats included."""
    slots = np.fromiter((zlib.crc32(w) % SLOTS for w in distinct), dtype=np.int64, count=len(distinct))
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return slots[numbers], np.zeros(0, dtype=np.int64)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return slots[numbers], SLOTS + (grams * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


def rule_counts(data: bytes, numbers: np.ndarray) -> RuleCounts:
    raw = np.frombuffer(data, dtype=np.uint8)
    return RuleCounts(len(numbers), int(np.count_nonzero(((raw & 0xC0) != 0x80) & ~_SPACE[raw])),
                      int(np.count_nonzero(_SYMBOL[raw])), repeated_line_count(data), repeated_word_count(numbers))


class NgramClassifier(NamedTuple):
    """Log-odds are linear in the mean weight of a text's words and of its character 4-grams."""
    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def probability(self, word_slots: np.ndarray, gram_slots: np.ndarray) -> float:
        raw = self.intercept + sum(self.weights[s].mean() for s in (word_slots, gram_slots) if len(s))
        return float(1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30))))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int,
                    most_bytes: int = SAMPLE_BYTES) -> list[tuple[bytes, int, int]]:
    """Up to ``per_label`` labelled texts of each label, with the label and its number of rows.

    The ids are chosen by hash before any text is read, so only chosen texts reach the driver. Once
    they hold ``most_bytes``, the rest is left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = None
    for label in sorted(sizes):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return []
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"))
    sample, held = [], 0
    for row in texts.toLocalIterator():
        sample.append((utf8(row.text), row.quality, sizes[row.quality]))
        held += len(sample[-1][0])
        if held >= most_bytes:
            break
    return sample


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_classifier(sample: list[tuple[bytes, int, int]], steps: int = 120, rate: float = 0.5,
                   ridge: float = 1e-6) -> NgramClassifier | None:
    """Fit on four fifths of the sample, calibrate on the rest. None if a label is missing."""
    if len({label for _, label, _ in sample}) < 2:
        return None
    slots, values, sizes = [], [], []
    for data, _, _ in sample:
        numbers, distinct = word_numbers(data.split())
        parts = [np.unique(s, return_counts=True) for s in hashed_features(data, numbers, distinct)]
        slots += [s for s, _ in parts]
        values += [(n / max(1, n.sum())).astype(np.float32) for _, n in parts]
        sizes.append(sum(len(s) for s, _ in parts))
    slots, values = np.concatenate(slots).astype(np.int32), np.concatenate(values)
    rows = np.repeat(np.arange(len(sample)), sizes)
    truth = np.array([label for _, label, _ in sample], dtype=float)
    share = np.array([n for _, _, n in sample], dtype=float)
    taken = np.array([(truth == t).sum() for t in truth])
    fitting = np.arange(len(sample)) % 5 != 0
    if len(set(truth[fitting])) < 2 or len(set(truth[~fitting])) < 2:
        fitting[:] = True  # too few labels to spare any
    checking = ~fitting if (~fitting).any() else fitting

    weights, squares = np.zeros(2 * SLOTS), np.full(2 * SLOTS, 1e-8)
    balance = fitting / taken * len(sample) / 2
    bias, bias_squares = 0.0, 1e-8
    for _ in range(steps):  # full-batch steps, scaled per feature
        raw = np.bincount(rows, values * weights[slots], len(sample)) + bias
        error = balance * (_logistic(raw) - truth)
        gradient = np.bincount(slots, values * error[rows], 2 * SLOTS) / len(sample) + ridge * weights
        squares += gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
        bias_squares += error.mean() ** 2
        bias -= rate * error.mean() / np.sqrt(bias_squares)
    raw = np.bincount(rows, values * weights[slots], len(sample)) + bias

    # Calibration: slope and shift under the labels' true frequencies, by Newton steps.
    x, y, w = raw[checking], truth[checking], (share / taken)[checking]
    design, line = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _logistic(design @ line)
        gain = design.T @ (w * (p - y)) + 1e-2 * (line - [1.0, 0.0])
        curve = (design * (w * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, gain), -2, 2)
    return NgramClassifier(weights, float(bias), float(line[0]), float(line[1]))


COLUMNS = (*RuleCounts._fields, "base_failed", "probability", "kept")


def apply_quality_rules(docs: DataFrame, classifier: NgramClassifier | None, text_col: str = "text",
                        min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, ``probability`` and ``kept``.

    A document is kept if it passes the fixed rules and its probability of being good reaches
    ``min_probability``; without a classifier the fixed rules decide alone. NULL and empty texts
    have no words and fail. Repeated rows are judged alike; columns of ``docs`` named like a new
    column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    kinds = ["long"] * len(RuleCounts._fields) + ["boolean", "double", "boolean"]

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in zip(COLUMNS, kinds)))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                data = utf8(text)
                numbers, distinct = word_numbers(data.split())
                counts = rule_counts(data, numbers)
                good = model.probability(*hashed_features(data, numbers, distinct)) if model else 1.0
                rows.append((*counts, counts.failed, good, not counts.failed and good >= min_probability))
            yield pd.DataFrame(rows, columns=list(COLUMNS))

    judged = unused_name(docs, "_judged")
    return (docs.withColumn(judged, judge(F.col(text_col).cast("string")))
            .select(*columns_except(docs, *COLUMNS), f"{judged}.*"))
