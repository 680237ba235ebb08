"""Quality classifier on document statistics.

Each document becomes a short row of statistics (lengths, shares of character kinds, repetition).
Random Fourier features turn a Gaussian kernel over these rows into a linear model, whose ridge
solution needs only sums over rows: every partition adds up its own part of the normal equations
and the parts are summed by matrix row. Isotonic regression on labels left out of the fit turns
the ridge scores into probabilities. All labelled documents are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from recoflow.llm.text import repeated_line_count, repeated_word_count, utf8, word_numbers

STATISTICS = (
    "log_words", "log_chars", "mean_word_bytes", "long_words", "distinct_words", "top_word", "repeated_words",
    "repeated_lines", "words_per_line", "upper", "lower", "digits", "non_ascii", "stops", "commas",
    "exclamations", "bars", "symbols", "brackets", "sentence_ends",
)
FEATURES = 384
RIDGE = 1e-3
KERNEL_WIDTH = 3.0
SCORE_BINS = 400
SEED = 7


def _kinds() -> np.ndarray:
    """For every byte value, the index of its character kind."""
    kinds = np.zeros(256, dtype=np.uint8)
    for number, members in enumerate((range(65, 91), range(97, 123), range(48, 58), range(128, 256), b".;:?",
                                      b",", b"!", b"|", b"#*$%&@~^_=+\\", b"<>[]{}()"), start=1):
        kinds[list(members)] = number
    return kinds


KINDS = _kinds()


def document_statistics(text: str | None) -> np.ndarray:
    """The row of statistics of one text; an empty or NULL text gives zeros."""
    data = utf8(text)
    words = data.split()
    if not words:
        return np.zeros(len(STATISTICS))
    numbers, distinct = word_numbers(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    lines = data.count(b"\n") + 1
    shares = np.bincount(KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=11)[1:] / lengths.sum()
    upper, lower, digits, non_ascii, stops, commas, exclamations, bars, symbols, brackets = shares
    ends = sum(w.endswith((b".", b"!", b"?")) for w in words) / len(words)
    return np.array([
        np.log1p(len(words)), np.log1p(len(data)), lengths.mean(), (lengths > 20).mean(),
        len(distinct) / len(words), np.bincount(numbers).max() / len(words),
        repeated_word_count(numbers) / len(words), repeated_line_count(data) / lines,
        np.log1p(len(words) / lines), upper, lower, digits, non_ascii, stops, commas, exclamations, bars,
        symbols, brackets, ends])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(document_statistics)


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    solution: np.ndarray
    levels: np.ndarray          # ridge scores
    probabilities: np.ndarray   # and the calibrated probability at each

    def features(self, rows: np.ndarray) -> np.ndarray:
        standard = np.clip((rows - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, standard, np.ones((len(rows), 1))])

    def ridge_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.solution

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_scores(rows), self.levels, self.probabilities)


def isotonic(levels: np.ndarray, good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing fit of good / total over ascending levels (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for g, n in zip(good, total):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g1, n1, k1 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g1, blocks[-1][1] + n1, blocks[-1][2] + k1]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in blocks])


def _stack(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(float)


def fit_quality_model(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE,
                      seed: int = SEED) -> QualityModel | None:
    """Fit on rows of ``stats`` (from :func:`statistics_of`), ``label`` (0 or 1) and ``part``.

    Rows with part 0 are left out of the ridge fit and calibrate it. None if no row is labelled.
    """
    d = len(STATISTICS)
    cells = [F.get("stats", F.lit(i)) for i in range(d)]
    moments = labelled.agg(F.count(F.lit(1)), *[F.avg(c) for c in cells], *[F.stddev_pop(c) for c in cells]).first()
    if not moments[0]:
        return None
    random = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[1:d + 1]), np.maximum(np.array(moments[d + 1:]), 1e-6),
                         random.normal(size=(d, features)) / KERNEL_WIDTH, random.uniform(0, 2 * np.pi, features),
                         np.zeros(features + d + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(model.solution)
        sums = np.zeros((size, size + 1))
        for batch in batches:
            z, y = model.features(_stack(batch["stats"])), batch["label"].to_numpy(dtype=float)
            sums += z.T @ np.column_stack([z, y])
        yield pd.DataFrame({"row": np.arange(size), "sums": list(sums)})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"].iloc[:1], "sums": [_stack(parts["sums"]).sum(axis=0)]})

    fitting = labelled.where("part <> 0") if labelled.where("part <> 0").limit(1).count() else labelled
    sums = (fitting.select("stats", "label").mapInPandas(partial_sums, "row int, sums array<double>")
            .groupBy("row").applyInPandas(add_up, "row int, sums array<double>").toPandas().sort_values("row"))
    equations = _stack(sums["sums"])
    rows = equations[-1, -2]  # the constant feature's square, summed
    model = model._replace(solution=np.linalg.solve(
        equations[:, :-1] + ridge * rows * np.eye(len(equations)), equations[:, -1]))

    @F.pandas_udf("double")
    def ridge_score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.ridge_scores(_stack(stats)))

    # Calibration sees one count per score bin, however many labels there are.
    bins = (labelled.where("part = 0").withColumn("score", ridge_score("stats"))
            .groupBy(F.floor(F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0)) * SCORE_BINS).alias("bin"))
            .agg(F.avg("score").alias("level"), F.sum("label").alias("good"), F.count(F.lit(1)).alias("n"))
            .orderBy("bin").toPandas())
    if len(bins) < 2:
        return model
    return model._replace(levels=bins["level"].to_numpy(float), probabilities=isotonic(
        bins["level"].to_numpy(), bins["good"].to_numpy(float), bins["n"].to_numpy(float)))


def quality_score(model: QualityModel | None, stats: Column) -> Column:
    """Probability (0 to 1) that a document with these statistics is good; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(_stack(rows)))

    return score(stats)
