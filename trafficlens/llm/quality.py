"""Text quality by regularised quadratic discriminant analysis of document statistics.

Good and bad texts each get a normal distribution over a few transformed statistics. A class's
covariance is drawn towards the one all texts share, so that few labels suffice. The score
compares the two densities; the Cholesky factors behind them are worked out once.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import slices, text_udf

STATISTICS = ("words", "word_length", "distinct", "line_words", "capitals", "signs", "digits", "repeated", "commonest")
_PLAIN = re.compile(r"[^\W_]+")
#: Added to a share before its logarithm.
LEAST_SHARE = 0.003
#: How far a class's covariance is drawn to the shared one, and that to its diagonal.
TO_SHARED, TO_DIAGONAL = 0.1, 0.05


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _statistics(text: str | None) -> list[float]:
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, chars, counts = len(words), "".join(words), Counter(words)
    codes, lower = _codes(chars), _codes(chars.lower())
    capitals = (codes != lower).sum() if len(codes) == len(lower) else sum(map(str.isupper, chars))
    signs = len(chars) - sum(map(len, _PLAIN.findall(chars)))
    digits = ((codes >= ord("0")) & (codes <= ord("9"))).sum()
    repeated = sum(map(str.__eq__, words, words[1:]))
    shares = capitals / len(chars), signs / len(chars), digits / len(chars), repeated / n, max(counts.values()) / n
    return [np.log(n), np.log(len(chars) / n), np.log(len(counts)) / np.log(n + 1),
            np.log(n / (text.count("\n") + 1)), *np.log(np.array(shares) + LEAST_SHARE)]


def document_statistics(text: Column) -> Column:
    """``STATISTICS`` of each whole text, transformed to be near normal; zeros for null and texts without words."""

    @text_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([_statistics(t) for run in slices(texts) for t in run], pa.list_(pa.float64()))

    return compute(text)


@dataclass
class QualityModel:
    """For bad and good texts: mean, inverse Cholesky factor of the covariance and constant of the log density."""

    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def score(self, statistics: Column) -> Column:
        """0 to 1, higher where good is likelier; null statistics give null."""

        @F.arrow_udf("double")
        def compute(rows: pa.Array) -> pa.Array:
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            bad, good = (c - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1) for mean, factor, c in self.classes)
            scores = iter(1 / (1 + np.exp(np.clip(bad - good, -500, 500))))
            return pa.array([next(scores) if known else None for known in rows.is_valid().to_pylist()], pa.float64())

        return compute(statistics)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit to ``statistics`` and ``quality`` (0 or 1) of all rows; only sums for each class reach the driver.

    Rows with a null in either are left out. A class without rows takes the other's distribution.
    """
    size = len(STATISTICS)
    x = [F.element_at("statistics", k + 1) for k in range(size)]
    sums = (labelled.where("quality in (0, 1) and statistics is not null").groupBy("quality")
            .agg(F.count("*"), *map(F.sum, x), *(F.sum(a * b) for k, a in enumerate(x) for b in x[k:])).collect())
    n, first, second = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    upper = np.triu_indices(size)
    for row in sums:
        n[row[0]], first[row[0]] = row[1], row[2:2 + size]
        second[row[0]][upper] = row[2 + size:]
    second += np.triu(second, 1).transpose(0, 2, 1)
    if not n.all():
        n, first, second = np.tile(n.sum() / 2, 2), np.tile(first.sum(0) / 2, (2, 1)), np.tile(second.sum(0) / 2, (2, 1, 1))
    n = np.maximum(n, 1e-9)
    means = first / n[:, None]
    own = second / n[:, None, None] - means[:, :, None] * means[:, None, :]
    shared = (own * n[:, None, None]).sum(0) / n.sum()
    shared = (1 - TO_DIAGONAL) * shared + TO_DIAGONAL * np.diag(np.diag(shared)) + 1e-3 * np.eye(size)
    classes = []
    for k in (0, 1):
        share = TO_SHARED + (1 - TO_SHARED) * size / (size + n[k])  # the fewer rows, the more is shared
        factor = np.linalg.cholesky((1 - share) * own[k] + share * shared)
        classes.append((means[k], np.linalg.inv(factor), float(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())))
    return QualityModel(classes)
