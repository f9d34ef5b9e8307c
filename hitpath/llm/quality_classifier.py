"""Text quality by regularised quadratic discriminant analysis over document statistics.

Counts enter as logarithms and shares as angles (arcsine of the square root), which brings both near a
normal distribution. Each class has a mean and a covariance that is shrunk towards the pooled covariance
and the identity. A document's score compares the classes' log densities, that is, its Mahalanobis distances
through the Cholesky factors computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import map_rows, saved
from hitpath.llm.quality_rules import repeated_words

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>{}[]\\^~_=+/@"
_STOPS = b".,;:?!'\"()-"


def text_features(text: str | None) -> list[float]:
    """Transformed statistics of one text; a null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    size, n = len(raw) - len(raw.translate(None, _SPACES)), max(1, len(words))
    solid = max(1, len(raw) - size)
    share = lambda part, whole: float(np.arcsin(np.sqrt(min(1.0, part / whole))))
    among = lambda letters: share(len(raw) - len(raw.translate(None, letters)), solid)
    return [
        float(np.log1p(len(words))),
        float(np.log1p(solid / n)),
        among(_LETTERS),
        among(_UPPER),
        among(_DIGITS),
        among(_SYMBOLS),
        among(_STOPS),
        share(raw.count(b"!"), solid),
        share(len(set(words)), n),
        share(repeated_words(words), n),
        share(len(lines) - len(set(lines)), max(1, len(lines))),
    ]


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log weights; ``share`` is the share of label 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray
    share: float
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        if not len(self.means):
            return np.full(len(features), self.share)
        x = (features - self.centre) / self.scale
        density = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], to_pooled: float, to_identity: float) -> Discriminant:
    """Fit from each label's (count, sums, sums of products). Without both classes the score is a constant."""
    counts = {label: m[0] for label, m in moments.items() if m[0]}
    if set(counts) != {0, 1}:
        share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
        none = np.empty(0)
        return Discriminant(none, none, none, share, none, none)
    total = sum(counts.values())
    centre = sum(m[1] for m in moments.values()) / total
    spread = sum(m[2] for m in moments.values()) / total - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-6))
    means, covariances = [], []
    for label in (0, 1):
        n, sums, products = moments[label]
        mean = sums / n
        covariances.append((products / n - np.outer(mean, mean)) / np.outer(scale, scale))
        means.append((mean - centre) / scale)
    pooled = sum(counts[k] * covariances[k] for k in (0, 1)) / total
    factors, weights = [], []
    for label in (0, 1):
        shrunk = (1 - to_pooled) * covariances[label] + to_pooled * pooled
        shrunk = (1 - to_identity) * shrunk + to_identity * np.eye(len(centre))
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        weights.append(np.log(counts[label] / total) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights), counts[1] / total, centre, scale)


def class_moments(labelled: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products by label, added up per partition and then by Spark."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        for label, features in rows:
            x = np.array([1.0, *features])
            sums[label] = sums.get(label, 0) + np.outer(x, x)
        for label, total in sums.items():
            yield from ((label, i, float(v)) for i, v in enumerate(total.ravel()))

    parts = map_rows(labelled.select("label", "features"), run, "label int, at int, value double")
    found: dict[int, dict[int, float]] = {0: {}, 1: {}}
    for r in parts.groupBy("label", "at").agg(F.sum("value").alias("value")).collect():
        found[r.label][r.at] = r.value
    out = {}
    for label, values in found.items():
        if values:
            matrix = np.array([values[i] for i in range(len(values))]).reshape(int(len(values) ** 0.5), -1)
            out[label] = (int(matrix[0, 0]), matrix[0, 1:], matrix[1:, 1:])
    return out


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    to_pooled: float = 0.1,
    to_identity: float = 0.02,
) -> DataFrame:
    """``score`` (0 to 1, likelihood of label 1) of every document, from its text alone.

    ``learn_from`` is a condition on the id column that selects the labelled rows to learn from. A document
    labelled both ways counts as 0; null ids and other labels teach nothing. Null and empty texts are scored like
    any other; repeated rows each keep their row. Without both labels every score is the known share of label 1,
    or 0.5. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            yield key, text_features(text)

    kept = docs.select(F.col(id_col), F.col(text_col))
    table = saved(map_rows(kept, run, f"`{id_col}` {kind}, features array<double>"), "quality-features")
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).cast("int").alias("label"))
    model = fit_discriminant(class_moments(table.join(marks.where(learn_from), id_col)), to_pooled, to_identity)

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        block: list[tuple] = []

        def scored() -> Iterator[tuple]:
            if block:
                yield from zip([k for k, _ in block], model.scores(np.array([f for _, f in block])).tolist())

        for row in rows:
            block.append(row)
            if len(block) == 2000:
                yield from scored()
                block = []
        yield from scored()

    return map_rows(table, score, f"`{id_col}` {kind}, score double")
