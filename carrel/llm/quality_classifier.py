"""Classify text quality with a regularised quadratic discriminant.

Each class is a normal distribution over transformed document statistics. Its
mean and covariance come from sums over all labelled documents, which Spark
adds up; no example leaves the executors. The covariance is shrunk towards
its diagonal, so that few examples still give a sound inverse, and a text's
score is the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.statistics import COUNTS, FEATURES, count_form, form_features
from carrel.llm.storage import stored


@dataclass(frozen=True)
class Gaussian:
    """A class's distribution; ``factor`` is the Cholesky factor of its precision matrix."""

    mean: np.ndarray
    factor: np.ndarray
    log_scale: float

    @classmethod
    def fit(cls, n: float, sums: np.ndarray, products: np.ndarray, prior: np.ndarray, shrink: float) -> Gaussian:
        mean = sums / n
        spread = products / n - np.outer(mean, mean)
        # A few pseudo-examples spread like the whole corpus keep a constant statistic from dividing by zero.
        diagonal = (np.diag(np.diag(spread)) * n + np.diag(prior) * 5) / (n + 5)
        covariance = (1 - shrink) * spread * n / (n + 5) + shrink * diagonal + np.diag(prior) * (5 / (n + 5) + 1e-3)
        factor = np.linalg.cholesky(np.linalg.inv(covariance))
        return cls(mean, factor, float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * (((x - self.mean) @ self.factor) ** 2).sum(axis=1)


def classify_quality(docs: DataFrame, labels: DataFrame, shrink: float = 0.1) -> DataFrame:
    """Score every whole text of ``docs (doc_id, text)`` for quality: doc_id and score.

    ``labels (doc_id, quality)`` holds the examples, all of which are used.
    The score estimates the probability of quality 1. Null texts are empty,
    and scored as such. Null labels and labels without a document teach
    nothing; if a class has no example, every score is the other class's share
    (0.5 without any). Repeated or null doc_ids are rows of their own; other
    columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = count_form(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = form_features({c: batch[c].to_numpy() for c in COUNTS})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, x.T)], ["doc_id", *FEATURES])

    rows = stored(counted.mapInArrow(features, f"doc_id {id_type}, " + ", ".join(f"{f} double" for f in FEATURES)),
                  "features")
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = {row["quality"]: row for row in (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").join(rows, "doc_id").groupBy("quality")
        .agg(F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FEATURES),
             *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs)).collect())}
    classes, n = _fit(sums, pairs, shrink), {k: sums[k]["n"] if k in sums else 0 for k in (0, 1)}
    share = (n[1] + 1) / (n[0] + n[1] + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[f].to_numpy() for f in FEATURES])
            odds = np.full(len(x), np.log(share / (1 - share)))
            if classes:
                odds += classes[1].log_density(x) - classes[0].log_density(x)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {id_type}, score double")


def _fit(sums: dict, pairs: list[tuple[str, str]], shrink: float) -> dict[int, Gaussian] | None:
    if set(sums) != {0, 1}:
        return None
    at = {f: i for i, f in enumerate(FEATURES)}
    parts = {}
    for label, row in sums.items():
        products = np.zeros((len(FEATURES),) * 2)
        for a, b in pairs:
            products[at[a], at[b]] = products[at[b], at[a]] = row[f"{a}*{b}"]
        parts[label] = (row["n"], np.array([row[f] for f in FEATURES]), products)
    n, total, squares = (sum(p[i] for p in parts.values()) for i in range(3))
    prior = np.maximum(np.diag(squares) / n - (total / n) ** 2, 1e-6)
    return {label: Gaussian.fit(*p, prior, shrink) for label, p in parts.items()}
