"""Severity of toxic language by cumulative-link ordinal regression.

Grades 0, 1, ..., K are ordered. One weight per word is shared by all
thresholds: P(grade > k) = sigmoid(x.w - b_k) with b_0 <= b_1 <= ...; the
expected severity is the sum of these probabilities. Features are the distinct
words of a text, so a long text is not excused by its length. Null and empty
texts have no words and get the severity of a text without known words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import add_text_columns, labelled_sample, read_table

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 500


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def associated_words(texts: list[set[str]], toxic: np.ndarray, most: int = FEATURES) -> dict[str, int]:
    """The words whose presence says most about the label (chi-square above
    what chance gives to the best of as many words), as feature numbers."""
    n1, n = float(toxic.sum()), float(len(texts))
    seen, hit = Counter(), Counter()
    for t, y in zip(texts, toxic):
        seen.update(t)
        if y:
            hit.update(t)
    scores = {}
    for w, k in seen.items():
        expected = k * n1 / n
        if k >= 3 and 0 < expected < k:
            scores[w] = (hit[w] - expected) ** 2 / (expected * (1 - n1 / n) * (1 - k / n + 1e-9))
    floor = 2 * np.log(max(len(scores), 2))
    best = sorted((w for w in scores if scores[w] > floor), key=lambda w: (-scores[w], w))[:most]
    return {w: i for i, w in enumerate(best)}


@dataclass
class OrdinalModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        x = sum(self.weights.get(w, 0.0) for w in words(text))
        return float(sum(1 / (1 + np.exp(np.clip(b - x, -30, 30))) for b in self.thresholds))


def fit_ordinal(texts: list[str], grades: list[int], ridge: float = 0.1, steps: int = 600) -> OrdinalModel:
    """Fit by accelerated gradient descent on the cumulative log loss."""
    sets, y = [words(t) for t in texts], np.array(grades, dtype=int)
    top = int(y.max(initial=0))
    if top == 0 or (y > 0).all():
        return OrdinalModel({}, (20.0,) if top == 0 else (-20.0,) * top)
    vocabulary = associated_words(sets, y > 0)
    x = np.zeros((len(sets), len(vocabulary)))
    for i, s in enumerate(sets):
        x[i, [vocabulary[w] for w in s if w in vocabulary]] = 1
    above = np.stack([y > k for k in range(top)], axis=1).astype(float)
    w, b = np.zeros(x.shape[1]), np.linspace(1, 2, top)
    curvature = 0.25 * top * (np.square(np.linalg.norm(x, 2)) if x.size else 0) + ridge + 0.25 * len(y)
    w0, b0 = w.copy(), b.copy()
    for step in range(steps):
        pull = step / (step + 3)
        wm, bm = w + pull * (w - w0), b + pull * (b - b0)
        error = above - 1 / (1 + np.exp(-np.clip((x @ wm)[:, None] - bm, -30, 30)))
        w0, b0 = w, b
        w = wm + (x.T @ error.sum(axis=1) - ridge * wm) / curvature
        b = np.maximum.accumulate(bm - error.sum(axis=0) / curvature)
    return OrdinalModel({v: float(w[i]) for v, i in vocabulary.items()}, tuple(b))


def grade(samples: list[tuple[str, int]]) -> list[int]:
    """Severity grades from yes/no labels: 0 for texts not labelled toxic, 1
    for toxic ones, 2 for those with more toxic words than the middle one."""
    sets, toxic = [words(t) for t, _ in samples], np.array([y for _, y in samples], dtype=bool)
    if not toxic.any():
        return [0] * len(samples)
    known = set(associated_words(sets, toxic, most=50))
    counts = np.array([len(s & known) for s in sets])
    middle = np.median(counts[toxic])
    return [int(t) + int(t and c > middle) for t, c in zip(toxic, counts)]


def score_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade) for every row."""
    return add_text_columns(
        docs, lambda: lambda texts: [[model.severity(t) for t in texts]], [("severity", "double", pa.float64())]
    )


def toxicity_severity(spark: SparkSession, source_dir: str, per_class: int = 3000) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic
    (a grade of at least 1 is likelier than not). Fitted on at most
    ``per_class`` labelled documents of each class, held-out ones left out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    samples = sorted(labelled_sample(docs, labels, "toxic", per_class))
    model = fit_ordinal([t for t, _ in samples], grade(samples))
    likely = sum(1 / (1 + np.exp(np.clip(b - model.thresholds[0], -30, 30))) for b in model.thresholds)
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= float(likely)).alias("toxic"))
