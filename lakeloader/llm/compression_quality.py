"""Text quality from compression: which dictionary makes a text smaller?

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text is compressed in blocks with each; blocks keep the
dictionaries relevant for texts of any length. The difference of the two sizes
over their sum, and the size against the text's own length, go through a
logistic calibration and give a score between 0 and 1.

Null and empty texts have no evidence: their score is the calibrated score of
a text on which both dictionaries agree. Texts of any length are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.fitting import fit_logistic
from lakeloader.llm.frames import add_text_columns, held_out, labelled_sample, read_table

BLOCK = 4096
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
KEEP_SCORE = 0.3


def blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def build_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary trained on blocks of ``texts``; where they are too few to
    train on, their own bytes serve as raw dictionary content."""
    parts = [b for t in texts for b in blocks(t) if len(b) >= 32]
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(parts)[-size:]


def _compressor(content: bytes):
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL)
    d = zstandard.ZstdCompressionDict(content)
    d.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=d)


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)
    means: tuple[float, ...] = (0.0, 0.0)
    scales: tuple[float, ...] = (1.0, 1.0)

    def features(self):
        """A function from a text to (size difference, compressed share)."""
        good, bad = _compressor(self.good), _compressor(self.bad)

        def of(text: str | None) -> tuple[float, float]:
            parts = blocks(text or "")
            if not parts:
                return 0.0, self.means[1]
            g = sum(len(good.compress(p)) for p in parts)
            b = sum(len(bad.compress(p)) for p in parts)
            return (b - g) / (b + g), (b + g) / 2 / sum(map(len, parts))

        return of

    def score(self, x: np.ndarray) -> np.ndarray:
        z = (x - np.array(self.means)) / np.array(self.scales)
        return 1 / (1 + np.exp(-np.clip(z @ np.array(self.weights[1:]) + self.weights[0], -30, 30)))


def fit(samples: list[tuple[str, int]]) -> CompressionModel:
    """A model from (text, label) pairs: even ones build the dictionaries, odd
    ones calibrate, so the calibration sees sizes as they are on unseen text."""
    build, tune = samples[::2], samples[1::2]
    model = CompressionModel(
        build_dictionary([t for t, y in build if y == 1]), build_dictionary([t for t, y in build if y == 0])
    )
    if not tune:
        return model
    of = model.features()
    x = np.array([of(t) for t, _ in tune])
    y = np.array([float(v) for _, v in tune])
    model.means = tuple(x.mean(axis=0))
    model.scales = tuple(x.std(axis=0) + 1e-9)
    z = (x - np.array(model.means)) / np.array(model.scales)
    model.weights = tuple(fit_logistic(z, y))
    return model


def score_documents(docs: DataFrame, model: CompressionModel, score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score for every row."""

    def make():
        of = model.features()
        return lambda texts: [model.score(np.array([of(t) for t in texts]).reshape(-1, 2)).tolist()]

    return add_text_columns(docs, make, [(score_col, "double", pa.float64())])


def fit_on_tables(spark: SparkSession, source_dir: str, per_class: int = 1500) -> CompressionModel:
    """Fit on at most ``per_class`` labelled documents of each class, held-out ones left out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    return fit(sorted(labelled_sample(docs, labels, "quality", per_class)))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and keep decision (1: keep) of every document."""
    model = fit_on_tables(spark, source_dir)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text the classifier doesn't reject."""
    scored = score_documents(docs, fit_on_tables(spark, source_dir), "__quality_score")
    return scored.where(F.col("__quality_score") >= KEEP_SCORE).select(*docs.columns)
