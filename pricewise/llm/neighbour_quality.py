"""Quality scores by a vote of the most similar labelled documents.

A text is counted as pairs of neighbouring character classes and repeated
words. A singular value decomposition of the labelled sample turns counts into
latent vectors; every document is compared by cosine with all labelled ones,
in blocks, and the nearest vote with the weight of their similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.samples import held_out, labelled_sample

#: Classes: small letters one by one, capitals, digits, bytes of other letters, and each ASCII mark or space.
_MARKS = [c for c in range(128) if not chr(c).isalnum()]
_CLASS = np.full(256, 28, dtype=np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(26)
_CLASS[ord("A") : ord("Z") + 1] = 26
_CLASS[ord("0") : ord("9") + 1] = 27
_CLASS[_MARKS] = 29 + np.minimum(np.arange(len(_MARKS)), 64)
CLASSES = int(_CLASS.max()) + 1
#: After the pairs of classes: words that repeat the one before, and words seen before in the text.
TERMS = CLASSES * CLASSES + 2


def term_counts(text: str | None) -> np.ndarray:
    """Occurrences of each term in the whole text."""
    classes = _CLASS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    counts = np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=TERMS)
    words = (text or "").split()
    counts[-2] = sum(map(str.__eq__, words, words[1:]))
    counts[-1] = len(words) - len(set(words))
    return counts


@dataclass
class Neighbours:
    """Labelled documents as unit vectors, and how to bring others into their space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        length = np.maximum(counts.sum(1, keepdims=True), 1)
        x = np.sqrt(counts / length) * self.weights
        latent = x @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest, by weight; without any label, 0.5.

        Of neighbours equally near as the last that votes, any may be the one.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.place(counts) @ self.vectors.T
        k = min(self.nearest, len(self.labels))
        best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.exp(20 * (np.take_along_axis(cosine, best, 1) - 1)) + 1e-12
        return (weight * self.labels[best]).sum(1) / weight.sum(1)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, nearest: int = 15) -> Neighbours:
    """Latent vectors of a labelled sample, by a randomised decomposition with a fixed seed."""
    seen = (counts > 0).sum(0)
    weights = np.where(seen > 0, np.log((1 + len(counts)) / (1 + seen)) + 1, 0).astype(np.float32)
    model = Neighbours(weights, np.zeros((counts.shape[1], 1), np.float32), np.zeros((0, 1), np.float32), labels, nearest)
    if len(counts):
        x = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * weights
        basis = np.random.default_rng(7).standard_normal((x.shape[1], dimensions + 8)).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(x.T @ (x @ basis))[0]
        _, _, turn = np.linalg.svd(x @ basis, full_matrices=False)
        model.axes = (basis @ turn.T)[:, :dimensions].astype(np.float32)
        model.vectors = model.place(counts)
    return model


def vote(text: Column, model: Neighbours, block: int = 256) -> Column:
    """The quality score of ``text``, from 0 to 1. Null texts are scored as empty ones."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.vote(np.array([term_counts(t) for t in texts[i : i + block]], dtype=np.float32))
                     for i in range(0, len(texts), block)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64").clip(0, 1)

    return scored(text)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, good: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    At most ``sample`` labelled documents that are not held out are neighbours.
    Only texts are compared. Repeated rows score alike; other columns of
    ``docs`` are neither read nor returned.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(term_counts(t).astype("<i4").tobytes(), 1) for t in texts], dtype="object")

    known = labelled_sample(docs, labels.filter(~held_out("doc_id", 4, 2)), "quality", sample)
    rows = sorted(known.select("doc_id", "quality", packed("text").alias("counts")).collect())
    counts = np.zeros((len(rows), TERMS), dtype=np.float32)
    for row, r in zip(counts, rows):
        row[:] = np.frombuffer(zlib.decompress(r.counts), dtype="<i4")
    model = fit(counts, np.array([r.quality for r in rows], dtype=np.float32))
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), vote(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good).cast("int"))
