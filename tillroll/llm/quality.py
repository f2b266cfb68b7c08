"""Text quality by supervised subword embeddings.

A document is the average of the vectors of its words, of its pairs of neighbouring
words and of its character runs of three to five bytes, all found by hashing. A
softmax over the average gives the probability of each label. Vectors and softmax are
learned together by stochastic gradient descent in numpy, on a bounded sample.

A pair is hashed by the difference of its words' hashes, so that all immediate
repetitions share one vector. Since the output is linear in the average, scoring
needs one number for each hash: what its vector adds to the label's logit.
Null texts count as empty; an empty text has the average of no vectors, zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size, sample

TRAINING_DOCS = 6_000  # labelled documents that a classifier is learned from, about
BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 12
RATE = 0.5
RUNS = (3, 4, 5)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(64 - 16)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, MULTIPLIER | np.uint64(1), np.uint64))


POWERS = _powers(64)


def features(text: str | None) -> np.ndarray:
    """The hashed words, word pairs and character runs of a text, repeats included."""
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8).astype(np.uint64)
    out = []
    for n in RUNS:
        if len(data) >= n:
            size = len(data) - n + 1
            out.append(sum(data[i : i + size] * POWERS[i + n] for i in range(n)))
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.nonzero(~blank[1:] & blank[:-1])[0] + 1
    if len(starts):
        place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
        words = np.add.reduceat(np.where(blank, np.uint64(0), data + np.uint64(1)) * POWERS[place % len(POWERS)], starts)
        out += [words, (words[1:] - words[:-1]) * POWERS[9] + np.uint64(1)]
    hashes = np.concatenate(out) if out else np.zeros(0, np.uint64)
    return ((hashes ^ (hashes >> np.uint64(29))) * MULTIPLIER >> SHIFT).astype(np.int64)


@dataclass
class QualityModel:
    """``effect``: what each hashed feature adds to the logit of label 1; ``bias``: the logit of an empty text."""

    effect: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text)
        logit = self.bias + (float(self.effect[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-logit)))


def train(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit vectors and softmax by stochastic gradient descent, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    docs = [np.unique(features(t), return_counts=True) for t in texts]
    steps, total = 0, max(1, EPOCHS * len(docs))
    for _ in range(EPOCHS):
        for i in rng.permutation(len(docs)):
            rate = RATE * (1 - steps / total)
            steps += 1
            found, counts = docs[i]
            share = counts / max(1, counts.sum())
            average = share @ vectors[found]
            logits = average @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            step = output @ error
            output -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            vectors[found] -= rate * len(found) ** 0.5 * share[:, None] * step
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Learn from the ``text`` and the label ``quality`` (1 or 0) of ``docs``; rows without text or label teach nothing.

    Above ``training_docs`` rows, a sample of about that size is used. It is fitted in one place.
    """
    rows = docs.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).filter("quality is not null")
    rows = sample(rows, training_docs).orderBy(F.xxhash64("text"), "text", "quality").toPandas()
    return train(rows["text"].tolist(), rows["quality"].to_numpy(int))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with the ``score`` (0 to 1) of its whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            found = [model.score(t) for t in batch[0].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.float64())], [*keep, "score"])

    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    return rows.mapInArrow(score, docs.select(*keep).schema.add("score", "double"))
