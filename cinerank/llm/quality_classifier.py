"""Quality scores from a logistic regression over hashed word n-grams.

The model learns online with follow-the-regularised-leader updates: every
bucket keeps its own step size, and buckets without evidence stay at exactly
zero.  A score is the logistic function of one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank._shipping import ship_by_value
from cinerank.llm.ngrams import BUCKET_BITS, labelled_sample, sparse, word_features
from cinerank.llm.text import batched, texts

# Labelled rows the model learns from at most; more do not change it noticeably.
MAX_TRAINING_ROWS = 10_000


class FollowTheLeader:
    """Online logistic regression: z gathers the gradients less the pull of the
    weights so far, n their squares; the weights follow from both."""

    def __init__(self, alpha: float = 5.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(2**BUCKET_BITS + 1)  # the last bucket is the intercept
        self.n = np.zeros(2**BUCKET_BITS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (logistic(weights @ values) - label) * values
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - step * weights
        self.n[at] += gradient**2


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def _features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    at, values = sparse(word_features(data, data.split()))
    return np.append(at, 2**BUCKET_BITS).astype(np.int64), np.append(values, 1.0)


def fit(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS, epochs: int = 4) -> np.ndarray:
    """Weights by bucket, learnt from the labelled documents in one task of at
    most `max_rows` texts.  Without labelled rows every weight is zero."""

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*_features(value.as_py().encode() if value.is_valid else b""), label.as_py())
                for batch in batches for value, label in zip(batch.column(0), batch.column(1))]
        model = FollowTheLeader()
        for _ in range(epochs):
            for row in rows:
                model.learn(*row)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})

    rows = labelled_sample(docs, labels, label, max_rows).select("text", "label").mapInArrow(train, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros(2**BUCKET_BITS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every row.

    score is between 0 and 1, higher where label 1 is likelier; predicted is 1
    from `threshold` on.  Empty and null texts get the intercept's score, and
    repeated rows are scored alike, each on its own."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32())])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, data in texts(batches):
                at, values = _features(data)
                chance = logistic(float(weights[at] @ values))
                yield doc_id, chance, int(chance >= threshold)

        yield from batched(rows(), schema)

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, predicted int")


ship_by_value(__name__)
