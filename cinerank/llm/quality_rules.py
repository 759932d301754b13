"""Quality rules: plain text counts, and a calibrated classifier for the texts
that pass them.

The classifier is a logistic regression over hashed word and character n-grams,
fitted with per-bucket step sizes.  A fifth of the labelled sample is kept out
of the fit and maps its scores to probabilities, so the threshold is a
probability and keeps its meaning when the model is fitted anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank._shipping import ship_by_value
from cinerank.llm.ngrams import BUCKET_BITS, character_features, labelled_sample, sparse, word_features
from cinerank.llm.text import batched, shingles, texts, word_hashes

MAX_TRAINING_ROWS = 6_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.3

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


def counts(data: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in three-word
    windows that occur at least twice)."""
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.translate(None, _SPACE)]
    return (
        len(words), len(data.translate(None, _SPACE + _CONTINUATION)), symbols,
        len(lines) - len(set(lines)), _repeated_words(word_hashes(words)),
    )


def _repeated_words(hashes: np.ndarray) -> int:
    if len(hashes) < 4:
        return 0
    _, group, times = np.unique(shingles(hashes, 3), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[group] > 1)
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[repeated + k] = True
    return int(covered.sum())


def _features(data: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return sparse(np.concatenate([word_features(data, words), character_features(data)]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS, epochs: int = 4) -> np.ndarray:
    """Weights by bucket, then intercept, then the slope and shift that turn a
    score into a probability.  The fit is one task over at most `max_rows`
    labelled texts.  Without labels, or with a single class, everything passes."""

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for value, wanted in zip(batch.column(0), batch.column(1)):
                data = value.as_py().encode() if value.is_valid else b""
                rows.append((*_features(data, data.split()), wanted.as_py()))
        if len({wanted for *_, wanted in rows}) == 2:
            yield pa.RecordBatch.from_pydict({"model": [_train(rows, epochs).astype(np.float32).tobytes()]})

    rows = labelled_sample(docs, labels, label, max_rows).select("text", "label").mapInArrow(train, "model binary").collect()
    return np.frombuffer(rows[0].model, np.float32) if rows else np.append(np.zeros(2**BUCKET_BITS, np.float32), np.float32([0, 0, 35]))


def _train(rows: list[tuple], epochs: int) -> np.ndarray:
    weights, squares = np.zeros(2**BUCKET_BITS + 1), np.full(2**BUCKET_BITS + 1, 1e-6)
    fitted = [row for k, row in enumerate(rows) if k % 5]
    for _ in range(epochs):
        for at, values, wanted in fitted:
            error = _logistic(weights[at] @ values + weights[-1]) - wanted
            gradient = error * values + 1e-5 * weights[at]
            squares[at] += gradient**2
            weights[at] -= 0.3 * gradient / np.sqrt(squares[at])
            squares[-1] += error**2
            weights[-1] -= 0.3 * error / np.sqrt(squares[-1])
    held = rows[::5]
    scores = np.array([weights[at] @ values + weights[-1] for at, values, _ in held])
    return np.append(weights, calibrate(scores, np.array([wanted for *_, wanted in held])))


def calibrate(scores: np.ndarray, wanted: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slope and shift of the logistic function that maps scores to the chance
    of label 1 (Newton steps).  Targets are drawn in from 0 and 1 by the class
    sizes, which keeps the slope finite when the classes do not overlap."""
    ones, zeros = wanted.sum(), len(wanted) - wanted.sum()
    target = np.where(wanted == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    inputs, line = np.stack([scores, np.ones(len(scores))], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        chance = _logistic(inputs @ line)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs.T @ (chance - target) + 1e-3 * (line - [1.0, 0.0]))
        line = line - step / max(1.0, np.abs(step).max())
    return line


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _verdict(data: bytes, model: np.ndarray) -> tuple:
    words = data.split()
    found = counts(data, words)
    failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEATED_PERCENT * found[0]
    at, values = _features(data, words)
    chance = float(_logistic(model[-2] * (model[at] @ values + model[-3]) + model[-1]))
    return *found, failed, chance, not failed and chance >= MIN_PROBABILITY


def judge(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Counts and verdict of every row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, probability, kept.

    base_failed: fewer than 50 words, or more than half of them in repeated
    three-word windows.  kept: the counts pass and the probability of good
    quality is at least 0.3.  Null and empty texts have no words and fail;
    repeated rows are judged alike, each on its own."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [("base_failed", pa.bool_()), ("probability", pa.float64()), ("kept", pa.bool_())]
    )

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc_id, *_verdict(data, model)) for doc_id, data in texts(batches))
        yield from batched(rows, schema)

    columns = ", ".join(f"{name} long" for name in schema.names[:6])
    return docs.select("doc_id", "text").mapInArrow(judged, f"{columns}, base_failed boolean, probability double, kept boolean")


def keep_good(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The rows of `docs`, with all their columns, that `judge` keeps."""
    at = docs.columns.index("text")

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = texts([pa.RecordBatch.from_arrays([batch.column(at)] * 2, names=["id", "text"])])
            yield batch.filter(pa.array([_verdict(data, model)[-1] for _, data in rows], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


ship_by_value(__name__)
