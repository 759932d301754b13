"""Hashed n-gram features of a text, and the labelled sample that text
classifiers learn from.

Besides the words themselves two abstractions are hashed, since most words of a
corpus are rare: a word's form (its capitals, digits and punctuation without its
lower-case letters) and how often each word pair recurs within the text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.text import mix, shingles, word_hashes

BUCKET_BITS = 18
_CAPITALS, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_FORM = bytes.maketrans(_CAPITALS + _DIGITS, b"A" * 26 + b"0" * 10)
_PLAIN = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_RUN = re.compile(rb"A{2,}")
_KINDS = np.arange(1, 65, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)


def word_features(data: bytes, words: list[bytes]) -> np.ndarray:
    """Hashes of word unigrams and bigrams, word forms and recurrence marks."""
    hashes = word_hashes(words)
    pairs = shingles(hashes, 2)
    forms = word_hashes(_RUN.sub(b"AA", data.translate(_FORM, _PLAIN)).split())
    _, group, times = np.unique(pairs, return_inverse=True, return_counts=True)
    recurrence = np.minimum(np.log2(times[group]).astype(np.int64), 15) if len(pairs) else np.zeros(0, np.int64)
    return np.concatenate([hashes, pairs, mix(forms + _KINDS[0]), mix(_KINDS[recurrence + 1])])


def character_features(data: bytes, sizes: tuple[int, ...] = (3, 5)) -> np.ndarray:
    """Hashes of the runs of `size` bytes, for each size."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint64)
    runs = []
    for size in sizes:
        joined = np.zeros(max(0, len(codes) - size + 1), np.uint64)
        for k in range(size):
            joined |= codes[k : k + len(joined)] << np.uint64(8 * k)
        runs.append(mix(joined + _KINDS[32 + size]))
    return np.concatenate(runs)


def sparse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values): damped counts of the hashes by bucket, scaled to
    length one.  Without hashes both are empty."""
    buckets, counts = np.unique((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), return_counts=True)
    values = np.log1p(counts).astype(np.float32)
    return buckets, values / np.sqrt(max(float(values @ values), 1e-9), dtype=np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most `max_rows` labelled documents, chosen by
    a hash of the id and held in one partition in that order, so every run
    learns from the same rows in the same order.  Rows without id or label are
    passed over; of repeated ids the smallest label counts."""
    order = F.xxhash64("doc_id")
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
        .groupBy("doc_id").agg(F.min("label").alias("label"))
        .orderBy(order, "doc_id").limit(max_rows)
    )
    # The chosen rows are bounded by max_rows, so they fit a broadcast.
    return (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .repartition(1).sortWithinPartitions(order, "doc_id", "text")
    )


ship_by_value(__name__)
