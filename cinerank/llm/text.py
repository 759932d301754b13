"""Words, hashes and Arrow rows shared by the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is how `bytes.split` cuts.  Hashes are unsigned
64-bit numbers, so equal words always agree and different ones practically
never do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from cinerank._shipping import ship_by_value

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = 4 << 20


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words; a shorter text is one shingle,
    and a text without words has none."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    joined = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        joined = joined * _STEP + hashes[k : k + len(joined)]
    return mix(joined + np.uint64(size))


def smallest_in_stretches(hashes: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, first, last): the places that hold the smallest hash of any stretch
    of `stretch` hashes, and the starts of the stretches they are smallest in.
    Hashes are compared by their upper halves, the earlier place first."""
    n = len(hashes) - stretch + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3
    low = np.uint64((1 << 32) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= stretch:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[stretch - width : stretch - width + n])
    place = (least & low).astype(np.int64)
    edges = np.flatnonzero(np.diff(place)) + 1
    first = np.append(0, edges)
    return place[first], first, np.append(edges, n) - 1


def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, UTF-8 bytes) of rows whose first two columns are an id and a text
    or binary value; null texts are empty."""
    for batch in batches:
        ids, values = batch.column(0), batch.column(1)
        for k in range(batch.num_rows):
            value = values[k].as_buffer() if values[k].is_valid else b""
            yield ids[k].as_py(), bytes(value)


def batched(rows: Iterable[tuple], schema: pa.Schema, limit: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows gathered into Arrow batches of at most `limit` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= limit:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows in lists of about 4 MB, judged by their second column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def compressed(docs: DataFrame) -> DataFrame:
    """(doc_id, data): texts compressed with zstd for the way through a shuffle."""
    schema = pa.schema([("doc_id", pa.int64()), ("data", pa.binary())])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for chunk in chunks(texts(batches)):
            yield pa.RecordBatch.from_arrays([
                pa.array([doc_id for doc_id, _ in chunk], pa.int64()), pa.array([pack.compress(data) for _, data in chunk], pa.binary())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(packed, "doc_id long, data binary")


ship_by_value(__name__)
