"""Packing of examples into training sequences under several limits at once.

An example is a run of token ids whose last `n_loss` ids bear loss (an answer
after its prompt; all of them for plain text).  A sequence has room for so many
tokens, segments and loss-bearing tokens.  The next example to go in is the one
whose needs point most nearly where the room is: the largest dot product of
both, each as a share of the limits.  When no example fits whole, one is cut, so
sequences are full unless the limit on segments or loss closes them early.

Each task packs the rows it reads on its own, holding a bounded pool of waiting
examples.  What is left at its end goes into sequences of exactly a power of two
tokens, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cinerank._shipping import ship_by_value

_POOL = 512  # examples that wait to be placed


class Pool:
    """Waiting examples: how much of each is placed, and what is left of it."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.examples: list[tuple | None] = [None] * _POOL
        self.start, self.left, self.loss = (np.zeros(_POOL, np.int64) for _ in range(3))
        self.free = list(range(_POOL))

    def add(self, doc_id, ids: np.ndarray, n_loss: int) -> None:
        k = self.free.pop()
        self.examples[k] = (doc_id, ids)
        self.start[k], self.left[k], self.loss[k] = 0, len(ids), n_loss

    def fill(self, size: int) -> Iterator[tuple]:
        """The pieces of one sequence of `size` tokens: (doc_id, start, ids,
        tokens in the example, offset in the sequence)."""
        room = np.array([size, *self.limits[1:]], np.int64)
        while room.min() > 0 and self.left.any():
            fits = (self.left > 0) & (self.left <= room[0]) & (self.loss <= room[2])
            over = self.left > self.limits[0]
            if (room[0] == size and over.any()) or not fits.any():
                fits = over if over.any() else self.left > 0
            needs = np.minimum(self.left, room[0]) * (room[0] / self.limits[0] ** 2) + np.minimum(self.loss, room[2]) * (room[2] / self.limits[2] ** 2)
            k = int(np.where(fits, needs, -1.0).argmax())
            plain = self.left[k] - self.loss[k]  # ids before the first that bears loss
            length = int(min(self.left[k], room[0], plain + room[2]))
            bearing = max(0, length - int(plain))
            doc_id, ids = self.examples[k]
            start = int(self.start[k])
            yield doc_id, start, ids[start : start + length], len(ids), size - int(room[0])
            self.start[k] += length
            self.left[k] -= length
            self.loss[k] -= bearing
            room -= [length, 1, bearing]
            if not self.left[k]:
                self.examples[k] = None
                self.free.append(k)


def pack(examples: DataFrame, max_tokens: int = 4096, max_segments: int = 256, max_loss: int = 4096) -> DataFrame:
    """Pieces of the examples (doc_id, ids, n_loss) by sequence: doc_id, start,
    ids, doc_tokens, sequence_id, offset.

    ids are little-endian unsigned 32-bit integers, as `tokens.tokenize` makes
    them.  Every id lies in exactly one piece.  An example without ids has no
    piece; a null n_loss counts as all ids, others are held between 0 and their
    number; repeated rows are packed each on their own.  A task that is run
    again packs alike when it reads its rows in the same order, as from files.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = Pool(max_tokens, max_segments, max_loss)
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple] = []

        def place(size: int) -> None:
            nonlocal sequence
            held.extend((doc_id, start, ids.tobytes(), n, sequence, offset) for doc_id, start, ids, n, offset in pool.fill(size))
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*held), schema)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for doc_id, value, n_loss in zip(*batch.columns):
                ids = np.frombuffer(value.as_buffer(), "<u4") if value.is_valid else np.zeros(0, "<u4")
                if len(ids):
                    wanted = n_loss.as_py() if n_loss.is_valid else len(ids)
                    pool.add(doc_id.as_py(), ids.copy(), min(max(wanted, 0), len(ids)))
                while not pool.free:
                    place(max_tokens)
                if len(held) >= 1024:
                    yield flush()
        while left := int(pool.left.sum()):
            place(max_tokens if left >= max_tokens else 1 << (left.bit_length() - 1))
            if len(held) >= 1024:
                yield flush()
        if held:
            yield flush()

    columns = examples.select("doc_id", "ids", F.col("n_loss").cast("long"))
    return columns.mapInArrow(packed, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


ship_by_value(__name__)
