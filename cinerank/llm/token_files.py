"""Token files: ids in a canonical Huffman code whose lengths have an upper limit.

The code is built from the counts of all ids.  A file row is one document: an
independent block of bits with the bit offset of every 512th id, so blocks, and
runs within a long block, decode side by side from one table.  Folders hold

    blocks/  Parquet in ascending doc_id order: part, doc_id, start, n_ids, bits, checkpoints
    code/    Parquet: id, length; with lengths alone the canonical code is known

`part` numbers the ranges of doc_id that the blocks were written in, and `start`
counts the ids before a block within its part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.text import chunks, texts

MAX_BITS = 16  # the longest code; a decoding table has 2**16 entries
_RUN = 512  # ids from one checkpoint to the next
_COLUMNS = "part int, doc_id long, start long, n_ids long, bits binary, checkpoints binary"
_BLOCK = pa.schema([
    ("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
    ("n_ids", pa.int64()), ("bits", pa.binary()), ("checkpoints", pa.binary()),
])


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents, by id.  Tasks send one row
    for each id they have met, so what arrives is bounded by the vocabulary."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, data in texts(batches):
            found = np.bincount(np.frombuffer(data, "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    rows = tokens.select("doc_id", "ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row.id for row in rows), default=-1) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """The lengths, none over `limit`, that give the shortest total: in every
    round the two lightest packages join, and each package that the final
    selection needs adds a bit to the ids within it.  Ids never seen get 0."""
    lengths = np.zeros(len(counts), np.uint8)
    seen = np.flatnonzero(counts)
    if len(seen) > 1 << limit:
        raise ValueError(f"{len(seen)} ids do not fit codes of {limit} bits")
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    seen = seen[np.argsort(counts[seen], kind="stable")]
    leaves, packages, rounds = counts[seen], np.zeros(0, np.int64), []
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        rounds.append(order < len(leaves))
        weights = weights[order][: len(order) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    needed = 2 * len(seen) - 2
    for is_leaf in reversed(rounds):
        chosen = int(is_leaf[:needed].sum())
        lengths[seen[:chosen]] += 1
        needed = 2 * (needed - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), each the next number of its length."""
    codes, code, last = np.zeros(len(lengths), np.uint32), 0, 0
    for symbol in np.lexsort((np.arange(len(lengths)), lengths)):
        if length := int(lengths[symbol]):
            code <<= length - last
            codes[symbol], last = code, length
            code += 1
    return codes


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(bits, bit offset of every 512th id).  Two bytes follow the last bit's, so that
    a reader may always look at three."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(ends[-1]) if len(ends) else 0
    shifted = codes[ids].astype(np.int64) << (24 - (starts & 7) - sizes)
    out = np.zeros((total + 7) // 8 + 2, np.float64)
    for k in range(3):  # codes share no bits, so adding their bytes joins them
        part = np.bincount((starts >> 3) + k, weights=(shifted >> (16 - 8 * k)) & 255, minlength=len(out))
        out += part[: len(out)]
    return out.astype(np.uint8).tobytes(), starts[::_RUN].astype("<u8")


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, length) for every value of the next 16 bits."""
    symbols, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.zeros(1 << MAX_BITS, np.int64)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (MAX_BITS - lengths[used].astype(np.int64))
    filled = int(spans.sum())
    symbols[:filled], sizes[:filled] = np.repeat(used, spans), np.repeat(lengths[used], spans)
    return symbols, sizes


def decode(blocks: list[tuple[bytes, np.ndarray, int]], table: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Ids of each (bits, checkpoints, number of ids).  All runs advance
    together, one id a step."""
    symbols, sizes = table
    data = np.frombuffer(b"".join(bits for bits, _, _ in blocks), np.uint8).astype(np.uint32)
    firsts = np.cumsum([0] + [len(bits) for bits, _, _ in blocks])
    at = np.concatenate([8 * first + checkpoints.astype(np.int64) for first, (_, checkpoints, _) in zip(firsts, blocks)])
    counts = np.concatenate([np.minimum(_RUN, n - _RUN * np.arange(len(checkpoints))) for _, checkpoints, n in blocks])
    order = np.argsort(-counts, kind="stable")  # runs that end early drop off the end
    at, active = at[order], np.searchsorted(-counts[order], -np.arange(_RUN), side="left")
    out = np.zeros((len(at), _RUN), np.uint32)
    for step in range(int(counts.max(initial=0))):
        n = active[step]
        position = at[:n]
        byte = position >> 3
        window = (data[byte] << 16) | (data[byte + 1] << 8) | data[byte + 2]
        value = (window >> (8 - (position & 7)).astype(np.uint32)) & 0xFFFF
        out[:n, step] = symbols[value]
        at[:n] = position + sizes[value]
    rows = np.empty_like(out)
    rows[order] = out
    ids = rows[np.arange(_RUN) < counts[:, None]]
    return np.split(ids, np.cumsum([n for _, _, n in blocks])[:-1])


def write(tokens: DataFrame, folder: str) -> None:
    """Write (doc_id, ids) as token files.  `tokens` is read twice, so hand in a
    stored table.  Repeated doc_ids stay separate blocks beside each other;
    rows with a null doc_id come first.  An empty table gives empty files."""
    spark = tokens.sparkSession
    lengths = code_lengths(count_ids(tokens))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(k), int(lengths[k])) for k in used], "id long, length int").coalesce(1).write.parquet(f"{folder}/code")
    kept = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    bounds = np.unique(tokens.approxQuantile("doc_id", shares, 0.1 / parts) if shares else [])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(texts(batches)):
            rows = []
            for doc_id, data in chunk:
                ids = np.frombuffer(data, "<u4")
                part = 0 if doc_id is None else int(np.searchsorted(bounds, doc_id, side="right"))
                bits, checkpoints = encode(ids, *kept.value)
                rows.append((part, doc_id, 0, len(ids), bits, checkpoints.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _BLOCK)], schema=_BLOCK)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0  # a task holds one part in order
        for batch in batches:
            sizes = batch.column("n_ids").to_numpy()
            starts = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield batch.set_column(2, _BLOCK.field(2), pa.array(starts))

    (
        tokens.select("doc_id", "ids").mapInArrow(encoded, _COLUMNS)
        .repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("doc_id")
        .mapInArrow(placed, _COLUMNS)
        .write.option("compression", "none").parquet(f"{folder}/blocks")
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids): every document's ids, and the number of ids of all
    documents before it."""
    code = spark.read.parquet(f"{folder}/code").collect()  # at most 2**16 rows
    lengths = np.zeros(max((row.id for row in code), default=-1) + 1, np.uint8)
    for row in code:
        lengths[row.id] = row.length
    kept = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())  # one row for each part
    before = dict(zip([row.part for row in sizes], accumulate([row.n for row in sizes], initial=0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(kept.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256).to_pydict()
                found = decode([
                    (bits, np.frombuffer(checkpoints, "<u8"), n)
                    for bits, checkpoints, n in zip(rows["bits"], rows["checkpoints"], rows["n_ids"])
                ], table)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows["doc_id"], pa.int64()),
                    pa.array([before[part] + start for part, start in zip(rows["part"], rows["start"])], pa.int64()),
                    pa.array([ids.astype("<u4").tobytes() for ids in found], pa.binary()),
                ], schema=schema)

    return blocks.mapInArrow(decoded, "doc_id long, start long, ids binary")


ship_by_value(__name__)
