"""Removal of byte strings that occur more than once in a corpus.

Texts are parsed as in prefix-free parsing: a rolling hash places triggers, and
the strings around them are the phrases of a dictionary.  Sorting the corpus by
phrase brings equal strings together, as a suffix array would, without ever
ordering all suffixes:

1. Every window of the looked-for length belongs to one trigger.  Sorted by the
   bytes that all windows of a trigger share, and then by all bytes they reach,
   neighbours that agree on all of them repeat as a whole.
2. Where only the shared bytes agree, a repeat begins or ends; there each window
   is sorted by its own bytes.

Strings are compared by 64-bit hashes.  Groups of equal ones pass through Spark's
window functions, which spill, and never meet in a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.byte_windows import Hashed, Powers, anchors
from cinerank.llm.components import stored
from cinerank.llm.text import batched, chunks, compressed, texts

_SPAN = np.dtype([("doc", "<i8"), ("first", "<i4"), ("last", "<i4")])
_FOUND = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("whole", pa.bool_())])
_FOUND_COLUMNS = "doc_id long, first int, last int, whole boolean"


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """(shared, reached, spans): hashes of a trigger's bytes, and the windows
    that have them: (document, first start, last start).  Equal ones that a task
    meets close together travel as one row."""
    lead = window // 2
    schema = pa.schema([("shared", pa.int64()), ("reached", pa.int64()), ("spans", pa.binary())])

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for chunk in chunks(texts(batches)):
            keys, spans = [], []
            for doc_id, data in chunk:
                if doc_id is None or len(data) < window:
                    continue
                at, first, last = anchors(data, window, lead)
                hashed = Hashed(data, powers)
                keys.append(np.stack([
                    hashed.ranges(at, at + window - lead + 1),
                    hashed.ranges(np.maximum(first - 1, 0), np.minimum(last + window + 1, len(data))),
                ]))
                span = np.empty(len(at), _SPAN)
                span["doc"], span["first"], span["last"] = doc_id, first, last
                spans.append(span)
            if not keys:
                continue
            shared, reached = np.concatenate(keys, 1)
            order = np.lexsort((reached, shared))
            shared, reached, span = shared[order], reached[order], np.concatenate(spans)[order]
            starts = np.flatnonzero(np.append(True, (np.diff(shared) != 0) | (np.diff(reached) != 0)))
            offsets = np.append(starts, len(span)) * _SPAN.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(span.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(shared[starts].view(np.int64)), pa.array(reached[starts].view(np.int64)), packed], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(parsed, "shared long, reached long, spans binary")


def _spans(phrases: DataFrame) -> DataFrame:
    """(doc_id, first, last, whole): windows that repeat as a whole, and those to
    look at one by one, among them one of every phrase that others partly share."""

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, kinds = [], []
            for value, whole, mixed in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                span = np.frombuffer(value.as_buffer(), _SPAN)
                if whole:
                    parts.append(span)
                    kinds.append((True, len(span)))
                if mixed:
                    parts.append(span[:1])
                    kinds.append((False, 1))
            if parts:
                span = np.concatenate(parts)
                whole = np.repeat([kind for kind, _ in kinds], [n for _, n in kinds])
                yield pa.RecordBatch.from_arrays([pa.array(span[name]) for name in _SPAN.names] + [pa.array(whole)], schema=_FOUND)

    alike = Window.partitionBy("shared")
    before, after = (F.coalesce(move("reached").over(alike.orderBy("reached")) == F.col("reached"), F.lit(False)) for move in (F.lag, F.lead))
    return (
        phrases.select("reached", "spans", before.alias("before"), after.alias("after"),
                       (F.min("reached").over(alike) != F.max("reached").over(alike)).alias("differ"))
        .select("spans", (F.col("before") | F.col("after") | (F.length("spans") > _SPAN.itemsize)).alias("whole"),
                (F.col("differ") & ~F.col("before")).alias("mixed"))
        .filter("whole or mixed").mapInArrow(unpacked, _FOUND_COLUMNS)
    )


def _by_document(spans: DataFrame, name: str) -> DataFrame:
    """A document's spans as one row; they are no more than its bytes."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias(name))


def _windows(packed: DataFrame, window: int) -> DataFrame:
    """(doc_id, first, last) of the single windows that occur more than once."""
    schema = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for doc_id, data, (first, last) in _unpack(batches):
            starts = np.unique(np.concatenate([np.arange(low, high + 1) for low, high in zip(first, last)]))
            hashes = Hashed(data, powers).ranges(starts, starts + window).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32))], schema=schema)

    return (
        packed.mapInArrow(cut, "hash long, doc_id long, first int")
        .withColumn("n", F.count("*").over(Window.partitionBy("hash"))).filter("n > 1")
        .select("doc_id", "first", F.col("first").alias("last"))
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(doc_id, text, (firsts, lasts)) from (doc_id, data, spans)."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for doc_id, data, spans in zip(*batch.columns):
            edges = [spans.values.field(k).to_numpy() for k in (0, 1)] if spans.is_valid else [np.zeros(0, np.int32)] * 2
            yield doc_id.as_py(), unpack.decompress(data.as_buffer()), edges


def removed(size: int, first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs that the windows cover."""
    depth = np.bincount(first, minlength=size + 1) - np.bincount(last + window, minlength=size + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(depth)[:size] > 0, [0]])))
    return edges[::2], edges[1::2]


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """(doc_id, n_bytes, starts, ends, kept) of every row: the byte ranges that a
    string of `window` bytes covers which also starts anywhere else, the same
    text included, and the bytes left when all of them are taken out.

    kept is binary, as a cut may fall inside a character.  Null texts are empty,
    texts shorter than the window stay whole.  doc_ids are expected to be unique;
    rows without one are returned unchanged and repeat nothing.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("kept", pa.binary())])

    def taken_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, data, (first, last) in _unpack(batches):
                starts, ends = removed(len(data), first, last, window)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                yield doc_id, len(data), starts, ends, kept

        yield from batched(rows(), schema, 512)

    packed = compressed(docs)
    spans = stored(_spans(_phrases(docs, window)), "repeated-phrases")
    single = _windows(packed.join(_by_document(spans.filter("not whole"), "spans"), "doc_id").select("doc_id", "data", "spans"), window)
    found = _by_document(spans.filter("whole").select("doc_id", "first", "last").union(single), "spans")
    return packed.join(found, "doc_id", "left").select("doc_id", "data", "spans").mapInArrow(
        taken_out, "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary")


ship_by_value(__name__)
