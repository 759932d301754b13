"""Exact search for the vectors with the highest inner products, by vector approximations.

Every vector is quantised to a few bits a component.  The cells are stored apart from
the vectors, an eighth of their size, and give each inner product a lower and an upper
bound.  A search scans the cells alone and keeps what may be among a query's best.
The exact vectors of these are read in order of their bounds: first as many as are
asked for, then only those whose bound still beats the last of them.

Queries and blocks of cells meet in a grid of tasks, so neither side has to fit into
one.  Equal vectors score alike: only as many of them are searched as can be listed,
and equal queries are searched once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.components import stored

BITS = 6  # of a cell, for each component
SCALE = 256
_BLOCK = 4096  # vectors of a block of cells, and queries of a task
_AT_ONCE = 256  # queries scored in one step
_CELLS = "ids binary, cells binary, steps binary, slacks binary"


def _rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of `size` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= size:
            table = pa.Table.from_batches(held)
            for first in range(0, n - n % size, size):
                yield table.slice(first, size)
            held, n = table.slice(n - n % size).to_batches(), n % size
    if n:
        yield pa.Table.from_batches(held)


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """One row for each vector; shorter ones go on with zeros."""
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(vector.ljust(width, b"\0") for vector in vectors), "<i8").reshape(len(vectors), width // 8)


def to_integers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x), packed as 64-bit integers.
    Rows without an id or a vector, or with a component that is null or not finite, go."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            values = np.floor(scale * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))  # nulls become NaN
            fit = np.isfinite(values)
            good = np.logical_and(batch.column(0).is_valid(), lists.is_valid()).astype(bool)
            good[np.repeat(np.arange(len(sizes)), sizes)[~fit]] = False
            data = np.where(fit, values, 0).astype("<i8").tobytes()
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32) * np.int32(8)
            found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["vec_id", "vector"]).filter(pa.array(good))

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(packed, "vec_id long, vector binary")


def quantise(matrix: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cells, steps, slacks) of each row: a component lies in the cell from cell * step
    to (cell + 1) * step, and the row lies within slack of the middle of its cells."""
    half = 1 << (bits - 1)
    steps = np.maximum(np.abs(matrix.astype(np.float64)).max(1, initial=0), 1) / half
    cells = np.clip(np.floor(matrix / steps[:, None]), -half, half - 1)
    slacks = np.linalg.norm(matrix - steps[:, None] * (cells + 0.5), axis=1)
    return cells.astype(np.int8), steps, slacks


def _approximate(vectors: DataFrame) -> DataFrame:
    """Blocks of cells, with the ids, steps and slacks of their vectors."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rows(batches, _BLOCK):
            cells, steps, slacks = quantise(_matrix(table["vector"].to_pylist()))
            parts = [table["vec_id"].to_numpy().astype("<i8"), cells, steps, slacks]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["ids", "cells", "steps", "slacks"])

    return vectors.select("vec_id", "vector").mapInArrow(cut, _CELLS)


def _bounds(queries: np.ndarray, cells: np.ndarray, steps: np.ndarray, slacks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lower, upper) bounds of the inner products of queries and vectors."""
    width = min(queries.shape[1], cells.shape[1])  # beyond it one side is all zeros
    middle = (queries[:, :width] @ (cells[:, :width] + 0.5).T) * steps
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    reach = lengths * (slacks + 1e-9 * steps * (1 + cells.shape[1]) * 128) + 1e-6  # also covers rounding
    return middle - reach, middle + reach


class _Queries:
    """The queries of one task, and the highest lower bounds each has met so far."""

    def __init__(self, rows: list[dict], k: int):
        self.ids, self.vectors = np.array([row["id"] for row in rows], np.int64), _matrix([row["vector"] for row in rows]).astype(np.float64)
        self.best = np.full((len(rows), k), -np.inf)

    def scan(self, block: dict) -> Iterator[pa.RecordBatch]:
        ids, steps, slacks = (np.frombuffer(block[name], kind) for name, kind in (("ids", "<i8"), ("steps", "<f8"), ("slacks", "<f8")))
        cells, k = np.frombuffer(block["cells"], np.int8).reshape(len(ids), -1), self.best.shape[1]
        for first in range(0, len(self.ids), _AT_ONCE):
            part = slice(first, first + _AT_ONCE)
            lower, upper = _bounds(self.vectors[part], cells, steps, slacks)
            top = np.concatenate([self.best[part], lower], 1)
            self.best[part] = np.partition(top, top.shape[1] - k, 1)[:, top.shape[1] - k :]
            query, other = np.nonzero(upper >= self.best[part].min(1)[:, None])
            columns = [self.ids[part][query], ids[other], lower[query, other], upper[query, other]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "vec_id", "lower", "upper"])


def _scan(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """(query, vec_id, lower, upper) of the vectors that may be among the `k` best of
    their task.  Rows come by task, the queries of each before its cells."""
    task, rows, queries = None, [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["task"] != task:
                task, rows, queries = row["task"], [], None
            if row["cells"] is None:
                rows.append(row)
            elif rows:
                queries = queries or _Queries(rows, k)
                yield from queries.scan(row)


def _candidates(cells: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query, vec_id, upper, place): what may be among a query's `k` best, by upper bound."""
    spark = queries.sparkSession
    groups = max(1, -(-queries.count() // _BLOCK))
    parts = max(-(-cells.count() // 64), -(-2 * spark.sparkContext.defaultParallelism // groups))
    group, part = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")
    none = F.lit(None).cast("binary")
    asked = queries.select(
        F.explode(F.sequence(group * parts, group * parts + parts - 1)).alias("task"),
        F.col("vec_id").alias("id"), "vector", *(none.alias(name) for name in ("ids", "cells", "steps", "slacks")))
    blocks = cells.select(
        F.explode(F.sequence(part, part + (groups - 1) * parts, F.lit(parts))).alias("task"),
        F.lit(None).cast("long").alias("id"), none.alias("vector"), "ids", "cells", "steps", "slacks")
    met = asked.union(blocks).repartitionById(groups * parts, F.col("task")).sortWithinPartitions("task", F.col("id").isNull())
    found = met.mapInArrow(partial(_scan, k=k), "query long, vec_id long, lower double, upper double")
    of_query = Window.partitionBy("query")
    least = F.nth_value("lower", k).over(of_query.orderBy(F.desc("lower")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (found.withColumn("least", least).filter("least is null or upper >= least")
            .select("query", "vec_id", "upper", F.row_number().over(of_query.orderBy(F.desc("upper"), "vec_id")).alias("place")))


def _scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query, vec_id, score) by the exact vectors."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = _matrix(batch.column(2).to_pylist() + batch.column(3).to_pylist())
            score = (both[: batch.num_rows] * both[batch.num_rows :]).sum(1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["query", "vec_id", "score"])

    return (pairs.select("query", "vec_id").join(vectors.withColumnRenamed("vector", "x"), "vec_id")
            .join(vectors.select(F.col("vec_id").alias("query"), F.col("vector").alias("y")), "query")
            .select("query", "vec_id", "x", "y").mapInArrow(scored, "query long, vec_id long, score long"))


def search(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vector with `asked` (a condition on
    vec_id), the `k` others with the highest inner products; ties go to the smaller id.

    vectors: vec_id, embedding.  Components count as whole numbers, see `to_integers`,
    and scores must fit into 64 bits.  Null vectors and those with null or infinite
    components take no part; shorter vectors go on with zeros; rows that repeat a vec_id
    count as one.  Where there are fewer others, all are listed; other columns of the
    input are not read.
    """
    exact = stored(to_integers(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    equal = Window.partitionBy("vector").orderBy("vec_id")
    # A query is among its own best, so one more is looked for.
    listed = exact.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1)
    cells = stored(_approximate(listed), "vector-cells")
    queries = exact.filter(asked)
    firsts = stored(queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "queries")
    found = stored(_candidates(cells, firsts.select("vec_id", "vector"), k + 1), "candidate-vectors")
    first = stored(_scores(found.filter(F.col("place") <= k + 1), exact), "first-scores")
    least = first.groupBy("query").agg(F.min("score").alias("least"))
    rest = found.filter(F.col("place") > k + 1).join(least, "query").filter(F.col("upper") >= F.col("least"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = first.union(_scores(rest, exact)).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    named = queries.join(firsts.withColumnRenamed("vec_id", "query"), "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = named.join(lists, "query").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


ship_by_value(__name__)
