"""How the sources of a language differ in the words they use.

Each source has a price for each term, its smoothed share in billionths, and two
sources differ by the sum of (p - q)^2 / q over all terms, each summand rounded down.
A summand depends only on how often either source has the term.  Terms are therefore
written as indicator columns, one for each source and count that occurs; the matrix of
a block of terms, multiplied by its own transpose, holds for every two sources how many
terms have which pair of counts.  These joint tables are then priced.  Everything is
computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.components import stored

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
LISTED_TERMS = 200
_TEXT = 32 << 20  # bytes of text that a task counts at once
_TERMS = 8192  # of a block, on average
_SIDE = 256  # sources on one side of a matrix
_COLUMNS = 512  # indicator columns of one product, where a block can be cut so small
# Letters in lower case and all bytes beyond ASCII; anything else parts two terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class _Places(dict):
    """The place of each key, in order of first appearance."""

    def __missing__(self, key) -> int:
        place = self[key] = len(self)
        return place


def _counted(documents: list[tuple[tuple[str, str], bytes]]) -> pa.RecordBatch:
    """(lang, source, term, n, n_docs) of some documents, and a row without a term for
    each of their (lang, source) groups."""
    words, groups = _Places(), _Places()
    found, sizes, owners = [], [], []
    for group, data in documents:
        terms = data.translate(_LETTERS).split()
        found.append(np.fromiter(map(words.__getitem__, terms), np.int64, len(terms)))
        sizes.append(len(terms))
        owners.append(groups[group])
    width = max(len(words), 1)
    held, n = np.unique(np.repeat(np.arange(len(documents)), sizes) * width + np.concatenate(found), return_counts=True)
    key = np.array(owners, np.int64)[held // width] * width + held % width
    order = np.argsort(key, kind="stable")
    key, first = np.unique(key[order], return_index=True)
    totals = np.add.reduceat(n[order], first) if len(key) else np.zeros(0, np.int64)
    terms = pa.array(list(words), pa.binary()).cast(pa.string()).take(pa.array(key % width))
    at = np.append(key // width, np.arange(len(groups)))
    lang, source = (pa.array([group[k] for group in groups], pa.string()).take(pa.array(at)) for k in (0, 1))
    none = np.zeros(len(groups), np.int64)
    return pa.RecordBatch.from_arrays(
        [lang, source, pa.concat_arrays([terms, pa.nulls(len(groups), pa.string())]), pa.array(np.append(totals, none)),
         pa.array(np.append(np.diff(np.append(first, len(order))), none))], ["lang", "source", "term", "n", "n_docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of each term, and documents with it.
    Every group also has a row without a term."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(((lang, source), text.encode()))
                size += len(held[-1][1])
                if size >= _TEXT:
                    yield _counted(held)
                    held, size = [], 0
        if held:
            yield _counted(held)

    known = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return (known.mapInArrow(counted, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def price(n: Column, total: Column) -> Column:
    """The smoothed share in billionths; total is the number of occurrences and terms."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def price_joint_tables(counts: np.ndarray, totals: list[int], absent: int) -> np.ndarray:
    """The differences of every source (row) from every other (column) over a block of
    terms.  `counts` has a row for each term and a column for each source, `totals` the
    sources' occurrences and terms, and `absent` is the number of terms none of them has."""

    def priced(levels: list[np.ndarray]) -> np.ndarray:
        p = np.array([1 + SCALE * (int(n) + 1) // total for found, total in zip(levels, totals) for n in found])
        return (p[:, None] - p) ** 2 // p

    value = absent * priced([np.zeros(1, np.int64)] * len(totals))
    parts = [counts[np.argsort(counts.sum(1), kind="stable")]]  # like counts together have few levels
    while parts:
        part = parts.pop()
        if not len(part):
            continue
        levels, places = zip(*(np.unique(column, return_inverse=True) for column in part.T))
        starts = np.cumsum([0, *map(len, levels)])
        if starts[-1] > _COLUMNS and len(part) > 32:
            parts += [part[: len(part) // 2], part[len(part) // 2 :]]
            continue
        indicators = np.zeros((len(part), starts[-1]), np.float32)
        for start, place in zip(starts, places):
            indicators[np.arange(len(part)), start + place] = 1
        joint = (indicators.T @ indicators).astype(np.int64)  # far below 2**24, so exact
        value += np.add.reduceat(np.add.reduceat(joint * priced(levels), starts[:-1], 0), starts[:-1], 1)
    return value


def _differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, item, value) of each block.  Rows come by block; those without a
    term name its sources, with their totals as n and the block's terms as n_terms."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        head, rows = rows.filter(pc.is_null(rows["term"])), rows.filter(pc.is_valid(rows["term"]))
        terms = pc.dictionary_encode(rows["term"].combine_chunks())
        counts = np.zeros((len(terms.dictionary), len(head)), np.int64)
        counts[terms.indices.to_numpy(), pc.index_in(rows["source"], head["source"].combine_chunks()).to_numpy()] = rows["n"].to_numpy()
        totals, side = head["n"].to_pylist(), head["side"].to_numpy()
        absent = head["n_terms"][0].as_py() - len(counts)
        value = price_joint_tables(counts, totals, absent) if all(totals) else np.zeros((len(head),) * 2, np.int64)
        wanted = ~np.eye(len(head), dtype=bool) if len(set(side)) == 1 else side[:, None] != side
        source, item = np.nonzero(wanted)
        names = head["source"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [head["lang"].combine_chunks().take(pa.array(source)), names.take(pa.array(source)), names.take(pa.array(item)), pa.array(value[wanted])],
            ["lang", "source", "item", "value"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for first, last in zip(edges, edges[1:]):
            if held and last > first and held[-1].column(0)[-1].as_py() != keys[first]:
                yield block(pa.Table.from_batches(held))
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield block(pa.Table.from_batches(held))


def _pairs(rows: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    blocks = groups.groupBy("lang").agg(F.ceil((F.max("n_terms") + 1) / _TERMS).cast("int").alias("blocks"))
    number = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    sizes = terms.join(F.broadcast(blocks), "lang").groupBy("lang", number).agg(F.count("*").alias("n_terms"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sides = groups.select("lang", "source", "total", F.floor(order / _SIDE).cast("int").alias("side"))
    sides = sides.join(sides.groupBy("lang").agg(F.max("side").alias("last")), "lang").join(blocks, "lang")
    heads = (
        sides.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sizes, ["lang", "block"], "left")
        .select("lang", "block", "source", "side", "last", F.lit(None).cast("string").alias("term"), F.col("total").alias("n"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
    )
    counts = rows.join(sides, ["lang", "source"]).select("lang", number, "source", "side", "last", "term", "n", F.lit(0).alias("n_terms"))
    other = F.explode(F.sequence(F.lit(0), "last"))
    met = heads.union(counts).withColumn("other", other)
    key = F.xxhash64("lang", "block", F.least("side", "other"), F.greatest("side", "other"))
    return (
        met.select(key.alias("key"), "lang", "source", "side", "term", "n", "n_terms").repartition("key").sortWithinPartitions("key", "term")
        .mapInArrow(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )


def audit(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair`: how far its words are from those of each other source of the language,
    farthest first.  Part `term`: the terms it has more often than the whole language
    that add most to its distance from it, at most 200.  Equal values go by item.

    docs: lang, source, text.  Nulls are empty text.  Terms are runs of letters and of
    characters beyond ASCII; those in fewer than three documents of the language don't
    count.  A language with one source has no pairs, and one without terms has pairs of
    value 0.  Repeated rows count as documents of their own.
    """
    counts = stored(count_terms(docs), "term-counts")
    terms = stored(
        counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
        .filter(F.col("n_docs") >= MIN_DOCUMENTS).select("lang", "term", "lang_n"), "kept-terms")
    rows = stored(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-counts")
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), (F.sum("lang_n") + F.count("*")).alias("lang_total"))
    groups = stored(
        counts.filter("term is null").select("lang", "source").join(languages, "lang", "left")
        .join(rows.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").fillna(0)
        .withColumn("total", F.col("n") + F.col("n_terms")), "source-totals")
    p, q = price(F.col("n"), F.col("total")), price(F.col("lang_n"), F.col("lang_total"))
    own = (rows.join(groups.select("lang", "source", "total", "lang_total"), ["lang", "source"])
           .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
           .select("lang", "source", F.lit("term").alias("part"), "item", difference(F.col("p"), F.col("q")).alias("value")))
    pairs = _pairs(rows, groups, terms).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(own.withColumn("rank", rank).filter(F.col("rank") <= LISTED_TERMS))


ship_by_value(__name__)
