"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles.  In each of several independent trees a
document walks down from the root: the node it stands in chooses one of its
minwise tokens, and the token's value names the next node.  Similar documents
mostly choose alike, so they end in the same node; nodes stop branching once
they are small and are then compared exhaustively.

Only links that join two components matter for the result.  In a first round, nodes
that stay large, as those of many near copies do, are dealt at random into
blocks.  A second round compares all documents of a node that are still in
different components, a large node as many pairs of blocks.  Sketches part what is
compared into pieces of likely links, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.components import connected_components, stored
from cinerank.llm.text import batched, compressed, mix, shingles, texts, word_hashes
from cinerank.operators.joins import checked_broadcast

TREES = 12  # a pair at similarity 0.8 misses all of them about once in 100,000
DEPTHS = 3  # nodes lie 2, 3 or 4 tokens deep
SMALL_NODE = 64
_BLOCK = 256  # documents of a large node on each side of one comparison
SIMILAR_PERCENT = 80
_COORDINATES = 64
_LIKELY = 0.58  # estimated similarity from which a pair is confirmed
_ODD = mix(np.arange(1, _COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(data: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of `words` words, A-Z in lower case."""
    return np.unique(shingles(word_hashes(data.lower().split()), words))


def minwise(members: np.ndarray) -> np.ndarray:
    """The smallest member by each of 64 orders."""
    least = np.full(_COORDINATES, ~np.uint64(0))
    for first in range(0, len(members), 1 << 15):
        np.minimum(least, (members[first : first + (1 << 15), None] * _ODD).min(0), out=least)
    return mix(least)


def paths(tokens: np.ndarray) -> np.ndarray:
    """Nodes by document, tree and depth, from the minwise tokens by document."""
    node = np.broadcast_to(mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), TREES))
    found = []
    for _ in range(DEPTHS + 1):
        chosen = (mix(node) % np.uint64(_COORDINATES)).astype(np.int64)
        node = mix(node * np.uint64(3) + np.take_along_axis(tokens, chosen, 1))
        found.append(node)
    return np.stack(found[1:], 2)


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("sketch", pa.binary()),
        ("paths", pa.list_(pa.list_(pa.int64()))),
    ])

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, data in texts(batches):
                members = shingle_set(data, words)
                if not len(members) or doc_id is None:
                    yield doc_id, len(members), None, None, None
                    continue
                tokens = minwise(members)
                key = np.array([members.sum(), mix(members).sum()]).tobytes()
                yield doc_id, len(members), key, (tokens & np.uint64(255)).astype(np.uint8).tobytes(), tokens

        for batch in batched(rows(), pa.schema([*list(schema)[:4], ("paths", pa.list_(pa.uint64()))]), 1024):
            tokens = [value.values.to_numpy(zero_copy_only=False) for value in batch.column(4) if value.is_valid]
            walked = iter(paths(np.stack(tokens)).view(np.int64).tolist() if tokens else [])
            lists = pa.array([next(walked) if value.is_valid else None for value in batch.column(4)], schema.field(4).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], lists], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_key binary, sketch binary, paths array<array<long>>")


def _leaves(sketches: DataFrame) -> DataFrame:
    """(node, block, doc_id): every document's final node in each tree, where it is
    not alone.  Large nodes at the last depth are dealt into blocks."""
    rows = sketches.select("doc_id", F.explode("paths").alias("path")).withColumn("node", F.col("path")[0])
    for depth in range(1, DEPTHS):
        crowded = rows.groupBy("node").count().filter(F.col("count") > SMALL_NODE).select("node", F.lit(True).alias("crowded"))
        rows = rows.join(crowded, "node", "left").select(
            "doc_id", "path", F.when(F.col("crowded"), F.col("path")[depth]).otherwise(F.col("node")).alias("node"))
    shared = rows.groupBy("node").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / SMALL_NODE)
    return rows.select("doc_id", "node").join(shared, "node").select(
        "node", F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), blocks)).alias("block"), "doc_id")


def _likely_pieces(groups: DataFrame) -> DataFrame:
    """(piece, doc_id, component) from (group, doc_id, component, sketch): the pieces
    into which likely links between components part each group.  Trees find
    the same pieces again and again; each is kept once."""
    schema = pa.schema([("piece", pa.int64()), ("doc_id", pa.int64()), ("component", pa.int64())])

    def parted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            parts = group["component"].to_numpy()
            near = (_likeness(group["sketch"]) >= _LIKELY) & (parts[:, None] != parts)
            linked = np.flatnonzero(near.any(1))
            if len(linked):
                ids, piece = group["doc_id"].to_numpy()[linked], _pieces(near[np.ix_(linked, linked)])
                names = np.zeros(len(linked), np.uint64)
                np.add.at(names, piece, mix(ids.astype(np.uint64)))  # the same for the same documents
                yield pa.RecordBatch.from_arrays([pa.array(names[piece].view(np.int64)), pa.array(ids), pa.array(parts[linked])], schema=schema)

    return _by_first(groups).mapInArrow(parted, "piece long, doc_id long, component long").distinct()


def _pieces(near: np.ndarray) -> np.ndarray:
    """The first member of the connected piece that each row of a symmetric matrix is in."""
    piece = np.arange(len(near))
    while True:
        least = np.minimum(piece, np.where(near, piece, len(near)).min(1))
        least = least[least]
        if (least == piece).all():
            return piece
        piece = least


def _cells(members: DataFrame) -> DataFrame:
    """(cell, doc_id, component, sketch): the documents of each node that has more
    than one component, dealt so that any two of different components meet in a
    cell.  Those of the node's largest component only meet the others."""
    parts = members.groupBy("node", "component").agg(F.count("*").alias("n"))
    split = (
        parts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).filter("n > main.n")
        .select("node", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / _BLOCK).alias("first"),
                F.ceil((F.col("n") - F.col("main.n")) / _BLOCK).alias("rest"))
    )
    dealt = F.xxhash64("doc_id", "node")
    inside = F.col("component") == F.col("main")
    side = F.when(inside, F.pmod(dealt, "first")).otherwise(F.col("first") + F.pmod(dealt, "rest"))
    sides = F.sequence(F.when(inside, F.col("first")).otherwise(F.lit(0)), F.col("first") + F.col("rest") - 1)
    return (
        members.join(split, "node").withColumn("side", side).withColumn("other", F.explode(sides)).filter("side != other")
        .select(F.xxhash64("node", F.least("side", "other"), F.greatest("side", "other")).alias("cell"), "doc_id", "component", "sketch")
    )


def _links(pieces: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Links (a, b) confirmed on the full shingle sets, as many as it takes to join
    the components of each piece.  Texts travel compressed, at a quarter of
    the size of their sets."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()

        def rows():
            for piece in _groups(batches):
                ids, parts = piece["doc_id"].to_numpy(), piece["component"].to_numpy()
                sets = [shingle_set(unpack.decompress(data.as_buffer()), words) for data in piece["data"]]
                sizes, both = np.array([len(members) for members in sets]), common_members(sets)
                similar = 100 * both >= SIMILAR_PERCENT * (sizes[:, None] + sizes - both)
                for a, b in _forest(np.where(parts[:, None] == parts, 2, similar), 1):
                    if parts[a] != parts[b]:
                        yield ids[a], ids[b]

        yield from batched(rows(), schema, 10_000)

    pieces = stored(pieces, "pieces")
    named = docs.select("doc_id", "text").join(checked_broadcast(pieces.select("doc_id").distinct(), row_bytes=32), "doc_id", "left_semi")
    return _by_first(pieces.join(compressed(named), "doc_id").select("piece", "doc_id", "component", "data")).mapInArrow(
        linked, "a long, b long").distinct()


def _by_first(rows: DataFrame) -> DataFrame:
    """Rows with one value in the first column beside each other."""
    return rows.repartition(rows.columns[0]).sortWithinPartitions(rows.columns[0], "doc_id")


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets have in common; those of one set with
    itself are not counted in full."""
    owner = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((len(sets), 4096), bool)
        holds[owner[low:high], column[low:high] - first] = True
        bits = np.packbits(holds, 1).view(np.uint64)
        for k, row in enumerate(bits):
            both[k] += np.bitwise_count(bits & row).sum(1, dtype=np.int64)
    return both


def _likeness(sketches: pa.ChunkedArray) -> np.ndarray:
    """The share of places at which each two sketches agree."""
    data = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), _COORDINATES)
    return (data[:, None] == data).mean(2)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each run of rows with one value in the first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.diff(keys)) + 1
        if held and held[-1].column(0)[-1].as_py() != int(keys[0]):
            yield pa.Table.from_batches(held)
            held = []
        for first, last in zip([0, *edges], [*edges, len(keys)]):
            held.append(batch.slice(first, last - first))
            if last < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _forest(likeness: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """The strongest links of at least `least` that connect as much as all such links do."""
    left = np.ones(len(likeness), bool)
    best, source = np.full(len(likeness), -1.0), np.zeros(len(likeness), np.int64)
    for _ in range(len(likeness)):
        k = int(np.where(left, best, -2.0).argmax())
        if best[k] >= least:
            yield int(source[k]), k
        left[k] = False
        closer = likeness[k] > best
        best[closer], source[closer] = likeness[k][closer], k


def find_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    Documents are linked when their sets of shingles of `words` words have a
    similarity of 0.8 or more; a shorter text is one shingle; component_id is the smallest doc_id reachable over links, and kept
    marks the document that bears it.  Null and empty texts have no shingles and
    link with nothing.  Rows that repeat a doc_id count as one document; a row
    without doc_id is linked with nothing, has no component and is kept.
    """
    sketches = stored(_sketch(docs, words), "sketches")
    copies = stored(
        sketches.dropna(subset=["set_key"]).groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "copies")
    firsts = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropna(subset=["set_key"])
    members = stored(_leaves(firsts).join(firsts.select("doc_id", "sketch"), "doc_id"), "nodes")
    alone = members.select("block", "doc_id", F.col("doc_id").alias("component"), "sketch")
    links = stored(_links(_likely_pieces(alone), docs, words), "confirmed-links")
    found = connected_components(links)
    labelled = members.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    found = stored(connected_components(links.union(_links(_likely_pieces(_cells(labelled)), docs, words))), "components")
    repeated = copies.filter("n > 1").select("set_key", "first")
    return (
        sketches.select("doc_id", "n_shingles", "set_key").join(repeated, "set_key", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(found.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


ship_by_value(__name__)
