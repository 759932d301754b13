"""Exact top-k movies per user by factor dot product, computed in blocks.

Ranking every movie for every user needs every user-movie score, but those
scores must never become rows.  Users are hashed into user blocks and movies
into movie blocks, both of bounded size.  Each (user block, movie block) group
meets in one `applyInArrow` call, which emits only each user's best k.  Across
movie blocks the survivors are merged by a window per user.

A group puts its movies into tiles, by length and then by direction.  How far a tile
reaches limits every score a user can get there, so each user is scored only with
tiles that can still change their list.  That is done in single precision, and only
what may enter the list is computed again in double and ranked.  Pairs to exclude
(for example movies a user has rated) are masked first.

Data movement: one shuffle of user rows x movie blocks + movie rows x user
blocks + excluded pairs, and, when there is more than one movie block, a second
shuffle of at most k rows per user and movie block.  Memory per task is bounded
by the block sizes, whatever the table sizes.  No group ever holds more than
one block of each side, so the guest account or a popular movie cannot create a
hot group.

Ties are broken deterministically: higher score first, then smaller movie id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from cinerank._shipping import ship_by_value

ship_by_value(__name__)

# Vectors of one block take rank * 4 bytes each (40 MB for 2**20 at rank 10).
USER_BLOCK = 1 << 18
MOVIE_BLOCK = 1 << 20
_CHUNK = 4096  # users ranked at a time
_HEAD = 1024  # longest movies, which every user is scored with first
_BAND = 16384  # movies of similar length that are put into tiles together
_TILE = 64  # movies in a tile, on average
_PIECE = 1 << 20  # ids looked up at a time
_ROOM = 1 << 18  # scores held at a time, so that they stay in the processor's cache
_WAITING = 2  # likely entries for each user before lists are ranked again
# Scoring groups are CPU-heavy but small in bytes; they get their own
# partitions (up to this many) instead of being packed by size.
MAX_SCORING_PARTITIONS = 100_000

_OUT = "user_id bigint, movie_id bigint, score {}, rank int, k int"


def _vectors(features: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([part.flatten().to_numpy() for part in features.chunks]).reshape(len(features), -1)


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of `wanted` stands in `ids`, or -1."""
    order, found = np.argsort(ids, kind="stable"), np.empty(len(wanted), np.int32)
    for at in range(0, len(wanted), _PIECE):
        piece = wanted[at : at + _PIECE]
        place = order[np.minimum(np.searchsorted(ids, piece, sorter=order), len(ids) - 1)]
        found[at : at + _PIECE] = np.where(ids[place] == piece, place, -1)
    return found


def _below(values: np.ndarray) -> np.ndarray:
    """`values` in single precision, never rounded up."""
    return np.nextafter(values.astype(np.float32), np.float32(-np.inf))


def _in_order(rows: np.ndarray, scores: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The order by row, falling score and turn."""
    if scores.dtype != np.float32 or max(rows.max(initial=0) >> 12, turns.max(initial=0) >> 20):
        return np.lexsort((turns, -scores, rows))
    # All three fit in one whole number, which sorts far sooner than three keys.
    bits = (np.float32(0) - scores).view(np.int32).astype(np.int64)
    falling = np.where(bits < 0, -(bits & 0x7FFFFFFF), bits) + (1 << 31)
    return np.argsort(rows.astype(np.uint64) << 52 | (falling << 20 | turns).astype(np.uint64))


def _best(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, turns: np.ndarray, ks: np.ndarray):
    """The best ks[row] entries of each row in order, and their ranks."""
    order = _in_order(rows, scores, turns[cols])
    rows, cols, scores = rows[order], cols[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    keep = rank <= ks[rows]
    return rows[keep], cols[keep], scores[keep], rank[keep]


@dataclass(frozen=True)
class _Band:
    """Neighbouring tiles, from place `starts[i]` to `starts[i + 1]`.  Movies of a tile point
    much the same way: `axes` is their common direction, `least` and `most` say how far they
    reach along it, `aside` how far they are from it.  None is longer than `longest`."""

    starts: np.ndarray
    axes: np.ndarray
    least: np.ndarray
    most: np.ndarray
    aside: np.ndarray
    longest: float

    def limits(self, users: np.ndarray) -> np.ndarray:
        """A row for each tile: what no score of a user there can exceed."""
        along = self.axes @ users.T
        square = np.einsum("ij,ij->i", users, users)
        # A little is added, since a difference of nearly equal squares is imprecise.
        across = np.sqrt(np.maximum(square - along * along, 0) + square * np.float32((users.shape[1] + 8) * 2.0**-22))
        return np.maximum(along * self.least[:, None], along * self.most[:, None]) + across * self.aside[:, None]


def _bands(movies: np.ndarray) -> tuple[np.ndarray, list[_Band]]:
    """An order of `movies`, roughly by length, in which those of one direction are
    neighbours, and its bands.  The first band is one tile of the longest movies."""
    lengths = np.linalg.norm(movies.astype(np.float64), axis=1)
    order, bands, low = np.argsort(-lengths, kind="stable"), [], 0
    while low < len(order):
        places = order[low : low + (_BAND if low else _HEAD)]
        own, length = movies[places].astype(np.float64), lengths[places]
        unit = (own / np.maximum(length, 1e-300)[:, None]).astype(np.float32)
        guides = unit[:: _TILE] if low else unit[:1]
        tile = np.concatenate([np.argmax(unit[at : at + 2048] @ guides.T, axis=1) for at in range(0, len(unit), 2048)])
        by_tile = np.argsort(tile, kind="stable")
        order[low : low + len(places)] = places[by_tile]
        own, length, tile = own[by_tile], length[by_tile], tile[by_tile]
        starts = np.flatnonzero(np.diff(tile, prepend=-1))
        axes = np.add.reduceat(own, starts)
        axes /= np.maximum(np.linalg.norm(axes, axis=1), 1e-300)[:, None]
        sizes = np.diff(starts, append=len(own))
        axis = np.repeat(axes, sizes, axis=0)
        along = np.einsum("ij,ij->i", own, axis)
        aside = np.linalg.norm(own - along[:, None] * axis, axis=1)
        shape = [part.astype(np.float32) for part in (axes, np.minimum.reduceat(along, starts), np.maximum.reduceat(along, starts), np.maximum.reduceat(aside, starts))]
        bands.append(_Band(np.append(starts, len(own)) + low, *shape, length.max()))
        low += len(places)
    return order, bands


def best_movies(users: np.ndarray, ks: np.ndarray, movies: np.ndarray, ids: np.ndarray,
                excluded: tuple[np.ndarray, np.ndarray], number=np.float32):
    """(user's place, movie's place, score, rank) of the `ks` best movies of each user, by
    scores rounded to `number`; equal ones go by `ids`.

    users, movies: one vector a row.  excluded: places of users and movies, pair by pair.
    """
    order, bands = _bands(movies)
    movies = movies[order]
    turns = np.empty(len(order), np.int64)  # of equal scores
    turns[np.argsort(ids[order], kind="stable")] = np.arange(len(order))
    short = movies.astype(np.float32, copy=False)
    starts = np.concatenate([band.starts[:-1] for band in bands])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    chunk_of = (excluded[0] // _CHUNK).astype(np.uint16)
    by_chunk = np.argsort(chunk_of, kind="stable")
    ends = np.cumsum(np.bincount(chunk_of, minlength=-(-len(users) // _CHUNK)))
    found = []
    for first in range(0, len(users), _CHUNK):
        own, k = users[first : first + _CHUNK], ks[first : first + _CHUNK]
        thin = own.astype(np.float32)
        length = np.linalg.norm(own.astype(np.float64), axis=1)
        # More than single precision can put a score wrong by.
        slack = length * bands[0].longest * (own.shape[1] + 4) * 2.0**-22
        floor = np.where(k > 0, -np.inf, np.inf).astype(np.float32)  # what a score must reach
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, number))
        last_score, last_turn = np.full(len(own), -np.inf, number), np.full(len(own), len(order))  # of a full list
        # Excluded pairs are many, so only those of these users are sorted at a time.
        pairs = by_chunk[ends[first // _CHUNK - 1] if first else 0 : ends[first // _CHUNK]]
        out_rows, out_cols = excluded[0][pairs] - first, place[excluded[1][pairs]]
        cell = np.searchsorted(starts, out_cols, "right") - 1
        by_cell = np.lexsort((out_rows, cell))
        cell, out_rows, out_cols = cell[by_cell], out_rows[by_cell], out_cols[by_cell]
        new, waiting, tile = [], 0, -1
        for band in bands:
            near = np.flatnonzero(length * band.longest >= floor)
            if not len(near):
                break
            limits = band.limits(thin[near])
            for low, high, limit in zip(band.starts, band.starts[1:], limits):
                tile += 1
                all_live = near[limit >= floor[near]]
                a, b = np.searchsorted(cell, [tile, tile + 1])
                step = max(1, _ROOM // (high - low))
                for at in range(0, len(all_live), step):
                    live = all_live[at : at + step]
                    scores = np.matmul(short[low:high], thin[live].T)
                    if a < b:
                        row = np.minimum(np.searchsorted(live, out_rows[a:b]), len(live) - 1)
                        known = live[row] == out_rows[a:b]
                        scores[out_cols[a:b][known] - low, row[known]] = -np.inf
                    reach, most = floor[live], int(k[live].max())
                    open_ = np.flatnonzero(np.isneginf(reach))
                    if len(open_) and most < high - low:
                        reach[open_] = _below(np.partition(scores[:, open_].T, -most, axis=1)[:, -most] - slack[live[open_]])
                    some = np.flatnonzero(scores.max(axis=0) >= reach)
                    if not len(some):
                        continue
                    scores = scores[:, some]
                    col, row = np.divmod(np.flatnonzero((scores >= reach[some]) & (scores > -np.inf)), len(some))
                    row, col = live[some[row]], col + low
                    exact = np.einsum("ij,ij->i", own[row].astype(np.float64), movies[col].astype(np.float64)).astype(number)
                    fits = (exact > last_score[row]) | (exact == last_score[row]) & (turns[col] < last_turn[row])
                    new.append((row[fits], col[fits], exact[fits]))
                    waiting += len(new[-1][0])
                    if waiting > _WAITING * len(own) or low == 0 and at + step >= len(all_live):
                        *held, rank = _best(*map(np.concatenate, zip(held, *new)), turns, k)
                        row, col, score = (part[rank == k[held[0]]] for part in held)
                        last_score[row], last_turn[row] = score, turns[col]
                        floor[row] = _below(score - slack[row])
                        new, waiting = [], 0
        *held, rank = _best(*map(np.concatenate, zip(held, *new)), turns, k)
        found.append((held[0] + first, order[held[1]], held[2], rank))
    return tuple(map(np.concatenate, zip(*found)))


def _rank_block(table: pa.Table, number=np.float32) -> pa.Table:
    """Best k movies per user of one (user block, movie block) group.

    Rows of kind 0 are users (a = user id, k), kind 1 movies (a = movie id),
    kind 2 a user's excluded movies of this movie block (a = user id,
    seen = movie ids).
    """
    kind = table["kind"].to_numpy()
    users, movies, seen = (table.filter(pa.array(kind == k)) for k in range(3))
    schema = pa.schema([("user_id", pa.int64()), ("movie_id", pa.int64()), ("score", pa.from_numpy_dtype(number)), ("rank", pa.int32()), ("k", pa.int32())])
    if not users.num_rows or not movies.num_rows:
        return schema.empty_table()
    user_ids, movie_ids, ks = users["a"].to_numpy(), movies["a"].to_numpy(), users["k"].to_numpy()
    row = np.repeat(_places(user_ids, seen["a"].to_numpy()), pc.list_value_length(seen["seen"]).to_numpy())
    col = _places(movie_ids, np.concatenate([np.zeros(0, np.int64), *(part.flatten().to_numpy() for part in seen["seen"].chunks)]))
    del table, seen
    known = (row >= 0) & (col >= 0)
    row, col = row[known], col[known]
    row, col, score, rank = best_movies(_vectors(users["features"]), ks, _vectors(movies["features"]), movie_ids, (row, col), number)
    return pa.table([user_ids[row], movie_ids[col], score, rank.astype(np.int32), ks[row]], schema=schema)


def _block_of(c, n: int):
    return F.pmod(F.xxhash64(c.cast("bigint")), F.lit(n)).cast("int")


def top_k(users: DataFrame, movies: DataFrame, k: int = 10, exclude: DataFrame | None = None,
          user_block: int = USER_BLOCK, movie_block: int = MOVIE_BLOCK,
          max_users: int | None = None, max_movies: int | None = None, score_type: str = "float") -> DataFrame:
    """Best `k` movies per user by dot product, excluding `exclude` pairs.

    users:   user_id, features[, k]   one row per user; a `k` column overrides `k`
    movies:  movie_id, features       one row per movie
    exclude: user_id, movie_id        pairs never to return
    Returns user_id bigint, rank int, movie_id bigint, score float, with ranks
    1..n without gaps (n = min(k, available movies)).

    `max_users` and `max_movies` are upper bounds of the row counts, used only
    to size the blocks; when absent the inputs are counted.  `score_type` is the
    type of vectors and scores, float or double.
    """
    spark = users.sparkSession
    n_users = users.count() if max_users is None else max_users
    n_movies = movies.count() if max_movies is None else max_movies
    if n_users == 0 or n_movies == 0:
        return spark.createDataFrame([], f"user_id bigint, rank int, movie_id bigint, score {score_type}")
    n_ub, n_mb = math.ceil(n_users / user_block), math.ceil(n_movies / movie_block)
    # Every core gets groups by cutting the larger side, so that the smaller one is repeated.
    wanted_groups = 2 * spark.sparkContext.defaultParallelism
    if n_users >= n_movies:
        n_ub = min(max(n_ub, math.ceil(wanted_groups / n_mb)), n_users)
    else:
        n_mb = min(max(n_mb, math.ceil(wanted_groups / n_ub)), n_movies)

    k_col = F.col("k").cast("int") if "k" in users.columns else F.lit(int(k))
    no_ids = F.lit(None).cast("array<bigint>")
    no_vec = F.lit(None).cast(f"array<{score_type}>")
    user_rows = users.select(
        _block_of(F.col("user_id"), n_ub).alias("ub"),
        F.explode(F.sequence(F.lit(0), F.lit(n_mb - 1))).alias("mb"),
        F.lit(0).cast("tinyint").alias("kind"), F.col("user_id").cast("bigint").alias("a"),
        F.col("features").cast(f"array<{score_type}>").alias("features"), k_col.alias("k"), no_ids.alias("seen"))
    movie_rows = movies.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("ub"),
        _block_of(F.col("movie_id"), n_mb).alias("mb"),
        F.lit(1).cast("tinyint").alias("kind"), F.col("movie_id").cast("bigint").alias("a"),
        F.col("features").cast(f"array<{score_type}>").alias("features"), F.lit(None).cast("int").alias("k"),
        no_ids.alias("seen"))
    rows = user_rows.unionByName(movie_rows)
    if exclude is not None:
        # One row per (user, movie block) listing the excluded movies: at most
        # one block of ids, and far cheaper to ship than one row per pair.
        seen = (exclude.select(_block_of(F.col("user_id"), n_ub).alias("ub"),
                               _block_of(F.col("movie_id"), n_mb).alias("mb"),
                               F.col("user_id").cast("bigint").alias("a"),
                               F.col("movie_id").cast("bigint").alias("m"))
                .groupBy("ub", "mb", "a").agg(F.collect_set("m").alias("seen")))
        rows = rows.unionByName(seen.select(
            "ub", "mb", F.lit(2).cast("tinyint").alias("kind"), "a", no_vec.alias("features"),
            F.lit(None).cast("int").alias("k"), "seen"))

    number = {"float": np.float32, "double": np.float64}[score_type]
    partitions = min(n_ub * n_mb, MAX_SCORING_PARTITIONS)
    # Dealt one by one: by a hash, some tasks would get several groups and others none.
    rows = rows.select((F.col("ub") * n_mb + F.col("mb")).alias("group"), "kind", "a", "features", "k", "seen")
    ranked = (rows.repartitionById(partitions, "group")
              .groupBy("group").applyInArrow(lambda table: _rank_block(table, number), schema=_OUT.format(score_type)))
    if n_mb > 1:
        w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
        ranked = ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))
    return ranked.select("user_id", "rank", "movie_id", "score")
