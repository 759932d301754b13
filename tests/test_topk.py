"""The blocked top-k equals a brute-force ranking, whatever the block layout."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from cinerank.operators import topk
from cinerank.operators.topk import top_k


def brute(users, movies, k, exclude, per_user_k=None):
    out = {}
    for uid, uf in users:
        kk = per_user_k.get(uid, k) if per_user_k else k
        scored = [(np.float32(np.dot(np.array(uf, np.float64), np.array(mf, np.float64))), mid)
                  for mid, mf in movies if (uid, mid) not in exclude]
        scored.sort(key=lambda t: (-t[0], t[1]))
        out[uid] = [(mid, float(s)) for s, mid in scored[:kk]]
    return out


def got(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r.user_id, []).append((r.movie_id, float(r.score)))
    return out


@pytest.mark.parametrize("user_block,movie_block", [(4096, 8192), (7, 5), (1, 3)])
def test_matches_brute_force_with_ties_and_exclusions(spark, user_block, movie_block):
    rng = np.random.default_rng(3)
    # multiples of 1/4 make exact ties common
    users = [(int(u), [float(x) for x in rng.integers(-4, 5, 3) / 4]) for u in range(1, 40)]
    movies = [(int(m), [float(x) for x in rng.integers(-4, 5, 3) / 4]) for m in range(100, 160)]
    exclude = {(u, m) for u, _ in users for m, _ in movies if (u * 7 + m) % 5 == 0}
    exclude |= {(1, m) for m, _ in movies[:55]}  # a user who has seen almost everything
    udf = spark.createDataFrame(users, "user_id bigint, features array<float>")
    mdf = spark.createDataFrame(movies, "movie_id bigint, features array<float>")
    edf = spark.createDataFrame(sorted(exclude), "user_id bigint, movie_id bigint")
    res = top_k(udf, mdf, 8, exclude=edf, user_block=user_block, movie_block=movie_block)
    assert got(res) == brute(users, movies, 8, exclude)
    ranks = {}
    for r in res.collect():
        ranks.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_per_user_list_sizes(spark):
    users = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    movies = [(m, [float(m % 3), float(m % 5)]) for m in range(10, 30)]
    ks = {1: 1, 2: 0, 3: 50}
    udf = spark.createDataFrame([(u, f, ks[u]) for u, f in users], "user_id bigint, features array<float>, k int")
    mdf = spark.createDataFrame(movies, "movie_id bigint, features array<float>")
    res = got(top_k(udf, mdf, 5, movie_block=6))
    want = brute(users, movies, 5, set(), ks)
    assert res == {u: v for u, v in want.items() if v}


def test_empty_inputs(spark):
    udf = spark.createDataFrame([], "user_id bigint, features array<float>")
    mdf = spark.createDataFrame([(1, [1.0])], "movie_id bigint, features array<float>")
    assert top_k(udf, mdf, 3).count() == 0



@settings(max_examples=6, deadline=None)
@given(st.integers(1, 12), st.integers(1, 40), st.integers(1, 9), st.integers(1, 5), st.integers(0, 10**6))
def test_random_layouts_match_brute_force(spark, n_users, n_movies, k, block, seed):
    rng = np.random.default_rng(seed)
    users = [(int(u), [float(x) for x in rng.integers(-2, 3, 2) / 2]) for u in range(1, n_users + 1)]
    movies = [(int(m), [float(x) for x in rng.integers(-2, 3, 2) / 2]) for m in range(100, 100 + n_movies)]
    exclude = {(u, m) for u, _ in users for m, _ in movies if rng.random() < 0.3}
    udf = spark.createDataFrame(users, "user_id bigint, features array<float>")
    mdf = spark.createDataFrame(movies, "movie_id bigint, features array<float>")
    edf = spark.createDataFrame(sorted(exclude) or [(0, 0)], "user_id bigint, movie_id bigint")
    res = top_k(udf, mdf, k, exclude=edf, user_block=block, movie_block=block + 1)
    assert got(res) == {u: v for u, v in brute(users, movies, k, exclude).items() if v}


def test_movies_too_short_to_matter_are_not_scored(monkeypatch):
    rng = np.random.default_rng(5)
    users = rng.normal(size=(300, 4)).astype(np.float32)
    movies = rng.normal(size=(20_000, 4)).astype(np.float32)
    movies[50:] /= 100
    ids = rng.permutation(len(movies))
    excluded = (np.repeat(np.arange(300), 20), rng.integers(0, 30, 6000))
    scored, matmul = [], np.matmul

    def counted(a, b, **kwargs):
        scored.append(len(a) * b.shape[1])
        return matmul(a, b, **kwargs)

    monkeypatch.setattr(topk.np, "matmul", counted)
    row, col, score, rank = topk.best_movies(users, np.full(300, 5), movies, ids, excluded)
    exact = (users.astype(np.float64) @ movies.T.astype(np.float64)).astype(np.float32)
    exact[excluded] = -np.inf
    for user in range(300):
        best = np.lexsort((ids, -exact[user]))[:5]
        assert col[row == user].tolist() == best.tolist()
        assert rank[row == user].tolist() == [1, 2, 3, 4, 5]
    assert sum(scored) < exact.size / 4


def test_movies_of_other_directions_are_not_scored(monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 8))
    users, movies = (centres[rng.integers(0, 40, n)] + rng.normal(size=(n, 8)) / 50 for n in (200, 20_000))
    users, movies = (each.astype(np.float32) / np.linalg.norm(each, axis=1)[:, None].astype(np.float32) for each in (users, movies))
    movies[1000:1500] = movies[0]  # many equal scores
    ids = rng.permutation(len(movies))
    scored, matmul = [], np.matmul

    def counted(a, b, **kwargs):
        scored.append(len(a) * b.shape[1])
        return matmul(a, b, **kwargs)

    monkeypatch.setattr(topk.np, "matmul", counted)
    row, col, _, _ = topk.best_movies(users, np.full(200, 5), movies, ids, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    exact = (users.astype(np.float64) @ movies.T.astype(np.float64)).astype(np.float32)
    for user in range(200):
        assert col[row == user].tolist() == np.lexsort((ids, -exact[user]))[:5].tolist()
    assert sum(scored) < exact.size / 4


def test_every_task_ranks_one_group(spark):
    users = spark.range(400).selectExpr("id AS user_id", "array(float(id), 1f) AS features")
    movies = spark.range(50).selectExpr("id AS movie_id", "array(1f, float(id)) AS features")
    groups = 2 * spark.sparkContext.defaultParallelism
    tasks = top_k(users, movies, 3).rdd.glom().map(len).collect()
    assert len(tasks) == groups and min(tasks) > 0


def test_rated_movies_take_little_memory():
    """Groups hold millions of excluded pairs, so few bytes may be spent on each."""
    users, movies, each = 10_000, 2_000, 200
    ids, vectors = np.arange(users), pa.array([[1.0, 2.0]], pa.list_(pa.float32()))
    seen = pa.array([np.arange(each)], pa.list_(pa.int64()))

    def rows(kind, n, features=None, k=None, seen=None):
        return pa.table({
            "kind": pa.array(np.full(n, kind, np.int8)), "a": ids[:n],
            "features": vectors.take(pa.array(np.zeros(n, np.int64))) if features else pa.nulls(n, vectors.type),
            "k": pa.array(np.full(n, k, np.int32)) if k else pa.nulls(n, pa.int32()),
            "seen": seen.take(pa.array(np.zeros(n, np.int64))) if seen else pa.nulls(n, pa.list_(pa.int64()))})

    table = pa.concat_tables([rows(0, users, True, 1), rows(1, movies, True), rows(2, users, seen=seen)])
    tracemalloc.start()
    best = topk._rank_block(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert best["movie_id"].to_pylist() == [each] * users
    assert peak < 50 * users * each
