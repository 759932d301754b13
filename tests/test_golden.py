"""Known answers on the hand-sized model."""

import pytest

from cinerank.operators import history, recommend
from cinerank.operators import requests as req
from tests import golden


def lists(df, value="movie_id"):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append(r[value])
    return out


def test_unseen_top_two(spark):
    recs = recommend.recommend_unseen(golden.model(spark), golden.users(spark), golden.ratings(spark),
                                      golden.catalog(spark), n=2)
    assert lists(recs) == {1: [20, 30], 2: [10, 30]}
    assert lists(recs, "score") == {1: [3.0, 3.0], 2: [4.5, 0.75]}


def test_unseen_candidates_all(spark):
    recs = recommend.recommend_unseen(golden.model(spark), golden.users(spark), golden.ratings(spark),
                                      golden.catalog(spark), n=10)
    # movie 50 is unseen by user 1 but has no vector, so it never appears
    assert {u: sorted(v) for u, v in lists(recs).items()} == {1: [20, 30, 40], 2: [10, 30]}


def test_model_lists_include_seen_and_unlisted(spark):
    recs = recommend.recommend_for_users(golden.model(spark), golden.users(spark), k=2)
    assert lists(recs) == {1: [60, 10], 2: [60, 10]}
    titled = recommend.with_titles(recs, golden.catalog(spark))
    assert [(r.user_id, r.rank, r.movie_id) for r in titled.orderBy("user_id").collect()] == [(1, 2, 10), (2, 2, 10)]


def test_model_lists_shorter_than_k(spark):
    recs = recommend.recommend_for_users(golden.model(spark), golden.users(spark), k=12)
    assert {u: len(v) for u, v in lists(recs).items()} == {1: 5, 2: 5}


def test_user_coverage(spark):
    cov = req.user_coverage(golden.users(spark), golden.model(spark).user_factors)
    assert {r.user_id: r.has_model for r in cov.collect()} == {1: True, 2: True, 3: False}


def test_seen_items_counts_every_vote(spark):
    raw = spark.createDataFrame([(1, 10, 5.0), (1, 10, 5.0), (1, 10, 9.0), (1, None, 3.0)],
                                "user_id bigint, movie_id bigint, rating double")
    assert [tuple(r) for r in history.seen_items(raw).collect()] == [(1, 10, 3)]


def test_nested_lists_keep_rank_order(spark):
    recs = recommend.recommend_for_users(golden.model(spark), golden.users(spark), k=3)
    nested = {r.user_id: [x.movie_id for x in r.recommendations] for r in recommend.nest(recs).collect()}
    assert nested == {1: [60, 10, 20], 2: [60, 10, 20]}
