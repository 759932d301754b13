"""Similar movies, and lists for users outside the model, against NumPy."""

import numpy as np

from cinerank.operators import similar
from cinerank.plans import jobs


def test_similar_movies_equal_brute_force(spark, sf0001):
    rows = jobs.similar_movies(spark, sf0001).collect()
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{sf0001}/movie_catalog.parquet").collect()}
    vectors = {r.id: np.array(r.features, float) for r in spark.read.parquet(f"{sf0001}/model_item_factors.parquet").collect()}
    ids = np.array(sorted(k for k in vectors if k in titles and vectors[k].any()))
    units = np.stack([vectors[k] / np.linalg.norm(vectors[k]) for k in ids])
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    place = {movie: k for k, movie in enumerate(ids)}
    lists = {}
    for r in rows:
        assert r.movie_id != r.similar_movie_id and (r.title, r.similar_title) == (titles[r.movie_id], titles[r.similar_movie_id])
        assert abs(cosines[place[r.movie_id], place[r.similar_movie_id]] - r.similarity) < 1e-12
        lists.setdefault(r.movie_id, {})[r.rank] = r.similarity
    assert sorted(lists) == list(ids)
    for movie, found in lists.items():
        assert sorted(found) == list(range(1, 11))
        best = np.sort(cosines[place[movie]])[::-1][:10]
        assert np.allclose([found[k] for k in range(1, 11)], best, atol=1e-12)


def test_lengths_do_not_matter_and_zeros_have_no_direction(spark):
    def listed(scale):
        movies = spark.createDataFrame([(1, [1.0, 0.0]), (2, [scale, scale]), (3, [0.0, 2.0]), (4, [0.0, 0.0])], "movie_id long, features array<float>")
        titles = movies.select("movie_id", "movie_id").toDF("movie_id", "title")
        return sorted((r.movie_id, r.rank, r.similar_movie_id) for r in similar.similar_movies(movies, titles, 1).collect())

    assert listed(1.0) == listed(0.25) and [row[:2] for row in listed(1.0)] == [(1, 1), (2, 1), (3, 1)]


def test_new_users_get_their_best_unseen_movies(spark, sf0001):
    rows = jobs.recommend_new_users(spark, sf0001).collect()
    solved = {r.user_id: np.array(r.features, float) for r in jobs.als_user_solve(spark, sf0001).collect()}
    known = {r.id for r in spark.read.parquet(f"{sf0001}/model_user_factors.parquet").collect()}
    listed = {r.movie_id for r in spark.read.parquet(f"{sf0001}/movie_catalog.parquet").collect()}
    movies = {r.id: np.array(r.features, float) for r in spark.read.parquet(f"{sf0001}/model_item_factors.parquet").collect() if r.id in listed}
    seen = {(r.user_id, r.movie_id) for r in spark.read.parquet(f"{sf0001}/movie_ratings.parquet").collect()}
    lists = {}
    for r in rows:
        lists.setdefault(r.user_id, {})[r.rank] = r.score
        assert (r.user_id, r.movie_id) not in seen and abs(solved[r.user_id] @ movies[r.movie_id] - r.score) < 1e-3
    assert set(lists) == set(solved) - known
    for user, found in lists.items():
        best = sorted((solved[user] @ vector for movie, vector in movies.items() if (user, movie) not in seen), reverse=True)[:10]
        assert np.allclose([found[k] for k in sorted(found)], best, atol=1e-3)
