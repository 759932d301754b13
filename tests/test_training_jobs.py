"""Jobs that train a model, against NumPy on the vectors they store.

The tables are made up: sixty users, forty movies, and user 1 has rated a few only.
"""

import datetime as dt

import numpy as np
import pytest

from cinerank.operators import cleaning, sampling
from cinerank.plans import jobs
from cinerank.plans.models import ModelLocation
from cinerank.sources import schemas
from cinerank.sources.model_store import FactorModel
from cinerank.sources.tables import read_named

SEEN_BY_FIRST = {1, 2, 3, 4, 5}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    home, now = str(tmp_path_factory.mktemp("tables")), dt.datetime(2024, 1, 1)
    votes = [(u, m, (u * m % 9 + 2) / 2, 1700000000 + u, now) for u in range(1, 61) for m in range(1, 41) if u > 1 or m in SEEN_BY_FIRST]
    tables = {
        "movie_ratings": (votes, schemas.RAW_RATINGS),
        "movie_catalog": ([(m, f"Movie {m} (2000)", "Drama") for m in range(1, 39)], schemas.CATALOG),
        "rec_requests": ([(1, "1", 4, now), (2, "x", 4, now), (3, " 7 ", 3, now)], schemas.REQUESTS),
        "title_searches": ([], schemas.SEARCH_LOG),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{home}/{name}.parquet")
    return home


def vectors(model):
    return ({row.id: np.array(row.features) for row in side.collect()} for side in (model.user_factors, model.item_factors))


def best(user, movies, allowed, n):
    return sorted(allowed & movies.keys(), key=lambda m: -float(user @ movies[m]))[:n]


def test_evaluation_on_all_ratings(spark, folder):
    got = jobs.train_and_evaluate_full(spark, folder).first()
    users, movies = vectors(ModelLocation(folder=jobs._out_dir(spark, folder, "models/full-holdout")).load(spark))
    rows = sampling.assign_side(cleaning.clean_ratings(read_named(spark, folder, "movie_ratings"))).collect()
    errors = [row.rating - users[row.user_id] @ movies[row.movie_id] for row in rows if row.side == "test"]
    assert (got.n_train + got.n_test, got.n_scored, got.n_dropped) == (len(rows), len(errors), 0)
    assert got.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-4)


def test_requests_are_served_from_the_new_model(spark, folder):
    rows = jobs.train_and_recommend_requests(spark, folder).collect()
    users, movies = vectors(ModelLocation(folder=jobs._out_dir(spark, folder, "models/full-serving")).load(spark))
    for request, user, k in ((1, 1, 4), (3, 7, 3)):
        got = [row.movie_id for row in sorted(rows, key=lambda row: row.rank) if row.request_id == request]
        assert got == [m for m in best(users[user], movies, set(range(1, 41)), k) if m < 39]
    assert {row.request_id for row in rows} <= {1, 3}


def test_batch_job_lists_unseen_movies(spark, folder):
    location, random = jobs._saved_model_location(folder), np.random.default_rng(3)
    sides = [spark.createDataFrame([(k, random.normal(size=10).tolist()) for k in range(1, n)], schemas.FACTORS) for n in (61, 41)]
    location.save(FactorModel(*sides))
    users, movies = vectors(location.load(spark))
    got = sorted(jobs.batch_train_and_recommend(spark, folder).collect(), key=lambda row: row.rank)
    assert [row.movie_id for row in got] == best(users[1], movies, set(range(1, 39)) - SEEN_BY_FIRST, 10) and len(got) == 10
