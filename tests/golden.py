"""A hand-sized model and catalogue with known answers.

Rank-2 vectors: user 1 = [1, 2], user 2 = [2, 0.5]; user 3 has none.
Movie 50 has no vector (cold) and movie 60 is not in the catalogue.
"""

from cinerank.sources.model_store import model_from_tables

USERS = [(1, [1.0, 2.0]), (2, [2.0, 0.5])]
MOVIES = [(10, [2.0, 1.0]), (20, [1.0, 1.0]), (30, [0.0, 1.5]), (40, [1.0, 0.5]), (60, [3.0, 2.0])]
CATALOG = [
    (10, "Harbor, The (1999)", "Drama"),
    (20, "Glass Road (Camino de cristal) (2004)", "Drama|Romance"),
    (30, "Nine Kites", "Comedy"),
    (40, "Salt & Iron (2011)", "Action"),
    (50, 'Say "Go", Now (2001)', "(no genres listed)"),
]
RATINGS = [(1, 10, 5.0), (2, 20, 2.0), (2, 40, 2.0), (2, 50, 3.0), (3, 10, 4.0)]


def model(spark):
    u = spark.createDataFrame(USERS, "id bigint, features array<float>")
    m = spark.createDataFrame(MOVIES, "id bigint, features array<float>")
    return model_from_tables(u, m, rank=2)


def catalog(spark):
    return spark.createDataFrame(CATALOG, "movie_id bigint, title string, genres string")


def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double")


def users(spark, ids=(1, 2, 3)):
    return spark.createDataFrame([(i,) for i in ids], "user_id bigint")
