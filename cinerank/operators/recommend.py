"""Recommendation lists from a factor model.

Two list kinds exist, matching the two ways the recommender is used:

* model lists (`recommend_for_users`): the best k of every movie the model
  knows, rated or not, listed in the catalogue or not;
* unseen lists (`recommend_unseen`): the best n catalogue movies with a vector
  that the user has never rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank import config
from cinerank.operators.joins import ID_ROW_BYTES, checked_broadcast
from cinerank.operators.topk import top_k
from cinerank.sources.model_store import FactorModel


def _user_vectors(model: FactorModel, users: DataFrame) -> DataFrame:
    cols = ["user_id"] + (["k"] if "k" in users.columns else [])
    vectors = model.user_factors.select(F.col("id").cast("bigint").alias("user_id"), "features")
    return users.select(*cols).join(vectors, "user_id")


def _all_user_vectors(model: FactorModel) -> DataFrame:
    return model.user_factors.select(F.col("id").cast("bigint").alias("user_id"), "features")


def _movie_vectors(model: FactorModel) -> DataFrame:
    return model.item_factors.select(F.col("id").cast("bigint").alias("movie_id"), "features")


def _bounds(model: FactorModel, users: DataFrame | None = None) -> dict:
    """Upper bounds of the rows to score, for block sizing: the users asked for,
    or the model's, and the model's movies (Parquet counts those from metadata)."""
    asked = model.user_factors if users is None else users
    return {"max_users": asked.count(), "max_movies": model.item_factors.count()}


def recommend_for_users(model: FactorModel, users: DataFrame, k: int = config.PAGE_LIST_SIZE) -> DataFrame:
    """Best k model movies per user, seen ones included.

    `users` holds distinct `user_id`s and optionally a per-user `k`; users
    without a vector get no rows.  Returns user_id, rank, movie_id, score.
    """
    return top_k(_user_vectors(model, users), _movie_vectors(model), k, **_bounds(model, users))


def recommend_all_users(model: FactorModel, k: int = config.UNSEEN_LIST_SIZE) -> DataFrame:
    """Best k model movies for every user of the model."""
    return top_k(_all_user_vectors(model), _movie_vectors(model), k, **_bounds(model))


def nest(recs: DataFrame) -> DataFrame:
    """One row per user holding the ranked list of (movie_id, score) structs."""
    return (recs.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id", "score"))).alias("l"))
            .select("user_id", F.transform("l", lambda r: F.struct(
                r["movie_id"].alias("movie_id"), r["score"].alias("score"))).alias("recommendations")))


def flatten(nested: DataFrame, column: str = "recommendations", item: str = "movie_id",
            score: str = "score") -> DataFrame:
    """One row per recommendation from lists of (item, score) structs, with
    rank = position + 1; accepts Spark ML's `recommendForUserSubset` output
    (item column named after the model's item column, score named `rating`)."""
    exploded = nested.select("user_id", F.posexplode(column).alias("pos", "rec"))
    return exploded.select(
        F.col("user_id").cast("bigint").alias("user_id"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item}").cast("bigint").alias("movie_id"), F.col(f"rec.{score}").cast("float").alias("score"))


def audit(recs: DataFrame, seen: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each recommendation with two marks: whether the user has rated the movie
    (`seen` holds distinct pairs), and whether the catalogue lists it."""
    rated = seen.select("user_id", "movie_id", F.lit(True).alias("rated"))
    listed = catalog.select("movie_id", F.lit(True).alias("listed")).distinct()
    return recs.join(rated, ["user_id", "movie_id"], "left").join(listed, "movie_id", "left").select(
        "user_id", "rank", "movie_id", "score", F.coalesce("rated", F.lit(False)).alias("already_rated"),
        F.coalesce("listed", F.lit(False)).alias("in_catalog"))


def find_audience(model: FactorModel, seen: DataFrame, catalog: DataFrame, n: int = config.UNSEEN_LIST_SIZE) -> DataFrame:
    """The n users who would like each catalogue movie most and have not rated it:
    the unseen lists with users and movies changing places."""
    movies = candidate_movies(model, catalog).withColumnRenamed("movie_id", "user_id")
    users = _all_user_vectors(model).withColumnRenamed("user_id", "movie_id")
    pairs = seen.select(F.col("movie_id").alias("user_id"), F.col("user_id").alias("movie_id"))
    found = top_k(movies, users, n, exclude=pairs, max_users=model.item_factors.count(), max_movies=model.user_factors.count())
    ranked = found.select(F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("user_id"), "score")
    return ranked.join(catalog.select("movie_id", "title"), "movie_id")


def with_titles(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep recommendations whose movie the catalogue lists and add title and
    genres.  Ranks keep their values, so unlisted movies leave gaps."""
    titles = catalog.select(F.col("movie_id").cast("bigint").alias("movie_id"), "title", "genres")
    return recs.join(titles, "movie_id").select("user_id", "rank", "movie_id", "score", "title", "genres")


def candidate_movies(model: FactorModel, catalog: DataFrame) -> DataFrame:
    """Catalogue movies with a vector: movie_id, features."""
    listed = catalog.select(F.col("movie_id").cast("bigint").alias("movie_id")).distinct()
    return _movie_vectors(model).join(listed, "movie_id", "left_semi")


def recommend_unseen(model: FactorModel, users: DataFrame | None, seen: DataFrame, catalog: DataFrame,
                     n: int = config.UNSEEN_LIST_SIZE) -> DataFrame:
    """Best n unseen catalogue movies per user, with title and genres.

    `users` may carry a per-user `k` column, which then replaces `n`; None
    stands for every user of the model.

    `seen` holds (user_id, movie_id) of any rating row; repeats are fine.
    Of requested users, only their own pairs with candidate movies travel to the
    scoring groups; for all users, all pairs do (collected per user and movie block, with repeats removed
    map-side), where they are masked before ranking; the list is therefore
    exact even for a user who has rated almost everything.
    """
    user_vecs = _all_user_vectors(model) if users is None else _user_vectors(model, users)
    movies = candidate_movies(model, catalog)
    exclude = seen.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"))
    if users is not None:
        # Votes are filtered where they are read: dealt out by user, all those of one
        # very busy account would meet in one task.
        asked = users.select(F.col("user_id").cast("bigint").alias("user_id"))
        exclude = (exclude.join(checked_broadcast(asked, ID_ROW_BYTES), "user_id", "left_semi")
                   .join(checked_broadcast(movies.select("movie_id"), ID_ROW_BYTES), "movie_id", "left_semi"))
    recs = top_k(user_vecs, movies, n, exclude=exclude, **_bounds(model, users))
    return with_titles(recs, catalog)
