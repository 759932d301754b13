"""Movies whose vectors point the same way."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank.operators.topk import top_k


def directions(movies: DataFrame) -> DataFrame:
    """(movie_id, features): vectors scaled to length 1, in double.  Those of zeros
    have no direction and are left out."""
    vector = F.col("features").cast("array<double>")
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    return (movies.select("movie_id", vector.alias("features"), length.alias("length")).where("length > 0")
            .select("movie_id", F.transform("features", lambda x: x / F.col("length")).alias("features")))


def similar_movies(movies: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """The `n` movies most like each movie, by the cosine of the angle between their
    vectors.

    movies: movie_id, features, one row per movie
    titles: movie_id, title
    """
    units = directions(movies)
    size = units.count()
    others = top_k(units.withColumnRenamed("movie_id", "user_id"), units, n, max_users=size, max_movies=size, score_type="double",
                   exclude=units.select(F.col("movie_id").alias("user_id"), "movie_id"))
    names = titles.select("movie_id", "title")
    listed = others.select(F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_movie_id"),
                           F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"))
    return listed.join(names, "movie_id").join(
        names.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title")), "similar_movie_id"
    ).select("movie_id", "title", "rank", "similar_movie_id", "similar_title", "similarity")


def explain_lists(lists: DataFrame, liked: DataFrame, movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Each recommendation with the movie its user liked that is most like it, by the
    angle between their vectors; equally similar ones go by smaller id.  The reason is
    null where the user liked no movie with a direction, or the recommended one has none.

    lists: user_id, rank, movie_id, title
    liked: distinct (user_id, movie_id) pairs
    movies: movie_id, features, one row per movie
    titles: movie_id, title
    """
    units = directions(movies)
    mine = (liked.join(lists.select("user_id").distinct(), "user_id", "left_semi").join(titles.select("movie_id"), "movie_id")
            .join(units, "movie_id").select("user_id", F.col("movie_id").alias("liked_movie_id"), F.col("features").alias("liked_features")))
    cosine = F.aggregate(F.zip_with("features", "liked_features", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    # Rounding keeps vectors of one direction equal.
    order = F.struct(F.round("similarity", 12), -F.col("liked_movie_id"))
    reasons = (
        lists.select("user_id", "movie_id").join(units, "movie_id").join(mine, "user_id")
        .select("user_id", "movie_id", "liked_movie_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)).alias("similarity"))
        .groupBy("user_id", "movie_id").agg(F.max_by(F.struct("liked_movie_id", "similarity"), order).alias("reason"))
        .select("user_id", "movie_id", "reason.*")
        .join(titles.select(F.col("movie_id").alias("liked_movie_id"), F.col("title").alias("liked_title")), "liked_movie_id")
    )
    return lists.join(reasons, ["user_id", "movie_id"], "left").select(
        "user_id", "rank", "movie_id", "title", "liked_movie_id", "liked_title", "similarity")
