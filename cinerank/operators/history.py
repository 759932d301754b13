"""What each user has already rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank.operators.joins import ID_ROW_BYTES, checked_broadcast


def seen_items(raw: DataFrame) -> DataFrame:
    """One row per distinct (user, movie) among raw rows with a movie id, valid
    or not, with the number of rows of the pair.

    The count aggregates map-side first, so the guest account's repeated votes
    shrink to one partial row per pair and task before the shuffle.
    """
    return (raw.where(F.col("movie_id").isNotNull())
            .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n_votes")))


def seen_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs that mark a movie as seen."""
    return seen_rows(raw).distinct()


def seen_rows(raw: DataFrame) -> DataFrame:
    """(user_id, movie_id) of every rating row with a movie, repeats kept:
    for consumers that de-duplicate while aggregating anyway."""
    return raw.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id")


def user_history(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Every raw row of the given users, as stored.

    Rows are picked where they are read: dealt out by user, all those of one very
    busy account would meet in one task."""
    return raw.join(checked_broadcast(users.select("user_id"), ID_ROW_BYTES), "user_id", "left_semi")


def unseen_counts(raw: DataFrame, users: DataFrame, catalog: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Per user: catalogue movies seen, unseen, and unseen that the model can score."""
    listed = catalog.select("movie_id").distinct()
    scorable = item_factors.select(F.col("id").alias("movie_id"), F.lit(True).alias("has_factor"))
    listed = listed.join(scorable, "movie_id", "left").select(
        "movie_id", F.coalesce("has_factor", F.lit(False)).alias("has_factor"))
    sizes = listed.agg(F.count(F.lit(1)).alias("n"), F.count_if("has_factor").alias("n_scorable"))
    seen = (user_history(raw, users).where(F.col("movie_id").isNotNull())
            .select("user_id", "movie_id").distinct()
            .join(listed, "movie_id")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_seen_listed"), F.count_if("has_factor").alias("n_seen_scorable")))
    n_listed = sizes.select("n").scalar()
    n_scorable = sizes.select("n_scorable").scalar()
    out = users.select("user_id").join(seen, "user_id", "left").fillna(0, ["n_seen_listed", "n_seen_scorable"])
    return out.select(
        "user_id",
        F.col("n_seen_listed").cast("bigint").alias("n_seen_listed"),
        (n_listed - F.col("n_seen_listed")).cast("bigint").alias("n_unseen"),
        (n_scorable - F.col("n_seen_scorable")).cast("bigint").alias("n_unseen_scorable"),
    )


def genre_report(votes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: its movies, their votes, the users who cast them and the mean
    rating.  A movie counts in full for each of its genres; genres without votes stay."""
    genres = catalog.select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")).where("genre != ''").distinct()
    movies = genres.groupBy("genre").agg(F.count("*").alias("n_movies"))
    rated = votes.select(F.col("movie_id").cast("bigint").alias("movie_id"), "user_id", "rating").join(
        checked_broadcast(genres, row_bytes=64), "movie_id")
    # One row per genre and user first: no task then holds all users of a genre.
    users = rated.groupBy("genre", "user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    totals = users.groupBy("genre").agg(
        F.sum("n").alias("n_votes"), F.count("*").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    return movies.join(totals, "genre", "left").fillna(0, ["n_votes", "n_users"]).select(
        "genre", "n_movies", "n_votes", "n_users", "mean_rating")
