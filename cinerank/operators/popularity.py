"""What most users vote on and like, without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cinerank.operators import cleaning, ranking


def monthly_charts(valid: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The `n` catalogue movies with the most voters of each UTC month, and where each
    stood among all movies the month before (null without votes then).

    valid: valid raw rating rows.  Votes count in the month they were cast; those
    without a usable date (none, zero, or later than their arrival) are left out.
    """
    cast_at = F.timestamp_seconds("rated_epoch")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_epoch") / 86400).cast("int"))
    votes = (valid.where((F.col("rated_epoch") > 0) & (cast_at <= F.col("ingested_at")))
             .select(F.trunc(day, "month").alias("month"), "movie_id", "user_id"))
    voters = (
        cleaning.distinct_votes(votes)
        .groupBy("month", "movie_id").agg(F.count("*").alias("n_users"))
        .join(catalog.select("movie_id", "title"), "movie_id")
    )
    best_first = Window.partitionBy("month").orderBy(F.desc("n_users"), "movie_id")
    ranked = voters.withColumn("rank", F.row_number().over(best_first))
    before = ranked.select(F.add_months("month", 1).alias("month"), "movie_id", F.col("rank").alias("previous_rank"))
    return ranked.where(F.col("rank") <= n).join(before, ["month", "movie_id"], "left").select(
        "month", "rank", "movie_id", "title", "n_users", "previous_rank")


def liked_most(votes: DataFrame, catalog: DataFrame) -> DataFrame:
    """(place, movie_id, n_likes, title, genres): catalogue movies that anybody likes,
    numbered from 1 by the users who like them, then by id.

    votes: the latest vote of each user and movie.
    """
    likes = (ranking.liked_movies(votes).groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(F.count("*").alias("n_likes"))
             .join(catalog.select("movie_id", "title", "genres"), "movie_id"))
    # Only one row for each number of likes passes through a single task.
    ahead = likes.groupBy("n_likes").agg(F.count("*").alias("n")).select(
        "n_likes", (F.sum("n").over(Window.orderBy(F.desc("n_likes"))) - F.col("n")).alias("ahead"))
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("n_likes").orderBy("movie_id"))
    return likes.join(ahead, "n_likes").select(place.alias("place"), "movie_id", "n_likes", "title", "genres")


def answer_with_liked_movies(requests: DataFrame, popular: DataFrame, seen: DataFrame) -> DataFrame:
    """Each request's `k_used` most liked movies that its user has not rated.

    requests: request_id, user_id, k_used
    popular: as `liked_most` returns it
    seen: (user_id, movie_id) pairs, repeats allowed

    A user who has rated s movies finds k unseen ones among the first k + s, so no
    more than those are looked at.
    """
    wanted = requests.groupBy("user_id").agg(F.max("k_used").cast("bigint").alias("k"))
    seen = seen.join(wanted, "user_id", "left_semi").distinct()
    reach = F.least(F.col("k") + F.coalesce("n_seen", F.lit(0)), F.lit(popular.count()))
    unseen = (
        wanted.join(seen.groupBy("user_id").agg(F.count("*").alias("n_seen")), "user_id", "left")
        .where(reach > 0).select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), reach)).alias("place"))
        .join(popular, "place").join(seen, ["user_id", "movie_id"], "left_anti")
        .withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("place")))
    )
    return requests.join(unseen, "user_id").where(F.col("rank") <= F.col("k_used")).select(
        "request_id", "user_id", "rank", "movie_id", "n_likes", "title", "genres")
