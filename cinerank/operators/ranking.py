"""Judging recommendation lists by the movies users liked later."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, functions as F

LIKED = 4.0  # the lowest rating of a liked movie


def liked_movies(votes: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs with a vote of four stars or more."""
    return votes.where(F.col("rating") >= LIKED).select("user_id", "movie_id").distinct()


def evaluate_lists(lists: DataFrame, liked: DataFrame, n: int = 10) -> DataFrame:
    """One row: the users of `liked`, and the means over them of precision, recall and
    discounted gain of their first `n` recommendations; null without users.

    lists: user_id, rank, movie_id, one row per recommendation; a user without any
           counts with zeros.
    liked: distinct (user_id, movie_id) pairs to be found.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    hits = (lists.where(F.col("rank") <= n).join(liked, ["user_id", "movie_id"], "left_semi")
            .groupBy("user_id").agg(F.count("*").alias("hits"), F.sum(gain).alias("gain")))
    best = F.array(*(F.lit(total) for total in accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1))))
    users = liked.groupBy("user_id").agg(F.count("*").alias("liked")).join(hits, "user_id", "left").fillna(0, ["hits", "gain"])
    return users.agg(
        F.count("*").alias("n_users"),
        F.avg(F.col("hits") / n).alias(f"precision_at_{n}"),
        F.avg(F.col("hits") / F.col("liked")).alias(f"recall_at_{n}"),
        F.avg(F.col("gain") / F.get(best, F.least("liked", F.lit(n)).cast("int") - 1)).alias(f"ndcg_at_{n}"))
