"""Validation of recommendation requests as typed by users."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank import config
from cinerank.functions.requests import list_size, parse_user_id


def validate_requests(requests: DataFrame, default_k: int = config.PAGE_LIST_SIZE) -> DataFrame:
    """request_id, user_id (parsed, null when invalid), k_used, is_valid."""
    parsed = requests.select(
        "request_id",
        parse_user_id(F.col("user_input")).alias("user_id"),
        list_size(F.col("k"), default_k).alias("k_used"),
    )
    return parsed.withColumn("is_valid", F.col("user_id").isNotNull() & (F.col("k_used") >= 1))


def requested_users(validated: DataFrame) -> DataFrame:
    """Distinct user ids of valid requests, as bigint."""
    return (validated.where("is_valid").select(F.col("user_id").cast("bigint").alias("user_id"))
            .distinct())


def user_coverage(users: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Whether the model holds a vector for each user."""
    known = user_factors.select(F.col("id").cast("bigint").alias("user_id"), F.lit(True).alias("has_model"))
    return (users.join(known, "user_id", "left")
            .select("user_id", F.coalesce("has_model", F.lit(False)).alias("has_model")))


def user_table(spark, ids) -> DataFrame:
    """Distinct users to serve, from a DataFrame with `user_id` or from ids."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()
    return spark.createDataFrame([(int(i),) for i in ids], "user_id bigint").distinct()
