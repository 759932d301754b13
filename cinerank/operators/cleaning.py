"""Validation of raw rating events.

A raw row is valid when user_id and movie_id lie in 1..2^31-1 and its rating is
a half star between 0.5 and 5.0.  Valid rows become the clean ratings table
(exact repeats written once, re-votes kept as separate rows); invalid rows go
to a quarantine table together with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank.functions.ratings import epoch_to_timestamp, is_valid, rejection_reason

RAW_COLUMNS = ["user_id", "movie_id", "rating", "rated_epoch", "ingested_at"]


def _valid(raw: DataFrame):
    return is_valid(raw["user_id"], raw["movie_id"], raw["rating"])


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row (repeats included) with the first rule it breaks."""
    reason = rejection_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    return raw.where(~F.coalesce(_valid(raw), F.lit(False))).select(*RAW_COLUMNS, reason.alias("reason"))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Valid raw rows, repeats kept, in the raw column layout."""
    return raw.where(_valid(raw)).select(*RAW_COLUMNS)


def to_clean_layout(rows: DataFrame) -> DataFrame:
    """Raw-layout valid rows as clean ratings: 32-bit ids, epoch as timestamp."""
    return rows.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("rating"),
        epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at"),
        F.col("ingested_at"),
    )


def distinct_votes(rows: DataFrame) -> DataFrame:
    """Each distinct row once, for rows that hardly ever repeat.  They are dealt out
    first: a task that reads a large file would otherwise hold nearly all of it in
    memory to find the few repeats there."""
    return rows.repartition(*rows.columns).distinct()


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid rows, each distinct row once.

    The de-duplication shuffles on all five columns, so the guest account's
    many rows spread over every reducer instead of landing on one.
    """
    return to_clean_layout(distinct_votes(valid_rows(raw)))


def rating_triples(clean: DataFrame) -> DataFrame:
    """(user, movie, rating) training triples; repeated votes are not merged."""
    return clean.select("user_id", "movie_id", "rating")


def latest_votes(clean_rows: DataFrame) -> DataFrame:
    """One row per (user, movie): the vote with the greatest rated_at, then
    ingested_at, then rating.  Rows without rated_at are ignored.

    `max` over a struct is an algebraic aggregate, so each map task keeps only
    its own latest vote per pair before the shuffle (no per-pair sort).
    """
    latest = (
        clean_rows.where(F.col("rated_at").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("v"))
    )
    return latest.select("user_id", "movie_id", "v.rating", "v.rated_at", "v.ingested_at")
