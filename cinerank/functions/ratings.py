"""Rating validation rules and reproducible hash buckets."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cinerank import config


def valid_id(c: Column) -> Column:
    """Id usable by the factor model: non-null and in 1..2^31-1."""
    return c.isNotNull() & (c >= 1) & (c <= config.MAX_ID)


def valid_rating(c: Column) -> Column:
    """Rating on the half-star scale: non-null, 0.5..5.0, a multiple of 0.5."""
    doubled = c * (1 / config.RATING_STEP)
    return (
        c.isNotNull()
        & (c >= config.RATING_MIN)
        & (c <= config.RATING_MAX)
        & (doubled == F.floor(doubled))
    )


def is_valid(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """A plain conjunction of range and null checks, so that Catalyst can push
    it into the Parquet scan and skip row groups by their statistics."""
    return valid_id(user_id) & valid_id(movie_id) & valid_rating(rating)


def rejection_reason(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Name of the first rule a raw rating breaks, or null when it is valid."""
    return (
        F.when(~F.coalesce(valid_id(user_id), F.lit(False)), F.lit("user_id"))
        .when(~F.coalesce(valid_id(movie_id), F.lit(False)), F.lit("movie_id"))
        .when(~F.coalesce(valid_rating(rating), F.lit(False)), F.lit("rating"))
    )


def epoch_to_timestamp(c: Column) -> Column:
    """Seconds since 1970-01-01 UTC as a timestamp; null stays null."""
    return F.timestamp_seconds(c)


def bucket(salt: str, user_id: Column, movie_id: Column, seed: int = config.SEED) -> Column:
    """Reproducible bucket 0..9999 of a (user, movie) pair.

    The first 8 hex digits of md5('salt:seed:user:movie') read as an unsigned
    number, modulo 10,000.  It depends only on the pair, never on partitioning
    or row order, and other engines can compute it the same way.
    """
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % config.BUCKETS).cast("int")
