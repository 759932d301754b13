"""Sampling and train/test splitting of clean ratings.

The default method hashes the (user, movie) pair (see `functions.ratings.bucket`),
so the sample and the split are the same for any partitioning or row order,
keep all rows of a pair together, and cost one narrow projection: no shuffle.
The `random` method draws for every clean row on its own, as Spark's `sample`
and `randomSplit` do, but from a hash of the row, so its choice is stable too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinerank import config
from cinerank.functions.ratings import bucket

TRIPLE = ["user_id", "movie_id", "rating"]


def sample_ratings(clean: DataFrame, sample_buckets: int = config.SAMPLE_BUCKETS,
                   seed: int = config.SEED, salt: str = config.SAMPLE_SALT) -> DataFrame:
    """Reproducible sample: pairs whose sample bucket is below `sample_buckets`
    (500 of 10,000 buckets = 5%)."""
    keep = bucket(salt, F.col("user_id"), F.col("movie_id"), seed) < sample_buckets
    return clean.where(keep).select(*TRIPLE)


def assign_side(df: DataFrame, train_buckets: int = config.TRAIN_BUCKETS,
                seed: int = config.SEED, salt: str = config.SPLIT_SALT) -> DataFrame:
    """Add `side`: 'train' when the split bucket is below `train_buckets`."""
    b = bucket(salt, F.col("user_id"), F.col("movie_id"), seed)
    return df.withColumn("side", F.when(b < train_buckets, F.lit("train")).otherwise(F.lit("test")))


def split_ratings(sample: DataFrame, train_buckets: int = config.TRAIN_BUCKETS,
                  seed: int = config.SEED) -> DataFrame:
    """Sample rows with their side; both sides never share a pair."""
    return assign_side(sample.select(*TRIPLE), train_buckets, seed)


def split_sizes(clean: DataFrame, sample_buckets: int = config.SAMPLE_BUCKETS,
                train_buckets: int = config.TRAIN_BUCKETS, seed: int = config.SEED) -> DataFrame:
    """Counts of clean, sample, train and test rows in one scan."""
    in_sample = bucket(config.SAMPLE_SALT, F.col("user_id"), F.col("movie_id"), seed) < sample_buckets
    in_train = bucket(config.SPLIT_SALT, F.col("user_id"), F.col("movie_id"), seed) < train_buckets
    return clean.agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if(in_sample).alias("n_sample"),
        F.count_if(in_sample & in_train).alias("n_train"),
        F.count_if(in_sample & ~in_train).alias("n_test"),
    )


def draw(rows: DataFrame, salt: str, seed: int) -> Column:
    """A number from 0 to 1 for each row, from a hash of all its columns: clean
    rows are distinct, so draws act as independent, and they never change when
    a row is read again in another order."""
    bits = F.xxhash64(*(F.col(name) for name in sorted(rows.columns)), F.lit(salt), F.lit(seed))
    return F.pmod(bits, F.lit(1 << 53)) / float(1 << 53)


def sample_ratings_random(clean: DataFrame, fraction: float = 0.05, seed: int = config.SEED) -> DataFrame:
    """Bernoulli sample without replacement: each clean row stands or falls alone."""
    return clean.where(draw(clean, "sample", seed) < fraction).select(*TRIPLE)


def split_ratings_random(clean: DataFrame, fraction: float = 0.05, train_share: float = 0.8,
                         seed: int = config.SEED) -> DataFrame:
    """The same sample of the clean rows, each row on one side at random."""
    side = F.when(draw(clean, "split", seed) < train_share, F.lit("train")).otherwise(F.lit("test"))
    return clean.where(draw(clean, "sample", seed) < fraction).select(*TRIPLE, side.alias("side"))
