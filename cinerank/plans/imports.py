"""Imports of downloaded CSV files into the catalogue and ratings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.config import MAX_ID
from cinerank.functions.ratings import epoch_to_timestamp, is_valid, rejection_reason
from cinerank.operators.cleaning import distinct_votes
from cinerank.sources import csv_files
from cinerank.sources.schemas import CATALOG, RAW_RATINGS
from cinerank.sources.tables import write_table

# Header names of the published movie and rating files.
MOVIE_COLUMNS = {"movie_id": "movieId"}
RATING_COLUMNS = {"user_id": "userId", "movie_id": "movieId", "rating": "rating", "rated_epoch": "timestamp"}


def import_catalog(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write the movies of the CSV files at `source` to `table`, and return them.

    Titles and genres are kept to the letter; a missing one is empty text.  Rows
    whose id is no number from 1 to 2^31-1 are left out.
    """
    rows = csv_files.read(spark, source, CATALOG, MOVIE_COLUMNS).where(F.col("movie_id").between(1, MAX_ID))
    return write_table(rows.select(F.col("movie_id").cast("int").alias("movie_id"), F.coalesce("title", F.lit("")).alias("title"),
                                   F.coalesce("genres", F.lit("")).alias("genres")), table)


def import_ratings(spark: SparkSession, source: str, table: str, rejected: str) -> DataFrame:
    """Write the distinct valid votes of the CSV files at `source` to `table`, and
    return them.  All other rows go to `rejected`, their values as they stand in
    the file, with the first rule each breaks."""
    text = csv_files.read_text(spark, source, list(RATING_COLUMNS.values()), line_breaks=False)
    number = {name: csv_files.typed(RAW_RATINGS[name], header) for name, header in RATING_COLUMNS.items()}
    rows = text.select(F.struct("*").alias("source"), *number.values())
    ids = F.col("user_id"), F.col("movie_id"), F.col("rating")
    valid = F.coalesce(is_valid(*ids), F.lit(False))
    write_table(rows.where(~valid).select("source.*", rejection_reason(*ids).alias("reason")), rejected)
    return write_table(distinct_votes(
        rows.where(valid).select(F.col("user_id").cast("int").alias("user_id"), F.col("movie_id").cast("int").alias("movie_id"),
                                 "rating", epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at"))), table)
