"""Readers and writers for the recommender's tables.

Readers take a path and a format and always apply a declared schema.  Parquet
is the default; CSV columns are found by header name (see `csv_files`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources import csv_files, schemas

TABLES = {
    "movie_ratings": schemas.RAW_RATINGS,
    "movie_catalog": schemas.CATALOG,
    "rec_requests": schemas.REQUESTS,
    "title_searches": schemas.SEARCH_LOG,
    "model_user_factors": schemas.FACTORS,
    "model_item_factors": schemas.FACTORS,
}


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema.  CSV values that do not fit their
    type are null."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return csv_files.read(spark, path, schema)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format: {fmt}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table from a folder holding one Parquet table per name."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name])


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.RAW_RATINGS, fmt)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.CATALOG, fmt)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.REQUESTS, fmt)


def read_search_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.SEARCH_LOG, fmt)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that starts in this context when it ends.
    Otherwise they stay until the driver collects garbage, which a long row of steps
    may fill the disks before."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing earlier contents, and return
    the rows read back from the written folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_dropped(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The file system that serves `path` (local, HDFS or an object store), and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists.  Other failures propagate."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of a folder's entries; none when the folder is absent."""
    fs, hpath = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []
