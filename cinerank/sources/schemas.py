"""Declared schemas of the input tables.

Reading with a declared schema avoids an inference pass per read and pins the
types the operators rely on (64-bit ids in the raw tables, 32-bit ids once
validated for the factor model).
"""

from pyspark.sql import types as T

RAW_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_epoch", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_input", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SEARCH_LOG = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("query_title", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FACTORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

CLEAN_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LOOKUP_CACHE = T.StructType(
    [
        T.StructField("query_title", T.StringType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
