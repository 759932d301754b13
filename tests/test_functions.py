"""Column rules: request parsing, rating validity, buckets, search titles,
and display details against a per-row reading of the response text."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cinerank import config
from cinerank.functions.ratings import bucket, rejection_reason, valid_rating
from cinerank.functions.requests import parse_user_id

CASES = [
    (" 7 ", 7), ("\t12\t", 12), ("+601", 601), ("-5", -5), ("007", 7), ("0", 0),
    ("000000000000000000000042", 42), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("x", None), ("7.5", None), ("", None), (None, None), ("1099511627776", None), ("1_0", None),
    ("2147483648", None), ("-2147483649", None), ("1 2", None), ("٣٤", None), ("0x1F", None),
    ("7e3", None), ("12\n", None), ("\n12", None), ("+", None), ("--1", None), ("12.0", None),
    ("user 7", None), (" 7", None), ("9999999999999", None),
]


def test_parse_user_id(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(parse_user_id(F.col("t"))).collect()]
    assert got == [v for _, v in CASES]


def test_rating_rules(spark):
    vals = [0.5, 5.0, 3.5, 1.0, 0.0, -1.0, 5.5, 6.0, 10.0, 0.25, 1.2, 2.25, 3.7, 4.75, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    got = [r[0] for r in df.select(F.coalesce(valid_rating(F.col("r")), F.lit(False))).collect()]
    assert got == [True, True, True, True] + [False] * 12


def test_first_failed_rule(spark):
    rows = [(None, 1, 3.0), (0, None, 9.0), (2**33, 1, 3.0), (1, None, 3.0), (1, 0, 3.0), (1, 2, 0.25), (1, 2, 3.0)]
    df = spark.createDataFrame(rows, "u bigint, m bigint, r double")
    got = [r[0] for r in df.select(rejection_reason(F.col("u"), F.col("m"), F.col("r"))).collect()]
    assert got == ["user_id", "user_id", "user_id", "movie_id", "movie_id", "rating", None]


def test_bucket_is_md5_prefix(spark):
    pairs = [(1, 1), (7, 123456), (2147483647, 5), (42, 42)]
    df = spark.createDataFrame(pairs, "u int, m int")
    got = [r[0] for r in df.select(bucket("sample", F.col("u"), F.col("m"))).collect()]
    want = [int(hashlib.md5(f"sample:42:{u}:{m}".encode()).hexdigest()[:8], 16) % 10000 for u, m in pairs]
    assert got == want


POSTERS, NO_POSTER = config.POSTER_PREFIX, config.PLACEHOLDER_POSTER
NOTHING = (NO_POSTER, config.NO_VOTE, config.NO_SYNOPSIS)

# Made-up response bodies, one or more for each display rule, and what the page shows.
SHOWN = [
    ('{"results":[]}', NOTHING),
    ("{broken", NOTHING),
    ("", NOTHING),
    (None, NOTHING),
    ('{"page":1}', NOTHING),
    ('{"results":"x"}', NOTHING),
    ('{"results":[5]}', NOTHING),
    ('[{"results":[1]}]', NOTHING),
    ('{"results":[{"poster_path":"/a.jpg"}]} xyz', NOTHING),
    ('{"results":[{"poster_path":null,"vote_average":6.5,"overview":""}]}', (NO_POSTER, "⭐ 6.5", "")),
    ('{"results":[{"poster_path":"/a.jpg","vote_average":7.25,"overview":null}]}', (POSTERS + "/a.jpg", "⭐ 7.25", config.NO_SYNOPSIS)),
    ('{"results":[{"poster_path":""}]}', (NO_POSTER, "⭐ N/A", config.MISSING_SYNOPSIS)),
    ('{"results":[{"poster_path":"/b.jpg","vote_average":8.0,"overview":"' + "x" * 120 + '"}]}', (POSTERS + "/b.jpg", "⭐ 8.0", "x" * 120)),
    ('{"results":[{"poster_path":"/c.jpg","vote_average":7,"overview":"' + "y" * 121 + '"},{"poster_path":"/second.jpg"}]}',
     (POSTERS + "/c.jpg", "⭐ 7", "y" * 120 + "...")),
    ('{"results":[{"vote_average":null,"overview":"caf\\u00e9 \\u00e0 la carte"}]}', (NO_POSTER, "⭐ None", "café à la carte")),
]
