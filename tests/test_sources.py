"""Reading text sources with declared schemas, and small table builders."""

import time

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from cinerank.operators import cleaning, recommend
from cinerank.operators.requests import user_table
from cinerank.plans.models import ModelLocation
from cinerank.sources import model_store
from cinerank.sources.tables import read_catalog, read_ratings, write_table
from tests import golden


def test_csv_catalog_keeps_quoted_titles(spark, scratch):
    # made-up catalogue rows in RFC 4180 quoting: commas and doubled quotes inside quotes
    text = ('movie_id,title,genres\n'
            '10,"Harbor, The (1999)",Drama\n'
            '50,"Say ""Go"", Now (2001)",(no genres listed)\n'
            '60,  Spaced Title (2003) ,Comedy|Drama\n')
    path = f"{scratch}/movies.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r.movie_id: (r.title, r.genres) for r in read_catalog(spark, path, fmt="csv").collect()}
    assert rows == {10: ("Harbor, The (1999)", "Drama"), 50: ('Say "Go", Now (2001)', "(no genres listed)"),
                    60: ("  Spaced Title (2003) ", "Comedy|Drama")}


def test_csv_ratings_with_declared_types(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("user_id,movie_id,rating,rated_epoch,ingested_at\n1,10,4.5,1577836800,2020-01-01 00:00:00\n"
                 "8589934592,,x,,2020-01-02 00:00:00\n")
    rows = read_ratings(spark, path, fmt="csv").collect()
    assert rows[0].user_id == 1 and rows[0].rating == 4.5
    assert rows[1].user_id == 8589934592 and rows[1].movie_id is None and rows[1].rating is None


def test_csv_columns_are_found_by_name(spark, scratch):
    path = f"{scratch}/swapped.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("movie_id,user_id,note,rating,rated_epoch,ingested_at\n10,1,x,4.5,1577836800,2020-01-01 00:00:00\n")
    row = read_ratings(spark, path, fmt="csv").first()
    assert (row.user_id, row.movie_id, row.rating) == (1, 10, 4.5)
    with pytest.raises(ValueError, match="genres"):
        with open(f"{scratch}/short.csv", "w", encoding="utf-8") as fh:
            fh.write("movie_id,title\n1,a\n")
        read_catalog(spark, f"{scratch}/short.csv", fmt="csv")


def test_half_a_model_is_not_an_absent_one(spark, scratch):
    vectors = spark.createDataFrame([(1, [0.5])], "id int, features array<float>")
    location = ModelLocation(user_table=f"{scratch}/users", item_table=f"{scratch}/movies", rank=1)
    assert not location.exists(spark)
    vectors.write.parquet(f"{scratch}/users")
    with pytest.raises(FileNotFoundError, match="movies"):
        location.exists(spark)
    vectors.write.parquet(f"{scratch}/movies")
    assert location.exists(spark)


def test_user_table_from_ids_or_frame(spark):
    assert sorted(r.user_id for r in user_table(spark, [3, 1, 3]).collect()) == [1, 3]
    df = spark.createDataFrame([(5,), (5,)], "user_id int")
    assert [r.user_id for r in user_table(spark, df).collect()] == [5]


def test_flatten_native_lists(spark, scratch):
    path = f"{scratch}/model"
    model_store.save_model(golden.model(spark), path)
    als = ALSModel.load(path)
    nested = als.recommendForUserSubset(golden.users(spark).select(F.col("user_id").cast("int")), 2)
    flat = recommend.flatten(nested, item="movie_id", score="rating")
    got = sorted((r.user_id, r.rank, r.movie_id, r.score) for r in flat.collect())
    assert got == [(1, 1, 60, 7.0), (1, 2, 10, 4.0), (2, 1, 60, 7.0), (2, 2, 10, 4.5)]


def test_stored_tables_leave_no_shuffle_files(spark, scratch):
    def stored():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")

    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    option, before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled"), stored()
    write_table(rows, f"{scratch}/counts")
    end = time.monotonic() + 20
    while stored() > before and time.monotonic() < end:
        time.sleep(0.1)
    assert stored() <= before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == option


def test_repeats_are_looked_for_where_equal_rows_meet(spark):
    raw = spark.range(20).selectExpr("id % 5 + 1 AS user_id", "id % 5 + 9 AS movie_id", "id % 5 / 2 + 1 AS rating",
                                     "id % 5 * 7 AS rated_epoch", "timestamp_seconds(id % 5) AS ingested_at")
    clean = cleaning.clean_ratings(raw)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert clean.count() == 5
