"""Laws of cleaning, sampling and splitting on the sf0.01 ratings."""

import math

from pyspark.sql import functions as F

from cinerank.operators import cleaning, sampling
from cinerank.sources.tables import read_named


def test_clean_and_quarantine_partition_the_raw_rows(spark, sf001):
    raw = read_named(spark, sf001, "movie_ratings")
    n_valid = cleaning.valid_rows(raw).count()
    assert n_valid + cleaning.quarantine(raw).count() == raw.count()
    assert cleaning.clean_ratings(raw).count() == cleaning.valid_rows(raw).distinct().count()


def test_split_is_disjoint_exhaustive_and_layout_free(spark, sf001):
    clean = cleaning.clean_ratings(read_named(spark, sf001, "movie_ratings"))
    a = sampling.split_ratings(sampling.sample_ratings(clean.repartition(3)))
    b = sampling.split_ratings(sampling.sample_ratings(clean.repartition(11, "rating").orderBy(F.rand(7))))
    assert sorted(a.collect()) == sorted(b.collect())
    sides = a.groupBy("user_id", "movie_id").agg(F.countDistinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0
    sizes = sampling.split_sizes(clean).first()
    assert sizes.n_train + sizes.n_test == sizes.n_sample == a.count()
    assert sizes.n_clean == clean.count()


def test_random_sample_and_split_sizes(spark, sf001):
    clean = cleaning.clean_ratings(read_named(spark, sf001, "movie_ratings"))
    n = clean.count()
    s = sampling.sample_ratings_random(clean)
    k = s.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)
    split = sampling.split_ratings_random(clean)
    train = split.where("side = 'train'").count()
    assert split.count() == k
    assert abs(train - 0.8 * k) <= 4 * math.sqrt(0.16 * k)


def test_random_split_ignores_row_order(spark, sf0001):
    """Rows read again in another order, as after a lost executor, keep their side."""
    clean = cleaning.clean_ratings(read_named(spark, sf0001, "movie_ratings"))
    one = sampling.split_ratings_random(clean.repartition(7, "rating"), fraction=0.5)
    two = sampling.split_ratings_random(clean.orderBy(F.rand()), fraction=0.5)
    assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0
    assert one.select("side").distinct().count() == 2


def test_latest_votes_merge_equals_one_pass(spark, sf001):
    raw = read_named(spark, sf001, "movie_ratings")
    rows = cleaning.to_clean_layout(cleaning.valid_rows(raw))
    one_pass = cleaning.latest_votes(rows)
    year = F.year("ingested_at")
    table = None
    for y in range(2016, 2028, 3):
        batch = cleaning.latest_votes(rows.where((year >= y) & (year < y + 3)))
        table = batch if table is None else cleaning.latest_votes(table.unionByName(batch))
    assert sorted(table.collect()) == sorted(one_pass.collect())


def test_training_job_sizes(spark, sf001):
    from cinerank.plans import jobs

    clean = cleaning.clean_ratings(read_named(spark, sf001, "movie_ratings")).count()
    row = jobs.train_and_evaluate(spark, sf001).first()
    assert abs(row.n_sample - 0.05 * clean) <= 4 * math.sqrt(0.0475 * clean)
    assert row.n_train + row.n_test == row.n_sample
    assert abs(row.n_train - 0.8 * row.n_sample) <= 4 * math.sqrt(0.16 * row.n_sample)
    assert row.n_scored + row.n_dropped == row.n_test
    assert row.rmse is not None and row.rmse > 0
