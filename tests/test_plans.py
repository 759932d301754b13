"""Physical plans: filters reach the Parquet scan, no row-at-a-time Python."""

import pytest

from cinerank.operators import history
from cinerank.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["score_pairs", "cold_pairs", "evaluate_rmse", "user_history", "seen_items",
                                  "parse_details", "recommend_unseen", "recommend_enriched", "split_sizes"])
def test_no_row_at_a_time_python(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_validity_filters_are_pushed_to_the_scan(spark, sf001):
    p = plan(jobs.rating_triples(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(user_id,1), LessThanOrEqual(user_id,2147483647)" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(jobs.seen_items(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in p


def test_broadcast_only_under_the_counted_limit(spark):
    from cinerank.operators.joins import checked_broadcast

    side = spark.range(100)

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(checked_broadcast(side, row_bytes=10, limit=1000))
    assert not hinted(checked_broadcast(side, row_bytes=10, limit=999))


def test_votes_are_not_dealt_out_by_user_to_pick_a_few_users(spark):
    """All votes of a very busy account would then meet in one task."""
    votes = spark.range(1000).selectExpr("id % 2 AS user_id", "id AS movie_id")
    picked = history.user_history(votes, spark.createDataFrame([(1,)], "user_id bigint"))
    assert "Exchange hashpartitioning(user_id" not in plan(picked)
    assert picked.count() == 500
