"""Streaming jobs end equal to their batch counterparts, across a stop and a
restart and with files arriving out of time order."""

import datetime as dt

from pyspark.sql import functions as F

from cinerank.operators import cleaning, history
from cinerank.sources import schemas
from cinerank.sources.tables import read_named
from cinerank.streaming import jobs as streaming


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def _ts(h):
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=h)


# Made-up rating events: repeats across files, a re-vote, invalid rows, a late vote.
BATCH_1 = [(1, 10, 4.0, 1577836800, _ts(1)), (1, 10, 4.0, 1577836800, _ts(1)), (2, 10, 7.0, 1577836800, _ts(2)),
           (3, None, 3.0, 1577836800, _ts(2)), (4, 11, 2.5, None, _ts(3))]
BATCH_2 = [(1, 10, 4.0, 1577836800, _ts(1)), (1, 10, 2.0, 1577840000, _ts(5)), (5, 12, 0.5, 1262304000, _ts(6)),
           (2**40, 12, 3.0, 1577836800, _ts(6))]


def test_ingest_stream_resumes_without_loss_or_repeats(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _append(spark, BATCH_1, schemas.RAW_RATINGS, src)
    streaming.ingest_ratings_stream(spark, src, out, ck)
    _append(spark, BATCH_2, schemas.RAW_RATINGS, src)
    got = streaming.ingest_ratings_stream(spark, src, out, ck)
    # a third run with no new files changes nothing
    got = streaming.ingest_ratings_stream(spark, src, out, ck)
    raw = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.RAW_RATINGS)
    assert sorted(got.collect()) == sorted(cleaning.clean_ratings(raw).collect())
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert sorted(quarantined.collect()) == sorted(cleaning.quarantine(raw).collect())


def test_seen_items_stream_counts_each_row_once(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _append(spark, BATCH_1, schemas.RAW_RATINGS, src)
    streaming.seen_items_stream(spark, src, out, ck)
    _append(spark, BATCH_2, schemas.RAW_RATINGS, src)
    got = streaming.seen_items_stream(spark, src, out, ck)
    raw = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.RAW_RATINGS)
    assert sorted(got.collect()) == sorted(history.seen_items(raw).collect())


def test_latest_votes_stream(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _append(spark, BATCH_2, schemas.RAW_RATINGS, src)
    streaming.latest_ratings_stream(spark, src, out, ck)
    _append(spark, BATCH_1, schemas.RAW_RATINGS, src)
    got = streaming.latest_ratings_stream(spark, src, out, ck)
    raw = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.RAW_RATINGS)
    rows = cleaning.to_clean_layout(cleaning.valid_rows(raw))
    assert sorted(got.collect()) == sorted(cleaning.latest_votes(rows).collect())
    assert {(r.user_id, r.movie_id): r.rating for r in got.collect()}[(1, 10)] == 2.0


# Made-up search responses; the newer fetch of "A" arrives before the older one.
FETCHES_1 = [(1, "A", _ts(9), 200, '{"results":[{"vote_average":9}]}'), (2, "B", _ts(1), 500, None),
             (3, "C", _ts(2), 200, "{broken")]
FETCHES_2 = [(4, "A", _ts(3), 200, '{"results":[{"vote_average":3}]}'), (5, "B", _ts(4), 200, '{"results":[]}'),
             (6, "C", _ts(2), 200, '{"results":[]}')]


def test_a_micro_batch_that_runs_again_is_counted_once(spark, scratch):
    import os

    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _append(spark, BATCH_1, schemas.RAW_RATINGS, src)
    streaming.seen_items_stream(spark, src, out, ck)
    for name in ("0", ".0.crc"):  # as after a crash between writing and committing
        os.remove(f"{ck}/commits/{name}")
    _append(spark, BATCH_2, schemas.RAW_RATINGS, src)
    got = streaming.seen_items_stream(spark, src, out, ck)
    raw = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.RAW_RATINGS)
    assert sorted(got.collect()) == sorted(history.seen_items(raw).collect())


def test_streams_without_files_give_empty_tables(spark, scratch):
    os_dir = f"{scratch}/none"
    spark.createDataFrame([], schemas.RAW_RATINGS).write.parquet(os_dir)
    assert streaming.latest_ratings_stream(spark, os_dir, f"{scratch}/a", f"{scratch}/b").count() == 0


def test_rerun_micro_batch_writes_once(spark, scratch):
    import os

    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _append(spark, BATCH_1, schemas.RAW_RATINGS, src)
    streaming.ingest_ratings_stream(spark, src, out, ck)
    # Forget that batch 0 committed (as after a crash between writing and
    # committing): the restart runs batch 0 again under the same id.
    for name in ("0", ".0.crc"):
        os.remove(f"{ck}/ratings/commits/{name}")
    _append(spark, BATCH_2, schemas.RAW_RATINGS, src)
    got = streaming.ingest_ratings_stream(spark, src, out, ck)
    raw = spark.createDataFrame(BATCH_1 + BATCH_2, schemas.RAW_RATINGS)
    assert sorted(got.collect()) == sorted(cleaning.clean_ratings(raw).collect())
