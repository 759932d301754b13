"""Streaming ingestion, caching and serving jobs.

Every job reads a folder of Parquet files as a stream (files are taken oldest
first, `max_files` per micro-batch), writes its results under `out_dir`, keeps
its progress under `checkpoint_dir`, and runs until the files present at start
are processed (`availableNow`).  Running it again processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cinerank.operators import cleaning, enrich, history
from cinerank.plans import serving
from cinerank.sources import schemas
from cinerank.sources.model_store import FactorModel
from cinerank.sources.tables import path_exists

MAX_FILES = 1000  # of a micro-batch, so that a long backlog is taken in steps


def _stream(spark: SparkSession, source_dir: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_changes(rows: DataFrame, out_dir: str, checkpoint: str, changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write what `changes` makes of each micro-batch to `out_dir/batch=<id>`, which
    a re-run micro-batch replaces, and return the rows of all of them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(write), checkpoint)
    if path_exists(rows.sparkSession, out_dir):
        return rows.sparkSession.read.parquet(out_dir).drop("batch")
    return changes(rows.sparkSession.createDataFrame([], rows.schema))


def ingest_ratings_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files: int = MAX_FILES) -> DataFrame:
    """Validate arriving rating events: invalid rows to `out_dir/quarantine`,
    distinct valid rows appended to `out_dir/ratings`.

    Exact repeats share their ingested_at.  Each micro-batch first removes
    its own repeats (a distinct, combined map-side, so even a flood of copies
    of one row leaves each task as one row), then drops rows that earlier
    micro-batches already wrote within its own ingested_at range (pruned by
    ingest month and by Parquet statistics), and writes the rest to its own
    folder `batch=<id>/month=<month>`, replaced if the micro-batch is re-run.
    Nothing depends on arrival order or a watermark.
    """
    raw = _stream(spark, source_dir, schemas.RAW_RATINGS, max_files)
    _run(cleaning.quarantine(raw).writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
         f"{checkpoint_dir}/quarantine")
    table = f"{out_dir}/ratings"
    cols = [f.name for f in schemas.CLEAN_RATINGS.fields]
    stored = T.StructType(schemas.CLEAN_RATINGS.fields + [T.StructField("batch", T.LongType()),
                                                          T.StructField("month", T.DateType())])

    def written() -> DataFrame:
        return spark.read.schema(stored).parquet(table)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = cleaning.clean_ratings(batch).withColumn("month", F.trunc("ingested_at", "month"))
        if path_exists(spark, table):
            span = rows.agg(F.collect_set("month"), F.min("ingested_at"), F.max("ingested_at")).first()
            months, lo, hi = span
            earlier = (written().where(F.col("batch") < batch_id).where(F.col("month").isin(months))
                       .where(F.col("ingested_at").between(lo, hi)).select(*cols))
            same = [rows[c].eqNullSafe(earlier[c]) for c in cols]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            rows = rows.join(earlier, cond, "left_anti")
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{table}/batch={batch_id}")

    _run(raw.writeStream.foreachBatch(append), f"{checkpoint_dir}/ratings")
    if not path_exists(spark, table):
        return spark.createDataFrame([], schemas.CLEAN_RATINGS)
    return written().select(*cols)


def lookup_cache_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files: int = MAX_FILES) -> DataFrame:
    """The newest successful response per search text.  Each micro-batch adds its own
    newest ones, and reading takes the newest of them all."""
    log = _stream(spark, source_dir, schemas.SEARCH_LOG, max_files)
    return enrich.newest_per_title(_keep_changes(log, out_dir, checkpoint_dir, enrich.lookup_cache))


def latest_ratings_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files: int = MAX_FILES) -> DataFrame:
    """The latest valid vote per user and movie: of each micro-batch when it is
    written, of all when they are read."""
    raw = _stream(spark, source_dir, schemas.RAW_RATINGS, max_files)
    return cleaning.latest_votes(_keep_changes(
        raw, out_dir, checkpoint_dir, lambda batch: cleaning.latest_votes(cleaning.to_clean_layout(cleaning.valid_rows(batch)))))


def seen_items_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files: int = MAX_FILES) -> DataFrame:
    """Vote counts per user and movie.  Each micro-batch adds the counts of its own
    rows, and reading sums them, so no state is held between micro-batches."""
    raw = _stream(spark, source_dir, schemas.RAW_RATINGS, max_files)
    counts = _keep_changes(raw, out_dir, checkpoint_dir, history.seen_items)
    return counts.groupBy("user_id", "movie_id").agg(F.sum("n_votes").alias("n_votes"))


def serve_requests_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          model: FactorModel, catalog: DataFrame, details: DataFrame,
                          max_files: int = MAX_FILES) -> DataFrame:
    """Answer each micro-batch of requests; answers of micro-batch n go to
    `out_dir/batch=n`, replaced if the micro-batch is re-run.

    The catalogue and the parsed details are fixed for the life of the stream
    and are cached once instead of being re-derived per micro-batch (lost
    cache blocks are rebuilt from their lineage).
    """
    catalog = catalog.cache()
    details = details.cache()

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = serving.recommend_enriched(model, batch, catalog, details)
        out.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    try:
        _run(_stream(spark, source_dir, schemas.REQUESTS, max_files).writeStream.foreachBatch(answer),
             checkpoint_dir)
    finally:
        catalog.unpersist()
        details.unpersist()
    return spark.read.parquet(out_dir).drop("batch")
