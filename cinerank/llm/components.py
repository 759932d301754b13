"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank.sources.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back, which ends its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of the links (a, b); component is the
    smallest id reachable.  Self-links and repeated links do no harm; an empty
    table gives an empty one.

    Every round hangs each id's larger neighbours, and then each id itself, on
    the smallest neighbour it has, until all hang on their component's smallest.
    Rounds grow with the logarithm of the longest path.
    """
    edges = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a")
        edges = stored(
            joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
            .filter("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
