"""Vector search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import jobs, vector_search


def brute_force(rows, asked, k):
    vectors = {}
    for vec_id, vector in rows:
        if vec_id is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        vectors[vec_id] = [int(np.floor(256 * np.float64(x))) for x in vector]
    lists = set()
    for query, x in vectors.items():
        if asked(query):
            scores = sorted((-sum(a * b for a, b in zip(x, y)), other) for other, y in vectors.items() if other != query)
            lists |= {(query, rank, other, -score) for rank, (score, other) in enumerate(scores[:k], 1)}
    return lists


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_inner_products_equal_brute_force(spark, data_root, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    got = [tuple(r) for r in jobs.search_vectors(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(dict(rows).items(), lambda k: k % 50 == 0, 5)


def test_copies_ties_and_odd_vectors(spark):
    rows = [(k, [0.5, -0.25, 0.125]) for k in range(40)]  # one vector again and again
    rows += [(100 + k, [k / 64, 1.0, -k / 32]) for k in range(30)]
    rows += [(200, None), (201, [None, 1.0, 1.0]), (202, [float("inf"), 0.0, 0.0]), (203, []), (204, [0.5]), (205, [900.0, -900.0, 1e6]), (None, [1.0, 1.0, 1.0])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, score string").repartition(7)
    got = {tuple(r) for r in vector_search.search(docs, F.col("vec_id") % 3 == 0, 4).collect()}
    assert got == brute_force(rows, lambda k: k % 3 == 0, 4)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_search.search(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    pair = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], schema)
    assert sorted(map(tuple, vector_search.search(pair, F.lit(True)).collect())) == [(1, 1, 2, -65536), (2, 1, 1, -65536)]


def test_bounds_hold():
    rng = np.random.default_rng(5)
    vectors, queries = (np.floor(rng.normal(0, 300, (200, 9)) * rng.choice([1, 1000], (200, 1))).astype(np.int64) for _ in range(2))
    lower, upper = vector_search._bounds(queries.astype(float), *vector_search.quantise(vectors))
    exact = queries @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()
