"""Property checks of the request-id rule against an independent reading."""

import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cinerank.functions.requests import parse_user_id

ALPHABET = st.sampled_from(list("0123456789+- \t_.xeE٣a\n"))


def expected(text):
    if text is None:
        return None
    body = text.strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9]+", body):
        return None
    value = int(body)
    return value if -2**31 <= value <= 2**31 - 1 else None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=300, max_size=300))
def test_parse_user_id_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_user_id(F.col("t"))).collect()]
    assert got == [expected(t) for t in texts]
