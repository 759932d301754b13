"""Every job that has reference SQL returns exactly the SQL's rows at sf0.01."""

import pytest

from cinerank.plans import jobs
from cinerank.plans.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(sf001), SQL[name])
    assert got == want, diff(got, want)


# Jobs whose results do not depend on a trained model, checked on the small
# tables with nulls, repeated rows and repeated keys.
ODD = sorted(n for n in SQL if not n.startswith(("train", "als")))


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    d = f"{data_root}/odd"
    got = rows_of_spark(getattr(jobs, name)(spark, d))
    want = rows_of_duck(duck(d), SQL[name])
    assert got == want, diff(got, want)
