"""Model storage and the reuse-or-train entry point."""

import pytest
from cinerank.plans.models import ModelLocation, load_or_train
from tests import golden


def test_load_errors_other_than_absence_propagate(spark, scratch):
    path = f"{scratch}/broken"
    spark.createDataFrame([("not json",)], "value string").write.text(f"{path}/metadata")
    spark.range(1).write.parquet(f"{path}/userFactors")
    spark.range(1).write.parquet(f"{path}/itemFactors")
    with pytest.raises(Exception):
        load_or_train(spark, ModelLocation(folder=path), lambda: pytest.fail("must not train"))


def test_halves_of_two_models_are_refused(spark, scratch):
    location = ModelLocation(user_table=f"{scratch}/users", item_table=f"{scratch}/movies", rank=2)
    assert not location.exists(spark)
    location.save(golden.model(spark))
    assert location.load(spark).user_factors.count() == golden.model(spark).user_factors.count()
    other = ModelLocation(user_table=f"{scratch}/users", item_table=f"{scratch}/unused", rank=2)
    other.save(golden.model(spark))  # as if a later save had ended after its first table
    with pytest.raises(ValueError):
        location.load(spark)
    with pytest.raises(FileNotFoundError):
        ModelLocation(user_table=f"{scratch}/users", item_table=f"{scratch}/none").exists(spark)
