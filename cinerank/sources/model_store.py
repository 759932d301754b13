"""The factor model and its storage.

A `FactorModel` is a pair of tables, `id, features` for users and for movies,
plus its rank and its cold-start rule (pairs lacking a vector are dropped when
scoring).  Models are stored in Spark ML's ALS layout: a `metadata` JSON line
and the `userFactors` and `itemFactors` Parquet tables.  Folders written here
therefore load with `pyspark.ml.recommendation.ALSModel.load`, and models saved
by `ALSModel.write()` load here.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.sources.tables import path_exists


@dataclass(frozen=True)
class FactorModel:
    user_factors: DataFrame
    item_factors: DataFrame
    rank: int = 10
    cold_start: str = "drop"

    @classmethod
    def from_als(cls, als_model) -> "FactorModel":
        """Wrap a fitted or loaded `ALSModel`."""
        return cls(als_model.userFactors, als_model.itemFactors, int(als_model.rank),
                   als_model.getColdStartStrategy())

    def factor_rows(self) -> DataFrame:
        """All vectors as `side, id, features` with side 'user' or 'movie'."""
        def side(df, name):
            return df.select(F.lit(name).alias("side"), F.col("id").cast("int").alias("id"), "features")
        return side(self.user_factors, "user").unionByName(side(self.item_factors, "movie"))


def model_from_tables(user_factors: DataFrame, item_factors: DataFrame, rank: int = 10) -> FactorModel:
    return FactorModel(user_factors.select("id", "features"), item_factors.select("id", "features"), rank)


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a saved model folder is present at `path`."""
    return whole(spark, [f"{path}/{part}" for part in ("metadata", "userFactors", "itemFactors")])


def whole(spark: SparkSession, parts: list[str]) -> bool:
    """True when all parts of a model are there, false when none is.  Some alone
    are a damaged model, which must not be taken for an absent one."""
    missing = [part for part in parts if not path_exists(spark, part)]
    if missing and len(missing) < len(parts):
        raise FileNotFoundError(f"the saved model lacks {', '.join(missing)}")
    return not missing


def _metadata(spark: SparkSession, model: FactorModel) -> str:
    return json.dumps({
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"ALSModel_{uuid.uuid4().hex[:12]}",
        "paramMap": {"userCol": "user_id", "itemCol": "movie_id", "coldStartStrategy": model.cold_start},
        "defaultParamMap": {},
        "rank": model.rank,
    })


def save_model(model: FactorModel, path: str) -> None:
    """Write `model` to `path`, replacing an earlier model there.

    Spark refuses to overwrite a folder a pending read still depends on, so a
    model loaded from `path` cannot be saved over itself by accident.
    """
    spark = model.user_factors.sparkSession
    for name, df in (("userFactors", model.user_factors), ("itemFactors", model.item_factors)):
        (df.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features"))
         .write.mode("overwrite").parquet(f"{path}/{name}"))
    (spark.createDataFrame([(_metadata(spark, model),)], "value string")
     .coalesce(1).write.mode("overwrite").text(f"{path}/metadata"))


def save_als_model(als_model, path: str) -> None:
    """Write a fitted `ALSModel` with Spark ML's own writer, replacing any earlier one."""
    als_model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model folder written by `save_model` or by Spark ML."""
    from pyspark.ml.recommendation import ALSModel

    return FactorModel.from_als(ALSModel.load(path))
