"""Where a factor model lives, and the reuse-or-train entry point."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.sources import model_store
from cinerank.sources.model_store import FactorModel
from cinerank.sources.schemas import FACTORS
from cinerank.sources.tables import read_table


@dataclass(frozen=True)
class ModelLocation:
    """A saved model: either a Spark ML model folder, or two Parquet tables of
    `id, features` (user side and movie side) with a known rank."""

    folder: str | None = None
    user_table: str | None = None
    item_table: str | None = None
    rank: int = 10

    def exists(self, spark: SparkSession) -> bool:
        if self.folder is not None:
            return model_store.model_exists(spark, self.folder)
        return model_store.whole(spark, [self.user_table, self.item_table])

    def load(self, spark: SparkSession) -> FactorModel:
        if self.folder is not None:
            return model_store.load_model(spark, self.folder)
        self._check_halves(spark)
        return model_store.model_from_tables(read_table(spark, self.user_table, FACTORS),
                                             read_table(spark, self.item_table, FACTORS), self.rank)

    def save(self, model: FactorModel, als_model=None) -> None:
        if self.folder is not None:
            if als_model is not None:
                model_store.save_als_model(als_model, self.folder)
            else:
                model_store.save_model(model, self.folder)
            return
        stamp = F.lit(uuid.uuid4().hex).alias("saved_as")
        for df, path in ((model.user_factors, self.user_table), (model.item_factors, self.item_table)):
            df.select("id", "features", stamp).write.mode("overwrite").parquet(path)

    def _check_halves(self, spark: SparkSession) -> None:
        """Raise when a save was cut short and left the tables of two models.
        Both tables of one save bear its stamp; tables from elsewhere have none."""
        stamps = {row.saved_as for path in (self.user_table, self.item_table)
                  for row in spark.read.schema("saved_as string").parquet(path).limit(1).collect()}
        if len(stamps) > 1:
            raise ValueError(f"{self.user_table} and {self.item_table} belong to different models; train anew")


def load_or_train(spark: SparkSession, location: ModelLocation, train, force: bool = False):
    """Reuse the model at `location`, or train and save one when it is absent
    or `force` is set.

    `train` is a callable returning (als_model or None, FactorModel, metrics
    or None); it runs only when needed.  Only absence triggers training: any other failure
    while reading the model propagates.  A freshly saved model is read back
    from `location`, so callers always score the stored model.
    Returns (model, trained_now, metrics).
    """
    if not force and location.exists(spark):
        return location.load(spark), False, None
    als_model, model, metrics = train()
    location.save(model, als_model)
    return location.load(spark), True, metrics


def model_summary(spark: SparkSession, model: FactorModel, trained_now: bool) -> DataFrame:
    """One row: trained_now, rank and the vector counts of both sides."""
    n_users = model.user_factors.count()
    n_items = model.item_factors.count()
    return spark.createDataFrame([(trained_now, model.rank, n_users, n_items)],
                                 "trained_now boolean, rank int, n_user_factors bigint, n_item_factors bigint")
