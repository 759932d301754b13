"""Runnable jobs, one per published result table.

Every job takes a SparkSession and the folder holding the input tables (one
Parquet table per name: movie_ratings, movie_catalog, rec_requests,
title_searches, model_user_factors, model_item_factors) and returns a
DataFrame.  The given model_user_factors and model_item_factors tables are the
saved rank-10 model.  Jobs that persist results write them under the shared
working folder (see `sources.workspace`) and return the rows read back.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank import config
from cinerank.operators import cleaning, enrich, history, popularity, ranking, recommend, sampling, scoring, similar, training
from cinerank.operators import requests as req
from cinerank.plans import releases, serving
from cinerank.plans import training as train_plans
from cinerank.plans.models import ModelLocation, load_or_train as reuse_or_train, model_summary
from cinerank.sources import model_store, workspace
from cinerank.sources.tables import path_exists, read_named, table_path, write_table


# ---------------------------------------------------------------- inputs

def _raw(spark, d):
    return read_named(spark, d, "movie_ratings")


def _clean(spark, d):
    return cleaning.clean_ratings(_raw(spark, d))


def _catalog(spark, d):
    return read_named(spark, d, "movie_catalog")


def _requests(spark, d):
    return read_named(spark, d, "rec_requests")


def _search_log(spark, d):
    return read_named(spark, d, "title_searches")


def _saved_model_location(d) -> ModelLocation:
    return ModelLocation(user_table=table_path(d, "model_user_factors"),
                         item_table=table_path(d, "model_item_factors"), rank=10)


def _model(spark, d):
    return _saved_model_location(d).load(spark)


def _requested_users(spark, d):
    return req.requested_users(req.validate_requests(_requests(spark, d)))


def _split(spark, d):
    return sampling.split_ratings(sampling.sample_ratings(_clean(spark, d)))


def _details(spark, d):
    return enrich.parse_details(enrich.lookup_cache(_search_log(spark, d)))


# The training jobs draw every row on its own: the guest account repeats single
# (user, movie) pairs hundreds of times, so a pair-keyed sample would vary far more
# than 5% of rows should.
TRAINING_SAMPLE = "random"

# When the saved model in model_user_factors and model_item_factors was trained.
SAVED_MODEL_MADE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _out_dir(spark, d, name) -> str:
    """Stable output folder of a job for one input folder."""
    digest = hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:10]
    return workspace.stable_dir(spark, f"{name}/{digest}")


# ---------------------------------------------------------------- ingestion

def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw ratings; write the quarantine and the clean table."""
    raw = _raw(spark, tables_dir)
    write_table(cleaning.quarantine(raw), _out_dir(spark, tables_dir, "tables/ratings_quarantine"))
    return write_table(cleaning.clean_ratings(raw), _out_dir(spark, tables_dir, "tables/ratings"))


def quarantine_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid raw rating with the first rule it breaks."""
    return write_table(cleaning.quarantine(_raw(spark, tables_dir)),
                       _out_dir(spark, tables_dir, "tables/quarantine_report"))


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue with 32-bit movie ids, titles and genres as stored."""
    cat = _catalog(spark, tables_dir)
    ok = cat.where(F.col("movie_id").between(1, config.MAX_ID))
    out = ok.select(F.col("movie_id").cast("int").alias("movie_id"), "title", "genres")
    return write_table(out, _out_dir(spark, tables_dir, "tables/catalog"))


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request log as typed, unparsed."""
    return write_table(_requests(spark, tables_dir), _out_dir(spark, tables_dir, "tables/requests"))


def ingest_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-response log with bodies kept as raw text."""
    return write_table(_search_log(spark, tables_dir), _out_dir(spark, tables_dir, "tables/search_log"))


def rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings as (user_id, movie_id, rating) training triples; repeated votes kept."""
    return cleaning.rating_triples(_clean(spark, tables_dir))


# ---------------------------------------------------------------- sampling

def sample_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 5% sample of clean ratings, keyed on the (user, movie) pair hash."""
    return sampling.sample_ratings(_clean(spark, tables_dir))


def sample_ratings_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 5% sample in which each clean rating stands or falls alone (seed 42)."""
    return sampling.sample_ratings_random(_clean(spark, tables_dir))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reproducible sample with its 80/20 train/test side; pairs never straddle sides."""
    return _split(spark, tables_dir)


def split_ratings_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """That sample with a side for each row, train for four in five, at random."""
    return sampling.split_ratings_random(_clean(spark, tables_dir))


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, sample, train and test row counts of the reproducible split, in one scan."""
    return sampling.split_sizes(_clean(spark, tables_dir))


# ---------------------------------------------------------------- history and requests

def seen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies each user has rated (any rating, valid or not) with the number of votes."""
    return history.seen_items(_raw(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its parsed user id, list size and validity."""
    return req.validate_requests(_requests(spark, tables_dir))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw rating row of the users named by valid requests."""
    return history.user_history(_raw(spark, tables_dir), _requested_users(spark, tables_dir))


def user_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the model holds a vector for each user named by a valid request."""
    return req.user_coverage(_requested_users(spark, tables_dir),
                             read_named(spark, tables_dir, "model_user_factors"))


def item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue and model movie ids side by side: listed, has a vector, or both."""
    listed = _catalog(spark, tables_dir).select("movie_id", F.lit(True).alias("in_catalog"))
    vectors = read_named(spark, tables_dir, "model_item_factors").select(
        F.col("id").alias("movie_id"), F.lit(True).alias("has_factor"))
    both = listed.join(vectors, "movie_id", "full_outer")
    return both.select("movie_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                       F.coalesce("has_factor", F.lit(False)).alias("has_factor"))


def unseen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested user: catalogue movies seen, unseen, and unseen with a vector."""
    return history.unseen_counts(_raw(spark, tables_dir), _requested_users(spark, tables_dir),
                                 _catalog(spark, tables_dir), read_named(spark, tables_dir, "model_item_factors"))


# ---------------------------------------------------------------- scoring and evaluation

def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's prediction for every clean rating it can score."""
    return scoring.score_pairs(cleaning.rating_triples(_clean(spark, tables_dir)), _model(spark, tables_dir))


def cold_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings the saved model cannot score, and which side lacks a vector."""
    return scoring.cold_pairs(cleaning.rating_triples(_clean(spark, tables_dir)), _model(spark, tables_dir))


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the saved model on the test side of the reproducible split."""
    test = _split(spark, tables_dir).where(F.col("side") == "test")
    return scoring.evaluate_rmse(test, _model(spark, tables_dir))


def evaluate_rmse_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE on the 20% split holdout of all clean ratings.  A pair's side depends
    on the pair alone, so none of them was used to train on the sample."""
    clean = cleaning.rating_triples(_clean(spark, tables_dir))
    holdout = sampling.assign_side(clean).where(F.col("side") == "test")
    return scoring.evaluate_rmse(holdout, _model(spark, tables_dir))


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and error of the saved model for each scorable test row."""
    test = _split(spark, tables_dir).where(F.col("side") == "test")
    return scoring.holdout_predictions(test, _model(spark, tables_dir))


def evaluate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movies that users liked on the test side of all clean ratings are
    among the ten best unseen ones that the saved model lists for them."""
    model = _model(spark, tables_dir)
    votes = sampling.assign_side(cleaning.valid_rows(_raw(spark, tables_dir)))
    known = model.user_factors.select(F.col("id").alias("user_id"))
    liked = ranking.liked_movies(votes.where(F.col("side") == "test")).join(known, "user_id", "left_semi")
    liked = write_table(liked, workspace.fresh_dir(spark, "liked-movies"))
    seen = history.seen_rows(votes.where(F.col("side") == "train"))
    lists = recommend.recommend_unseen(model, liked.select("user_id").distinct(), seen, _catalog(spark, tables_dir), 10)
    return ranking.evaluate_lists(lists, liked, 10)


# ---------------------------------------------------------------- model lifecycle

def load_or_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse the saved model when present; otherwise train on a 5% sample and
    save it in its place."""
    location = _saved_model_location(tables_dir)

    def train():
        workspace.ensure_checkpoint_dir(spark)
        labelled = train_plans.materialise(
            spark, train_plans.labelled_sample(_clean(spark, tables_dir), TRAINING_SAMPLE), "training-sample")
        als_model, model = training.fit_model(labelled.where(F.col("side") == "train"),
                                              work_dir=workspace.fresh_dir(spark, "als-steps"))
        return als_model, model, None

    model, trained_now, _ = reuse_or_train(spark, location, train)
    return model_summary(spark, model, trained_now)


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the given model to a fresh folder and return the loaded vectors."""
    path = workspace.fresh_dir(spark, "models/round-trip")
    model_store.save_model(_model(spark, tables_dir), path)
    return model_store.load_model(spark, path).factor_rows()


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on a 5% sample (80% of it), save the model, report sizes and holdout RMSE."""
    workspace.ensure_checkpoint_dir(spark)
    location = ModelLocation(folder=_out_dir(spark, tables_dir, "models/sampled"))
    return train_plans.train_and_evaluate(spark, _raw(spark, tables_dir), location, method=TRAINING_SAMPLE)


def train_and_evaluate_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the 80% hash split of all clean ratings, save, report holdout RMSE."""
    workspace.ensure_checkpoint_dir(spark)
    location = ModelLocation(folder=_out_dir(spark, tables_dir, "models/full-holdout"))
    return train_plans.train_and_evaluate_full(spark, _raw(spark, tables_dir), location)


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the train side of the reproducible split, save, and return the stored vectors."""
    workspace.ensure_checkpoint_dir(spark)
    train = _split(spark, tables_dir).where(F.col("side") == "train")
    location = ModelLocation(folder=_out_dir(spark, tables_dir, "models/sampled-fit"))
    return train_plans.fit_and_save(spark, train, location).factor_rows()


def als_fit_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all clean ratings, save, and return the stored vectors."""
    workspace.ensure_checkpoint_dir(spark)
    location = ModelLocation(folder=_out_dir(spark, tables_dir, "models/full"))
    return train_plans.fit_and_save(spark, _clean(spark, tables_dir), location).factor_rows()


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit six settings of rank and regularisation on the 80% hash split, compare them
    on the rest and save the best."""
    location = ModelLocation(folder=_out_dir(spark, tables_dir, "models/tuned"))
    return train_plans.tune(spark, _raw(spark, tables_dir), location)


def promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain, compare with the saved model on votes cast since it was made, and
    release the new model only if it is better."""
    return releases.promote(spark, _raw(spark, tables_dir), _model(spark, tables_dir),
                            workspace.fresh_dir(spark, "models/releases"), SAVED_MODEL_MADE)


def als_user_solve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's vector solved against the saved movie vectors (one ALS half-step)."""
    return training.solve_user_vectors(_clean(spark, tables_dir), read_named(spark, tables_dir, "model_item_factors"))


def als_item_solve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie's vector solved against the saved user vectors (one ALS half-step)."""
    return training.solve_movie_vectors(_clean(spark, tables_dir), read_named(spark, tables_dir, "model_user_factors"))


# ---------------------------------------------------------------- recommendation lists

def recommend_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 6 model movies (seen or not) for each user named by a valid request."""
    return recommend.recommend_for_users(_model(spark, tables_dir), _requested_users(spark, tables_dir),
                                         config.PAGE_LIST_SIZE)


def recommend_subset_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same lists as one row per user holding the ranked (movie, score) list."""
    return recommend.nest(recommend_subset(spark, tables_dir))


def recommend_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-6 lists kept to catalogue movies, with titles; ranks keep their gaps."""
    return recommend.with_titles(recommend_subset(spark, tables_dir), _catalog(spark, tables_dir))


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 model movies for every user of the model, written as a table."""
    recs = recommend.recommend_all_users(_model(spark, tables_dir), config.UNSEEN_LIST_SIZE)
    return write_table(recs, _out_dir(spark, tables_dir, "tables/recommendations_all"))


def _unseen(spark, d, users):
    seen = history.seen_rows(_raw(spark, d))
    return recommend.recommend_unseen(_model(spark, d), users, seen, _catalog(spark, d), config.UNSEEN_LIST_SIZE)


def recommend_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unseen catalogue movies for each user named by a valid request."""
    return _unseen(spark, tables_dir, _requested_users(spark, tables_dir))


def recommend_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unseen catalogue movies for every user who voted but is missing from
    the saved model; their vectors are solved against its movie vectors."""
    model = _model(spark, tables_dir)
    new = _clean(spark, tables_dir).join(model.user_factors.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    vectors = training.solve_user_vectors(new, model.item_factors).select(F.col("user_id").alias("id"), "features")
    extended = replace(model, user_factors=write_table(vectors, workspace.fresh_dir(spark, "new-user-vectors")))
    users = extended.user_factors.select(F.col("id").cast("bigint").alias("user_id"))
    lists = recommend.recommend_unseen(extended, users, history.seen_rows(_raw(spark, tables_dir)), _catalog(spark, tables_dir),
                                       config.UNSEEN_LIST_SIZE)
    return lists.withColumn("user_id", F.col("user_id").cast("int"))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies most like each catalogue movie, by the angle between vectors."""
    catalog = _catalog(spark, tables_dir)
    return similar.similar_movies(recommend.candidate_movies(_model(spark, tables_dir), catalog), catalog, 10)


def recommend_unseen_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unseen catalogue movies for every user of the model, written as a table."""
    recs = _unseen(spark, tables_dir, None)
    return write_table(recs, _out_dir(spark, tables_dir, "tables/recommendations_unseen_all"))


def audit_recommendation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every user's list as one row, then turn the stored lists into rows that
    say whether the user has rated the movie and whether the catalogue lists it."""
    lists = recommend.nest(recommend.recommend_all_users(_model(spark, tables_dir), config.UNSEEN_LIST_SIZE))
    stored = write_table(lists, _out_dir(spark, tables_dir, "tables/recommendation_lists"))
    return recommend.audit(recommend.flatten(stored), history.seen_pairs(_raw(spark, tables_dir)), _catalog(spark, tables_dir))


def find_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalogue movie, the ten users who would like it most and have not rated it."""
    return recommend.find_audience(_model(spark, tables_dir), history.seen_rows(_raw(spark, tables_dir)), _catalog(spark, tables_dir))


def genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, votes, voters and mean rating of every genre, by each user's latest votes."""
    clean = cleaning.to_clean_layout(cleaning.valid_rows(_raw(spark, tables_dir)))
    return history.genre_report(cleaning.latest_votes(clean), _catalog(spark, tables_dir))


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unseen lists of requested users, each movie with the one they liked that is most like it."""
    votes = cleaning.latest_votes(cleaning.to_clean_layout(cleaning.valid_rows(_raw(spark, tables_dir))))
    liked = ranking.liked_movies(votes).select(F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"))
    lists = write_table(recommend_unseen(spark, tables_dir), workspace.fresh_dir(spark, "explained-lists"))
    movies = read_named(spark, tables_dir, "model_item_factors").select(F.col("id").alias("movie_id"), "features")
    return similar.explain_lists(lists, liked, movies, _catalog(spark, tables_dir))


def monthly_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's ten most voted-on movies, with their ranks of the month before."""
    return popularity.monthly_charts(cleaning.valid_rows(_raw(spark, tables_dir)), _catalog(spark, tables_dir))


def answer_unknown_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widely liked movies for valid requests of users the saved model does not know."""
    raw = _raw(spark, tables_dir)
    known = read_named(spark, tables_dir, "model_user_factors").select(F.col("id").alias("user_id"))
    unknown = (req.validate_requests(_requests(spark, tables_dir)).where("is_valid")
               .withColumn("user_id", F.col("user_id").cast("bigint")).join(known, "user_id", "left_anti"))
    votes = cleaning.latest_votes(cleaning.to_clean_layout(cleaning.valid_rows(raw)))
    return popularity.answer_with_liked_movies(
        unknown, popularity.liked_most(votes, _catalog(spark, tables_dir)), history.seen_rows(raw))


def recommend_unseen_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unseen lists of requested users with poster, vote and synopsis."""
    return enrich.attach_details(recommend_unseen(spark, tables_dir), _details(spark, tables_dir))


def write_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unseen lists to a folder, replacing earlier contents."""
    return write_table(recommend_unseen(spark, tables_dir), _out_dir(spark, tables_dir, "tables/recommendations"))


def batch_train_and_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse (or train, save and evaluate) the model, then list the ten best
    unseen movies of user 1 and deliver them as a table."""
    raw = _raw(spark, tables_dir)
    location = _saved_model_location(tables_dir)

    def train():
        workspace.ensure_checkpoint_dir(spark)
        labelled = train_plans.materialise(
            spark, train_plans.labelled_sample(cleaning.clean_ratings(raw), TRAINING_SAMPLE), "training-sample")
        return train_plans.fit_and_evaluate(spark, labelled)

    model, _, _ = reuse_or_train(spark, location, train)
    user = spark.createDataFrame([(1,)], "user_id bigint")
    seen = history.seen_rows(history.user_history(raw, user))
    recs = recommend.recommend_unseen(model, user, seen, _catalog(spark, tables_dir), config.UNSEEN_LIST_SIZE)
    return write_table(recs, _out_dir(spark, tables_dir, "tables/batch_recommendations"))


# ---------------------------------------------------------------- enrichment

def search_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue movie's search text: the title without year or alternative title."""
    return enrich.with_search_title(_catalog(spark, tables_dir)).select("movie_id", "search_title")


def build_lookup_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the newest successful response per search text to the cache, where it is
    newer than the cached one.  Reading takes each text's newest row."""
    path = _out_dir(spark, tables_dir, "tables/lookup_cache")
    cached = enrich.newest_per_title(spark.read.parquet(path)) if path_exists(spark, path) else None
    enrich.newer_fetches(cached, _search_log(spark, tables_dir)).write.mode("append").parquet(path)
    return enrich.newest_per_title(spark.read.parquet(path))


def parse_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display details (poster, vote, synopsis) parsed from each cached response."""
    return _details(spark, tables_dir)


def catalog_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue movie with its search text and display details."""
    return enrich.catalog_details(_catalog(spark, tables_dir), _details(spark, tables_dir))


def search_log_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every logged response: parsed or not, hit count, first hit's fields."""
    return enrich.search_hits(_search_log(spark, tables_dir))


def recommend_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request; write the answers and, beside them, each
    request's outcome (invalid, unknown user or served) so that requests for
    users the model lacks are reported rather than failing the job."""
    model = _model(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    out = serving.recommend_enriched(model, requests, _catalog(spark, tables_dir), _details(spark, tables_dir))
    written = write_table(out, _out_dir(spark, tables_dir, "tables/recommendations_enriched"))
    write_table(serving.request_outcomes(model, requests, written),
                _out_dir(spark, tables_dir, "tables/request_outcomes"))
    return written


def recommend_unseen_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's own k best unseen catalogue movies, enriched."""
    seen = history.seen_rows(_raw(spark, tables_dir))
    return serving.recommend_unseen_requests(_model(spark, tables_dir), _requests(spark, tables_dir), seen,
                                             _catalog(spark, tables_dir), _details(spark, tables_dir))


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: invalid, unknown user or served, and how many rows it returned."""
    model = _model(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    enriched = serving.recommend_enriched(model, requests, _catalog(spark, tables_dir), _details(spark, tables_dir))
    return serving.request_outcomes(model, requests, enriched)


def train_and_recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on all clean ratings, then serve every request from the new model."""
    workspace.ensure_checkpoint_dir(spark)
    location = ModelLocation(folder=_out_dir(spark, tables_dir, "models/full-serving"))
    model = train_plans.fit_and_save(spark, _clean(spark, tables_dir), location)
    return serving.recommend_enriched(model, _requests(spark, tables_dir), _catalog(spark, tables_dir),
                                      _details(spark, tables_dir))
