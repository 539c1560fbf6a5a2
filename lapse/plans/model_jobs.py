"""Churn model jobs: training sets, the history and cold-start models, scoring by cohort.

Users with payment history are scored by a boosted-tree model on the wide feature table,
users with only a profile by a small model on profile columns, and users with neither get
0.5. Training sets are written once (checkpointed into the shared folder) before the
learner makes its many passes over them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import cohorts as C
from lapse.operators import models as ML
from lapse.operators import sampling as R
from lapse.operators import scoring as S
from lapse.operators.members import member_features
from lapse.operators import selection as FS
from lapse.plans.backfill import store_missing
from lapse.plans.cohort_jobs import scoring_cohorts, training_cohorts
from lapse.plans.families import FEATURE_VERSION, SPINES, input_state, spine_users, stored_family
from lapse.plans.feature_table import (BAGGED_FAMILIES, MAIN_FAMILIES, PROFILE_6, PROFILE_17, feature_columns,
                                       feature_table, with_labels)
from lapse.plans.scoring_jobs import carry_forward_baseline
from lapse.session import run_folder, side_by_side, store_folder
from lapse.sources.files import is_complete, path_exists
from lapse.sources.sinks import write_predictions
from lapse.sources.snapshots import params_key
from lapse.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 2017
HOLDOUT_FRACTION = 0.2

# Stand-in for a missing value where the learner must not confuse it with zero.
MISSING = -1.0e9


def _cohort_users(cohorts: DataFrame, cohort: str) -> DataFrame:
    return cohorts.where(F.col("cohort") == cohort).select("msno")


# Part of every stored model's key: raise it when the fitting changes.
MODEL_VERSION = 4
SUMMARY = ("features array<string>, best_round int, last_round int, train_losses array<double>, "
           "valid_losses array<double>, constant double")


@dataclass
class MainModel:
    fit: ML.FitResult
    features: list[str]
    valid_rows: DataFrame
    fit_rows: DataFrame


def history_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature-table rows of training users with payment history, zero-filled,
    written once to the checkpoint folder."""
    table = feature_table(spark, data_dir, "churn_train")
    hist = _cohort_users(training_cohorts(spark, data_dir), C.HISTORY)
    rows = with_labels(spark, data_dir, table.join(hist, "msno", "left_semi"))
    features = feature_columns(table)
    return rows.select("msno", "is_churn", *ML.filled(rows, features, 0.0)).checkpoint()


def _model_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a fitted model is stored: a changed input table or setting gives another folder."""
    inputs = input_state(spark, data_dir, "churn_train", "payments", "user_logs", "members")
    key = params_key({"inputs": inputs, "settings": str(ML.PRESETS[name]), "version": MODEL_VERSION,
                      "features": FEATURE_VERSION})
    return store_folder(spark, f"models/{name}-{key}")


def main_model(spark: SparkSession, data_dir: str, preset: str = "main") -> MainModel:
    """The history model: features kept by the dominance filter on the training rows, a
    seeded 20% of users held out, early stop two rounds after the last improvement. It is fitted
    once for the same input and then read from the store."""
    folder = _model_folder(spark, data_dir, preset)
    if not is_complete(spark, f"{folder}/summary"):
        rows = history_training_rows(spark, data_dir)
        features = FS.drop_dominated_features(rows, [c for c in rows.columns if c not in ("msno", "is_churn")])
        split = R.holdout_split(rows, HOLDOUT_FRACTION, SEED)
        ML.feature_vectors(split, features, keep=("msno", "is_churn", "is_valid")).write.mode("overwrite").parquet(f"{folder}/rows")
        vectors = spark.read.parquet(f"{folder}/rows")
        fit = ML.fit_with_early_stop(vectors.where("not is_valid"), vectors.where("is_valid"), ML.PRESETS[preset])
        if fit.model is not None:
            fit.model.write().overwrite().save(f"{folder}/model")
        summary = [(features, fit.best_round, fit.last_round, fit.train_losses, fit.valid_losses, fit.constant)]
        spark.createDataFrame(summary, SUMMARY).coalesce(1).write.mode("overwrite").parquet(f"{folder}/summary")
        log.info("%s model: best round %d of %d, held-out log losses %s", preset, fit.best_round,
                 fit.last_round, fit.valid_losses)
    features, *rounds = spark.read.parquet(f"{folder}/summary").first()
    vectors = spark.read.parquet(f"{folder}/rows")
    fitted = rounds[-1] is None
    fit = ML.FitResult(GBTClassificationModel.load(f"{folder}/model") if fitted else None, *rounds)
    return MainModel(fit, features, vectors.where("is_valid"), vectors.where("not is_valid"))


def _profile_fill(columns: tuple[str, ...]) -> dict[str, float]:
    return {c: (-1.0 if c == "gender" else 0.0) for c in columns}


def cold_start_training_rows(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Labelled profile vectors of training users with a profile and no payment up to the
    training cutoff, written once to the checkpoint folder."""
    labels = read_table(spark, data_dir, "churn_train")
    users = _cohort_users(training_cohorts(spark, data_dir), C.PROFILE_ONLY)
    table = member_features(users, read_table(spark, data_dir, "members")).select("msno", *columns)
    table = table.join(labels.select("msno", "is_churn").distinct(), "msno")
    return ML.feature_vectors(table, list(columns), _profile_fill(columns)).checkpoint()


def cold_start_scores(spark: SparkSession, data_dir: str, preset: str = "cold",
                      columns: tuple[str, ...] = PROFILE_17) -> DataFrame:
    """Scores for users to score who have a profile but no payments, from a model fitted on
    training users with a profile and no payment up to the training cutoff.

    Without fit rows every score is 0.5; with a single class it is that class's share.
    Missing profile values become 0, except gender, where 0 means female and -1 is used.
    """
    fit_rows = cold_start_training_rows(spark, data_dir, columns)
    members = read_table(spark, data_dir, "members")
    score_users = _cohort_users(scoring_cohorts(spark, data_dir), C.PROFILE_ONLY)
    score_rows = ML.feature_vectors(member_features(score_users, members).select("msno", *columns),
                                    list(columns), _profile_fill(columns), keep=("msno",))
    return ML.fit_or_constant(fit_rows, score_rows, ML.PRESETS[preset])


def history_scores(spark: SparkSession, data_dir: str, preset: str = "main") -> DataFrame:
    model = main_model(spark, data_dir, preset)
    table = feature_table(spark, data_dir, "churn_score")
    users = _cohort_users(scoring_cohorts(spark, data_dir), C.HISTORY)
    rows = ML.feature_vectors(table.join(users, "msno", "left_semi"), model.features, keep=("msno",))
    return model.fit.score(rows).select("msno", "score")


def _scores_by_cohort(spark: SparkSession, data_dir: str, preset: str, cold_preset: str) -> DataFrame:
    # One pass over payments and logs serves both lists of users.
    store_missing(spark, data_dir, SPINES, MAIN_FAMILIES)
    history, cold = side_by_side(spark, partial(history_scores, spark, data_dir, preset),
                                 partial(cold_start_scores, spark, data_dir, cold_preset, PROFILE_17))
    return _routed(spark, data_dir, history, cold)


def _routed(spark: SparkSession, data_dir: str, history: DataFrame, cold: DataFrame) -> DataFrame:
    return S.route_by_cohort(scoring_cohorts(spark, data_dir),
                             {C.HISTORY: history, C.PROFILE_ONLY: cold, C.UNKNOWN: 0.5})


def _emit(spark: SparkSession, data_dir: str, job: str, scored: DataFrame, name: str) -> DataFrame:
    """Writes the submission file, then reports the score summary per cohort from the
    written file, so the scores are computed once."""
    folder = run_folder(spark, job)
    written = write_predictions(spark, scored.select("msno", F.col("score").alias("is_churn")),
                                f"{folder}/{name}")
    summary = S.score_summary(written.join(scoring_cohorts(spark, data_dir), "msno"), score="is_churn")
    for r in summary.collect():
        log.info("%s %s: %s", job, r["cohort"], r.asDict())
    return written


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: scores every user to score and writes the submission and importances."""
    scored = _scores_by_cohort(spark, data_dir, "main", "cold")
    model = main_model(spark, data_dir, "main")
    out = _emit(spark, data_dir, "churn_scores", scored,
                f"main_{len(model.features)}f_{model.fit.best_round}r_rate0.05_depth10")
    importance_file(spark, data_dir, "main")
    return out


def alt_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with the alternative learner settings."""
    scored = _scores_by_cohort(spark, data_dir, "alt", "alt_cold")
    model = main_model(spark, data_dir, "alt")
    return _emit(spark, data_dir, "alt_churn_scores", scored,
                 f"alt_{len(model.features)}f_{model.fit.best_round}r_rate0.02_depth7")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out history users with their label and the main model's score."""
    model = main_model(spark, data_dir, "main")
    return model.fit.score(model.valid_rows).select("msno", "is_churn", "score")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per round on fitted and held-out rows, up to where training stopped."""
    fit = main_model(spark, data_dir, "main").fit
    rows = [(i + 1, float(t), float(v)) for i, (t, v) in enumerate(zip(fit.train_losses, fit.valid_losses))]
    return spark.createDataFrame(rows, "round int, train_log_loss double, valid_log_loss double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts and gain shares per feature of the main model, most used first."""
    return importance_file(spark, data_dir, "main")


def importance_file(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    model = main_model(spark, data_dir, preset)
    if model.fit.model is None:
        return spark.createDataFrame([], "feature string, fscore long, gain double")
    folder = run_folder(spark, "feature_importance")
    table = ML.split_importances(spark, model.fit.model, model.features, f"{folder}/model")
    # One row per feature, so a single sorted file is small by construction.
    (table.select("feature", "fscore").orderBy(F.desc("fscore"), "feature").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(f"{folder}/importance"))
    return table


def train_cold_start_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start scores of users to score who have a profile but no payments."""
    return cold_start_scores(spark, data_dir, "cold", PROFILE_17)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled profile features as one numeric vector per (user, label), NULL as 0."""
    users = spine_users(spark, data_dir)
    table = member_features(users, read_table(spark, data_dir, "members"))
    rows = with_labels(spark, data_dir, table)
    return ML.feature_matrix(rows, feature_columns(table))


def _transaction_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_family(spark, data_dir, "transaction_features")


def _kept(spark: SparkSession, names: list[str], all_names: list[str]) -> DataFrame:
    rows = [(n, all_names.index(n) + 1) for n in names]
    return spark.createDataFrame(rows, "feature string, position int")


def drop_dominated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction features kept by the dominance filter, with their input position."""
    rows = _transaction_feature_rows(spark, data_dir)
    features = [c for c in rows.columns if c != "msno"]
    return _kept(spark, FS.drop_dominated_features(rows, features), features)


def drop_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction features kept by the correlation filter, with their input position."""
    rows = _transaction_feature_rows(spark, data_dir)
    features = [c for c in rows.columns if c != "msno"]
    return _kept(spark, FS.drop_correlated_features(rows, features), features)


def bagged_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two models on class-rebalanced bags of history users, averaged; a profile model on
    six raw columns for profile-only users; 0.5 for the rest."""
    store_missing(spark, data_dir, SPINES, BAGGED_FAMILIES)
    (models, features, _), cold = side_by_side(spark, partial(bagged_models, spark, data_dir),
                                               partial(cold_start_scores, spark, data_dir, "bagged_cold", PROFILE_6))
    table = feature_table(spark, data_dir, "churn_score", families=BAGGED_FAMILIES, profile=PROFILE_17)
    users = _cohort_users(scoring_cohorts(spark, data_dir), C.HISTORY)
    rows = ML.feature_vectors(table.join(users, "msno", "left_semi"), features, MISSING, keep=("msno",))
    if models:
        history = averaged_scores(models, rows)
    else:  # the training users have one outcome, or there are none
        known = bagged_training_rows(spark, data_dir)[0].select(F.col("is_churn").alias("label"))
        history = rows.select("msno", F.lit(ML.constant_share(*ML.class_counts(known))).alias("score"))
    return _emit(spark, data_dir, "bagged_churn_scores", _routed(spark, data_dir, history, cold), f"bagged_{len(features)}f_2x150r_rate0.02_depth7")


def averaged_scores(models, rows: DataFrame) -> DataFrame:
    """The mean churn probability of the models, one scoring pass per model."""
    out = rows
    for i, m in enumerate(models):
        out = m.transform(out).select(*out.columns, F.col("probability").alias(f"_p{i}"))
    mean = sum(vector_to_array(F.col(f"_p{i}"))[1] for i in range(len(models))) / len(models)
    return out.select(*[c for c in rows.columns if c != "features"], mean.alias("score"))


def _class_weights(bag: DataFrame, share: float) -> DataFrame:
    """Adds weights under which churners have ``share`` of the bag, as among all training users."""
    churners, stayers = ML.class_counts(bag)
    total = churners + stayers
    weight = F.when(F.col("label") == 1, share * total / max(1, churners)).otherwise((1 - share) * total / max(1, stayers))
    return bag.withColumn("weight", weight)


def bagged_training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled rows of training users with payment history for the bagged models, and their features."""
    table = feature_table(spark, data_dir, "churn_train", families=BAGGED_FAMILIES, profile=PROFILE_17)
    hist = _cohort_users(training_cohorts(spark, data_dir), C.HISTORY)
    return with_labels(spark, data_dir, table.join(hist, "msno", "left_semi")), feature_columns(table)


def fit_bags(fit_rows: DataFrame, n_bags: int = 2) -> list[GBTClassificationModel]:
    """One model per class-rebalanced bag, its classes weighted back to their share of ``fit_rows``;
    none without users of both outcomes."""
    churners, stayers = ML.class_counts(fit_rows)
    if not churners or not stayers:
        return []
    bags = R.original_ratio_bags(fit_rows.select("msno", "is_churn"), n_bags=n_bags, seed=SEED)
    share = churners / (churners + stayers)

    def fit(i: int) -> GBTClassificationModel:
        members = bags.where(F.col("bag") == i).select("msno", "is_churn")
        bag = _class_weights(fit_rows.join(members, ["msno", "is_churn"]), share)
        return ML.fitted(ML.PRESETS["bagged"], bag, churners + stayers, weight_col="weight")

    return side_by_side(fit_rows.sparkSession, *[partial(fit, i) for i in range(n_bags)])


def bagged_models(spark: SparkSession, data_dir: str, n_bags: int = 2):
    """Models fitted on bags drawn from the non-held-out history users, with their features and
    the held-out rows for evaluation. They are fitted once for the same input and then stored."""
    folder = _model_folder(spark, data_dir, "bagged") + f"-{n_bags}"
    if not is_complete(spark, f"{folder}/summary"):
        rows, features = bagged_training_rows(spark, data_dir)
        split = R.holdout_split(rows, HOLDOUT_FRACTION, SEED)
        ML.feature_vectors(split, features, MISSING, keep=("msno", "is_churn", "is_valid")).write.mode("overwrite").parquet(f"{folder}/rows")
        fit_rows = spark.read.parquet(f"{folder}/rows").where("not is_valid")
        for i, model in enumerate(fit_bags(fit_rows, n_bags)):
            model.write().overwrite().save(f"{folder}/model-{i}")
        spark.createDataFrame([(features,)], "features array<string>").coalesce(1).write.mode("overwrite").parquet(f"{folder}/summary")
    features = spark.read.parquet(f"{folder}/summary").first()[0]
    stored = [f"{folder}/model-{i}" for i in range(n_bags)]
    models = [GBTClassificationModel.load(path) for path in stored if path_exists(spark, path)]
    return models, features, spark.read.parquet(f"{folder}/rows").where("is_valid")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and exact quartiles of the scores that each scoring job writes."""
    jobs = {"churn_scores": churn_scores, "alt_churn_scores": alt_churn_scores,
            "bagged_churn_scores": bagged_churn_scores, "carry_forward_baseline": carry_forward_baseline}
    # The features are stored first, so that the jobs only read them.
    store_missing(spark, data_dir, SPINES, MAIN_FAMILIES)
    written = side_by_side(spark, *[partial(job, spark, data_dir) for job in jobs.values()])
    return S.score_distribution(dict(zip(jobs, written)))
