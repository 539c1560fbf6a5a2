"""All churn learners compared on the same users that none of them has seen."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import cohorts as C
from lapse.operators import models as ML
from lapse.operators import sampling as R
from lapse.operators import scoring as S
from lapse.operators import selection as FS
from lapse.plans import model_jobs as J
from lapse.plans.feature_table import PROFILE_17
from lapse.session import run_folder, side_by_side

# Another draw than the one that sets the compared users apart.
STOPPING_SEED = J.SEED + 1


def _unseen_and_others(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A fifth of the users, chosen by their id alone, and the rest."""
    split = R.holdout_split(rows, J.HOLDOUT_FRACTION, J.SEED)
    return split.where("is_valid").drop("is_valid"), split.where("not is_valid").drop("is_valid")


def early_stopped_scores(others: DataFrame, unseen: DataFrame, preset: str) -> DataFrame:
    """Scores from a model whose early stop watches a fifth of the other users."""
    split = R.holdout_split(others, J.HOLDOUT_FRACTION, STOPPING_SEED)
    fit_rows, watched = split.where("not is_valid"), split.where("is_valid")
    if 0 in ML.class_counts(fit_rows) or watched.isEmpty():
        return ML.fit_or_constant(others, unseen, ML.PRESETS[preset])
    return ML.score(ML.fit_with_early_stop(fit_rows, watched, ML.PRESETS[preset]).model, unseen)


def _bagged(others: DataFrame, unseen: DataFrame) -> DataFrame:
    if 0 in ML.class_counts(others):
        return ML.fit_or_constant(others, unseen, ML.PRESETS["bagged"])
    return J.averaged_scores(J.fit_bags(others), unseen)


def _losses(model: str, cohort: str, scored: DataFrame, others: DataFrame) -> DataFrame:
    churners, stayers = ML.class_counts(others)
    share = churners / (churners + stayers) if churners + stayers else 0.5
    label = F.col("is_churn").cast("double")
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(S.clipped_log_loss_terms(F.col("score"), label)).alias("log_loss"),
        F.avg(S.clipped_log_loss_terms(F.lit(share), label)).alias("constant_log_loss"),
    ).select(F.lit(model).alias("model"), F.lit(cohort).alias("cohort"), "*")


def _stored(spark: SparkSession, vectors: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    vectors.write.parquet(path)
    return _unseen_and_others(spark.read.parquet(path))


def _history_users(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Feature vectors of the held-out training users with payments, and of the others. Features are
    chosen on the others alone."""
    rows = J.history_training_rows(spark, data_dir)
    candidates = [c for c in rows.columns if c not in ("msno", "is_churn")]
    features = FS.drop_dominated_features(_unseen_and_others(rows)[1], candidates)
    return _stored(spark, ML.feature_vectors(rows, features), f"{folder}/history")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted beside actual churn in ten equal bands of held-out users, from the highest scores to
    the lowest: whether scores can be trusted, and how many users to contact to reach most churners."""
    folder = run_folder(spark, "score_calibration")
    unseen, others = _history_users(spark, data_dir, folder)
    early_stopped_scores(others, unseen, "main").select("msno", "is_churn", "score").write.parquet(f"{folder}/scores")
    return S.calibration_bands(spark.read.schema("msno string, is_churn int, score double").parquet(f"{folder}/scores"))


def cohort_held_out_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: its log loss on held-out users and that of the constant churn share.

    The held-out fifth of the users serves no fitting, bagging, feature choice or early stop. The
    three learners for users with payments are compared on the same pairs of user and label; the
    cold-start learner on those of users with only a profile. Without such pairs both losses are
    NULL.
    """
    folder = run_folder(spark, "model_comparison")

    history_unseen, history_others = _history_users(spark, data_dir, folder)

    def early_stopped(name: str) -> DataFrame:
        return _losses(name, C.HISTORY, early_stopped_scores(history_others, history_unseen, name), history_others)

    def bagged() -> DataFrame:
        table, features = J.bagged_training_rows(spark, data_dir)
        unseen, others = _stored(spark, ML.feature_vectors(table, features, J.MISSING), f"{folder}/bagged")
        return _losses("bagged", C.HISTORY, _bagged(others, unseen), others)

    def cold_start() -> DataFrame:
        unseen, others = _unseen_and_others(J.cold_start_training_rows(spark, data_dir, PROFILE_17))
        return _losses("cold_start", C.PROFILE_ONLY, ML.fit_or_constant(others, unseen, ML.PRESETS["cold"]), others)

    found = side_by_side(spark, partial(early_stopped, "main"), partial(early_stopped, "alt"), bagged, cold_start)
    return found[0].union(found[1]).union(found[2]).union(found[3])
