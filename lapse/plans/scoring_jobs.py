"""Jobs on scores: the carry-forward baseline, routing by cohort, summaries, log loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import cohorts as C
from lapse.operators import scoring as S
from lapse.plans.cohort_jobs import scoring_cohorts, training_cohorts
from lapse.session import run_folder
from lapse.sources.sinks import write_predictions as write_scores
from lapse.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.carry_forward_baseline(_t(spark, data_dir, "churn_score"), _t(spark, data_dir, "churn_train"))


def carry_forward_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores every user to score by last period's outcome and writes the submission file."""
    path = out_dir or run_folder(spark, "carry_forward_baseline")
    return write_scores(spark, baseline_scores(spark, data_dir), path)


def write_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the baseline scores as a headed two-column file and reads it back."""
    path = out_dir or run_folder(spark, "predictions")
    return write_scores(spark, baseline_scores(spark, data_dir), f"{path}/baseline_rule_0.05_0.95_0.1")


def score_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes each user to score to its cohort's score source. The stand-in sources are the
    training churn share of the matching cohort (0.5 for a cohort without training rows);
    training rows of unknown users are not used."""
    labels = _t(spark, data_dir, "churn_train")
    shares = (labels.join(training_cohorts(spark, data_dir), "msno")
              .groupBy("cohort").agg(F.avg("is_churn").alias("score")))
    cohorts = scoring_cohorts(spark, data_dir)
    # At most one row per cohort, so the shares are safe to broadcast.
    stub = cohorts.join(F.broadcast(shares), "cohort").select("msno", "score")
    return S.route_by_cohort(cohorts, {C.HISTORY: stub, C.PROFILE_ONLY: stub, C.UNKNOWN: 0.5})


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring cohort: summary of the baseline scores."""
    scored = baseline_scores(spark, data_dir).join(scoring_cohorts(spark, data_dir), "msno")
    return S.score_summary(scored, score="is_churn")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of the baseline scores against the training labels of scored users."""
    scores = baseline_scores(spark, data_dir).withColumnRenamed("is_churn", "score")
    rows = _t(spark, data_dir, "churn_train").join(scores, "msno")
    return S.log_loss(rows)
