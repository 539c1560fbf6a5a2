"""Jobs over tables without rows return a defined result."""

import pyarrow.parquet as pq
import pytest

from lapse.plans import backtest, drift_jobs, ingest_jobs, membership_jobs, model_comparison, model_jobs, stream_jobs
from lapse.plans.renewal_labels import monthly_churn_labels

from .helpers import TABLES

JOBS = {job.__name__: job for job in (
    model_jobs.churn_scores, model_jobs.train_churn_model, model_jobs.learning_curve, model_jobs.feature_importance,
    model_jobs.bagged_churn_scores, model_jobs.drop_correlated_features, ingest_jobs.partition_payments_by_user,
    ingest_jobs.feature_backfill, stream_jobs.stream_transaction_counts, monthly_churn_labels,
    stream_jobs.stream_monthly_listening, membership_jobs.membership_periods, membership_jobs.retention_by_start_month,
    membership_jobs.label_audit, model_comparison.score_calibration, backtest.previous_month_backtest, drift_jobs.feature_drift)}
ROWS = {"drop_correlated_features": 54, "feature_backfill": 10, "feature_drift": 218}


@pytest.fixture(scope="module")
def empty(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(pq.read_table(f"{data_root}/sf0.001/{name}.parquet").slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_no_rows(spark, empty, name):
    assert JOBS[name](spark, empty).count() == ROWS.get(name, 0)


def test_users_to_score_without_training_users(spark, data_root, empty, tmp_path):
    for name in TABLES:
        source = empty if name == "churn_train" else f"{data_root}/sf0.001"
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), tmp_path / f"{name}.parquet")
    users = pq.read_table(tmp_path / "churn_score.parquet").num_rows
    scores = model_jobs.churn_scores(spark, str(tmp_path)).collect()
    assert len(scores) == users and {r.is_churn for r in scores} == {0.5}
