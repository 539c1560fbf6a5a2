"""Written files keep every text; log rows and labels are sorted out as their SQL says."""

import pytest

from lapse.plans import ingest_jobs, ingest_jobs_sql, renewal_labels, renewal_labels_sql
from lapse.operators.scoring import score_distribution
from lapse.sources.sinks import write_predictions
from tests.helpers import assert_same_rows, duckdb_with_tables


def test_ids_survive_a_round_trip(spark, tmp_path):
    ids = [" u1", "u1", "u1 ", "", 'a"b', "c,d", "e\\", "f\r\ng", "\\N", '"', "ü"]
    scores = spark.createDataFrame([(x, i / 20) for i, x in enumerate(ids)], "msno string, is_churn double")
    back = write_predictions(spark, scores, str(tmp_path / "out")).collect()
    assert sorted((r.msno, r.is_churn) for r in back) == sorted((x, i / 20) for i, x in enumerate(ids))
    assert {p.open().readline().strip() for p in (tmp_path / "out").glob("part-*")} == {"msno,is_churn"}


@pytest.mark.parametrize("job, sql", [
    (ingest_jobs.scoring_payment_extract, ingest_jobs_sql.SCORING_PAYMENT_EXTRACT_SQL),
    (renewal_labels.monthly_churn_labels, renewal_labels_sql.MONTHLY_CHURN_LABELS_SQL),
])
def test_jobs_equal_their_sql(spark, sf001, odd_dir, job, sql):
    for data in (sf001, odd_dir):
        assert assert_same_rows(job(spark, data), duckdb_with_tables(data), sql) > 0


def test_quartiles_interpolate(spark):
    lists = {"a": [0.0, 0.2, 0.4, 1.0], "b": [], "c": [0.5]}
    rows = {r.job: r for r in score_distribution(
        {n: spark.createDataFrame([(x,) for x in v], "is_churn double") for n, v in lists.items()}).collect()}
    assert [rows["a"][q] for q in ("min", "p25", "p50", "p75", "max")] == pytest.approx([0, 0.15, 0.3, 0.55, 1])
    assert rows["b"].n == 0 and rows["b"].p50 is None and rows["c"].stddev is None
