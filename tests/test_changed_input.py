"""Stored features follow their input, and jobs read tables that are folders."""

import shutil

import pyarrow.parquet as pq

from lapse.plans import payment_features, payment_features_sql, stream_jobs, stream_jobs_sql
from lapse.plans.families import SPINES, family_params, feature_store
from lapse.sources.files import list_files
from tests.helpers import assert_same_rows, duckdb_with_tables, same_rows


def test_a_changed_table_is_read_anew_and_an_unchanged_one_is_not(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    shutil.copytree(sf001, data, copy_function=shutil.copyfile)  # contents only: the tables may be read-only

    def stored():
        return list_files(spark, feature_store(spark).folder(
            "transaction_features", SPINES["churn_train"], family_params(spark, data, "churn_train")))

    payment_features.transaction_features(spark, data).count()
    first = stored()
    payment_features.transaction_features(spark, data).count()
    assert first and stored() == first
    table = pq.read_table(f"{data}/payments.parquet")
    pq.write_table(table.slice(0, table.num_rows // 3), f"{data}/payments.parquet")
    assert not stored()
    assert_same_rows(payment_features.transaction_features(spark, data), duckdb_with_tables(data),
                     payment_features_sql.TRANSACTION_FEATURES_SQL)


def test_stream_reads_a_table_of_many_files(spark, sf001, tmp_path):
    folder = tmp_path / "payments.parquet"
    folder.mkdir()
    table = pq.read_table(f"{sf001}/payments.parquet")
    for i in range(3):
        pq.write_table(table.slice(i * table.num_rows // 3, (i + 1) * table.num_rows // 3 - i * table.num_rows // 3),
                       folder / f"part-{i}.parquet")
    got = stream_jobs.stream_transaction_counts(spark, str(tmp_path)).collect()
    expected = duckdb_with_tables(sf001).execute(stream_jobs_sql.STREAM_TRANSACTION_COUNTS_SQL).fetchall()
    assert same_rows(got, expected) == ([], [])
