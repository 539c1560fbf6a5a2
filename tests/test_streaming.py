"""Running results from streams: late and repeated rows, restarts, and the table that holds them."""

import pyarrow.parquet as pq

from lapse.plans import stream_jobs, stream_jobs_sql
from lapse.streaming import payment_counts as S
from lapse.sources.schemas import USER_LOGS
from lapse.streaming.change_table import ChangeTable
from lapse.streaming.monthly_listening import MonthlyListening
from tests.helpers import assert_same_rows, duckdb_with_tables, same_rows


def test_whole_table_matches_sql(spark, sf001):
    assert assert_same_rows(stream_jobs.stream_transaction_counts(spark, sf001),
                            duckdb_with_tables(sf001), stream_jobs_sql.STREAM_TRANSACTION_COUNTS_SQL) > 0


def test_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/payments.parquet")
    n = table.num_rows
    landing = tmp_path / "landing"
    landing.mkdir()
    # Deliveries in three files; the last one also re-delivers records of the first.
    cuts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    pq.write_table(cuts[0], landing / "part-0.parquet")
    pq.write_table(cuts[1], landing / "part-1.parquet")
    out, ck = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    S.start_running_counts(spark, S.payment_stream(spark, str(landing)), out, ck).awaitTermination()
    first = S.read_counts(spark, out).count()
    assert first > 0
    import pyarrow as pa
    pq.write_table(pa.concat_tables([cuts[2], cuts[0].slice(0, 50)]), landing / "part-2.parquet")
    S.start_running_counts(spark, S.payment_stream(spark, str(landing)), out, ck).awaitTermination()
    # A restart with nothing new leaves the table as it is.
    S.start_running_counts(spark, S.payment_stream(spark, str(landing)), out, ck).awaitTermination()
    got = S.read_counts(spark, out).collect()
    expected = duckdb_with_tables(sf001).execute(stream_jobs_sql.STREAM_TRANSACTION_COUNTS_SQL).fetchall()
    missing, extra = same_rows(got, expected)
    assert not missing and not extra


def test_monthly_listening_takes_deliveries_in_any_order(spark, sf001, tmp_path):
    sql = stream_jobs_sql.STREAM_MONTHLY_LISTENING_SQL
    assert assert_same_rows(stream_jobs.stream_monthly_listening(spark, sf001), duckdb_with_tables(sf001), sql) > 0
    logs = pq.read_table(f"{sf001}/user_logs.parquet")
    half = logs.num_rows // 2
    folder, out = tmp_path / "user_logs.parquet", str(tmp_path / "out")
    folder.mkdir()
    pq.write_table(logs.slice(half), folder / "first.parquet")
    stream_jobs.stream_monthly_listening(spark, str(tmp_path), out)
    # The earlier half comes late and brings some rows again.
    pq.write_table(logs.slice(0, half + 500), folder / "second.parquet")
    got = stream_jobs.stream_monthly_listening(spark, str(tmp_path), out)
    assert assert_same_rows(got, duckdb_with_tables(sf001), sql) > 0


def test_monthly_listening_adds_only_what_is_new(spark, tmp_path):
    def logs(*rows):
        return spark.createDataFrame([(user, date, 0, 0, 0, 1, plays, 1, 0.1) for user, date, plays in rows], USER_LOGS)

    listening = MonthlyListening(spark, str(tmp_path / "out"))
    listening.add(logs(("a", 20170105, 3), ("a", 20170105, 3), ("b", 20161231, 1)), 0)
    second = logs(("a", 20170105, 3), ("a", 20170105, 4), ("a", 20170131, 2), ("b", 20170230, 9))
    # The writer stops after the new rows were stored and before they were added, and starts again.
    listening.counted.apply(second.where("date = 20170131 or num_100 = 4"), 1)
    for _ in range(2):
        listening.add(second, 1)
    listening.add(logs(("b", 20161231, 1), ("b", 20161201, 5)), 2)
    got = {(r.msno, str(r.month)): (r.days, r.plays, r.full_plays, round(r.total_secs, 9)) for r in listening.read().collect()}
    assert got == {("a", "2017-01-01"): (2, 12, 9, 0.3), ("b", "2016-12-01"): (2, 8, 6, 0.2)}


def test_monthly_listening_keeps_no_rows_in_a_state_store(spark, sf001, tmp_path):
    logs = S.file_stream(spark, sf001, USER_LOGS, glob="user_logs.parquet")
    query = MonthlyListening(spark, str(tmp_path / "out")).follow(logs)
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


def test_small_files_share_a_batch(spark, sf001, tmp_path):
    payments = pq.read_table(f"{sf001}/payments.parquet")
    folder, rows = tmp_path / "landing", -(-payments.num_rows // 6)
    folder.mkdir()
    for i in range(6):
        pq.write_table(payments.slice(i * rows, rows), folder / f"part-{i}.parquet")

    def batches(name, **options):
        out = str(tmp_path / name)
        records = S.payment_stream(spark, str(folder), **options)
        S.start_running_counts(spark, records, out, f"{out}-checkpoint").awaitTermination()
        expected = duckdb_with_tables(sf001).execute(stream_jobs_sql.STREAM_TRANSACTION_COUNTS_SQL).fetchall()
        assert same_rows(S.read_counts(spark, out).collect(), expected) == ([], [])
        return S.counts_table(spark, out).runs()[-1].last + 1

    assert batches("together") == 1
    assert batches("apart", batch_bytes=1) == 6


def test_changes_are_merged_and_replays_ignored(spark, tmp_path):
    def opened():
        return ChangeTable(spark, str(tmp_path / "table"), "id long, value string", ["id"], fanout=3)

    table, expected = opened(), {}
    assert table.read().count() == 0
    for batch in range(11):
        changed = {k: f"{batch}-{k}" if k % 4 else None for k in range(batch % 3, 20, batch + 1)}
        rows = spark.createDataFrame(list(changed.items()), "id long, value string")
        table.apply(rows, batch)
        expected |= changed
        table = opened() if batch == 6 else table  # a writer that starts again goes on with the stored runs
        table.apply(rows.withColumn("value", rows.id.cast("string")), batch)  # already taken in
        assert {r.id: r.value for r in table.read().collect()} == expected
    assert [(r.level, r.first, r.last) for r in table.runs()] == [(2, 0, 8), (0, 9, 9), (0, 10, 10)]
    # A run that was never finished counts for nothing.
    (tmp_path / "table" / "0-11-11-halfway").mkdir()
    assert {r.id: r.value for r in opened().read().collect()} == expected
