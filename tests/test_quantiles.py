"""The value-split exact median against brute force, including one dominant group."""

import random
import statistics

import numpy as np
import pytest

from lapse.operators import usage as U
from lapse.operators.quantiles import split_exact_medians, split_exact_quantiles
from lapse.plans import usage_features_sql
from lapse.plans.families import TRAIN_CUTOFF, spine_users
from lapse.sources.tables import read_table
from tests.helpers import assert_same_rows, duckdb_with_tables, same_rows


def test_split_median_matches_statistics(spark):
    # Made-up values: one group with most rows, repeats, NULLs, odd and even counts.
    rows = [("hot", float(i % 997) + (0.5 if i % 3 else 0.0)) for i in range(20000)]
    rows += [("a", 1.0), ("a", 5.0), ("a", 2.0), ("a", 2.0), ("b", 7.0), ("c", None), ("d", 3.0), ("d", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in split_exact_medians(df, ["g"], "v", partitions=16).collect()}
    expected = {}
    for g, v in rows:
        if v is not None:
            expected.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in expected.items()}


def test_heavy_path_equals_plain_medians(spark, sf001):
    spine = spine_users(spark, sf001)
    logs = read_table(spark, sf001, "user_logs")
    plain = U.usage_window_stats(spine, logs, TRAIN_CUTOFF, U.MONTH_WINDOWS)
    everyone_heavy = U.usage_window_stats(spine, logs, TRAIN_CUTOFF, U.MONTH_WINDOWS, hot_rows=0)
    missing, extra = same_rows(everyone_heavy.collect(), plain.collect())
    assert not missing and not extra
    assert assert_same_rows(everyone_heavy, duckdb_with_tables(sf001), usage_features_sql.USAGE_MONTH_FEATURES_SQL) > 0


def test_ordered_positions_match_a_plain_sort(spark):
    # Made-up rows: one group with most rows, ties in the first order column only.
    rows = [("hot", i % 50, i) for i in range(5000)] + [("a", 3, 1), ("a", 1, 2), ("b", 0, 0)]
    df = spark.createDataFrame(rows, "g string, d int, s int")
    from lapse.operators.quantiles import ordered_positions
    got = {(r.g, r.s): r.pos for r in ordered_positions(df, ["g"], ["d", "s"], partitions=16).collect()}
    expected = {}
    for g in {g for g, _, _ in rows}:
        ordered = sorted((d, s) for gg, d, s in rows if gg == g)
        expected.update({(g, s): i + 1 for i, (_, s) in enumerate(ordered)})
    assert got == expected


def test_quantiles_interpolate_between_ranks(spark):
    rng = random.Random(8)
    groups = {"many": [rng.choice([1.0, 2.5, rng.random()]) for _ in range(501)], "two": [3.0, 7.0], "one": [4.0], "none": [None]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "g string, v double")
    shares = {"low": 0.0, "p25": 0.25, "p90": 0.9, "high": 1.0}
    got = {r.g: r for r in split_exact_quantiles(rows, ["g"], "v", shares, partitions=7).collect()}
    assert set(got) == {"many", "two", "one"}
    for name, row in got.items():
        for column, share in shares.items():
            assert row[column] == pytest.approx(np.quantile(groups[name], share), abs=1e-12)
