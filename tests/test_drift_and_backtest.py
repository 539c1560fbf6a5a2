"""Features at any cutoff, their drift between two lists, the backtest's pieces and the cut model."""

import dataclasses
import datetime as dt
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapse.functions.dates import date_key
from lapse.operators import models as ML
from lapse.operators.drift import distribution_gaps
from lapse.plans import backfill
from lapse.plans.backtest import REVEALING, features_as_of
from lapse.plans.families import BUILDERS, SPINES, family_params, spine_users
from lapse.plans.feature_table import training_feature_table
from lapse.plans.model_comparison import early_stopped_scores
from lapse.sources.snapshots import FeatureStore
from lapse.sources.tables import read_table

from .helpers import same_rows


def plain_gap(before, now):
    a, b = [[v for v in side if v is not None] for side in (before, now)]
    if not a or not b:
        return None
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def null_share(values):
    return sum(v is None for v in values) / len(values) if values else None


def test_gaps_equal_brute_force(spark):
    rng = random.Random(1)

    def rows(n, shift):
        return [(rng.choice([None, 1, 1, 2]), rng.gauss(shift, 1), None, 7.0, None if shift else 3.0) for _ in range(n)]

    names = ["tied", "smooth", "missing", "equal", "one_sided"]
    for before, now in ((rows(300, 0), rows(170, 0.5)), (rows(20, 0), [])):
        schema = ", ".join(f"{n} double" for n in names)
        tables = [spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in side], schema) for side in (before, now)]
        got = {r[0]: tuple(r)[1:] for r in distribution_gaps(*tables, names, partitions=5).collect()}
        for i, name in enumerate(names):
            a, b = [r[i] for r in before], [r[i] for r in now]
            assert got[name] == pytest.approx((null_share(a), null_share(b), plain_gap(a, b)), abs=1e-12)
    assert distribution_gaps(tables[0].limit(0), tables[1].limit(0), names).count() == 0


def test_features_ignore_later_events(spark, data_root, tmp_path):
    data, cutoff = f"{data_root}/sf0.001", dt.date(2016, 12, 31)
    for name, date in (("payments", "transaction_date"), ("user_logs", "date"), ("members", None)):
        table = pq.read_table(f"{data}/{name}.parquet")
        pq.write_table(table.filter(pc.less_equal(table[date], date_key(cutoff))) if date else table, tmp_path / f"{name}.parquet")
    users = read_table(spark, data, "members").select("msno")
    whole, known = (features_as_of(spark, folder, users, cutoff) for folder in (data, str(tmp_path)))
    assert same_rows(whole.collect(), known.collect()) == ([], [])


def test_any_user_list_gets_the_stored_features(spark, data_root):
    data = f"{data_root}/sf0.001"
    stored = training_feature_table(spark, data).drop(*REVEALING)
    free = features_as_of(spark, data, spine_users(spark, data), SPINES["churn_train"])
    assert len(free.columns) == 214
    assert same_rows(free.select(stored.columns).collect(), stored.collect()) == ([], [])


def test_one_pass_serves_all_lists(spark, data_root, tmp_path, monkeypatch):
    data, read = f"{data_root}/sf0.001", []
    monkeypatch.setattr(backfill, "read_table", lambda s, d, name: read.append(name) or read_table(s, d, name))
    store = FeatureStore(spark, str(tmp_path))
    backfill.store_missing(spark, data, SPINES, store=store)
    assert sorted(read) == ["payments", "user_logs"]
    payments, logs = read_table(spark, data, "payments"), read_table(spark, data, "user_logs")
    for spine, cutoff in SPINES.items():
        for family, build in BUILDERS.items():
            alone = build(payments, logs, spine_users(spark, data, spine), cutoff)
            together = store.read(family, cutoff, family_params(spark, data, spine))
            assert together.columns == alone.columns
            assert same_rows(together.collect(), alone.collect()) == ([], [])


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(5)
    rows = [(str(i), int(a + b * c > 0.8), a, b, c) for i in range(400) for a, b, c in [(rng.random(), rng.random(), rng.random())]]
    return ML.feature_vectors(spark.createDataFrame(rows, "msno string, is_churn int, a double, b double, c double"), ["a", "b", "c"]).checkpoint()


def test_cut_model_equals_a_shorter_fit(spark, vectors, tmp_path):
    preset = dataclasses.replace(ML.PRESETS["main"], rounds=6, depth=3)
    cut, short = ML.first_trees(preset.classifier().fit(vectors), 3), preset.classifier(rounds=3).fit(vectors)
    assert cut.toDebugString.split("\n", 1)[1] == short.toDebugString.split("\n", 1)[1]
    cut.write().save(str(tmp_path / "model"))
    loaded = type(cut).load(str(tmp_path / "model"))
    assert [r.score for r in ML.score(loaded, vectors).collect()] == [r.score for r in ML.score(short, vectors).collect()]


def test_scores_without_both_outcomes(vectors):
    one = vectors.where("label = 1")
    assert {r.score for r in early_stopped_scores(one, vectors, "main").collect()} == {1.0}
    assert {r.score for r in early_stopped_scores(one.where(F.lit(False)), vectors, "main").collect()} == {0.5}


def test_fit_does_not_depend_on_how_rows_are_stored(spark, vectors):
    preset = dataclasses.replace(ML.PRESETS["main"], rounds=3, depth=3)
    n = vectors.count()
    one, many = (ML.fitted(preset, rows, n) for rows in (vectors.coalesce(1), vectors.repartition(7)))
    assert one.toDebugString.split("\n", 1)[1] == many.toDebugString.split("\n", 1)[1]
