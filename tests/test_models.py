"""Churn models: the bars they must clear, the laws of their reports, and the selection
filters against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.operators import models as ML
from lapse.operators import selection as FS
from lapse.operators.sampling import holdout_split
from lapse.plans import model_comparison, model_jobs, model_jobs_sql
from lapse.plans.cohort_jobs import training_cohorts
from lapse.plans.families import stored_family
from tests.helpers import assert_same_rows, duckdb_with_tables


def _log_loss(pairs):
    eps = 1e-15
    total = 0.0
    for y, p in pairs:
        p = min(max(p, eps), 1 - eps)
        total += -(y * math.log(p) + (1 - y) * math.log(1 - p))
    return total / len(pairs)


def _constant_loss(spark, sf001, rows):
    fit = model_jobs.main_model(spark, sf001, "main").fit_rows
    share = fit.agg(F.avg("label")).first()[0]
    return _log_loss([(y, share) for y, _ in rows])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_matrix_and_dominance_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb_with_tables(data_dir)
    assert assert_same_rows(model_jobs.feature_matrix(spark, data_dir), con, model_jobs_sql.FEATURE_MATRIX_SQL) > 0
    assert assert_same_rows(model_jobs.drop_dominated_features(spark, data_dir), con,
                            model_jobs_sql.DROP_DOMINATED_FEATURES_SQL) > 0


def test_dominance_filter_matches_brute_force(spark):
    # Made-up columns of 50 rows: NULL-dominated, exactly at the threshold, just over it with
    # a NULL, dominated but with too many values, continuous, and constant.
    cols = {
        "mostly_null": [None] * 42 + [1] * 5 + [2] * 3,
        "at_threshold": [0] * 40 + [1, 2, 3, 4] * 2 + [5, 5],
        "over_threshold": [0] * 41 + [1] * 8 + [None],
        "many_values": [0] * 41 + list(range(1, 10)),
        "continuous": [i * 0.1 for i in range(50)],
        "constant": [7] * 50,
    }
    names = list(cols)
    rows = [tuple(None if cols[c][i] is None else float(cols[c][i]) for c in names) for i in range(50)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))

    def dominated(values):
        distinct = set(values)
        top = max((values.count(v) for v in distinct if v is not None), default=0)
        return len(distinct) <= 8 and top > 0.8 * len(values)

    expected = [c for c in names if not dominated(cols[c])]
    assert FS.drop_dominated_features(df, names) == expected
    assert expected == ["mostly_null", "at_threshold", "many_values", "continuous"]


def test_dominance_filter_reads_rows_once_and_counts_values_over_all_tasks(spark):
    # Made-up rows in four parts: "spread" has few values in each part and ten in all, "zeros" has
    # eight only if 0.0 and -0.0 are one, and "nans" has two.
    read = spark.sparkContext.accumulator(0)

    def row(i):
        read.add(1)
        part, k = divmod(i, 100)
        rare = k >= 90
        return (float(part * 3 + k % 3 + 1) if rare and part < 3 else 0.0,
                float(k % 7 + 1) if rare else (-0.0 if k % 2 else 0.0),
                float("nan") if k < 90 else None)

    df = spark.createDataFrame(spark.sparkContext.parallelize(range(400), 4).map(row), "spread double, zeros double, nans double")
    assert FS.dominated_features(df, df.columns) == ["zeros", "nans"]
    assert read.value == 400


def test_correlation_filter_matches_brute_force(spark, sf001):
    rows = stored_family(spark, sf001, "transaction_features")
    features = [c for c in rows.columns if c != "msno"]
    kept = FS.drop_correlated_features(rows, features)
    data = np.array([[0.0 if v is None else float(v) for v in r] for r in rows.select(features).collect()])
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = np.corrcoef(data, rowvar=False)
    removed = set()
    for i in range(len(features)):
        if i in removed:
            continue
        for j in range(i + 1, len(features)):
            if j not in removed and not np.isnan(corr[i, j]) and abs(corr[i, j]) > 0.95 + 1e-9:
                removed.add(j)
    expected = [f for k, f in enumerate(features) if k not in removed]
    assert kept == expected
    assert len(kept) < len(features)


def test_held_out_scores_beat_the_constant_prior(spark, sf001):
    rows = [(r.is_churn, r.score) for r in model_jobs.train_churn_model(spark, sf001).collect()]
    assert rows and all(0 <= p <= 1 for _, p in rows)
    assert _log_loss(rows) < _constant_loss(spark, sf001, rows)


def test_learning_curve_stops_two_rounds_after_best(spark, sf001):
    curve = sorted((r["round"], r.train_log_loss, r.valid_log_loss)
                   for r in model_jobs.learning_curve(spark, sf001).collect())
    rounds = [r for r, _, _ in curve]
    assert rounds == list(range(1, len(rounds) + 1))
    valid = [v for _, _, v in curve]
    best, last = ML.stopping_round(valid)
    assert last == len(rounds) and (last == 50 or last == best + 2)
    held = [(r.is_churn, r.score) for r in model_jobs.train_churn_model(spark, sf001).collect()]
    assert valid[best - 1] < _constant_loss(spark, sf001, held)


def test_importances_count_every_split(spark, sf001):
    model = model_jobs.main_model(spark, sf001, "main")
    rows = model_jobs.feature_importance(spark, sf001).collect()
    assert {r.feature for r in rows} <= set(model.features)
    internal = sum((t.numNodes - 1) // 2 for t in model.fit.model.trees)
    assert sum(r.fscore for r in rows) == internal
    assert abs(sum(r.gain for r in rows) - 1) < 1e-9
    assert [r.fscore for r in rows] == sorted((r.fscore for r in rows), reverse=True)


def test_churn_scores_cover_every_user(spark, sf001):
    scores = model_jobs.churn_scores(spark, sf001)
    users = spark.read.parquet(f"{sf001}/churn_score.parquet")
    assert scores.count() == users.count() == scores.select("msno").distinct().count()
    assert scores.join(users, "msno", "left_anti").count() == 0
    assert scores.where((F.col("is_churn") < 0) | (F.col("is_churn") > 1) | F.col("is_churn").isNull()).count() == 0
    from lapse.plans.cohort_jobs import scoring_cohorts
    unknown = scoring_cohorts(spark, sf001).where("cohort = 'unknown'").join(scores, "msno")
    assert unknown.where("is_churn <> 0.5").count() == 0


def test_cold_start_constant_fallbacks(spark):
    # Made-up profile rows: two users to score, and fit sets with no rows or a single class.
    schema = "msno string, is_churn int, city int, bd int"
    to_score = ML.feature_vectors(spark.createDataFrame([("s1", 0, 1, 20), ("s2", 0, 5, 0)], schema),
                                  ["city", "bd"], keep=("msno",))

    def scores(rows):
        fit = ML.feature_vectors(spark.createDataFrame(rows, schema), ["city", "bd"])
        return {r.msno: r.score for r in ML.fit_or_constant(fit, to_score, ML.PRESETS["cold"]).collect()}

    assert scores([]) == {"s1": 0.5, "s2": 0.5}
    assert scores([("a", 1, 1, 30), ("b", 1, 2, None)]) == {"s1": 1.0, "s2": 1.0}
    assert scores([("a", 0, 1, 30)]) == {"s1": 0.0, "s2": 0.0}


def test_cold_start_scores_profile_only_users(spark, sf001):
    from lapse.plans.cohort_jobs import scoring_cohorts
    scores = model_jobs.train_cold_start_model(spark, sf001)
    expected = scoring_cohorts(spark, sf001).where("cohort = 'profile_only'").select("msno")
    assert scores.count() == expected.count() == scores.join(expected, "msno").count()
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0


def _scores_laws(spark, sf001, scores):
    from lapse.plans.cohort_jobs import scoring_cohorts
    users = spark.read.parquet(f"{sf001}/churn_score.parquet")
    assert scores.count() == users.count() == scores.select("msno").distinct().count()
    assert scores.join(users, "msno", "left_anti").count() == 0
    assert scores.where((F.col("is_churn") < 0) | (F.col("is_churn") > 1) | F.col("is_churn").isNull()).count() == 0
    unknown = scoring_cohorts(spark, sf001).where("cohort = 'unknown'").join(scores, "msno")
    assert unknown.where("is_churn <> 0.5").count() == 0


def test_alt_scores_cover_every_user_and_beat_the_prior(spark, sf001):
    _scores_laws(spark, sf001, model_jobs.alt_churn_scores(spark, sf001))
    model = model_jobs.main_model(spark, sf001, "alt")
    held = [(r.is_churn, r.score) for r in ML.score(model.fit.model, model.valid_rows).collect()]
    share = model.fit_rows.agg(F.avg("label")).first()[0]
    assert _log_loss(held) < _log_loss([(y, share) for y, _ in held])


def test_bagged_scores_average_the_bag_models(spark, sf001):
    scores = model_jobs.bagged_churn_scores(spark, sf001)
    _scores_laws(spark, sf001, scores)
    models, features, valid = model_jobs.bagged_models(spark, sf001)
    assert len(models) == 2
    rows = valid.select("msno", "features").limit(20)
    averaged = {r.msno: r.score for r in model_jobs.averaged_scores(models, rows).collect()}
    from pyspark.ml.functions import vector_to_array
    each = [{r.msno: r.p for r in m.transform(rows).select("msno", vector_to_array("probability")[1].alias("p")).collect()}
            for m in models]
    for msno, score in averaged.items():
        assert math.isclose(score, (each[0][msno] + each[1][msno]) / 2, rel_tol=1e-12)


def test_bagged_models_beat_the_constant_share(spark, data_root):
    """At a tenth of the full scale a bag has over 350 rows, enough for trees of this kind."""
    models, _, valid = model_jobs.bagged_models(spark, f"{data_root}/sf0.1")
    scores = {r.msno: r.score for r in model_jobs.averaged_scores(models, valid).collect()}
    held = [(r.is_churn, scores[r.msno]) for r in valid.select("msno", "is_churn").collect()]
    share = sum(y for y, _ in held) / len(held)
    assert _log_loss(held) < _log_loss([(y, share) for y, _ in held])


def test_cold_start_trees_split_at_small_scale(spark, sf001):
    assert model_jobs.train_cold_start_model(spark, sf001).select("score").distinct().count() > 1


def test_model_comparison_uses_the_same_unseen_users(spark, sf001):
    rows = {r.model: r for r in model_comparison.cohort_held_out_log_loss(spark, sf001).collect()}
    assert set(rows) == {"main", "alt", "bagged", "cold_start"}
    pairs = spark.read.parquet(f"{sf001}/churn_train.parquet").select("msno", "is_churn").distinct()
    pairs = holdout_split(pairs.join(training_cohorts(spark, sf001), "msno"), 0.2, model_jobs.SEED)
    for r in rows.values():
        mine = pairs.where(F.col("cohort") == r.cohort)
        held = [x.is_churn for x in mine.where("is_valid").collect()]
        share = mine.where("not is_valid").agg(F.avg("is_churn")).first()[0]
        assert r.rows == len(held) and r.cohort == ("profile_only" if r.model == "cold_start" else "history")
        if held:
            assert r.log_loss > 0
            assert math.isclose(r.constant_log_loss, _log_loss([(y, share) for y in held]), rel_tol=1e-9)
        else:
            assert r.log_loss is None and r.constant_log_loss is None
