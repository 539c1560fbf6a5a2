"""Laws of the hold-out split and the training bags."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapse.operators import sampling as R
from lapse.plans import sampling_jobs


def test_holdout_is_stable_and_label_blind(spark, sf001):
    pairs = sampling_jobs.labelled_pairs(spark, sf001)
    a = {(r.msno, r.is_churn): r.is_valid for r in R.holdout_split(pairs, 0.2, 7).collect()}
    shuffled = pairs.repartition(5, "is_churn").orderBy(F.rand(3))
    b = {(r.msno, r.is_churn): r.is_valid for r in R.holdout_split(shuffled, 0.2, 7).collect()}
    assert a == b
    by_user = {}
    for (m, _), v in a.items():
        by_user.setdefault(m, set()).add(v)
    assert all(len(v) == 1 for v in by_user.values())
    share = sum(a.values()) / len(a)
    assert 0.1 <= share <= 0.3
    relabelled = pairs.withColumn("is_churn", 1 - F.col("is_churn"))
    c = {r.msno: r.is_valid for r in R.holdout_split(relabelled, 0.2, 7).collect()}
    assert all(c[m] == v for (m, _), v in a.items())


def _check_bags(rows, pairs, n_bags, ratio):
    p = sum(1 for _, y in pairs if y == 1)
    n = sum(1 for _, y in pairs if y == 0)
    k = n // n_bags // ratio
    stayers_seen = Counter()
    for i in range(n_bags):
        bag = [(m, y) for b, m, y in rows if b == i]
        churners = [m for m, y in bag if y == 1]
        stayers = [m for m, y in bag if y == 0]
        assert len(churners) == len(set(churners)) == k
        assert len(stayers) == min(p, max(0, n - i * p))
        stayers_seen.update(stayers)
    assert all(c == 1 for c in stayers_seen.values())
    assert set(stayers_seen) <= {m for m, y in pairs if y == 0}


def test_balanced_bags_laws(spark, sf001):
    pairs_df = sampling_jobs.labelled_pairs(spark, sf001)
    pairs = [(r.msno, r.is_churn) for r in pairs_df.collect()]
    rows = [(r.bag, r.msno, r.is_churn) for r in sampling_jobs.balanced_bags(spark, sf001).collect()]
    _check_bags(rows, pairs, 10, 2)
    again = [(r.bag, r.msno, r.is_churn) for r in sampling_jobs.balanced_bags(spark, sf001).collect()]
    assert sorted(rows) == sorted(again)


def test_original_ratio_bags_laws(spark, sf001):
    pairs = [(r.msno, r.is_churn) for r in sampling_jobs.labelled_pairs(spark, sf001).collect()]
    p = sum(1 for _, y in pairs if y == 1)
    n = len(pairs) - p
    rows = [(r.bag, r.msno, r.is_churn) for r in sampling_jobs.original_ratio_bags(spark, sf001).collect()]
    _check_bags(rows, pairs, 10, n // p)


@pytest.mark.parametrize("bits", [1, 10, 20])
def test_exact_positions_match_a_plain_sort(spark, bits):
    df = spark.range(5000).select(F.col("id").cast("string").alias("msno"),
                                  (F.col("id") % 3).alias("g"))
    df = df.withColumn("_h", F.xxhash64(F.lit(1), "msno"))
    got = {(r.msno): r.pos for r in R.exact_positions(df, ["g"], "_h", ["msno"], bits=bits).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.g, r._h, r.msno))
    expected, seen = {}, Counter()
    for r in rows:
        expected[r.msno] = seen[r.g]
        seen[r.g] += 1
    assert got == expected


def test_bucket_bits_grow_with_the_group():
    assert R.rank_bucket_bits(0) == R.rank_bucket_bits(10**9) == 10
    assert R.rank_bucket_bits(10**10) == 14
    assert R.rank_bucket_bits(10**20) == 30


def test_too_few_churners_fails(spark):
    # Made-up labelled users: one churner against many stayers.
    rows = [(f"u{i}", 0) for i in range(200)] + [("c0", 1)]
    pairs = spark.createDataFrame(rows, "msno string, is_churn int")
    with pytest.raises(ValueError):
        R.balanced_bags(pairs, n_bags=10, ratio=2)
