"""Bands of held-out scores: against brute force, and as the comparison job makes them."""

import random

import pytest

from lapse.operators.scoring import calibration_bands
from lapse.plans.model_comparison import score_calibration


@pytest.mark.parametrize("n", [0, 1, 7, 10, 43, 200])
def test_bands_equal_brute_force(spark, n):
    rng = random.Random(n)
    rows = [(f"u{i}", int(rng.random() < 0.3 and n != 7), rng.choice([0.1, 0.5, rng.random()])) for i in range(n)]
    got = [tuple(r) for r in calibration_bands(spark.createDataFrame(rows, "msno string, is_churn int, score double")).orderBy("band").collect()]
    rows.sort(key=lambda r: (-r[2], r[0], r[1]))
    expected, start, reached, churners = [], 0, 0, sum(r[1] for r in rows)
    for band in range(min(n, 10)):
        size = n // 10 + (band < n % 10)
        part, start = rows[start:start + size], start + size
        scores, hits = [r[2] for r in part], sum(r[1] for r in part)
        reached += hits
        expected.append((band + 1, size, min(scores), sum(scores) / size, max(scores), hits, hits / size, reached / churners if churners else None))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == pytest.approx(b)


def test_held_out_users_fall_into_ten_bands(spark, sf001):
    rows = score_calibration(spark, sf001).orderBy("band").collect()
    assert [r.band for r in rows] == list(range(1, 11)) and rows[-1].captured == 1
    assert all(a.min_score >= b.max_score and a.pairs - b.pairs in (0, 1) for a, b in zip(rows, rows[1:]))
