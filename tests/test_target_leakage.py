"""Zone means as features, inside and outside the training rows. All rows are made up for the tests."""

import random

import pytest
from terrastat.plans.target_leakage import leakage_of, with_zone_means

ROWS = "fid long, zone_id long, fold int, a double, c string, target double"


def made(seed, n=240):
    rng = random.Random(seed)
    return [(i, None if i % 40 == 0 else i % 30 if i else 99, i % 3, rng.choice((None, rng.random())), rng.choice("xyz"), rng.gauss(12, 1))
            for i in range(n)] + [(1000, 500, 1, 0.5, "x", 20.0)]


def test_means_leave_out_their_fold(spark):
    rows = made(1)
    for r in with_zone_means(spark.createDataFrame(rows, ROWS)).collect():
        zone = [(f, y) for _, z, f, _, _, y in rows if z == r["zone_id"]]
        assert r["mean_all"] == pytest.approx(sum(y for _, y in zone) / len(zone))
        for k in range(3):
            used = [y for f, y in zone if f != k] or [y for _, _, f, _, _, y in rows if f != k]
            assert r[f"mean_{k}"] == pytest.approx(sum(used) / len(used))


@pytest.mark.parametrize("n", [0, 12])
def test_few_rows_have_no_metrics(spark, n):
    found = leakage_of(spark, spark.createDataFrame(made(3)[:n], ROWS), ["a"], ["c"]).collect()
    assert len(found) == 9 and all(r["rmse"] is None and r["n_test"] == n // 3 for r in found)
