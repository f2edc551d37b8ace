"""Several series of values on one graph, and fits that take columns as they are. All rows are made up for the tests."""

import random

import pytest

from terrastat.operators.autocorr import moran_global, moran_shared


def test_series_on_one_graph_equal_a_graph_for_each(spark):
    rng = random.Random(4)
    values = [(s, i, rng.gauss(0, 1)) for s in "ab" for i in range(60) if s == "a" or i % 7]
    values += [("a", 5, 2.0), ("flat", 1, 1.0), ("flat", 2, 1.0), ("flat", 3, 1.0)]
    links = [(i, j, rng.random()) for i in range(60) for j in rng.sample(range(60), 4)]
    df, edges = spark.createDataFrame(values, "s string, id int, v double"), spark.createDataFrame(links, "src int, dst int, weight double")
    found = {r["s"]: r for r in moran_shared(df, edges, ["s"]).collect()}
    assert set(found) == {"a", "b", "flat"} and found["flat"]["moran_i"] is None
    for s in "ab":
        want = moran_global(df.where(df.s == s), edges, s0="n", with_variance=False).first()
        assert found[s]["n"] == want["n"] and found[s]["moran_i"] == pytest.approx(want["moran_i"], rel=1e-9)
