"""Local regression on piles and far-off areas, and neighbour search without allowed candidates."""

import numpy as np

from terrastat.operators.neighbors import knn_edges


def gram(x, y):
    rows = np.column_stack([np.ones(len(x)), x, y])
    return (rows.T @ rows)[None]


def test_point_without_allowed_candidate_ends_the_search(spark):
    rows = [(1, 0.0, 0.0, 1), (2, 5.0, 0.0, 1), (3, 9.0, 0.0, 2)]
    points = spark.createDataFrame(rows, "id bigint, x double, y double, g bigint")
    allowed = spark.createDataFrame([(1, 1)], "g bigint, g2 bigint")
    found = knn_edges(spark, points, 2, allowed=allowed).collect()
    assert sorted((r["src"], r["dst"]) for r in found) == [(1, 2), (2, 1)]
