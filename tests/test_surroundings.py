"""Map tiles with the points that their own may need from beyond the border."""

import glob
import os

import numpy as np

from terrastat.operators.nearest_tiles import nearest_of_own, with_surroundings


def test_tiles_hold_the_nearest_of_their_own_points(spark):
    rng = np.random.default_rng(4)
    place = np.concatenate([rng.uniform(0, 1000, (500, 2)), rng.normal(300, 2, (500, 2)), np.full((60, 2), 700.0), [[9e5, 9e5]]])
    n, k = len(place), 5
    points = spark.createDataFrame([(i, *map(float, p), i * 0.5) for i, p in enumerate(place)], "id long, x double, y double, v double")
    tiles = with_surroundings(spark, points, n, k, "t-around", tile_points=80)
    assert tiles.select("tile").distinct().count() > 4 and tiles.where("own").count() == n
    found = tiles.groupBy("tile").applyInArrow(
        lambda t: t.from_arrays(list(nearest_of_own(t, k)), ["src", "dst", "d", "rank"]), "src long, dst long, d double, rank long")
    got = {(r["src"], r["rank"]): r["dst"] for r in found.collect()}
    want = {}
    for i in range(n):
        d = np.hypot(*(place - place[i]).T)
        order = [j for j in np.lexsort((np.arange(n), d)) if j != i]
        want |= {(i, r + 1): order[r] for r in range(k)}
    assert got == want
    assert tiles.where("v = id * 0.5").count() == tiles.count()
