"""Road ways, merged polygons and neighbourhood means against plain searches. All maps are made up for the tests."""

import heapq
import random

import pytest

from terrastat.functions import geometry as G
from terrastat.operators.dissolve import dissolve
from terrastat.operators.road_search import road_distances


def plain_ways(links, start):
    best, queue = {start: 0.0}, [(0.0, start)]
    while queue:
        d, n = heapq.heappop(queue)
        if d > best[n]:
            continue
        for a, b, length in links:
            if a == n and d + length < best.get(b, 1e300):
                best[b] = d + length
                heapq.heappush(queue, (d + length, b))
    return best


def test_road_distances_equal_plain_search(spark):
    rng = random.Random(9)
    nodes = [(i, float(i % 12) + rng.random() / 4, float(i // 12)) for i in range(144)] + [(500, 3.0, 3.0)]
    links = [(i, j, rng.uniform(1, 9)) for i in range(144) for j in (i + 1, i - 1, i + 12, i - 12)
             if 0 <= j < 144 and (abs(i - j) == 12 or i // 12 == j // 12) and rng.random() < 0.7]
    links += [(a, b, d + 1) for a, b, d in links[:40]] + [(7, 999, 2.0), (999, 80, 0.5), (60, 60, 1.0)]
    places = [(1, 0), (2, 77), (3, 500), (4, 77)]
    found = road_distances(spark, spark.createDataFrame(nodes, "id long, x double, y double"),
                           spark.createDataFrame(links, "src long, dst long, length double"),
                           spark.createDataFrame(places, "place long, node long"), "test-roads", tile_nodes=10)
    got = {(r["place"], r["node"]): r["distance"] for r in found.collect()}
    expected = {(p, n): d for p, start in places for n, d in plain_ways(links, start).items()}
    assert got.keys() == expected.keys()
    assert got == pytest.approx(expected)


def square(x, y, turn=False):
    x, y = float(x), float(y)
    ring = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    return [ring[::-1] if turn else ring]


def test_dissolved_squares(spark):
    # A ring of eight squares around a gap, a square that touches it at a corner, and one far away with the first.
    ring = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    rows = [("a", i, [square(x, y, i % 2 == 0)] + ([square(9, 9)] if i == 0 else [])) for i, (x, y) in enumerate(ring)]
    rows += [("a", 20, [square(3, 3)]), ("b", 21, [square(0, 0)]), ("b", 22, [square(1, 0)])]
    # Squares in a C whose ends touch at a corner enclose a gap that touches the outside there.
    rows += [("c", 30 + i, [square(x, y)]) for i, (x, y) in enumerate([(0, 0), (1, 0), (2, 0), (0, 1), (0, 2), (1, 2), (2, 1)])]
    polys = spark.createDataFrame(rows, "group string, row long, geom array<array<array<struct<x: double, y: double>>>>")
    found = {r["group"]: r for r in dissolve(spark, polys, "test-dissolve").select("group", "geom", G.polygon_area("geom").alias("a")).collect()}
    assert {g: (r["a"], sorted(len(part) for part in r["geom"])) for g, r in found.items()} == {
        "a": (10.0, [1, 1, 2]), "b": (2.0, [1]), "c": (7.0, [2])}
    assert len(found["b"]["geom"][0][0]) == 7
