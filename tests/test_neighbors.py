import numpy as np
import pytest

from terrastat.operators import components as C
from terrastat.operators import neighbors as N
from terrastat.operators.nearest_tiles import nearest_in_tiles


def _points(spark, rows):
    return spark.createDataFrame(rows, "id bigint, x double, y double")


def _brute_knn(rows, k):
    ids = np.array([r[0] for r in rows])
    xy = np.array([[r[1], r[2]] for r in rows])
    out = {}
    kk = min(k, len(rows) - 1)
    for i, (pid, p) in enumerate(zip(ids, xy)):
        d = np.hypot(*(xy - p).T)
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if ids[j] != pid)
        out[int(pid)] = [int(b) for _, b in order[:kk]]
    return out


@pytest.mark.parametrize("k", [1, 3, 6])
def test_knn_matches_brute_force_with_piles_and_sparse_points(spark, k):
    rng = np.random.default_rng(7)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 1000, size=(150, 2)))]
    # a pile of coincident points, a far outlier and a pair on one spot
    rows += [(1000 + i, 500.0, 500.0) for i in range(25)]
    rows += [(2000, 90000.0, -40000.0), (2001, 12.5, 12.5), (2002, 12.5, 12.5)]
    got = N.knn_edges(spark, _points(spark, rows), k).collect()
    by_src = {}
    for r in got:
        by_src.setdefault(r["src"], []).append((r["rank"], r["dst"]))
    expect = _brute_knn(rows, k)
    assert set(by_src) == set(expect)
    for src, lst in by_src.items():
        assert [d for _, d in sorted(lst)] == expect[src], src


def test_knn_with_fewer_points_than_k(spark):
    rows = [(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 10.0, 0.0)]
    got = N.knn_edges(spark, _points(spark, rows), 6).collect()
    assert len(got) == 6
    assert {(r["src"], r["dst"]) for r in got if r["rank"] == 1} == {(1, 2), (2, 1), (3, 2)}


def test_band_edges_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 500, size=(120, 2)))]
    rows.append((999, 100.0, 100.0))
    got = {(r["src"], r["dst"]) for r in N.band_edges(_points(spark, rows), 40.0).collect()}
    xy = {r[0]: (r[1], r[2]) for r in rows}
    expect = {(a, b) for a in xy for b in xy
              if a != b and np.hypot(xy[a][0] - xy[b][0], xy[a][1] - xy[b][1]) <= 40.0}
    assert got == expect


def test_connected_components_on_chains_and_islands(spark):
    # two chains, a cycle and an isolated node
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 101), (101, 102), (102, 100)] + [(60, 50), (50, 40)]
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 31)) + [100, 101, 102, 60, 50, 40, 7777]], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: (r["component"], r["size"]) for r in C.connected_components(spark, nodes, e).collect()}
    assert got[17] == (1, 30)
    assert got[101] == (100, 3)
    assert got[60] == (40, 3)
    assert got[7777] == (7777, 1)


def test_neighbours_across_many_small_tiles_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(np.r_[rng.uniform(0, 1000, (250, 2)), rng.integers(0, 5, (60, 2))])]
    rows += [(900 + i, 400.0, 400.0) for i in range(40)] + [(2000, 90000.0, -40000.0)]
    found = {}
    for r in nearest_in_tiles(spark, _points(spark, rows), len(rows), 3, "small-tiles", tile_points=10).collect():
        found.setdefault(r["src"], []).append((r["rank"], r["dst"]))
    assert {src: [dst for _, dst in sorted(near)] for src, near in found.items()} == _brute_knn(rows, 3)
