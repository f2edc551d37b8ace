"""Nearest neighbours within one table of points, found tile by tile.

The map is cut into tiles of about equally many points.  Each tile finds its points' nearest
neighbours among its own, which bounds how far the true ones can be; only a point whose bound
reaches into other tiles is sent there, and the finds are merged.  So the points are shuffled
twice, the points near borders a few times more, and no pair that is not a result.

Sums over neighbours need no links at all: ``with_surroundings`` gives each tile the points of
others that its own may need, so that a task finds the neighbours and uses them in one go.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from ..session import materialize, ship_package

TILE_POINTS = 2048
CHUNK_CELLS = 4_000_000
FOUND = "src bigint, dst bigint, d double, rank int, x double, y double, tile bigint"


class Tiles:
    """Columns of the map between ``xs``, each cut into rows between its ``ys``."""

    def __init__(self, xs: np.ndarray, ys: np.ndarray):
        self.xs, self.ys, self.rows = xs, ys, ys.shape[1] + 1

    def at(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        column = np.searchsorted(self.xs, x, "right")
        tile = np.zeros(len(x), np.int64)
        for c in np.unique(column):
            here = column == c
            tile[here] = c * self.rows + np.searchsorted(self.ys[c], y[here], "right")
        return tile

    def within(self, x: np.ndarray, y: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, tile) for every tile that comes as near to a point as its ``r``."""
        first, last = np.searchsorted(self.xs, x - r, "right"), np.searchsorted(self.xs, x + r, "right")
        points, tiles = [], []
        for c in range(first.min(), last.max() + 1) if len(x) else ():
            here = np.flatnonzero((first <= c) & (c <= last))
            low, high = (np.searchsorted(self.ys[c], y[here] + s * r[here], "right") for s in (-1, 1))
            count = high - low + 1
            points.append(np.repeat(here, count))
            tiles.append(c * self.rows + np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
        return (np.concatenate(points), np.concatenate(tiles)) if points else (np.zeros(0, int), np.zeros(0, int))


def cut_map(points: DataFrame, n: int, tile_points: int) -> Tiles:
    """Tiles from approximate quantiles of x, and of y within each column."""
    side = max(1, math.ceil(math.sqrt(n / tile_points)))
    if side == 1:
        return Tiles(np.zeros(0), np.zeros((1, 0)))
    parts = [i / side for i in range(1, side)]
    xs = np.array(points.approxQuantile("x", parts, 0.1 / side))
    edges = F.array(*[F.lit(float(v)) for v in xs])
    column = F.size(F.filter(edges, lambda e: e <= F.col("x")))
    cuts = points.groupBy(column.alias("c")).agg(F.percentile_approx("y", parts, 10 * side).alias("ys")).collect()
    ys = np.zeros((side, side - 1))
    for r in cuts:
        ys[r["c"]] = r["ys"]
    return Tiles(xs, ys)


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(c).to_numpy() for c in names]


def _nearest(queries: tuple, others: tuple, k: int) -> tuple[np.ndarray, ...]:
    """(query, dst, d, rank) of each query id's k nearest others, ties to the smaller id; and each query's reach."""
    src, x, y = queries
    dst, x2, y2 = others
    # Of points on one spot only the k + 1 smallest ids can be among anyone's nearest.
    order = np.lexsort((dst, y2, x2))
    new = np.r_[True, (np.diff(x2[order]) != 0) | (np.diff(y2[order]) != 0)][:len(order)]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    order = order[place <= k]
    dst, x2, y2 = dst[order], x2[order], y2[order]
    reach, found = np.full(len(src), np.inf), []
    step = max(1, CHUNK_CELLS // max(1, len(dst)))
    for a in range(0, len(src), step):
        part = slice(a, a + step)
        square = (x[part, None] - x2) ** 2 + (y[part, None] - y2) ** 2
        square[src[part, None] == dst] = np.inf
        if len(dst) > k:
            limit = np.partition(square, k - 1, axis=1)[:, k - 1]
            reach[part] = np.sqrt(limit) * (1 + 1e-9)
            keep = (square <= limit[:, None] * (1 + 1e-12)) & np.isfinite(square)
        else:
            keep = np.isfinite(square)
        row, col = np.nonzero(keep)
        found.append((row + a, col))
    row, col = (np.concatenate(f) for f in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    d = np.hypot(x[row] - x2[col], y[row] - y2[col])
    order = np.lexsort((dst[col], d, src[row]))
    row, col, d = row[order], col[order], d[order]
    new = np.r_[True, np.diff(src[row]) != 0][:len(row)]
    rank = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0)) + 1
    best = rank <= k
    return row[best], dst[col[best]], d[best], rank[best], reach


def _table(src, dst, d, rank, x, y, tile) -> pa.Table:
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64()), "d": pa.array(d, pa.float64()),
                     "rank": pa.array(rank, pa.int32()), "x": pa.array(x, pa.float64()), "y": pa.array(y, pa.float64()),
                     "tile": pa.array(tile, pa.int64())})


def nearest_in_tiles(spark: SparkSession, points: DataFrame, n: int, k: int, name: str,
                     tile_points: int = TILE_POINTS) -> DataFrame:
    """(src, dst, d, rank): the k nearest other points of each of the ``n`` points (id, x, y), ties to the smaller id."""
    ship_package(spark)
    tiles = cut_map(points, n, max(tile_points, 16 * k))

    def place(batches):
        for b in batches:
            x, y = _columns(b, "x", "y")
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(tiles.at(x, y))], ["id", "x", "y", "tile"])

    def search(table: pa.Table) -> pa.Table:
        """Finds of a tile (tile -1, or -2 where others may be nearer), and its points that have to look into other tiles."""
        ids, x, y = _columns(table, "id", "x", "y")
        row, dst, d, rank, reach = _nearest((ids, x, y), (ids, x, y), k)
        asks, there = tiles.within(x, y, reach)
        other = there != table.column("tile")[0].as_py()
        asks, there = asks[other], there[other]
        state = np.where(np.isin(ids[row], ids[asks]), -2, -1)
        none, far = np.zeros(len(row)), np.zeros(len(asks), int)
        return pa.concat_tables([_table(ids[row], dst, d, rank, none, none, state),
                                 _table(ids[asks], far, reach[asks], far, x[asks], y[asks], there)])

    def look(asking: pa.Table, table: pa.Table) -> pa.Table:
        src, x, y, reach = _columns(asking, "src", "x", "y", "d")
        row, dst, d, rank, _ = _nearest((src, x, y), tuple(_columns(table, "id", "x", "y")), k)
        near = d <= reach[row]
        none = np.zeros(near.sum())
        return _table(src[row][near], dst[near], d[near], rank[near], none, none, np.full(near.sum(), -2))

    known = points.select("id", "x", "y").dropna()
    placed = materialize(spark, known.mapInArrow(place, "id bigint, x double, y double, tile bigint"), f"{name}-tiles")
    first = materialize(spark, placed.groupBy("tile").applyInArrow(search, FOUND), f"{name}-found")
    asking = first.where(F.col("tile") >= 0)
    more = asking.groupBy("tile").cogroup(placed.join(asking.select("tile").distinct(), "tile", "left_semi").groupBy("tile")) \
        .applyInArrow(look, FOUND)
    ranked = first.where(F.col("tile") == -2).unionByName(more).withColumn(
        "rank", F.row_number().over(Window.partitionBy("src").orderBy("d", "dst"))).where(F.col("rank") <= k)
    links = first.where(F.col("tile") == -1).unionByName(ranked).select("src", "dst", "d", "rank")
    return materialize(spark, links, f"{name}-links")


def with_surroundings(spark: SparkSession, points: DataFrame, n: int, k: int, name: str,
                      tile_points: int = TILE_POINTS) -> DataFrame:
    """``points`` (id, x, y and more) with ``tile`` and ``own``, so that a tile has the k nearest others of all its own points.

    Each point is ``own`` in one tile and stands again, not ``own``, in those that need it.
    """
    ship_package(spark)
    points = points.dropna(subset=["id", "x", "y"])
    tiles = cut_map(points, n, max(tile_points, 16 * k))
    schema = StructType(list(points.schema.fields)).add("tile", LongType()).add("own", BooleanType())

    def place(batches):
        for b in batches:
            tile = tiles.at(*_columns(b, "x", "y"))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(tile), pa.array(np.ones(len(tile), bool))], schema.names)

    def ask(table: pa.Table) -> pa.Table:
        """Points that others than those of their own tile may be near to, with their reach and the tile to ask."""
        ids, x, y = _columns(table, "id", "x", "y")
        reach = _nearest((ids, x, y), (ids, x, y), k)[-1]
        tile = table.column("tile")[0].as_py()
        asks, there = tiles.within(x, y, reach)
        asks, there = asks[there != tile], there[there != tile]
        return pa.table({"id": ids[asks], "x": x[asks], "y": y[asks], "reach": reach[asks], "tile": there,
                         "to": np.full(len(asks), tile)})

    def answer(asking: pa.Table, table: pa.Table) -> pa.Table:
        ids, x, y = others = tuple(_columns(table, "id", "x", "y"))
        asker, out = asking.column("to").to_numpy(), [table.slice(0, 0)]
        for to in np.unique(asker) if len(ids) else ():
            src, qx, qy, reach = (c[asker == to] for c in _columns(asking, "id", "x", "y", "reach"))
            row, dst, d, _, _ = _nearest((src, qx, qy), others, k)
            sent = table.filter(pa.array(np.isin(ids, dst[d <= reach[row]])))
            out.append(sent.set_column(sent.column_names.index("tile"), "tile", pa.array(np.full(len(sent), to)))
                       .set_column(sent.column_names.index("own"), "own", pa.array(np.zeros(len(sent), bool))))
        return pa.concat_tables(out)

    placed = materialize(spark, points.mapInArrow(place, schema), f"{name}-tiles")
    asking = placed.select("id", "x", "y", "tile").groupBy("tile").applyInArrow(
        ask, "id long, x double, y double, reach double, tile long, to long")
    sent = asking.groupBy("tile").cogroup(placed.groupBy("tile")).applyInArrow(answer, schema)
    return materialize(spark, placed.unionByName(sent), f"{name}-surroundings")


def nearest_of_own(table: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    """(src, dst, d, rank) of the k nearest others of a tile's own points, from its rows of ``with_surroundings``."""
    own = table.filter(table.column("own"))
    row, dst, d, rank, _ = _nearest(tuple(_columns(own, "id", "x", "y")), tuple(_columns(table, "id", "x", "y")), k)
    return own.column("id").to_numpy()[row], dst, d, rank
