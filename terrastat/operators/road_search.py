"""Shortest ways on a large road graph from a few places at once, settled tile by tile.

The graph is cut into tiles of the map.  A task runs Dijkstra's search over one tile's links and
hands on what it reached across the tile's edge; in the next round only tiles that were reached
in a shorter way are searched again.  The number of rounds follows the tiles that a way crosses,
not its links, and no way is limited in length.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

TILE_NODES = 4000


def _tiles(nodes: DataFrame, tile_nodes: int) -> DataFrame:
    """(node, tile): square tiles that hold about ``tile_nodes`` nodes each."""
    box = nodes.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    if not box[4]:
        return nodes.select(F.col("id").alias("node"), F.lit(0).cast("long").alias("tile"))
    side = max(((box[1] - box[0]) * (box[3] - box[2]) * tile_nodes / box[4]) ** 0.5,
               max(box[1] - box[0], box[3] - box[2]) * 1e-6, 1e-9)
    column, row = F.floor((F.col("x") - box[0]) / side), F.floor((F.col("y") - box[2]) / side)
    return nodes.select(F.col("id").alias("node"), (F.shiftleft(column, 32) + row).alias("tile"))


def _search(links: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
    """Shorter ways inside a tile, and all ways that lead out of it."""
    ways: dict[int, list[tuple[int, float, int]]] = {}
    tile = reached["tile"].iloc[0] if len(reached) else None
    for a, b, length, out in zip(*(links[c].tolist() for c in ("src", "dst", "length", "dst_tile"))):
        ways.setdefault(a, []).append((b, length, out))
    found = []
    for place, known in reached.groupby("place"):
        best = dict(zip(known["node"].tolist(), known["distance"].tolist()))
        queue = [(d, n) for n, d, new in zip(known["node"].tolist(), known["distance"].tolist(), known["new"]) if new]
        heapq.heapify(queue)
        changed, outside = set(), {}
        while queue:
            d, n = heapq.heappop(queue)
            if d > best[n]:
                continue
            for to, length, to_tile in ways.get(n, ()):
                held, far = (best, d + length) if to_tile == tile else (outside, d + length)
                key = to if to_tile == tile else (to, to_tile)
                if far < held.get(key, float("inf")):
                    held[key] = far
                    if to_tile == tile:
                        changed.add(to)
                        heapq.heappush(queue, (far, to))
        found += [(n, tile, place, best[n], False) for n in changed]
        found += [(n, t, place, d, True) for (n, t), d in outside.items()]
    return pd.DataFrame(found, columns=["node", "tile", "place", "distance", "new"])


def road_distances(spark: SparkSession, nodes: DataFrame, links: DataFrame, places: DataFrame, name: str = "roads",
                   tile_nodes: int = TILE_NODES) -> DataFrame:
    """(node, place, distance) for every node that a directed way leads to from a place.

    ``nodes`` has id, x and y; ``links`` src, dst and length; ``places`` place and node.
    """
    tiles = materialize(spark, _tiles(nodes, tile_nodes), f"{name}-tiles")

    def tile_of(end: str) -> DataFrame:
        return tiles.select(F.col("node").alias(end), F.col("tile").alias(f"{end}_tile"))

    ways = links.groupBy("src", "dst").agg(F.min(F.col("length").cast("double")).alias("length"))
    for end in ("src", "dst"):
        ways = ways.join(tile_of(end), end, "left").fillna(0, [f"{end}_tile"])
    ways = materialize(spark, ways.withColumnRenamed("src_tile", "tile"), f"{name}-links")
    reached = places.select("node", "place").join(tiles, "node", "left").fillna(0, ["tile"]).select(
        "node", "tile", "place", F.lit(0.0).alias("distance"), F.lit(True).alias("new")).distinct()
    while True:
        reached = materialize(spark, reached, f"{name}-reached")
        active = reached.where("new").select("tile").distinct()
        if active.isEmpty():
            return reached.select("node", "place", "distance")
        here = reached.join(active, "tile", "left_semi")
        found = ways.join(active, "tile", "left_semi").groupBy("tile").cogroup(here.groupBy("tile")).applyInPandas(
            _search, reached.schema)
        known = reached.withColumn("new", F.lit(False)).unionByName(found)
        inside, across = (F.min(F.when(F.col("new") == new, F.col("distance"))) for new in (False, True))
        reached = known.groupBy("node", "tile", "place").agg(
            F.min("distance").alias("distance"), (across < F.coalesce(inside, F.lit(float("inf")))).alias("new")).fillna(
            False, ["new"])
