"""Merging polygons that share their borders vertex by vertex.

With shells running one way round and holes the other, a segment that two neighbours share
appears once in each direction.  Such pairs cancel, and what is left is the border of the
union.  Polygon parts joined by cancelled segments form one merged part each, so that a part's
border is chained into rings on its own: one shell, and a hole for every gap it encloses.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import materialize
from .components import connected_components

_PARTS_PER_ROW = 1 << 20


def _directed_segments(polys: DataFrame) -> DataFrame:
    """(group, part, a, b) of every segment, with the polygon on its left; ``polys`` has group, row and geom."""
    rings = polys.select("group", "row", F.posexplode("geom").alias("n", "rings")).select(
        "group", (F.col("row") * _PARTS_PER_ROW + F.col("n")).alias("part"), F.posexplode("rings").alias("hole", "ring"))
    leftward = F.expr(G.signed_area_sql("ring")) > 0
    ring = F.when(leftward == (F.col("hole") == 0), F.col("ring")).otherwise(F.reverse("ring"))
    rings = rings.select("group", "part", ring.alias("ring"))
    pairs = F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"), F.slice("ring", 2, F.size("ring") - 1).alias("b"))
    return rings.select("group", "part", F.explode(pairs).alias("s")).select("group", "part", "s.a", "s.b")


def _loops(segments: pd.DataFrame) -> list[list[tuple[float, float]]]:
    """Chain segments into closed rings that visit no vertex twice."""
    onward: dict[tuple, list[tuple]] = {}
    for ax, ay, bx, by in segments[["ax", "ay", "bx", "by"]].sort_values(["ax", "ay", "bx", "by"]).itertuples(index=False):
        onward.setdefault((ax, ay), []).append((bx, by))
    loops = []
    for start in list(onward):
        path, place = [start], {start: 0}
        while path and onward.get(path[-1]):
            at, ways = path[-1], onward[path[-1]]
            if len(ways) > 1 and len(path) > 1:  # turn as far left as possible, so that parts that touch stay apart
                back = math.atan2(path[-2][1] - at[1], path[-2][0] - at[0])
                ways.sort(key=lambda p: (back - math.atan2(p[1] - at[1], p[0] - at[0])) % (2 * math.pi), reverse=True)
            to = ways.pop()
            if to in place:
                first = place[to]
                loops.append(path[first:] + [to])
                for gone in path[first + 1:]:
                    del place[gone]
                del path[first + 1:]
            else:
                place[to] = len(path)
                path.append(to)
    return loops


def _area(ring: list[tuple[float, float]]) -> float:
    ox, oy = ring[0]
    return sum((a[0] - ox) * (b[1] - oy) - (b[0] - ox) * (a[1] - oy) for a, b in zip(ring, ring[1:])) / 2


def _polygon(segments: pd.DataFrame) -> pd.DataFrame:
    """The rings of one merged part, its shell first."""
    rings = sorted(_loops(segments), key=_area, reverse=True)
    points = [[{"x": x, "y": y} for x, y in ring] for ring in rings]
    return pd.DataFrame({"group": [segments["group"].iloc[0]], "rings": [points]})


def dissolve(spark: SparkSession, polys: DataFrame, name: str = "dissolve") -> DataFrame:
    """(group, geom): the union of the polygons of each group; ``polys`` has group, row (a number per polygon) and geom.

    Rings must be closed and free of crossings.
    """
    segments = _directed_segments(polys)
    forward = F.col("a") < F.col("b")
    shared = segments.groupBy("group", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(
        F.sum(F.when(forward, 1).otherwise(-1)).alias("net"), F.min("part").alias("part"), F.max("part").alias("other"))
    shared = materialize(spark, shared, f"{name}-segments")
    parts = connected_components(spark, shared.select(F.col("part").alias("id")).union(shared.select("other")),
                                 shared.where("part != other").select(F.col("part").alias("src"), F.col("other").alias("dst")),
                                 name=f"{name}-parts").select(F.col("id").alias("part"), "component")
    begin, end = (F.when(F.col("net") > 0, F.col(x)).otherwise(F.col(y)) for x, y in (("low", "high"), ("high", "low")))
    border = shared.where("net != 0").join(parts, "part").select(
        "group", "component", begin["x"].alias("ax"), begin["y"].alias("ay"), end["x"].alias("bx"), end["y"].alias("by"))
    merged = border.groupBy("group", "component").applyInPandas(
        _polygon, "group string, rings array<array<struct<x: double, y: double>>>")
    return merged.groupBy("group").agg(F.sort_array(F.collect_list("rings")).alias("geom"))
