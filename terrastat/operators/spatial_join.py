"""Point-in-polygon and nearest-polygon joins as cell equi-joins.

A bare spatial predicate in a join condition gives a nested loop.  Instead
each polygon part is replicated to the grid cells its (optionally padded)
bounding box covers, and each point carries the one cell it falls in.  The
equi-join on the cell is an ordinary shuffle (or broadcast, when AQE sees a
small polygon side), a bounding-box filter discards most pairs, and only the
survivors run the exact ray-crossing or segment-distance expression.  Points
of a hot cell are split across tasks by AQE's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G

DEFAULT_CELL_M = 500.0


def polygon_parts(polys: DataFrame, id_col: str, geom_col: str = "geom",
                  pad: float = 0.0) -> DataFrame:
    """One row per polygon part: id, part index, all ring segments and padded bbox."""
    parts = (polys.where(F.col(geom_col).isNotNull())
             .select(F.col(id_col).alias("pid"), F.posexplode(geom_col).alias("part_idx", "part")))
    parts = parts.select(
        "pid", "part_idx",
        F.expr(G.part_segments("part")).alias("segs"),
        F.expr("array_min(transform(flatten(part), q -> q.x))").alias("minx"),
        F.expr("array_min(transform(flatten(part), q -> q.y))").alias("miny"),
        F.expr("array_max(transform(flatten(part), q -> q.x))").alias("maxx"),
        F.expr("array_max(transform(flatten(part), q -> q.y))").alias("maxy"),
    ).where(F.size("segs") > 0)
    if pad:
        parts = parts.select("pid", "part_idx", "segs",
                             (F.col("minx") - pad).alias("minx"), (F.col("miny") - pad).alias("miny"),
                             (F.col("maxx") + pad).alias("maxx"), (F.col("maxy") + pad).alias("maxy"))
    return parts


def _cells_of_parts(parts: DataFrame, cell: float) -> DataFrame:
    c = F.lit(cell)
    return (parts
            .withColumn("cx", F.explode(F.sequence(F.floor(F.col("minx") / c), F.floor(F.col("maxx") / c))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("miny") / c), F.floor(F.col("maxy") / c)))))


def _cell_of_points(points: DataFrame, cell: float) -> DataFrame:
    c = F.lit(cell)
    return (points.withColumn("cx", F.floor(F.col("px") / c))
            .withColumn("cy", F.floor(F.col("py") / c)))


def candidate_pairs(points: DataFrame, parts: DataFrame, cell: float = DEFAULT_CELL_M) -> DataFrame:
    """(point, part) pairs whose padded bbox holds the point.

    ``points`` has columns pid_point, px, py; ``parts`` comes from polygon_parts.
    """
    pc = _cells_of_parts(parts, cell)
    pt = _cell_of_points(points, cell)
    joined = pt.join(pc, ["cx", "cy"], "inner")
    return joined.where((F.col("px") >= F.col("minx")) & (F.col("px") <= F.col("maxx"))
                        & (F.col("py") >= F.col("miny")) & (F.col("py") <= F.col("maxy")))


def points_in_polygons(points: DataFrame, point_id: str, x: str, y: str,
                       polys: DataFrame, poly_id: str, geom_col: str = "geom",
                       cell: float = DEFAULT_CELL_M) -> DataFrame:
    """Inner join: (point_id, poly_id) for each polygon the point lies strictly inside."""
    pts = points.select(F.col(point_id).alias("qid"), F.col(x).alias("px"), F.col(y).alias("py")) \
        .where(F.col("px").isNotNull() & F.col("py").isNotNull())
    parts = polygon_parts(polys, poly_id, geom_col)
    pairs = candidate_pairs(pts, parts, cell)
    inside = pairs.where(F.expr(G.strictly_inside_segments("segs", "px", "py")))
    return inside.select(F.col("qid").alias(point_id), F.col("pid").alias(poly_id)).distinct()


def left_point_in_polygon(points: DataFrame, point_id: str, x: str, y: str,
                          polys: DataFrame, poly_id: str, geom_col: str = "geom",
                          cell: float = DEFAULT_CELL_M) -> DataFrame:
    """Every point kept: one row per match, or one row with a null polygon id."""
    matches = points_in_polygons(points, point_id, x, y, polys, poly_id, geom_col, cell)
    unmatched = points.select(point_id).join(matches.select(point_id).distinct(), point_id, "left_anti")
    return matches.unionByName(unmatched.withColumn(poly_id, F.lit(None).cast(polys.schema[poly_id].dataType)))


def nearest_within(points: DataFrame, point_id: str, x: str, y: str,
                   polys: DataFrame, poly_id: str, max_dist: float,
                   geom_col: str = "geom", cell: float = DEFAULT_CELL_M) -> DataFrame:
    """Nearest polygon boundary within ``max_dist`` of each point.

    Returns (point_id, poly_id, distance_m); ties go to the smaller poly id.
    """
    pts = points.select(F.col(point_id).alias("qid"), F.col(x).alias("px"), F.col(y).alias("py")) \
        .where(F.col("px").isNotNull() & F.col("py").isNotNull())
    parts = polygon_parts(polys, poly_id, geom_col, pad=max_dist)
    pairs = candidate_pairs(pts, parts, cell)
    d = pairs.select("qid", "pid", F.expr(G.point_segment_distance("segs", "px", "py")).alias("d"))
    best = (d.where(F.col("d") <= max_dist)
            .groupBy("qid").agg(F.min(F.struct("d", "pid")).alias("b")))
    return best.select(F.col("qid").alias(point_id), F.col("b.pid").alias(poly_id),
                       F.col("b.d").alias("distance_m"))


def assign_with_fallback(points: DataFrame, point_id: str, x: str, y: str,
                         polys: DataFrame, poly_id: str, max_dist: float = 100.0,
                         geom_col: str = "geom", cell: float = DEFAULT_CELL_M,
                         nearest_of: DataFrame | None = None) -> DataFrame:
    """Strict containment first (lowest id when several), else nearest boundary within max_dist.

    One row per point with coordinates: (point_id, poly_id, method, distance_m).
    Distances are taken to ``nearest_of`` where given, else to all polygons.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(point_id, x, y)
    inside = (points_in_polygons(pts, point_id, x, y, polys, poly_id, geom_col, cell)
              .groupBy(point_id).agg(F.min(poly_id).alias(poly_id)))
    rest = pts.join(inside.select(point_id), point_id, "left_anti")
    near = nearest_within(rest, point_id, x, y, nearest_of or polys, poly_id, max_dist, geom_col, cell)
    within = inside.select(point_id, poly_id, F.lit("within").alias("method"), F.lit(0.0).alias("distance_m"))
    nearest = near.select(point_id, poly_id, F.lit("nearest_zone").alias("method"), "distance_m")
    unassigned = (rest.join(near.select(point_id), point_id, "left_anti")
                  .select(point_id, F.lit(None).cast(polys.schema[poly_id].dataType).alias(poly_id),
                          F.lit("unassigned").alias("method"), F.lit(None).cast("double").alias("distance_m")))
    return within.unionByName(nearest).unionByName(unassigned)
