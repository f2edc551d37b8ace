"""Square and hexagonal grids over the study area, clipped to it, with point counts.

The study area is the union of the valid zones.  Grid cells are generated
only where a zone's bounding box reaches (``explode(sequence)`` per zone),
each (zone, cell) pair is clipped exactly with a Sutherland–Hodgman pass per
cell edge, and the clipped areas are summed per cell.  Zones do not overlap,
so the sum is the area of the cell inside the union.  Points are placed in a
cell arithmetically (square) or by the nearest of a few candidate centres
(hexagon), after a strict containment test against the zones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators import spatial_join as J
from ..operators.listings import with_metric_point
from ..functions.projection import valid_point
from ..sources.tables import Layers

MIN_CELL_AREA = 1e-6


def study_area_zones(zones: DataFrame) -> DataFrame:
    """Valid zones (after closing rings and dropping repeats) as the study area."""
    rep = zones.where(F.col("geom").isNotNull()).withColumn("geom", G.repair_polygon("geom"))
    return rep.where(G.polygon_is_valid("geom"))


def _extent(polys: DataFrame) -> DataFrame:
    b = polys.select(G.polygon_bbox("geom").alias("b"))
    return b.agg(F.min("b.minx").alias("gx0"), F.min("b.miny").alias("gy0"),
                 F.max("b.maxx").alias("gx1"), F.max("b.maxy").alias("gy1"))


def _inside_study(points: DataFrame, study: DataFrame) -> DataFrame:
    m = J.points_in_polygons(points, "fid", "x", "y", study, "zone_id")
    return points.join(m.select("fid").distinct(), "fid", "left_semi")


def _cell_id(prefix: str, r, c):
    return F.format_string(f"{prefix}_%03d_%03d", r, c)


def square_cells_of_points(points: DataFrame, zones: DataFrame, s: float = 500.0) -> DataFrame:
    """(fid, cell_id) for points strictly inside the study area."""
    study = study_area_zones(zones)
    ext = _extent(study)
    inside = _inside_study(points.select("fid", "x", "y"), study)
    j = inside.crossJoin(ext)
    r = F.floor((F.col("y") - F.col("gy0")) / s)
    c = F.floor((F.col("x") - F.col("gx0")) / s)
    return j.select("fid", _cell_id(f"sq{int(s)}", r, c).alias("cell_id"))


def square_grid_of(zones: DataFrame, listings: DataFrame, s: float = 500.0) -> DataFrame:
    study = study_area_zones(zones)
    ext = _extent(study)
    z = study.select("zone_id", "geom", G.polygon_bbox("geom").alias("b")).crossJoin(ext)
    z = (z.withColumn("r", F.explode(F.sequence(F.floor((F.col("b.miny") - F.col("gy0")) / s),
                                                F.floor((F.col("b.maxy") - F.col("gy0")) / s))))
         .withColumn("c", F.explode(F.sequence(F.floor((F.col("b.minx") - F.col("gx0")) / s),
                                               F.floor((F.col("b.maxx") - F.col("gx0")) / s)))))
    z = (z.withColumn("x0", F.col("gx0") + F.col("c") * s).withColumn("y0", F.col("gy0") + F.col("r") * s)
         .withColumn("x1", F.col("x0") + s).withColumn("y1", F.col("y0") + s))
    area = F.expr(G.clipped_area_sql("geom", G.box_planes("x0", "y0", "x1", "y1")))
    cells = (z.select("r", "c", area.alias("a")).groupBy("r", "c").agg(F.sum("a").alias("area_m2"))
             .where(F.col("area_m2") > MIN_CELL_AREA)
             .select(_cell_id(f"sq{int(s)}", F.col("r"), F.col("c")).alias("cell_id"), "area_m2"))
    pts = with_metric_point(listings.where(valid_point(F.col("geom")))).select("fid", "x", "y")
    counts = square_cells_of_points(pts, zones, s).groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_listings"))
    return cells.join(counts, "cell_id", "left").fillna(0, subset=["n_listings"])


def square_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return square_grid_of(t.zones, t.listings)


def _hex_geometry(s: float) -> tuple[float, float, float]:
    r = math.sqrt(2 * s * s / (3 * math.sqrt(3)))
    return r, 3 * r, math.sqrt(3) * r / 2


def _hex_centre(r_: float, row, col):
    x = F.col("gx0") - 2 * r_ + 1.5 * r_ * F.pmod(row, F.lit(2)) + 3 * r_ * col
    y = F.col("gy0") - math.sqrt(3) * r_ + row * (math.sqrt(3) * r_ / 2)
    return x, y


def hex_grid_of(zones: DataFrame, listings: DataFrame, s: float = 500.0) -> DataFrame:
    """Flat-top hexagons with the area of an s × s square, clipped to the study area."""
    r_, dx, dy = _hex_geometry(s)
    study = study_area_zones(zones)
    ext = _extent(study)
    z = study.select("zone_id", "geom", G.polygon_bbox("geom").alias("b")).crossJoin(ext)
    y_base = F.col("gy0") - math.sqrt(3) * r_
    x_base = F.col("gx0") - 2 * r_
    z = (z.withColumn("row", F.explode(F.sequence(F.floor((F.col("b.miny") - y_base) / dy) - 2,
                                                  F.floor((F.col("b.maxy") - y_base) / dy) + 2)))
         .withColumn("col", F.explode(F.sequence(F.floor((F.col("b.minx") - x_base) / dx) - 1,
                                                 F.floor((F.col("b.maxx") - x_base) / dx) + 1))))
    hx, hy = _hex_centre(r_, F.col("row"), F.col("col"))
    z = z.withColumn("hx", hx).withColumn("hy", hy).where(
        (F.col("hx") + r_ >= F.col("b.minx")) & (F.col("hx") - r_ <= F.col("b.maxx"))
        & (F.col("hy") + dy >= F.col("b.miny")) & (F.col("hy") - dy <= F.col("b.maxy")))
    ap = math.sqrt(3) * r_ / 2
    planes = []
    for k in range(6):
        phi = math.radians(30 + 60 * k)
        a, b = math.cos(phi), math.sin(phi)
        planes.append((f"{a!r}D", f"{b!r}D", f"({a!r}D * hx + {b!r}D * hy + {ap!r}D)"))
    area = F.expr(G.clipped_area_sql("geom", planes))
    cells = (z.select("row", "col", area.alias("a")).groupBy("row", "col").agg(F.sum("a").alias("area_m2"))
             .where(F.col("area_m2") > MIN_CELL_AREA)
             .select(_cell_id(f"hex{int(s)}", F.col("row"), F.col("col")).alias("cell_id"), "area_m2"))
    pts = with_metric_point(listings.where(valid_point(F.col("geom")))).select("fid", "x", "y")
    inside = _inside_study(pts, study).crossJoin(ext)
    row0 = F.floor((F.col("y") - y_base) / dy)
    cand = inside.withColumn("row", F.explode(F.sequence(row0 - 1, row0 + 2)))
    col0 = F.round((F.col("x") - x_base - 1.5 * r_ * F.pmod(F.col("row"), F.lit(2))) / dx).cast("bigint")
    cand = cand.withColumn("col", F.explode(F.sequence(col0 - 1, col0 + 1)))
    hx, hy = _hex_centre(r_, F.col("row"), F.col("col"))
    cand = cand.withColumn("d2", F.pow(F.col("x") - hx, 2) + F.pow(F.col("y") - hy, 2))
    best = cand.groupBy("fid").agg(F.min(F.struct("d2", "row", "col")).alias("m"))
    counts = best.select(_cell_id(f"hex{int(s)}", F.col("m.row"), F.col("m.col")).alias("cell_id")) \
        .groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_listings"))
    return cells.join(counts, "cell_id", "left").fillna(0, subset=["n_listings"])


def hex_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return hex_grid_of(t.zones, t.listings)
