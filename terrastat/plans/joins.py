"""Listing-to-zone joins and distance features.

Spatial joins are cell equi-joins (see ``operators.spatial_join``): the
listings' metric points meet only the polygon parts whose boxes cover their
cell, and the exact ray-crossing or segment-distance test runs on those
candidates only.  Distances to a handful of fixed centres use a broadcast of
that small, fixed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.projection import point_to_metric, to_lonlat, to_metric, valid_point
from ..operators import spatial_join as J
from ..sources.tables import Layers
from .grids import study_area_zones

FALLBACK_M = 100.0
# Most landmark tables are a few rows; a larger one is joined without a broadcast hint.
MAX_BROADCAST_CENTRES = 10000


def projected_points(listings: DataFrame, drop_null_island: bool = False) -> DataFrame:
    """(fid, x, y) in metres for listings with a point (optionally without (0, 0))."""
    ok = valid_point(F.col("geom")) if drop_null_island else F.col("geom").isNotNull()
    p = listings.where(ok).select("fid", point_to_metric(F.col("geom")).alias("p"))
    return p.select("fid", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def point_in_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """(fid, zone_id) for every zone a listing lies strictly inside; null zone when none."""
    t = Layers(spark, folder)
    pts = projected_points(t.listings)
    matches = J.points_in_polygons(pts, "fid", "x", "y", t.zones, "zone_id")
    unmatched = (t.listings.select("fid").join(matches.select("fid"), "fid", "left_anti")
                 .select("fid", F.lit(None).cast("bigint").alias("zone_id")))
    return matches.select("fid", F.col("zone_id").cast("bigint")).unionByName(unmatched)


def fallback_assignment(listings: DataFrame, zones: DataFrame, max_dist: float = FALLBACK_M) -> DataFrame:
    """(fid, zone_id, method, distance_m): within, else nearest boundary within max_dist, else unassigned."""
    pts = projected_points(listings)
    return J.assign_with_fallback(pts, "fid", "x", "y", zones, "zone_id", max_dist, nearest_of=study_area_zones(zones))


def nearest_zone_fallback(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    a = fallback_assignment(t.listings, t.zones)
    return a.select("fid", F.col("zone_id").cast("bigint"), "method", "distance_m")


def assignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored zone ids against a fresh assignment: agreement counts and the strict join's extra rows."""
    t = Layers(spark, folder)
    fresh = fallback_assignment(t.listings, t.zones)
    strict = J.points_in_polygons(projected_points(t.listings), "fid", "x", "y", t.zones, "zone_id")
    extra = strict.groupBy("fid").agg(F.count(F.lit(1)).alias("_m")).agg(
        F.sum(F.col("_m") - 1).alias("extra_rows"))
    j = t.listings.select("fid", F.col("zone_id").alias("stored")).join(
        fresh.select("fid", F.col("zone_id").alias("fresh"), "method", "distance_m"), "fid", "left")
    s = j.agg(
        F.count(F.lit(1)).alias("listings"), F.count("stored").alias("stored"), F.count("fresh").alias("fresh"),
        F.count_if(F.col("stored") == F.col("fresh")).alias("agree"),
        F.count_if(F.col("stored") != F.col("fresh")).alias("disagree"),
        F.count_if(F.col("stored").isNotNull() & F.col("fresh").isNull()).alias("stored_only"),
        F.count_if(F.col("stored").isNull() & F.col("fresh").isNotNull()).alias("fresh_only"),
        F.max(F.when(F.col("method") == "nearest_zone", F.col("distance_m"))).alias("max_fallback_m"))
    ex = extra.first()["extra_rows"]
    return s.select(*[F.col(c).cast("bigint") for c in ["listings", "stored", "fresh", "agree", "disagree",
                                                         "stored_only", "fresh_only"]],
                    F.try_divide(F.col("agree"), F.col("stored")).cast("double").alias("match_share"),
                    F.col("max_fallback_m").cast("double"),
                    F.lit(int(ex or 0)).cast("bigint").alias("extra_rows"))


def zone_areas(zones: DataFrame) -> DataFrame:
    """(zone_id, zone_area_km2) by the shoelace rule; null geometry gives null."""
    return zones.select("zone_id", (G.polygon_area("geom") / 1e6).alias("zone_area_km2"))


def zone_context_of(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach zone area, count of ``rows`` per zone and density to each row (by stored zone_id)."""
    n = rows.groupBy("zone_id").agg(F.count(F.lit(1)).alias("zone_n"))
    ctx = n.join(zone_areas(zones), "zone_id", "left")
    ctx = ctx.withColumn("zone_density", F.try_divide(F.col("zone_n"), F.col("zone_area_km2")))
    return rows.join(ctx, "zone_id", "left")


def zone_context(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    rows = t.listings.where(F.col("zone_id").isNotNull()).select("fid", "zone_id")
    out = zone_context_of(rows, t.zones)
    return out.select("fid", "zone_id", "zone_area_km2", F.col("zone_n").cast("bigint"), "zone_density")


def metric_centres(landmarks: DataFrame) -> DataFrame:
    p = to_metric(F.col("longitude"), F.col("latitude"))
    return landmarks.select("landmark_name", "landmark_kind", p["x"].alias("lx"), p["y"].alias("ly"))


def distance_to_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Distance in km from each listing with a usable point to every landmark.

    The landmark table is a handful of fixed reference centres: it is read
    once (after a size check) and attached to every point as a literal array,
    so the listings are never shuffled.
    """
    t = Layers(spark, folder)
    pts = projected_points(t.listings, drop_null_island=True)
    c = metric_centres(t.landmarks)
    if t.landmarks.count() > MAX_BROADCAST_CENTRES:
        raise ValueError("the landmark table is too large to attach to every listing")
    rows = c.collect()
    arr = F.array(*[F.struct(F.lit(r["landmark_name"]).alias("name"), F.lit(r["lx"]).alias("lx"),
                             F.lit(r["ly"]).alias("ly")) for r in rows])
    if not rows:
        return spark.createDataFrame([], "fid bigint, landmark_name string, distance_km double")
    j = pts.select("fid", "x", "y", F.explode(arr).alias("c"))
    return j.select("fid", F.col("c.name").alias("landmark_name"),
                    (F.hypot(F.col("x") - F.col("c.lx"), F.col("y") - F.col("c.ly")) / 1000).alias("distance_km"))


def reference_zone(listings: DataFrame, zones: DataFrame, pattern: str = "centro"):
    """The first zone (by id) whose name contains ``pattern``, else the busiest stored zone."""
    hit = (zones.where(F.lower(F.col("zone_name")).contains(pattern.lower()))
           .agg(F.min("zone_id")).first()[0])
    if hit is None:
        hit = (listings.where(F.col("zone_id").isNotNull()).groupBy("zone_id")
               .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "zone_id").first())
        hit = None if hit is None else hit["zone_id"]
    return hit


def distance_to_reference_zone(spark: SparkSession, folder: str, pattern: str = "centro") -> DataFrame:
    t = Layers(spark, folder)
    ref = reference_zone(t.listings, t.zones, pattern)
    c = (t.zones.where(F.col("zone_id") == F.lit(ref)).select(G.polygon_centroid("geom").alias("c")).first())
    pts = projected_points(t.listings)
    if c is None or c["c"] is None:
        return pts.select("fid", F.lit(ref).cast("bigint").alias("ref_zone_id"),
                          F.lit(None).cast("double").alias("distance_km"))
    cx, cy = c["c"]["x"], c["c"]["y"]
    return pts.select("fid", F.lit(ref).cast("bigint").alias("ref_zone_id"),
                      (F.hypot(F.col("x") - F.lit(cx), F.col("y") - F.lit(cy)) / 1000).alias("distance_km"))


def extent_filter(spark: SparkSession, folder: str, margin: float = 1000.0) -> DataFrame:
    """Listings whose projected point lies in the zones' bounding box padded by ``margin`` metres."""
    t = Layers(spark, folder)
    b = t.zones.select(G.polygon_bbox("geom").alias("b")).agg(
        F.min("b.minx"), F.min("b.miny"), F.max("b.maxx"), F.max("b.maxy")).first()
    pts = projected_points(t.listings)
    if b[0] is None:
        return pts.limit(0)
    return pts.where(F.col("x").between(b[0] - margin, b[2] + margin)
                     & F.col("y").between(b[1] - margin, b[3] + margin))


def reproject_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Zone vertices converted from the metric CRS to longitude/latitude, structure kept.

    Nested ``transform`` applies the inverse projection to every vertex in
    place, so parts, rings and vertex order are untouched and no shuffle runs.
    """
    z = Layers(spark, folder).zones
    conv = F.transform("geom", lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda q: to_lonlat(q["x"], q["y"]))))
    return z.select("fid", F.when(F.col("geom").isNotNull(), conv).cast(G.POLY_TYPE).alias("geom_lonlat"))


def polygon_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Area, area-weighted centroid and a point strictly inside, for every zone with geometry."""
    z = Layers(spark, folder).zones.where(F.col("geom").isNotNull())
    m = z.select("fid", G.polygon_area("geom").alias("area_m2"), G.polygon_centroid("geom").alias("c"),
                 G.interior_point("geom").alias("i"))
    return m.select("fid", "area_m2", F.col("c.x").alias("cx"), F.col("c.y").alias("cy"),
                    F.col("i.x").alias("ix"), F.col("i.y").alias("iy"))
