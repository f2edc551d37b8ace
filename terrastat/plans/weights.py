"""Spatial weights jobs: contiguity, nearest-neighbour and distance-band graphs of zones.

A weights graph is an edge table ``(src, dst, weight)`` over a node table.
Contiguity uses exact shared vertices (queen) or shared segments (rook);
point-based families use each valid zone's area-weighted centroid as its
anchor.  Diagnostics are grouped counts over the edge tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.quantiles import pct, summarise
from ..operators import components as C
from ..operators import neighbors as N
from ..operators import weights as W
from ..operators.listings import valid_listings
from ..sources.tables import Layers
from .grids import study_area_zones

BAND_FACTOR = 1.001
KNN_K = 6


def zone_anchors(zones: DataFrame) -> DataFrame:
    """(id, x, y): area-weighted centroid of every zone with valid geometry."""
    v = study_area_zones(zones).select(F.col("zone_id").alias("id"), G.polygon_centroid("geom").alias("c"))
    return v.where(F.col("c").isNotNull()).select("id", F.col("c.x").alias("x"), F.col("c.y").alias("y"))


def queen_weights(spark: SparkSession, folder: str) -> DataFrame:
    return W.queen_edges(Layers(spark, folder).zones, "zone_id")


def rook_weights(spark: SparkSession, folder: str) -> DataFrame:
    return W.rook_edges(Layers(spark, folder).zones, "zone_id")


def knn_zone_edges(spark: SparkSession, zones: DataFrame, k: int = KNN_K) -> DataFrame:
    e = N.knn_edges(spark, zone_anchors(zones), k, name="zone-knn")
    return e.select("src", "dst", F.lit(1.0).alias("weight"), "rank")


def knn_weights(spark: SparkSession, folder: str, k: int = KNN_K) -> DataFrame:
    return knn_zone_edges(spark, Layers(spark, folder).zones, k)


def band_threshold(spark: SparkSession, anchors: DataFrame) -> float | None:
    """1.001 × the largest distance from an anchor to its nearest anchor at a positive distance."""
    nn = N.nearest_positive_distance(spark, anchors, name="zone-band")
    d = nn.agg(F.max("d")).first()[0]
    return None if d is None else BAND_FACTOR * d


def min_band_threshold(spark: SparkSession, folder: str) -> DataFrame:
    t = band_threshold(spark, zone_anchors(Layers(spark, folder).zones))
    return spark.createDataFrame([(t,)], "threshold_m double")


def band_zone_edges(spark: SparkSession, zones: DataFrame) -> DataFrame:
    anchors = zone_anchors(zones)
    t = band_threshold(spark, anchors)
    if t is None:
        return spark.createDataFrame([], "src bigint, dst bigint, weight double")
    return N.band_edges(anchors, t).select("src", "dst", F.lit(1.0).alias("weight"))


def distance_band_weights(spark: SparkSession, folder: str) -> DataFrame:
    return band_zone_edges(spark, Layers(spark, folder).zones)


def row_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return W.row_standardize(W.queen_edges(Layers(spark, folder).zones, "zone_id"))


def model_zone_ids(listings: DataFrame, min_n: int = 3) -> DataFrame:
    """Stored zone ids with at least ``min_n`` valid listings, with v = ln(median unit price)."""
    v = valid_listings(listings).where(F.col("zone_id").isNotNull())
    g = v.transform(summarise, ["zone_id"], F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("_med"))
    return g.where(F.col("n") >= min_n).select("zone_id", "n", F.log("_med").alias("v"))


def subset_queen(listings: DataFrame, zones: DataFrame, min_n: int = 3) -> tuple[DataFrame, DataFrame]:
    """(kept zones with v, queen edges restricted to them and row-standardised)."""
    kept = model_zone_ids(listings, min_n)
    e = W.row_standardize(W.subset_edges(W.queen_edges(zones, "zone_id"), kept, "zone_id"))
    return kept, e


def subset_weights(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return subset_queen(t.listings, t.zones)[1]


def spatial_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    kept, e = subset_queen(t.listings, t.zones)
    lagged = W.spatial_lag(kept.select("zone_id", "v"), e, "zone_id", ["v"], prefix="lag_")
    deg = e.groupBy(F.col("src").alias("zone_id")).agg(F.count(F.lit(1)).alias("_deg"))
    return lagged.join(deg, "zone_id", "left").select(
        "zone_id", "v", F.col("lag_v").alias("lag"), F.col("_deg").isNull().alias("island"))


def zone_degrees(zones: DataFrame, edges: DataFrame) -> DataFrame:
    nodes = zones.where(F.col("geom").isNotNull()).select(F.col("zone_id").alias("id"))
    return W.degrees(nodes, edges, "id").select(F.col("id").alias("zone_id"), F.col("degree").cast("bigint"))


def degree_summary(degrees: DataFrame) -> DataFrame:
    """min, quartiles, mean, sd, max and island share of a degree column."""
    return degrees.transform(summarise, [],
        F.min("degree").alias("min"), pct("degree", 0.25).alias("q1"), pct("degree", 0.5).alias("median"),
        pct("degree", 0.75).alias("q3"), F.avg("degree").alias("mean"), F.stddev_samp("degree").alias("sd"),
        F.max("degree").alias("max"), F.avg((F.col("degree") == 0).cast("double")).alias("island_share"))


def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    zones = Layers(spark, folder).zones
    d = zone_degrees(zones, W.queen_edges(zones, "zone_id"))
    s = degree_summary(d).first().asDict()
    return d.withMetadata("degree", {"summary": {k: (None if v is None else float(v)) for k, v in s.items()}})


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    zones = Layers(spark, folder).zones
    nodes = zones.where(F.col("geom").isNotNull()).select(F.col("zone_id").alias("id"))
    cc = C.connected_components(spark, nodes, W.queen_edges(zones, "zone_id"), name="queen-components")
    return cc.select(F.col("id").alias("zone_id"), F.col("component").cast("bigint"), "size")


def weights_symmetry(spark: SparkSession, folder: str) -> DataFrame:
    e = W.row_standardize(knn_zone_edges(spark, Layers(spark, folder).zones).drop("rank"))
    return W.symmetry_counts(e).select(F.col("links").cast("bigint"), F.col("missing_reverse").cast("bigint"),
                                       F.col("weight_mismatch").cast("bigint"), "symmetric")


def zone_families(spark: SparkSession, zones: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Named (nodes, edges) for the zone weights families on zones with valid geometry."""
    valid = study_area_zones(zones)
    nodes = valid.select(F.col("zone_id").alias("id"))
    keep = nodes.select(F.col("id").alias("zone_id"))
    queen = W.subset_edges(W.queen_edges(zones, "zone_id"), keep, "zone_id")
    rook = W.subset_edges(W.rook_edges(zones, "zone_id"), keep, "zone_id")
    knn = knn_zone_edges(spark, zones).drop("rank")
    band = band_zone_edges(spark, zones)
    return {"queen": (nodes, queen), "rook": (nodes, rook), "knn6": (nodes, knn), "band": (nodes, band)}


def diagnose(spark: SparkSession, name: str, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One diagnostic row for a weights graph."""
    deg = W.degrees(nodes, edges, "id")
    d = deg.agg(F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("degree") == 0).alias("islands"),
                F.min("degree").alias("min_degree"), F.max("degree").alias("max_degree"),
                F.avg("degree").alias("mean_degree"))
    links = edges.agg(F.count(F.lit(1)).alias("directed_links"))
    und = W.undirected_pairs(edges).agg(F.count(F.lit(1)).alias("undirected_links"))
    sym = W.symmetry_counts(edges).select(F.col("missing_reverse") == 0).toDF("symmetric")
    comps = C.connected_components(spark, nodes, edges, name=f"{name}-components") \
        .agg(F.count_distinct("component").alias("components"))
    row = d.crossJoin(links).crossJoin(und).crossJoin(sym).crossJoin(comps)
    return row.select(F.lit(name).alias("w"), F.col("nodes").cast("bigint"), F.col("directed_links").cast("bigint"),
                      F.col("undirected_links").cast("bigint"), F.col("islands").cast("bigint"),
                      F.col("components").cast("bigint"), F.col("min_degree").cast("bigint"),
                      F.col("max_degree").cast("bigint"), F.col("mean_degree").cast("double"), "symmetric",
                      (F.col("directed_links") * 16).cast("bigint").alias("bytes"))


def weights_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    fam = zone_families(spark, Layers(spark, folder).zones)
    return reduce(lambda a, b: a.unionByName(b), [diagnose(spark, n, *ne) for n, ne in fam.items()])
