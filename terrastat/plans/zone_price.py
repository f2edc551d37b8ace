"""End to end: do expensive zones cluster?

Listings are assigned to zones by geometry, aggregated to the zone median
unit price, restricted to zones with three or more listings, and tested with
Moran's I on queen contiguity.  The zone aggregate and the weights edge table
are written as tables (cutting the lineage) before the test runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import pct, summarise
from ..operators import autocorr as A
from ..operators import spatial_join as J
from ..operators import weights as W
from ..operators.listings import valid_listings, with_metric_point
from ..session import scratch_path
from ..sources.tables import Layers


def zone_price_autocorrelation_from(spark: SparkSession, listings: DataFrame, zones: DataFrame,
                                    out_dir: str, min_n: int = 3) -> DataFrame:
    pts = with_metric_point(valid_listings(listings)).where(F.col("x").isNotNull())
    assigned = J.points_in_polygons(pts, "fid", "x", "y", zones, "zone_id")
    v = pts.select("fid", "u").join(assigned, "fid")
    agg = v.transform(summarise, ["zone_id"], F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("median_unit_price"))
    agg = agg.withColumn("v", F.log("median_unit_price"))
    agg_path = os.path.join(out_dir, "zone_aggregate")
    agg.write.mode("overwrite").parquet(agg_path)
    agg = spark.read.parquet(agg_path)

    kept = agg.where(F.col("n") >= min_n).select(F.col("zone_id").alias("id"), "v")
    edges = W.row_standardize(W.subset_edges(W.queen_edges(zones, "zone_id"), kept, "id"))
    edges_path = os.path.join(out_dir, "weights_edges")
    edges.write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)

    m = A.moran_global(kept, edges, "id", "v", s0="sum", with_variance=False)
    deg = W.degrees(kept, edges, "id").agg(F.count_if(F.col("degree") == 0).alias("islands"))
    return m.crossJoin(deg).select(F.col("n").cast("bigint"), F.col("links").cast("bigint"),
                                   F.col("islands").cast("bigint"), "moran_i", "expected_i")


def zone_price_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return zone_price_autocorrelation_from(spark, t.listings, t.zones,
                                           scratch_path(spark, "zone_price_autocorrelation"))
