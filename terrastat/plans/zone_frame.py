"""The zone modelling frame and its weights graphs, shared by the autocorrelation and regression jobs.

Valid listings (plausible price, area and unit price) are aggregated by
their stored zone in one grouped aggregate; zones with enough listings form
the frame.  Weights are built on all zones (contiguity on every zone with
geometry, nearest neighbours on the valid zones' centroids), then restricted
to the frame's zones and standardised again, so zones whose neighbours all
dropped out become islands.  Frames and edge tables are written out before
the statistics run, which cuts the lineage of the multi-pass jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import pct, summarise
from ..operators import neighbors as N
from ..operators import weights as W
from ..operators.listings import is_apartment, is_fallback_match, is_new_preservation, valid_listings
from ..session import materialize
from ..sources.tables import Layers
from . import weights as PW

PREDICTORS = ["median_area", "share_new", "share_apartment"]
VARIABLES = ["log_median_unit_price", "log_median_price", "median_area"]


def zone_table(listings: DataFrame, min_n: int = 3) -> DataFrame:
    """One row per stored zone with at least ``min_n`` valid listings.

    id, n, median unit price and price, their logs, median area, shares of new
    preservation, apartments and fallback matches, the Tukey-fence outlier
    share of unit price within the zone, and y = ln(median unit price).
    """
    v = valid_listings(listings).where(F.col("zone_id").isNotNull())
    v = (v.withColumn("_new", is_new_preservation().cast("double"))
         .withColumn("_apt", is_apartment().cast("double"))
         .withColumn("_fb", is_fallback_match().cast("double")))
    g = v.transform(summarise, [F.col("zone_id").alias("id")],
        F.count(F.lit(1)).alias("n"),
        pct("u", [0.25, 0.5, 0.75]).alias("_uq"),
        pct("price_eur", 0.5).alias("median_price"),
        pct("area_living_m2", 0.5).alias("median_area"),
        F.avg("_new").alias("share_new"), F.avg("_apt").alias("share_apartment"),
        F.avg("_fb").alias("fallback_share"))
    g = g.where(F.col("n") >= min_n)
    iqr = F.col("_uq")[2] - F.col("_uq")[0]
    g = g.select("id", F.col("n").cast("bigint"), F.col("_uq")[1].alias("median_unit_price"), "median_price",
                 "median_area", "share_new", "share_apartment", "fallback_share",
                 (F.col("_uq")[0] - 1.5 * iqr).alias("_lo"), (F.col("_uq")[2] + 1.5 * iqr).alias("_hi"))
    # Outlier share: listings of the zone outside its own Tukey fences (none when the IQR is 0).
    fences = g.select("id", "_lo", "_hi")
    flagged = (v.select(F.col("zone_id").alias("id"), "u").join(fences, "id")
               .groupBy("id").agg(F.avg(((F.col("_hi") > F.col("_lo"))
                                         & ((F.col("u") < F.col("_lo")) | (F.col("u") > F.col("_hi"))))
                                        .cast("double")).alias("outlier_share")))
    out = g.drop("_lo", "_hi").join(flagged, "id", "left")
    return (out.withColumn("log_median_unit_price", F.log("median_unit_price"))
            .withColumn("log_median_price", F.log("median_price"))
            .withColumn("y", F.col("log_median_unit_price")))


def frame(spark: SparkSession, folder: str, min_n: int = 3, name: str = "zone-frame") -> DataFrame:
    """The zone frame of a study folder, complete cases on y and the predictors, written out."""
    t = Layers(spark, folder)
    z = zone_table(t.listings, min_n).dropna(subset=["y"] + PREDICTORS)
    return materialize(spark, z, name)


def restrict(edges: DataFrame, keep: DataFrame) -> DataFrame:
    """Edges among ``keep`` ids (column id), row-standardised."""
    e = W.subset_edges(edges.select("src", "dst", "weight"), keep.select(F.col("id")), "id")
    return W.row_standardize(e)


def family_edges(spark: SparkSession, zones: DataFrame, keep: DataFrame, family: str, name: str) -> DataFrame:
    """Row-standardised edges of one weights family restricted to ``keep`` (column id).

    queen, rook, knn6, band: built on all zones, then restricted.
    knn6_model: the six nearest centroids among the kept zones themselves.
    """
    if family == "queen":
        e = W.queen_edges(zones, "zone_id")
    elif family == "rook":
        e = W.rook_edges(zones, "zone_id")
    elif family == "knn6":
        e = PW.knn_zone_edges(spark, zones, 6).drop("rank")
    elif family == "band":
        e = PW.band_zone_edges(spark, zones)
    elif family.startswith("knn") and family.endswith("_model"):
        k = int(family[3:-len("_model")])
        anchors = PW.zone_anchors(zones).join(keep.select("id"), "id", "left_semi")
        e = N.knn_edges(spark, anchors, k, name=f"{name}-knn").select("src", "dst", F.lit(1.0).alias("weight"))
    else:
        raise ValueError(f"unknown weights family {family}")
    return materialize(spark, restrict(e, keep), f"{name}-{family}")
