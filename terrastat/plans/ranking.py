"""Ranks, top-k reports and samples over zones and areas.

Top-k reports use ``orderBy(...).limit(k)`` (a distributed take-ordered: each
partition keeps its best k before one small merge) and rank only the few
survivors, so no global single-partition window is needed.  Ranks that need
counts over all units ("1 + number strictly higher") are derived from
counts taken over the survivors' thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.quantiles import pct, summarise
from ..operators.listings import valid_listings
from ..sources.tables import Layers
from .aggregates import category_mix_of
from .prepare import PRICE_TARGETS


def zone_medians(listings: DataFrame, min_n: int = 3) -> DataFrame:
    v = valid_listings(listings).where(F.col("zone_id").isNotNull())
    g = v.transform(summarise, ["zone_id"], F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("median_unit_price"),
                                 pct("price_eur", 0.5).alias("median_price"))
    return g.where(F.col("n") >= min_n)


def rank_supports_of(listings: DataFrame, min_n: int = 3, top_n: int = 10) -> DataFrame:
    z = zone_medians(listings, min_n)
    total = z.agg(F.count(F.lit(1)).alias("_zones"))
    top = z.orderBy(F.desc("median_unit_price"), F.asc("zone_id")).limit(top_n)
    cut = top.agg(F.min("median_unit_price").alias("_cut"))
    head = z.crossJoin(cut).where(F.col("median_unit_price") >= F.col("_cut")).drop("_cut")
    # head is the top_n rows plus ties; every zone strictly above a head value is in head.
    w_all = Window.orderBy(F.desc("median_unit_price"))
    w_tie = Window.partitionBy("median_unit_price")
    ranked = head.withColumn("rank_desc", F.rank().over(w_all)).withColumn("_ties", F.count(F.lit(1)).over(w_tie))
    ranked = ranked.crossJoin(total)
    asc = F.col("_zones") - (F.col("rank_desc") - 1) - F.col("_ties") + 1
    pct_col = (asc + (F.col("_ties") - 1) / 2) / F.col("_zones")
    return ranked.where(F.col("rank_desc") <= top_n).select(
        "zone_id", "n", "median_unit_price", F.col("rank_desc").cast("int"), pct_col.alias("pct"))


def rank_supports(spark: SparkSession, folder: str) -> DataFrame:
    return rank_supports_of(Layers(spark, folder).listings)


INDICATORS = ["population_density", "median_income_eur"]


def rank_areas_of(munis: DataFrame, min_nonmissing: int = 30, top_n: int = 15) -> DataFrame:
    counts = munis.agg(*[F.count(c).alias(c) for c in PRICE_TARGETS]).first()
    target = next((c for c in PRICE_TARGETS if counts[c] >= min_nonmissing), None)
    if target is None:
        return munis.limit(0).select("dtmn", "municipality_name", F.lit(None).cast("string").alias("target"),
                                     F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("rank"),
                                     *INDICATORS)
    rows = munis.where(F.col(target).isNotNull()).select("dtmn", "municipality_name",
                                                         F.col(target).alias("value"), *INDICATORS)
    top = rows.orderBy(F.desc("value"), F.asc("dtmn")).limit(top_n)
    w = Window.orderBy(F.desc("value"))
    return top.select("dtmn", "municipality_name", F.lit(target).alias("target"), "value",
                      F.rank().over(w).cast("int").alias("rank"), *INDICATORS)


def rank_areas(spark: SparkSession, folder: str) -> DataFrame:
    return rank_areas_of(Layers(spark, folder).municipalities)


def high_value_candidates_of(listings: DataFrame, min_n: int = 3, q: float = 0.8, top_n: int = 12) -> DataFrame:
    z = zone_medians(listings, min_n)
    th = z.transform(summarise, [], pct("median_price", q).alias("p_price"), pct("median_unit_price", q).alias("p_unit"))
    j = z.crossJoin(th)
    hp = F.col("median_price") >= F.col("p_price")
    hu = F.col("median_unit_price") >= F.col("p_unit")
    reason = F.when(hp & hu, "both").when(hp, "price").when(hu, "unit_price")
    cand = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    top = cand.orderBy(F.desc("median_unit_price"), F.asc("zone_id")).limit(top_n)
    w = Window.orderBy(F.desc("median_unit_price"), F.asc("zone_id"))
    return top.select("zone_id", "n", "median_price", "median_unit_price", "reason",
                      F.row_number().over(w).cast("int").alias("position"))


def high_value_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return high_value_candidates_of(Layers(spark, folder).listings)


def busiest_units_of(listings: DataFrame, k: int = 10, key: str = "zone_id") -> DataFrame:
    c = listings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = c.orderBy(F.desc("n"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return top.select(key, "n", F.row_number().over(w).cast("int").alias("position"))


def busiest_units(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return busiest_units_of(Layers(spark, folder).listings, k)


def sample_points_of(listings: DataFrame, seed: int = 42, size: int = 2000) -> DataFrame:
    cand = listings.where(F.col("geom").isNotNull()).select(
        "fid", F.col("geom.x").alias("lon"), F.col("geom.y").alias("lat"))
    return cand.orderBy(F.xxhash64(F.lit(seed), F.col("fid")), F.col("fid")).limit(size)


def sample_points(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return sample_points_of(Layers(spark, folder).listings, seed)


PROFILE_ATTRIBUTES = ["typology_bucket_std", "property_type_std", "preservation_class_std"]


def top_quintile_profile_of(listings: DataFrame, min_n: int = 3, q: float = 0.8, top_n: int = 10,
                            n_shares: int = 3) -> DataFrame:
    """Top zones at or above the q-quantile of zone median price, with their largest shares."""
    z = zone_medians(listings, min_n)
    th = z.transform(summarise, [], pct("median_price", q).alias("_p"))
    top = (z.crossJoin(th).where(F.col("median_price") >= F.col("_p"))
           .orderBy(F.desc("median_price"), F.asc("zone_id")).limit(top_n))
    w = Window.orderBy(F.desc("median_price"), F.asc("zone_id"))
    top = top.select("zone_id", "n", "median_price", F.row_number().over(w).alias("position"))
    v = valid_listings(listings).join(top.select("zone_id"), "zone_id", "left_semi")
    longs = []
    for a in PROFILE_ATTRIBUTES:
        longs.append(v.select("zone_id", F.lit(a).alias("attribute"),
                              F.coalesce(F.col(a), F.lit("missing")).alias("category")))
    long = longs[0]
    for x in longs[1:]:
        long = long.unionByName(x)
    cnt = long.groupBy("zone_id", "attribute", "category").agg(F.count(F.lit(1)).alias("c"))
    tot = cnt.groupBy("zone_id", "attribute").agg(F.sum("c").alias("t"))
    sh = cnt.join(tot, ["zone_id", "attribute"]).withColumn("share", F.col("c") / F.col("t"))
    wr = Window.partitionBy("zone_id", "attribute").orderBy(F.desc("share"), F.asc("category"))
    sh = sh.withColumn("share_rank", F.row_number().over(wr)).where(F.col("share_rank") <= n_shares)
    return top.join(sh.select("zone_id", "attribute", "category", "share", "share_rank"), "zone_id") \
        .select("position", "zone_id", "n", "median_price", "attribute", "share_rank", "category", "share")


def top_quintile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return top_quintile_profile_of(Layers(spark, folder).listings)


def candidate_diagnostics_of(listings: DataFrame, min_n: int = 3, q: float = 0.8) -> DataFrame:
    """Robustness and heterogeneity of each high-value zone candidate.

    Robust in logs: the zone's mean log unit price is still at or above the
    q-quantile of zone mean log unit prices.  Robust without outliers: its
    median unit price after dropping the zone's own Tukey-fence outliers is
    still at or above the q-quantile of zone medians.  Heterogeneous when the
    dominant typology share is below 0.70, the area IQR/median exceeds 0.50,
    or the unit-price IQR/median exceeds 0.40.
    """
    cand = high_value_candidates_of(listings, min_n, q)
    v = valid_listings(listings).where(F.col("zone_id").isNotNull())
    g = v.transform(summarise, ["zone_id"],
        F.count(F.lit(1)).alias("_n"), F.avg(F.log("u")).alias("mean_log_unit_price"),
        pct("u", [0.25, 0.5, 0.75]).alias("_uq"),
        pct("area_living_m2", [0.25, 0.5, 0.75]).alias("_aq"))
    g = g.where(F.col("_n") >= min_n)
    iqr = F.col("_uq")[2] - F.col("_uq")[0]
    fences = g.select("zone_id", (F.col("_uq")[0] - 1.5 * iqr).alias("_lo"), (F.col("_uq")[2] + 1.5 * iqr).alias("_hi"))
    trimmed = (v.join(fences, "zone_id")
               .where((F.col("_hi") <= F.col("_lo")) | F.col("u").between(F.col("_lo"), F.col("_hi")))
               .transform(summarise, ["zone_id"], pct("u", 0.5).alias("median_wo_outliers")))
    z = g.join(trimmed, "zone_id", "left")
    th = z.transform(summarise, [], pct("mean_log_unit_price", q).alias("q_log"), pct("median_wo_outliers", q).alias("q_trim")).first()
    mix = category_mix_of(listings).select("zone_id", "dominant_share")
    out = cand.join(z, "zone_id", "left").join(mix, "zone_id", "left")
    area_spread = (F.col("_aq")[2] - F.col("_aq")[0]) / F.col("_aq")[1]
    unit_spread = iqr / F.col("_uq")[1]
    return out.select(
        "zone_id", "n", "median_unit_price", "reason", "position",
        (F.col("mean_log_unit_price") >= F.lit(th["q_log"])).alias("robust_log"),
        (F.col("median_wo_outliers") >= F.lit(th["q_trim"])).alias("robust_without_outliers"),
        "dominant_share", area_spread.alias("area_iqr_ratio"), unit_spread.alias("unit_price_iqr_ratio"),
        ((F.col("dominant_share") < 0.70) | (area_spread > 0.50) | (unit_spread > 0.40)).alias("heterogeneous"))


def candidate_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_diagnostics_of(Layers(spark, folder).listings)
