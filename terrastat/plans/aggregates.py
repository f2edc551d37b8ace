"""Aggregation of listings to supports (zones, parishes, grid cells) and their summaries.

Every per-unit statistic is one grouped aggregate.  Medians and quartiles are
exact for zones of any size (``functions.quantiles``); the approximate variant
uses the mergeable ``percentile_approx`` sketch, which needs one pass only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.projection import valid_point
from ..functions.quantiles import pct, summarise
from ..operators import spatial_join as J
from ..operators.listings import (is_fallback_match, is_sale, valid_listings, with_metric_point)
from ..sources.tables import Layers
from .grids import square_cells_of_points, study_area_zones


def _union(dfs):
    return reduce(lambda a, b: a.unionByName(b), dfs)


def support_aggregate_of(listings: DataFrame, key: str = "zone_id") -> DataFrame:
    v = valid_listings(listings).withColumn("_fb", is_fallback_match().cast("double"))
    g = v.transform(summarise, [key],
        F.count(F.lit(1)).alias("n"),
        F.avg("price_eur").alias("mean_price"), pct("price_eur", 0.5).alias("median_price"),
        pct("u", 0.5).alias("median_unit_price"), F.avg("u").alias("mean_unit_price"),
        F.avg(F.log("u")).alias("mean_log_unit_price"), pct("area_living_m2", 0.5).alias("median_area"),
        pct("u", 0.25).alias("q1_unit_price"), pct("u", 0.75).alias("q3_unit_price"),
        F.avg("_fb").alias("fallback_share"))
    return (g.withColumn("iqr_unit_price", F.col("q3_unit_price") - F.col("q1_unit_price"))
            .withColumn("lt3", F.col("n") < 3).withColumn("lt5", F.col("n") < 5)
            .withColumn("lt10", F.col("n") < 10)
            .select(key, "n", "mean_price", "median_price", "median_unit_price", "mean_unit_price",
                    "mean_log_unit_price", "median_area", "q1_unit_price", "q3_unit_price", "iqr_unit_price",
                    "fallback_share", "lt3", "lt5", "lt10"))


def support_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return support_aggregate_of(Layers(spark, folder).listings)


def category_shares_of(listings: DataFrame, col: str = "typology_bucket_std", key: str = "zone_id") -> DataFrame:
    rows = listings.where(F.col(key).isNotNull()).select(key, F.coalesce(F.col(col), F.lit("missing")).alias("category"))
    counts = rows.groupBy(key, "category").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(key).agg(F.sum("n").alias("_t"))
    return counts.join(totals, key).select(key, "category", "n", (F.col("n") / F.col("_t")).alias("share"))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return category_shares_of(Layers(spark, folder).listings)


def group_summary_of(listings: DataFrame, by: list[str]) -> DataFrame:
    v = valid_listings(listings).withColumn("_sale", is_sale().cast("double"))
    return v.transform(summarise, by,
        F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("median_unit_price"),
        F.avg("u").alias("mean_unit_price"), F.avg("_sale").alias("sale_share"))


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    return group_summary_of(Layers(spark, folder).listings, ["property_type_std", "listing_year"])


def attach_to_support_of(listings: DataFrame, zones: DataFrame) -> DataFrame:
    v = valid_listings(listings).where(F.col("zone_id").isNotNull()) \
        .withColumn("_fb", is_fallback_match().cast("double"))
    agg = v.transform(summarise, ["zone_id"], F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("median_unit_price"),
                                   F.avg("_fb").alias("fallback_share"))
    j = zones.select("zone_id").join(agg, "zone_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.select("zone_id", n.cast("bigint").alias("n"), "median_unit_price",
                    F.coalesce(F.col("fallback_share"), F.lit(0.0)).alias("fallback_share"),
                    (n < 3).alias("lt3"), (n < 5).alias("lt5"), (n < 10).alias("lt10"))


def attach_to_support(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return attach_to_support_of(t.listings, t.zones)


def parish_of_points(points: DataFrame, parishes: DataFrame) -> DataFrame:
    """(fid, parish_code) for points strictly inside a parish (lowest code if several)."""
    m = J.points_in_polygons(points, "fid", "x", "y", parishes, "parish_code", cell=1000.0)
    return m.groupBy("fid").agg(F.min("parish_code").alias("parish_code"))


def _valid_points(listings: DataFrame) -> DataFrame:
    return with_metric_point(valid_listings(listings)).where(F.col("x").isNotNull())


def multi_support_aggregate_of(listings: DataFrame, zones: DataFrame, parishes: DataFrame,
                               cell: float = 500.0) -> DataFrame:
    v = _valid_points(listings)
    base = valid_listings(listings)
    zone_rows = base.where(F.col("zone_id").isNotNull()).select(
        F.lit("zone").alias("support"), F.col("zone_id").cast("string").alias("support_id"), "u", "listing_year")
    par = parish_of_points(v, parishes)
    parish_rows = v.join(par, "fid").select(F.lit("parish").alias("support"),
                                            F.col("parish_code").alias("support_id"), "u", "listing_year")
    sq = square_cells_of_points(v, zones, cell)
    sq_rows = v.join(sq, "fid").select(F.lit(f"sq{int(cell)}").alias("support"),
                                       F.col("cell_id").alias("support_id"), "u", "listing_year")
    rows = _union([zone_rows, parish_rows, sq_rows])
    return rows.transform(summarise, ["support", "support_id"],
        F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("median_unit_price"),
        F.min("listing_year").alias("min_year"), F.max("listing_year").alias("max_year"))


def multi_support_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return multi_support_aggregate_of(t.listings, t.zones, t.parishes)


def _coverage_row(units: DataFrame, agg: DataFrame, key: str, name: str) -> DataFrame:
    j = units.select(key).distinct().join(agg, key, "left")
    return j.transform(summarise, [],
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("n").isNull()).alias("empty"),
        F.count_if(F.col("n") < 3).alias("lt3"), F.count_if(F.col("n") < 5).alias("lt5"),
        F.count_if(F.col("n") < 10).alias("lt10"), pct("med", 0.5).alias("median_of_medians"),
    ).select(F.lit(name).alias("support"), *[F.col(c).cast("bigint") for c in ["units", "empty", "lt3", "lt5", "lt10"]],
             "median_of_medians")


def support_coverage_of(listings: DataFrame, zones: DataFrame, parishes: DataFrame) -> DataFrame:
    base = valid_listings(listings)
    zagg = base.where(F.col("zone_id").isNotNull()).transform(summarise, ["zone_id"],
        F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("med"))
    v = _valid_points(listings)
    pagg = v.join(parish_of_points(v, parishes), "fid").transform(summarise, ["parish_code"],
        F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("med"))
    return _coverage_row(zones.where(F.col("geom").isNotNull()), zagg, "zone_id", "zone").unionByName(
        _coverage_row(parishes, pagg, "parish_code", "parish"))


def support_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return support_coverage_of(t.listings, t.zones, t.parishes)


def support_comparison_of(listings: DataFrame, parishes: DataFrame) -> DataFrame:
    base = valid_listings(listings)
    point = base.transform(summarise, [], F.count(F.lit(1)).alias("units"), pct("u", 0.5).alias("value")) \
        .select(F.lit("point").alias("level"), "units", "value")
    zmed = base.where(F.col("zone_id").isNotNull()).transform(summarise, ["zone_id"], pct("u", 0.5).alias("m"))
    zone = zmed.transform(summarise, [], F.count(F.lit(1)).alias("units"), pct("m", 0.5).alias("value")) \
        .select(F.lit("zone").alias("level"), "units", "value")
    v = _valid_points(listings)
    pmed = v.join(parish_of_points(v, parishes), "fid").transform(summarise, ["parish_code"], pct("u", 0.5).alias("m"))
    parish = pmed.transform(summarise, [], F.count(F.lit(1)).alias("units"), pct("m", 0.5).alias("value")) \
        .select(F.lit("parish").alias("level"), "units", "value")
    return _union([point, zone, parish]).select("level", F.col("units").cast("bigint"), "value")


def support_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return support_comparison_of(t.listings, t.parishes)


def scenario_rows(listings: DataFrame, one_year: int = 2022, min_rows: int = 30) -> DataFrame:
    """Valid listings under each robustness scenario, keyed by ``scenario``."""
    base = valid_listings(listings).select("fid", "zone_id", "u", "zone_match_method", "business_type",
                                           "listing_year")
    q = base.transform(summarise, [], pct("u", 0.01).alias("p1"), pct("u", 0.99).alias("p99"), pct("u", 0.05).alias("p5"),
                 pct("u", 0.95).alias("p95"), pct("u", 0.25).alias("q1"), pct("u", 0.75).alias("q3"))
    b = base.crossJoin(q)
    iqr = F.col("q3") - F.col("q1")
    clip = lambda lo, hi: F.when(F.col("u") < F.col(lo), F.col(lo)).when(F.col("u") > F.col(hi), F.col(hi)) \
        .otherwise(F.col("u"))
    outlier = (iqr > 0) & ((F.col("u") < F.col("q1") - 1.5 * iqr) | (F.col("u") > F.col("q3") + 1.5 * iqr))
    scen = [
        b.select(F.lit("raw").alias("scenario"), "fid", "zone_id", "u"),
        b.select(F.lit("wins_1_99").alias("scenario"), "fid", "zone_id", clip("p1", "p99").alias("u")),
        b.select(F.lit("wins_5_95").alias("scenario"), "fid", "zone_id", clip("p5", "p95").alias("u")),
        b.where(~outlier).select(F.lit("no_outliers").alias("scenario"), "fid", "zone_id", "u"),
        b.where(~is_fallback_match()).select(F.lit("no_fallback").alias("scenario"), "fid", "zone_id", "u"),
        b.where(is_sale()).select(F.lit("sales_only").alias("scenario"), "fid", "zone_id", "u"),
        b.where(F.col("listing_year") == one_year).select(F.lit("one_year").alias("scenario"), "fid", "zone_id", "u"),
    ]
    rows = _union(scen)
    sizes = rows.groupBy("scenario").agg(F.count(F.lit(1)).alias("_rows"))
    return rows.join(sizes.where(F.col("_rows") >= min_rows).select("scenario"), "scenario", "left_semi")


def scenario_aggregates_of(listings: DataFrame) -> DataFrame:
    rows = scenario_rows(listings).where(F.col("zone_id").isNotNull())
    return rows.transform(summarise, ["scenario", "zone_id"], F.count(F.lit(1)).alias("n"),
                                                   pct("u", 0.5).alias("median_unit_price"))


def scenario_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_aggregates_of(Layers(spark, folder).listings)


def category_mix_of(listings: DataFrame, col: str = "typology_bucket_std", max_items: int = 4) -> DataFrame:
    shares = category_shares_of(listings, col)
    w = Window.partitionBy("zone_id").orderBy(F.desc("n"), F.asc("category"))
    top = shares.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_items)
    label = F.concat(F.col("category"), F.lit(" "), F.bround(F.col("share") * 100, 0).cast("int").cast("string"),
                     F.lit("%"))
    mix = top.groupBy("zone_id").agg(
        F.array_sort(F.collect_list(F.struct("_r", label.alias("t")))).alias("_items"))
    dom = shares.groupBy("zone_id").agg(F.max("share").alias("dominant_share"))
    return mix.join(dom, "zone_id").select(
        "zone_id", F.array_join(F.transform("_items", lambda s: s["t"]), "; ").alias("mix"), "dominant_share")


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    return category_mix_of(Layers(spark, folder).listings)


def top_row_influence_of(listings: DataFrame) -> DataFrame:
    v = valid_listings(listings).where(F.col("zone_id").isNotNull()).select("fid", "zone_id", "u")
    w = Window.partitionBy("zone_id").orderBy(F.desc("u"), F.asc("fid"))
    top2 = v.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    tops = top2.groupBy("zone_id").agg(F.sum(F.when(F.col("_r") == 1, F.col("u"))).alias("t1"),
                                      F.sum("u").alias("t2"))
    totals = v.transform(summarise, ["zone_id"], F.count(F.lit(1)).alias("n"), F.sum("u").alias("s"),
                                     pct("u", 0.5).alias("med"))
    rest = v.join(top2.select("fid"), "fid", "left_anti").transform(summarise, ["zone_id"], pct("u", 0.5).alias("med2"))
    j = totals.join(tops, "zone_id").join(rest, "zone_id", "left")
    med2 = F.when(F.col("n") > 2, F.col("med2"))
    drop = 100 * (F.col("med") - med2) / F.col("med")
    out = j.select("zone_id", "n", (F.col("t1") / F.col("s")).alias("top1_share"),
                   (F.col("t2") / F.col("s")).alias("top2_share"), med2.alias("median_wo_top2"),
                   drop.alias("drop_pct"))
    return out.withColumn("fragile", (F.col("n") <= 2) | (F.col("top2_share") > 0.70)
                          | F.coalesce(F.col("drop_pct") > 25, F.lit(False)))


def top_row_influence(spark: SparkSession, folder: str) -> DataFrame:
    return top_row_influence_of(Layers(spark, folder).listings)


def distribution_tables_of(listings: DataFrame, bins: int = 20, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    v = valid_listings(listings).select("u")
    r = v.transform(summarise, [], pct("u", lower).alias("lo"), pct("u", upper).alias("hi"))
    j = v.crossJoin(r)
    width = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("u") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1
    b = (F.when(F.col("u") < F.col("lo"), 0).when(F.col("u") > F.col("hi"), bins + 1)
         .when(F.col("u") == F.col("hi"), bins).otherwise(F.least(raw, F.lit(bins))))
    counts = j.withColumn("bin", b).groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    lo_edge = F.when(F.col("bin") == 0, None).when(F.col("bin") == bins + 1, F.col("hi")) \
        .otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    hi_edge = F.when(F.col("bin") == bins + 1, None).when(F.col("bin") == 0, F.col("lo")) \
        .otherwise(F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width))
    return counts.select(F.col("bin").cast("int"), lo_edge.alias("lower"), hi_edge.alias("upper"), "n")


def distribution_tables(spark: SparkSession, folder: str) -> DataFrame:
    return distribution_tables_of(Layers(spark, folder).listings)


def approx_zone_quantiles_of(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    v = valid_listings(listings).where(F.col("zone_id").isNotNull())
    return v.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("u", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
        "zone_id", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_zone_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_zone_quantiles_of(Layers(spark, folder).listings)


def centered_coordinates_of(listings: DataFrame) -> DataFrame:
    p = with_metric_point(listings.where(valid_point(F.col("geom")))).select("fid", "x", "y")
    m = p.agg(F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    return p.crossJoin(m).select("fid", "x", "y", ((F.col("x") - F.col("_mx")) / 1000).alias("dx_km"),
                                 ((F.col("y") - F.col("_my")) / 1000).alias("dy_km"))


def centered_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return centered_coordinates_of(Layers(spark, folder).listings)


LEAKAGE_META = {"leakage_sensitive": True, "reason": "mean of the outcome over the row's own zone"}


def group_target_mean_of(listings: DataFrame) -> DataFrame:
    rows = listings.where((F.col("price_eur") > 0) & F.col("zone_id").isNotNull()) \
        .select("fid", "zone_id", F.log("price_eur").alias("lp"))
    means = rows.groupBy("zone_id").agg(F.avg("lp").alias("zone_mean_log_price"))
    out = rows.join(means, "zone_id").select("fid", "zone_id", "zone_mean_log_price")
    return out.withMetadata("zone_mean_log_price", LEAKAGE_META)


def group_target_mean(spark: SparkSession, folder: str) -> DataFrame:
    return group_target_mean_of(Layers(spark, folder).listings)
