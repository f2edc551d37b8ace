"""Data-quality jobs over the listings layer: profiles, counts, rule audits, QA.

Each job is one or two aggregations over the whole table.  Per-column
statistics are computed in a single pass and turned into rows with
``unpivot``/``stack`` so the output is long and typed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..functions.projection import point_to_metric, valid_point
from ..functions.quantiles import quantile_columns, summarise
from ..operators import spatial_join as J
from ..sources.tables import Layers


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def column_profile_of(df: DataFrame) -> DataFrame:
    """Per column: Spark type, missing (null or NaN), percent, non-missing, distinct."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        aggs.append(F.count(c).alias(f"nn__{f.name}"))
        aggs.append(F.count_distinct(c).alias(f"nd__{f.name}"))
    row = df.agg(*aggs)
    parts = []
    for f in df.schema.fields:
        parts.append(row.select(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col("__rows") - F.col(f"`nn__{f.name}`")).alias("missing"),
            F.col(f"`nn__{f.name}`").alias("non_missing"),
            F.col(f"`nd__{f.name}`").alias("distinct"), "__rows"))
    out = _union(parts)
    return out.select(
        "column_name", "data_type", F.col("missing").cast("bigint"),
        F.bround(F.try_divide(100.0 * F.col("missing"), F.col("__rows")), 2).alias("missing_pct"),
        F.col("non_missing").cast("bigint"), F.col("distinct").cast("bigint"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile_of(Layers(spark, folder).table("listings", clean=False))


def value_counts_of(df: DataFrame, column: str) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return counts.crossJoin(total).select(
        F.col("value").cast("string").alias("value"), "count",
        F.bround(F.col("count") / F.col("_total"), 4).alias("share"))


def value_counts(spark: SparkSession, folder: str, column: str = "business_type") -> DataFrame:
    return value_counts_of(Layers(spark, folder).listings, column)


def duplicate_keys_of(df: DataFrame, key: str) -> DataFrame:
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return g.agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("bigint")
        .alias("rows_in_duplicate_groups"),
        F.count_if(F.col(key).isNotNull() & (F.col("c") > 1)).cast("bigint").alias("duplicated_ids"),
        F.max("c").cast("bigint").alias("max_group"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys_of(Layers(spark, folder).listings, "listing_id")


SIGN_COLUMNS = ["price_eur", "area_living_m2", "unit_price_eur_m2"]


def sign_profile_of(df: DataFrame, columns: list[str]) -> DataFrame:
    parts = []
    for c in columns:
        col = F.col(c)
        aggs, outs, tmp = quantile_columns(c, {"median": 0.5})
        a = df.transform(summarise, [],
            F.count_if(col > 0).alias("positive"), F.count_if(col == 0).alias("zero"),
            F.count_if(col < 0).alias("negative"), F.count_if(col.isNull() | (col <= 0)).alias("npm"),
            F.min(col).alias("min"), F.max(col).alias("max"), *aggs)
        parts.append(a.select(F.lit(c).alias("column_name"), "positive", "zero", "negative",
                              F.col("npm").alias("non_positive_or_missing"), "min", *outs, "max"))
    return _union(parts)


def sign_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sign_profile_of(Layers(spark, folder).listings, SIGN_COLUMNS)


NUMERIC_COLUMNS = ["price_eur", "area_living_m2", "unit_price_eur_m2", "coordinate_duplicate_count",
                   "zone_match_distance_m"]


def numeric_summary_of(df: DataFrame, columns: list[str]) -> DataFrame:
    parts = []
    for c in columns:
        col = F.col(c).cast("double")
        d = df.select(col.alias("v"))
        aggs, outs, tmp = quantile_columns("v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
        a = d.transform(summarise, [], F.count("v").alias("count"), F.avg("v").alias("mean"),
                        F.stddev_samp("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max"), *aggs)
        a = a.select(F.lit(c).alias("column_name"), F.col("count").cast("bigint"), "mean",
                     F.when(F.col("count") >= 2, F.col("sd")).alias("sd"), "min", *outs, "max")
        parts.append(a.withColumn("iqr", F.col("q3") - F.col("q1")))
    return _union(parts)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_summary_of(Layers(spark, folder).listings, NUMERIC_COLUMNS)


def rule_audit_of(df: DataFrame) -> DataFrame:
    p, a, u = F.col("price_eur"), F.col("area_living_m2"), F.col("unit_price_eur_m2")
    g = F.col("geom")
    gap = F.abs(u - F.try_divide(p, a))
    rules = [
        ("price_missing", p.isNull()),
        ("price_not_positive", p <= 0),
        ("area_missing", a.isNull()),
        ("area_not_positive", a <= 0),
        ("price_below_10000", p < 10000),
        ("area_below_10", a < 10),
        ("unit_price_outside_250_10000", u.isNotNull() & ~u.between(250, 10000)),
        ("geometry_missing", g.isNull()),
        ("null_island", g.isNotNull() & (g["x"] == 0) & (g["y"] == 0)),
        ("year_mismatch", F.col("listing_year").isNotNull()
         & (F.col("listing_year") != F.year("listing_date"))),
    ]
    gap_rule = p.isNotNull() & a.isNotNull() & u.isNotNull() & (a > 0) & (gap > 0.01)
    aggs = [F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules]
    aggs += [F.count_if(F.coalesce(gap_rule, F.lit(False))).alias("unit_price_gap"),
             F.max(F.when(gap_rule, gap)).alias("__gap")]
    row = df.agg(*aggs)
    names = [n for n, _ in rules] + ["unit_price_gap"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    long = row.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)", "__gap")
    return long.select("rule", F.col("violations").cast("bigint"),
                       F.when(F.col("rule") == "unit_price_gap", F.col("__gap")).alias("max_gap"))


def rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rule_audit_of(Layers(spark, folder).listings)


def invalid_zone_geometry(zones: DataFrame) -> DataFrame:
    """Zones with null geometry or a ring unclosed, under 4 vertices or self-crossing."""
    prob = (f"exists(flatten(geom), r -> {G.ring_problems_sql('r')}.open OR size(r) < 4 OR "
            f"{G.closed_ring_crossing_sql(G.cleaned_ring_sql('r'))})")
    return zones.where(F.col("geom").isNull() | F.expr(prob))


def structural_qa_of(listings: DataFrame, zones: DataFrame, accepted: tuple[str, ...] = ("ok",)) -> DataFrame:
    dup = duplicate_keys_of(listings, "listing_id").select(
        F.col("rows_in_duplicate_groups").cast("double").alias("v"))
    lst = listings.agg(
        F.count_if(F.col("geom").isNull()).cast("double").alias("null_geom"),
        F.avg((~F.coalesce(F.col("coordinate_quality_flag").isin(*accepted), F.lit(False))).cast("double"))
        .alias("non_exact"),
        F.avg(F.coalesce(F.col("zone_match_method") == "nearest_zone", F.lit(False)).cast("double"))
        .alias("fallback"))
    bad = invalid_zone_geometry(zones).agg(F.count(F.lit(1)).cast("double").alias("bad"))
    row = dup.crossJoin(lst).crossJoin(bad)
    long = row.selectExpr(
        "stack(5, 'repeated_listing_ids', v, 'null_point_geometry', null_geom, "
        "'invalid_zone_geometry', bad, 'non_exact_coordinates', non_exact, 'fallback_share', fallback) "
        "as (check, value)")
    c, v = F.col("check"), F.col("value")
    status = (F.when(c == "repeated_listing_ids", F.when(v > 0, "FAIL").otherwise("PASS"))
              .when(c == "null_point_geometry", F.when(v > 0, "FAIL").otherwise("PASS"))
              .when(c == "invalid_zone_geometry", F.when(v > 0, "WARN").otherwise("PASS"))
              .when(c == "non_exact_coordinates",
                    F.when(v > 0.5, "FAIL").when(v > 0.05, "WARN").otherwise("PASS"))
              .otherwise(F.when(v > 0.10, "WARN").otherwise("PASS")))
    return long.select("check", "value", status.alias("status"))


def structural_qa(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return structural_qa_of(t.listings, t.zones)


def coordinate_quality_summary_of(listings: DataFrame) -> DataFrame:
    def counts(metric: str, col: str) -> DataFrame:
        return listings.groupBy(F.col(col).alias("detail")).agg(F.count(F.lit(1)).cast("double").alias("value")) \
            .select(F.lit(metric).alias("metric"), "detail", "value")

    piles = listings.where(F.col("geom").isNotNull()).groupBy("geom").agg(F.count(F.lit(1)).alias("c"))
    largest = piles.agg(F.max("c").cast("double").alias("value")) \
        .select(F.lit("largest_pile").alias("metric"), F.lit(None).cast("string").alias("detail"), "value")
    aggs, outs, _ = quantile_columns("zone_match_distance_m", {"med": 0.5})
    scal = listings.transform(summarise, [], F.count_distinct("zone_id").cast("double").alias("zones_seen"),
                              F.max("zone_match_distance_m").alias("fmax"), *aggs).select("zones_seen", "fmax", *outs)
    sc = scal.selectExpr("stack(3, 'zones_seen', zones_seen, 'fallback_max_distance_m', fmax, "
                         "'fallback_median_distance_m', med) as (metric, value)") \
        .select("metric", F.lit(None).cast("string").alias("detail"), "value")
    return _union([counts("flag", "coordinate_quality_flag"), counts("match_method", "zone_match_method"),
                   largest, sc]).select("metric", "detail", "value")


def coordinate_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_quality_summary_of(Layers(spark, folder).listings)


def coordinate_flags_of(listings: DataFrame, zones: DataFrame, pile_min: int = 10,
                        max_dist: float = 100.0) -> DataFrame:
    pts = listings.select("fid", "geom", "zone_id").withColumn("_p", point_to_metric(F.col("geom")))
    pts = pts.select("fid", "geom", "zone_id", F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))
    assign = J.assign_with_fallback(pts.where(valid_point(F.col("geom"))), "fid", "x", "y",
                                    zones, "zone_id", max_dist).select("fid", F.col("method"))
    piles = listings.where(F.col("geom").isNotNull()).groupBy("geom").agg(F.count(F.lit(1)).alias("pile_size"))
    cent = zones.select(F.col("zone_id").alias("zid"),
                        F.round("zone_centroid_longitude", 5).alias("clon"),
                        F.round("zone_centroid_latitude", 5).alias("clat"))
    j = (pts.join(assign, "fid", "left").join(piles, "geom", "left")
         .join(cent, F.col("zone_id") == F.col("zid"), "left"))
    g = F.col("geom")
    label = (F.when(g.isNotNull() & (g["x"] == 0) & (g["y"] == 0), "null_island")
             .when(g.isNull() | (F.col("method") == "unassigned"), "outside_study_area")
             .when(F.col("pile_size") >= pile_min, "duplicate_coordinate_cluster")
             .otherwise("ok"))
    on_c = F.coalesce((F.round(g["x"], 5) == F.col("clon")) & (F.round(g["y"], 5) == F.col("clat")), F.lit(False))
    return j.select("fid", label.alias("label"), F.col("pile_size").cast("bigint"), on_c.alias("on_zone_centroid"))


def coordinate_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Layers(spark, folder)
    return coordinate_flags_of(t.listings, t.zones)
