"""Column preparation jobs: logs, outlier flags, clipping, scores, dummies, filters.

Global statistics (quartiles, medians, means) are one aggregate each and are
attached to the rows with a cross join against a single-row DataFrame, which
Spark executes as a broadcast nested-loop join of one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import valid_point
from ..functions.quantiles import quantile_columns, summarise
from ..functions.text import slug
from ..operators.listings import is_valid_listing, valid_listings
from ..sources.tables import Layers


def log_positive_of(df: DataFrame) -> DataFrame:
    p, a = F.col("price_eur"), F.col("area_living_m2")
    return df.select(
        "fid",
        F.when(p > 0, F.log(p)).alias("log_price"),
        F.when(a > 0, F.log(a)).alias("log_area"),
        F.when((p > 0) & (a > 0), F.log(p / a)).alias("log_unit_price"))


def log_positive(spark: SparkSession, folder: str) -> DataFrame:
    return log_positive_of(Layers(spark, folder).listings)


def _global_quantiles(df: DataFrame, col: str, probs: dict[str, float]) -> DataFrame:
    aggs, outs, _ = quantile_columns(col, probs)
    return df.transform(summarise, [], *aggs).select(*outs)


def iqr_flags(df: DataFrame, col: str, m: float = 1.5, out: str = "flag") -> DataFrame:
    """Flag values strictly outside the Tukey fences; a zero IQR flags nothing."""
    q = _global_quantiles(df, col, {"_q1": 0.25, "_q3": 0.75})
    j = df.crossJoin(q)
    iqr = F.col("_q3") - F.col("_q1")
    c = F.col(col)
    flag = F.coalesce((iqr > 0) & ((c < F.col("_q1") - m * iqr) | (c > F.col("_q3") + m * iqr)), F.lit(False))
    return j.withColumn(out, flag).drop("_q1", "_q3")


def iqr_outliers(spark: SparkSession, folder: str, m: float = 1.5) -> DataFrame:
    return iqr_flags(Layers(spark, folder).listings, "price_eur", m).select("fid", "flag")


def mad_outliers_of(df: DataFrame, threshold: float = 3.5) -> DataFrame:
    p, a = F.col("price_eur"), F.col("area_living_m2")
    d = df.select("fid", F.when((p > 0) & (a > 0), p / a).alias("u"))
    med = _global_quantiles(d, "u", {"_med": 0.5})
    dd = d.crossJoin(med).withColumn("_ad", F.abs(F.col("u") - F.col("_med")))
    mad = _global_quantiles(dd, "_ad", {"_mad": 0.5})
    j = dd.crossJoin(mad)
    z = F.when(F.col("u").isNotNull() & (F.col("_mad") != 0),
               0.6745 * (F.col("u") - F.col("_med")) / F.col("_mad"))
    return j.select("fid", z.alias("z")).withColumn(
        "flag", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))


def mad_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return mad_outliers_of(Layers(spark, folder).listings)


def leverage_flags_of(df: DataFrame, min_rows: int = 5) -> DataFrame:
    d = df.where((F.col("price_eur") > 0) & (F.col("area_living_m2") > 0)) \
        .select("fid", F.log("area_living_m2").alias("x"))
    s = d.agg(F.count(F.lit(1)).alias("_n"), F.avg("x").alias("_mx"))
    j = d.crossJoin(s).withColumn("_dx2", F.pow(F.col("x") - F.col("_mx"), 2))
    sxx = j.agg(F.sum("_dx2").alias("_sxx"))
    j = j.crossJoin(sxx).where(F.col("_n") >= min_rows)
    h = F.lit(1.0) / F.col("_n") + F.col("_dx2") / F.col("_sxx")
    return j.select("fid", h.alias("leverage"), (h > F.lit(4.0) / F.col("_n")).alias("flag"))


def leverage_flags(spark: SparkSession, folder: str) -> DataFrame:
    return leverage_flags_of(Layers(spark, folder).listings)


WINSOR_COLUMNS = ["price_eur", "area_living_m2", "unit_price_eur_m2"]


def winsorize_columns(df: DataFrame, cols: list[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip each column to its global lower/upper quantiles; nulls stay null."""
    aggs, outs = [], []
    for c in cols:
        a, o, _ = quantile_columns(c, {f"_lo_{c}": lower, f"_hi_{c}": upper})
        aggs += a
        outs += o
    bounds = df.transform(summarise, [], *aggs).select(*outs)
    j = df.crossJoin(bounds)
    for c in cols:
        lo, hi, v = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(c)
        j = j.withColumn(c, F.when(v.isNull(), None).when(v < lo, lo).when(v > hi, hi).otherwise(v))
    return j.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def winsorize(spark: SparkSession, folder: str, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    df = Layers(spark, folder).listings
    return winsorize_columns(df, WINSOR_COLUMNS, lower, upper).select("fid", *WINSOR_COLUMNS)


# Ordinal scales for the condition of a dwelling, tried in this order.
PRESERVATION_SCALE = {"used_26plus": 1.0, "used_11_25": 2.0, "used_0_10": 3.0, "new": 4.0}
CONDITION_SCALE = {"used": 1.0, "new": 2.0}


def ordinal_score_of(df: DataFrame) -> DataFrame:
    pres = F.lower(F.trim(F.col("preservation_class_std")))
    cond = F.lower(F.trim(F.col("condition_std")))
    cover = df.agg(
        F.coalesce(F.bool_and(F.when(pres.isNotNull(), pres.isin(*PRESERVATION_SCALE))), F.lit(True)).alias("_a"),
        F.coalesce(F.bool_and(F.when(cond.isNotNull(), cond.isin(*CONDITION_SCALE))), F.lit(True)).alias("_b"))
    mapping = F.when(F.col("_a"), "preservation").when(F.col("_b"), "condition").otherwise("none")
    pmap = F.create_map(*[x for k, v in PRESERVATION_SCALE.items() for x in (F.lit(k), F.lit(v))])
    cmap = F.create_map(*[x for k, v in CONDITION_SCALE.items() for x in (F.lit(k), F.lit(v))])
    j = df.crossJoin(cover).withColumn("mapping", mapping)
    score = (F.when(F.col("mapping") == "preservation", F.try_element_at(pmap, pres))
             .when(F.col("mapping") == "condition", F.try_element_at(cmap, cond)))
    return j.select("fid", score.cast("double").alias("score"), "mapping")


def ordinal_score(spark: SparkSession, folder: str) -> DataFrame:
    return ordinal_score_of(Layers(spark, folder).listings)


def dummy_columns_of(df: DataFrame, col: str, prefix: str, id_col: str = "fid",
                     drop_first: bool = True) -> DataFrame:
    """One 0/1 column per sorted level (first dropped); null gives all zeros.

    The level set decides the output schema, so its distinct values are read
    first (a categorical with a bounded number of levels).
    """
    levels = sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())
    if drop_first:
        levels = levels[1:]
    return df.select(id_col, *[F.coalesce((F.col(col) == lv).cast("int"), F.lit(0)).alias(f"{prefix}{lv}")
                               for lv in levels])


def dummy_columns(spark: SparkSession, folder: str) -> DataFrame:
    return dummy_columns_of(Layers(spark, folder).listings, "typology_bucket_std", "typ_")


def token_flags_of(df: DataFrame) -> DataFrame:
    def has(c: str, tok: str):
        return F.coalesce(F.lower(F.col(c)).contains(tok), F.lit(False))
    return df.select("fid", has("zone_match_method", "nearest").alias("fallback"),
                     has("business_type", "sale").alias("sale"),
                     has("property_type_std", "apart").alias("apartment"))


def token_flags(spark: SparkSession, folder: str) -> DataFrame:
    return token_flags_of(Layers(spark, folder).listings)


def analytic_subset_of(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(2 × 2 counts of validity by assignment, the valid and assigned rows)."""
    t = df.withColumn("valid", is_valid_listing()).withColumn("assigned", F.col("zone_id").isNotNull())
    counts = t.groupBy("valid", "assigned").agg(F.count(F.lit(1)).alias("rows"))
    subset = valid_listings(df).where(F.col("zone_id").isNotNull())
    return counts, subset


def analytic_subset(spark: SparkSession, folder: str) -> DataFrame:
    from ..session import scratch_path
    counts, subset = analytic_subset_of(Layers(spark, folder).listings)
    subset.write.mode("overwrite").parquet(scratch_path(spark, "analytic_subset"))
    return counts


FUNNEL = ["valid_coordinate", "in_study_area", "required_values", "positive_price_area"]


def filter_funnel_of(df: DataFrame) -> DataFrame:
    rules = [
        valid_point(F.col("geom")) & F.coalesce(F.col("coordinate_is_valid_for_point_analysis"), F.lit(False)),
        F.coalesce(F.col("coordinate_within_study_area"), F.lit(False)),
        F.col("price_eur").isNotNull() & F.col("area_living_m2").isNotNull() & F.col("zone_id").isNotNull()
        & F.col("listing_date").isNotNull(),
        (F.col("price_eur") > 0) & (F.col("area_living_m2") > 0),
    ]
    first_fail = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        first_fail = F.when(~F.coalesce(rules[i - 1], F.lit(False)), F.lit(i)).otherwise(first_fail)
    t = df.select(first_fail.alias("fail"))
    agg = t.agg(F.count(F.lit(1)).alias("total"),
                *[F.count_if(F.col("fail") == i).alias(f"r{i}") for i in range(1, len(rules) + 1)])
    parts = []
    for i, name in enumerate(FUNNEL, start=1):
        before = F.col("total") - sum((F.col(f"r{j}") for j in range(1, i)), F.lit(0))
        parts.append(agg.select(F.lit(i).alias("step"), F.lit(name).alias("filter"),
                                before.cast("bigint").alias("rows_in"), F.col(f"r{i}").cast("bigint").alias("removed"),
                                (before - F.col(f"r{i}")).cast("bigint").alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return filter_funnel_of(Layers(spark, folder).listings)


PRICE_TARGETS = ["price_m2_all", "price_m2_apartments", "price_m2_houses", "price_m2_new"]
AREA_COVARIATES = [
    "population_density", "share_age_65_plus", "share_age_under_15", "share_higher_education",
    "unemployment_rate", "median_income_eur", "dwellings_per_1000", "share_vacant_dwellings",
    "share_rented", "share_second_homes", "median_building_age", "new_dwellings_per_1000",
    "tourism_beds_per_1000", "coastal", "distance_to_capital_km", "share_employment_services",
    "share_employment_industry", "population_change_pct",
]


def area_model_table_of(munis: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(areas with every target present, one-row report of areas dropped)."""
    typed = munis.select("dtmn", *[F.col(c).cast("double").alias(c) for c in PRICE_TARGETS + AREA_COVARIATES])
    kept = typed.dropna(subset=PRICE_TARGETS)
    report = typed.agg(F.count_if(F.greatest(*[F.col(c).isNull() for c in PRICE_TARGETS])).alias("dropped"),
                       F.count(F.lit(1)).alias("areas"))
    return kept, report


def area_model_table(spark: SparkSession, folder: str) -> DataFrame:
    kept, report = area_model_table_of(Layers(spark, folder).municipalities)
    dropped = report.first()["dropped"]
    return kept.withMetadata("dtmn", {"dropped_areas": int(dropped)})


def normalize_labels_of(zones: DataFrame) -> DataFrame:
    return zones.select("fid", "zone_name", slug(F.col("zone_name")).alias("slug"))


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_labels_of(Layers(spark, folder).zones)
