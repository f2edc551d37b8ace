"""The listing-level feature table used by the prediction and validation jobs.

Kept listings have a usable point inside the study area, a positive price
and area and a stored zone.  Features are metric coordinates and their
offsets from the mean, zone area, count and density, the containing parish,
the distance to the city centre, and the zone mean of log price.  That last
column uses the row's own outcome, so it is marked leakage-sensitive in the
column metadata and left out of every model's features.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.projection import point_to_metric, to_metric, valid_point
from ..functions.quantiles import pct, summarise
from ..session import materialize, scratch_path
from ..sources.tables import Layers
from .aggregates import parish_of_points
from .joins import zone_areas

NUMERIC = ["dx_km", "dy_km", "zone_density", "dist_centre_km", "log_area"]
CATEGORICAL = ["property_type_std", "typology_bucket_std", "preservation_class_std"]
BASE_NUMERIC = ["log_area"]
LEAKAGE = ["zone_mean_log_price"]
CATALOG_FEATURES = ["x", "y", "dx_km", "dy_km", "zone_area_km2", "zone_n", "zone_density", "dist_centre_km",
                    "property_type_std", "typology_bucket_std", "preservation_class_std", "condition_std",
                    "business_type", "parish_code", "zone_mean_log_price"]


def filters() -> list[tuple[str, object]]:
    """The ordered row filters of the feature table."""
    return [
        ("valid_point", valid_point(F.col("geom"))),
        ("within_study_area", F.coalesce(F.col("coordinate_within_study_area"), F.lit(False))),
        ("positive_price", F.coalesce(F.col("price_eur") > 0, F.lit(False))),
        ("positive_area", F.coalesce(F.col("area_living_m2") > 0, F.lit(False))),
        ("stored_zone", F.col("zone_id").isNotNull()),
    ]


def filter_audit(listings: DataFrame) -> DataFrame:
    """Rows lost at each ordered filter: (step, filter, removed)."""
    first_fail = F.lit(None).cast("string")
    steps = filters()
    for name, cond in reversed(steps):
        first_fail = F.when(~cond, F.lit(name)).otherwise(first_fail)
    c = listings.groupBy(first_fail.alias("filter")).agg(F.count(F.lit(1)).alias("removed")).collect()
    got = {r["filter"]: r["removed"] for r in c}
    spark = listings.sparkSession
    return spark.createDataFrame([(i + 1, n, int(got.get(n, 0))) for i, (n, _) in enumerate(steps)],
                                 "step int, filter string, removed bigint")


def kept_listings(listings: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for _, c in filters():
        cond = cond & c
    return listings.where(cond)


def feature_rows(spark: SparkSession, listings: DataFrame, zones: DataFrame, parishes: DataFrame,
                 landmarks: DataFrame, name: str = "features") -> DataFrame:
    """The feature table (not yet written): one row per kept listing."""
    k = kept_listings(listings).withColumn("_p", point_to_metric(F.col("geom")))
    k = k.select("fid", "zone_id", F.col("_p.x").alias("x"), F.col("_p.y").alias("y"), "price_eur",
                 "area_living_m2", *CATEGORICAL, "condition_std", "business_type")
    k = materialize(spark, k, f"{name}-kept")
    m = k.agg(F.avg("x"), F.avg("y")).first()
    centre = landmarks.where(F.col("landmark_kind") == "city_centre").orderBy("landmark_name").first()
    if centre is not None:
        cp = spark.range(1).select(to_metric(F.lit(centre["longitude"]), F.lit(centre["latitude"])).alias("c")).first()["c"]
        dist = F.hypot(F.col("x") - F.lit(cp["x"]), F.col("y") - F.lit(cp["y"])) / 1000
    else:
        dist = F.lit(None).cast("double")
    zstats = k.groupBy("zone_id").agg(F.count(F.lit(1)).alias("zone_n"),
                                      F.avg(F.log("price_eur")).alias("zone_mean_log_price"))
    zstats = zstats.join(zone_areas(zones), "zone_id", "left")
    parish = parish_of_points(k.select("fid", "x", "y"), parishes)
    out = (k.join(zstats, "zone_id", "left").join(parish, "fid", "left")
           .select("fid", "x", "y", ((F.col("x") - F.lit(m[0])) / 1000).alias("dx_km"),
                   ((F.col("y") - F.lit(m[1])) / 1000).alias("dy_km"), "zone_id", "zone_area_km2",
                   F.col("zone_n").cast("bigint"),
                   F.try_divide(F.col("zone_n"), F.col("zone_area_km2")).alias("zone_density"),
                   "parish_code", dist.alias("dist_centre_km"), F.log("price_eur").alias("log_price"),
                   F.col("zone_mean_log_price").alias("zone_mean_log_price",
                                                       metadata={"leakage_sensitive": True}),
                   F.log("area_living_m2").alias("log_area"), *CATEGORICAL, "condition_std", "business_type"))
    return out


def feature_table(spark: SparkSession, folder: str, name: str = "features") -> DataFrame:
    """The written feature table of a study folder (all feature columns)."""
    t = Layers(spark, folder)
    return materialize(spark, feature_rows(spark, t.listings, t.zones, t.parishes, t.landmarks, name), name)


POINT_FEATURE_COLUMNS = ["fid", "x", "y", "dx_km", "dy_km", "zone_id", "zone_area_km2", "zone_n", "zone_density",
                         "parish_code", "dist_centre_km", "log_price", "zone_mean_log_price"]


def point_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: filters with an audit, coordinates, zone and parish context, distances, target mean."""
    t = Layers(spark, folder)
    out_dir = scratch_path(spark, "point-features")
    filter_audit(t.listings).write.mode("overwrite").parquet(os.path.join(out_dir, "filter_audit"))
    rows = feature_rows(spark, t.listings, t.zones, t.parishes, t.landmarks, "point-features")
    rows.select(*POINT_FEATURE_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "features"))
    return spark.read.parquet(os.path.join(out_dir, "features"))


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, missing and distinct counts of every modelling feature, and its leakage mark."""
    ft = feature_table(spark, folder, "feature-catalog")
    aggs = []
    for c in CATALOG_FEATURES:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m_{c}"), F.count_distinct(c).alias(f"d_{c}")]
    r = ft.agg(*aggs).first()
    kinds = {f.name: f.dataType.simpleString() for f in ft.schema.fields}
    rows = [(c, "categorical" if kinds[c] == "string" else "numeric", int(r[f"m_{c}"]), int(r[f"d_{c}"]),
             c in LEAKAGE) for c in CATALOG_FEATURES]
    return spark.createDataFrame(rows, "feature string, kind string, missing bigint, distinct bigint, leakage boolean")


SUMMARY_COLUMNS = ["property_type_std", "typology_bucket_std", "preservation_class_std", "zone_id"]


def model_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct labels (first eight sorted) and outcome statistics of the listing model table."""
    k = kept_listings(Layers(spark, folder).listings).withColumn("y", F.log("price_eur"))
    k = materialize(spark, k.select("y", *SUMMARY_COLUMNS), "model-table-summary")
    ys = k.transform(summarise, [], F.count(F.lit(1)).alias("rows"), F.avg("y").alias("m"), pct("y", 0.5).alias("md"),
                     F.count_if(F.col("y").isNull()).alias("miss")).first()
    rows = []
    for c in SUMMARY_COLUMNS:
        d = k.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("v")).distinct()
        n_d = d.count()
        first = [r[0] for r in d.orderBy(F.col("v").cast("binary")).limit(8).collect()]
        rows.append((c, int(ys["rows"]), n_d, ", ".join(first), ys["m"], ys["md"], int(ys["miss"])))
    return spark.createDataFrame(rows, "column_name string, rows bigint, distinct bigint, first_labels string, "
                                       "y_mean double, y_median double, y_missing bigint")
