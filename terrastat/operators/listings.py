"""Row rules over the listings layer shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.projection import point_to_metric, valid_point

MIN_PRICE = 10000.0
MIN_AREA = 10.0
UNIT_PRICE_RANGE = (250.0, 10000.0)


def unit_price() -> Column:
    """price / area, null when not finite."""
    return F.try_divide(F.col("price_eur"), F.col("area_living_m2"))


def is_valid_listing() -> Column:
    """Plausible price, area and recomputed unit price (nulls fail)."""
    u = unit_price()
    return F.coalesce(
        (F.col("price_eur") > MIN_PRICE) & (F.col("area_living_m2") > MIN_AREA)
        & u.between(*UNIT_PRICE_RANGE), F.lit(False))


def valid_listings(listings: DataFrame) -> DataFrame:
    """Valid rows with the recomputed unit price ``u``."""
    return listings.where(is_valid_listing()).withColumn("u", unit_price())


def with_metric_point(listings: DataFrame, keep_null_island: bool = False) -> DataFrame:
    """Add x, y in metres; rows without a usable point get nulls."""
    ok = F.col("geom").isNotNull() if keep_null_island else valid_point(F.col("geom"))
    p = F.when(ok, point_to_metric(F.col("geom")))
    return listings.withColumn("_p", p).withColumn("x", F.col("_p.x")).withColumn("y", F.col("_p.y")).drop("_p")


def is_sale() -> Column:
    return F.coalesce(F.upper(F.trim(F.col("business_type"))) == "SALE", F.lit(False))


def is_apartment() -> Column:
    return F.coalesce(F.lower(F.col("property_type_std")).contains("apartment"), F.lit(False))


def is_new_preservation() -> Column:
    return F.coalesce(F.col("preservation_class_std") == "New", F.lit(False))


def is_fallback_match() -> Column:
    return F.coalesce(F.col("zone_match_method") == "nearest_zone", F.lit(False))


def model_rows(listings: DataFrame) -> DataFrame:
    """Rows of the listing-level modelling table, with x, y and y = ln(price).

    Kept: usable point, inside the study area, positive price and area,
    stored zone present.
    """
    kept = listings.where(
        valid_point(F.col("geom")) & F.coalesce(F.col("coordinate_within_study_area"), F.lit(False))
        & (F.col("price_eur") > 0) & (F.col("area_living_m2") > 0) & F.col("zone_id").isNotNull())
    return with_metric_point(kept).withColumn("log_price", F.log(F.col("price_eur")))
