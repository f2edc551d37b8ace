"""Yearly price index of dwellings, adjusted for what was sold and where."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import pct, summarise
from ..operators.group_effects import determined_effects
from ..operators.listings import valid_listings
from ..session import materialize
from ..sources.tables import Layers

CHARACTERISTICS = ["property_type_std", "typology_bucket_std", "condition_std", "preservation_class_std"]


def price_index_of(listings: DataFrame) -> DataFrame:
    """One row per year of valid listings with a stored zone; the earliest year is 100.

    The adjusted index compares log unit prices at equal area, characteristics and zone.  Zones are absorbed, so that
    their number does not matter; a year that shares no comparison with the earliest one has no adjusted index.
    """
    rows = valid_listings(listings).where(F.col("zone_id").isNotNull()).select(
        F.year("listing_date").alias("year"), "zone_id", "u", F.col("area_living_m2").cast("double").alias("area"), *CHARACTERISTICS)
    rows = materialize(listings.sparkSession, rows.where(F.col("year").isNotNull()), "price-index")
    by_year = rows.transform(summarise, ["year"], F.count(F.lit(1)).alias("n"), pct("u", 0.5).alias("median"))
    years = sorted(map(tuple, by_year.collect()))
    indicators = [F.col("year") == y for y, *_ in years[1:]]
    for c in CHARACTERISTICS:
        levels = [r[0] for r in rows.select(c).distinct().collect()]
        indicators += [F.col(c).eqNullSafe(F.lit(v)) for v in sorted(levels, key=lambda v: (v is not None, v or ""))[1:]]
    features = F.array((F.col("area") - 100) / 100, *[i.cast("double") for i in indicators])
    effects = determined_effects(rows, "zone_id", features, 1 + len(indicators), F.log("u")) if years else []
    out = [(y, n, m, 100 * (m / years[0][2]), 100 * math.exp(e) if e is not None else None)
           for (y, n, m), e in zip(years, [0.0, *effects[1:]])]
    return listings.sparkSession.createDataFrame(
        out, "year int, n long, median_unit_price double, raw_index double, adjusted_index double")


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    return price_index_of(Layers(spark, folder).listings)
