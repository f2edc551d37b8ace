"""Reading the layers of a study folder as DataFrames.

Every layer is one Parquet table ``<folder>/<name>.parquet``.  Floating point
NaN is turned into NULL on read: in Spark ``NaN > 0`` is true and NaN spreads
through ``avg``, while the analysis treats NaN as a missing value.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("listings", "zones", "parishes", "municipalities")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, clean: bool = True) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return clean_doubles(df) if clean else df


class Layers:
    """Lazy accessors for the tables of one study folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, clean: bool = True) -> DataFrame:
        return read_table(self.spark, self.folder, name, clean)

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def listing_feed(self) -> DataFrame:
        return self.table("listing_feed", clean=False)

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @property
    def parishes(self) -> DataFrame:
        return self.table("parishes")

    @property
    def municipalities(self) -> DataFrame:
        return self.table("municipalities")

    @property
    def road_nodes(self) -> DataFrame:
        return self.table("road_nodes")

    @property
    def road_links(self) -> DataFrame:
        return self.table("road_links")

    @property
    def landmarks(self) -> DataFrame:
        return self.table("landmarks")

    @property
    def layer_notes(self) -> DataFrame:
        return self.table("layer_notes", clean=False)
