"""Layer ingest, schema checks, inventories, the listing feed and table export.

The listings layer is read with its declared schema, checked against the
documented schema notes, projected to metres and written as the analysis
point table.  The raw text feed is parsed with column expressions (no Python
per row), exact repeats are dropped, unreadable rows are quarantined, and the
latest state of every listing is kept by an idempotent merge keyed by
listing id.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..functions import geometry as G
from ..functions.projection import to_metric
from ..functions.text import parse_bool, parse_number
from ..session import path_exists, scratch_path
from ..sources.tables import Layers, clean_doubles, table_path

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# Declared schema of the listings layer (the columns the analysis reads).
LISTING_SCHEMA = T.StructType([
    T.StructField("fid", T.LongType()), T.StructField("listing_id", T.StringType()),
    T.StructField("geom", POINT), T.StructField("listing_date", T.TimestampNTZType()),
    T.StructField("listing_year", T.LongType()), T.StructField("price_eur", T.DoubleType()),
    T.StructField("area_living_m2", T.DoubleType()), T.StructField("zone_id", T.LongType()),
])

INVENTORY_LAYERS = {"listings": "fid", "zones": "fid", "parishes": "fid", "municipalities": "dtmn"}


def _union(dfs):
    return reduce(lambda a, b: a.unionByName(b), dfs)


def required_columns(notes: DataFrame, layer: str) -> list[str]:
    rows = notes.where((F.col("layer_name") == layer) & F.col("required")).select("column_name").distinct().collect()
    return sorted(r[0] for r in rows)


def check_required(df: DataFrame, notes: DataFrame, layer: str, geometry: str = "geom") -> None:
    """Raise when the layer lacks its geometry column or a column the notes mark required."""
    if geometry not in df.columns:
        raise ValueError(f"layer {layer} has no geometry column {geometry!r}")
    missing = [c for c in required_columns(notes, layer) if c not in df.columns]
    if missing:
        raise ValueError(f"layer {layer} lacks required columns: {', '.join(missing)}")


def load_validated_layers_to(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write all spatial layers in the metric CRS to ``out_dir``; nothing is written unless every layer has its columns.

    One row per layer: rows, required columns checked, rows with geometry, and the extent of what was written. Listings
    at longitude and latitude 0 are written, but do not count for the extent.
    """
    notes = Layers(spark, folder).layer_notes
    layers = {name: spark.read.parquet(table_path(folder, name)) for name in INVENTORY_LAYERS}
    required = {name: required_columns(notes, name) for name in layers}
    lacking = [f"{name} ({', '.join(missing)})" for name, df in layers.items()
               if (missing := [c for c in required[name] if c not in df.columns])]
    if lacking:
        raise ValueError(f"required columns are missing in {'; '.join(lacking)}")
    out = []
    for name, df in layers.items():
        target, points = os.path.join(out_dir, name), name == "listings"
        if points:
            metric = F.when(F.col("geom").isNotNull(), to_metric(F.col("geom.x"), F.col("geom.y"))).cast(df.schema["geom"].dataType)
            df = df.withColumn("_placed", (F.col("geom.x") != 0) | (F.col("geom.y") != 0)).withColumn("geom", metric)
            box = [F.when(F.col("_placed"), F.col(f"geom.{c}")) for c in "xyxy"]
        else:
            box = [G.polygon_bbox("geom")[c] for c in ("minx", "miny", "maxx", "maxy")]
        df.drop("_placed").write.parquet(target)
        extent = [f(b).alias(c) for f, b, c in zip((F.min, F.min, F.max, F.max), box, ("min_x", "min_y", "max_x", "max_y"))]
        out.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.count("geom").alias("with_geometry"), *extent).select(
            F.lit(name).alias("layer_name"), "n_rows", F.lit(len(required[name])).cast("long").alias("required"),
            "with_geometry", "min_x", "max_x", "min_y", "max_y"))
    return _union(out)


def load_validated_layers(spark: SparkSession, folder: str) -> DataFrame:
    return load_validated_layers_to(spark, folder, scratch_path(spark, "validated-layers"))


def ingest_listing_layer_to(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Checked, projected point table written to ``out_path`` and read back."""
    t = Layers(spark, folder)
    raw = spark.read.parquet(table_path(folder, "listings"))
    check_required(raw, t.layer_notes, "listings")
    df = clean_doubles(raw.select(*[F.col(f.name).cast(f.dataType) for f in LISTING_SCHEMA.fields]))
    p = to_metric(F.col("geom.x"), F.col("geom.y"))
    has = F.col("geom").isNotNull()
    out = df.select("fid", "listing_id", "listing_date", "price_eur", "area_living_m2", "zone_id",
                    F.when(has, F.col("geom.x")).alias("lon"), F.when(has, F.col("geom.y")).alias("lat"),
                    F.when(has, p["x"]).alias("x"), F.when(has, p["y"]).alias("y"))
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def ingest_listing_layer(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_listing_layer_to(spark, folder, scratch_path(spark, "listing-points"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed rows parsed to typed columns with a status (ok or quarantined)."""
    d = feed.distinct()
    price, bad_p = parse_number(F.col("price_text"))
    area, bad_a = parse_number(F.col("area_text"))
    lon, bad_x = parse_number(F.col("longitude_text"))
    lat, bad_y = parse_number(F.col("latitude_text"))
    out = d.select("listing_id", "feed_time", price.alias("price"), area.alias("area"), lon.alias("lon"),
                   lat.alias("lat"), parse_bool(F.col("is_sale_text")).alias("is_sale"),
                   (bad_p | bad_a | bad_x | bad_y).alias("_bad"))
    bad = F.col("_bad") | F.col("lon").isNull() | F.col("lat").isNull() | F.col("price").isNull()
    return out.withColumn("status", F.when(bad, "quarantined").otherwise("ok")).drop("_bad")


def ingest_listing_feed_to(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    parsed = parse_feed(feed)
    parsed.write.mode("overwrite").parquet(os.path.join(out_dir, "feed_parsed"))
    written = spark.read.parquet(os.path.join(out_dir, "feed_parsed"))
    written.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(
        os.path.join(out_dir, "feed_quarantine"))
    return written


def ingest_listing_feed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_listing_feed_to(spark, Layers(spark, folder).listing_feed, scratch_path(spark, "feed-ingest"))


STATE_SCHEMA = ("listing_id string, price double, area double, lon double, lat double, revisions bigint, "
                "first_seen timestamp_ntz, last_seen timestamp_ntz")


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def merge_feed_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one batch of raw feed rows into the per-listing state.

    Batches arrive in feed_time order, so a row at or before a listing's
    last_seen has already been counted: such rows are ignored, which makes a
    repeated or replayed batch change nothing.  Equal (listing_id, feed_time)
    rows are copies and count once.
    """
    p = parse_feed(batch).select("listing_id", "feed_time", "price", "area", "lon", "lat")
    seen = state.select("listing_id", F.col("last_seen").alias("_ls"))
    fresh = (p.join(seen, "listing_id", "left")
             .where(F.col("_ls").isNull() | (F.col("feed_time") > F.col("_ls"))).drop("_ls")
             .dropDuplicates(["listing_id", "feed_time"]))
    latest = fresh.groupBy("listing_id").agg(
        F.max_by(F.struct("price", "area", "lon", "lat"), "feed_time").alias("l"),
        F.count(F.lit(1)).alias("n"), F.min("feed_time").alias("f0"), F.max("feed_time").alias("f1"))
    j = state.alias("s").join(latest.alias("b"), "listing_id", "full_outer")
    newer = F.col("b.f1").isNotNull()
    return j.select(
        "listing_id",
        *[F.when(newer, F.col(f"b.l.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ["price", "area", "lon", "lat"]],
        (F.coalesce(F.col("s.revisions"), F.lit(0)) + F.coalesce(F.col("b.n"), F.lit(0))).cast("bigint")
        .alias("revisions"),
        F.coalesce(F.col("s.first_seen"), F.col("b.f0")).alias("first_seen"),
        F.coalesce(F.col("b.f1"), F.col("s.last_seen")).alias("last_seen"))


def feed_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Feed latest state against the listings layer's latest row per listing id."""
    t = Layers(spark, folder)
    feed = merge_feed_batch(empty_state(spark), t.listing_feed).select(
        "listing_id", F.col("price").alias("fp"), F.col("lon").alias("fx"), F.col("lat").alias("fy"))
    lay = t.listings.groupBy("listing_id").agg(
        F.max_by(F.struct("price_eur", "geom"), F.struct("listing_date", "fid")).alias("l"))
    lay = lay.select("listing_id", F.col("l.price_eur").alias("lp"), F.col("l.geom.x").alias("lx"),
                     F.col("l.geom.y").alias("ly"), F.lit(True).alias("_in_layer"))
    j = lay.join(feed.withColumn("_in_feed", F.lit(True)), "listing_id", "full_outer")
    both = F.col("_in_layer") & F.col("_in_feed")
    coord = F.greatest(F.abs(F.col("lx") - F.col("fx")), F.abs(F.col("ly") - F.col("fy")))
    return j.agg(
        F.count_if(F.col("_in_layer")).cast("bigint").alias("layer_ids"),
        F.count_if(F.col("_in_feed")).cast("bigint").alias("feed_ids"),
        F.count_if(both).cast("bigint").alias("matched"),
        F.count_if(F.col("_in_layer") & F.col("_in_feed").isNull()).cast("bigint").alias("only_layer"),
        F.count_if(F.col("_in_feed") & F.col("_in_layer").isNull()).cast("bigint").alias("only_feed"),
        F.count_if(both & (F.abs(F.col("lp") - F.col("fp")) > 0.5)).cast("bigint").alias("price_differs"),
        F.max(F.when(both, coord)).cast("double").alias("max_coord_diff_deg"))


def _layer_row(df: DataFrame, name: str, key: str) -> DataFrame:
    is_point = name == "listings"
    g = F.col("geom")
    if is_point:
        ok = g.isNotNull() & ~((g["x"] == 0) & (g["y"] == 0))
        xs, ys = F.when(ok, g["x"]), F.when(ok, g["y"])
        multipart = F.lit(0)
        ext = [F.min(xs).alias("min_x"), F.max(xs).alias("max_x"), F.min(ys).alias("min_y"), F.max(ys).alias("max_y")]
    else:
        b = G.polygon_bbox("geom")
        multipart = F.count_if(g.isNotNull() & (F.size(g) > 1))
        ext = [F.min(b["minx"]).alias("min_x"), F.max(b["maxx"]).alias("max_x"),
               F.min(b["miny"]).alias("min_y"), F.max(b["maxy"]).alias("max_y")]
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(g.isNull()).alias("null_geometry"),
                 multipart.alias("multipart"), F.count_if(F.col(key).isNull()).alias("_nk"),
                 F.count_distinct(key).alias("_dk"), *ext)
    return agg.select(F.lit(name).alias("layer_name"), F.col("n_rows").cast("bigint"),
                      F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
                      F.col("null_geometry").cast("bigint"), F.col("multipart").cast("bigint"),
                      F.lit(key).alias("key_column"),
                      ((F.col("_nk") == 0) & (F.col("_dk") == F.col("n_rows"))).alias("key_unique"),
                      "min_x", "max_x", "min_y", "max_y")


def layer_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, geometry presence, parts, key uniqueness and extent per spatial layer."""
    return _union([_layer_row(spark.read.parquet(table_path(folder, n)), n, k) for n, k in INVENTORY_LAYERS.items()])


def inventory_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Documented columns (schema notes) against the columns present in each named layer."""
    notes = Layers(spark, folder).layer_notes.select("layer_name", "column_name", "required").distinct()
    layers = sorted(r[0] for r in notes.select("layer_name").distinct().collect())
    present_rows = []
    for name in layers:
        try:
            cols = spark.read.parquet(table_path(folder, name)).columns
        except AnalysisException:
            cols = []
        present_rows += [(name, c) for c in cols]
    present = spark.createDataFrame(present_rows, "layer_name string, column_name string") \
        .withColumn("present", F.lit(True))
    j = notes.withColumn("documented", F.lit(True)).join(present, ["layer_name", "column_name"], "full_outer")
    doc = F.coalesce(F.col("documented"), F.lit(False))
    pres = F.coalesce(F.col("present"), F.lit(False))
    status = F.when(doc & pres, "match").when(doc, "missing").otherwise("undocumented")
    return j.select("layer_name", "column_name", doc.alias("documented"), pres.alias("present"),
                    F.col("required"), status.alias("status"))


def export_tables_to(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                     overwrite: bool = False) -> DataFrame:
    """Write each named table to ``out_dir/<name>``; skip existing targets unless ``overwrite``."""
    rows = []
    for name, df in tables.items():
        target = os.path.join(out_dir, name)
        if path_exists(spark, target) and not overwrite:
            rows.append((name, 0, "skipped"))
            continue
        df.write.mode("overwrite" if overwrite else "errorifexists").parquet(target)
        rows.append((name, spark.read.parquet(target).count(), "written"))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, status string")


def export_tables(spark: SparkSession, folder: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the listings, zones and parishes to ``out_dir`` (default: a fresh scratch folder)."""
    t = Layers(spark, folder)
    tables = {name: t.table(name, clean=False) for name in ("listings", "zones", "parishes")}
    return export_tables_to(spark, tables, out_dir or scratch_path(spark, "export"), overwrite)
