"""Spatial weights as edge tables ``(src, dst, weight)`` plus a node table.

A weights graph W is a node table (so islands stay visible) and a directed
edge table.  Contiguity comes from equi-joins on exact vertex coordinates or
on normalised segment endpoints; standardisation, restriction to a subset and
spatial lags are joins and grouped sums.  Degrees are computed with grouped
counts (partially aggregated before the shuffle), not per-row windows, so a
node with a huge neighbourhood never has to sit in one task's buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G


def _with_geometry(polys: DataFrame, geom_col: str) -> DataFrame:
    return polys.where(F.col(geom_col).isNotNull())


def polygon_vertices(polys: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """Distinct (id, x, y) over all parts and rings."""
    v = (_with_geometry(polys, geom_col)
         .select(F.col(id_col).alias("id"), F.explode(F.flatten(F.flatten(geom_col))).alias("p")))
    return v.select("id", F.col("p.x").alias("x"), F.col("p.y").alias("y")).distinct()


def queen_edges(polys: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """Polygons sharing at least one exact vertex; both directions, weight 1."""
    v = polygon_vertices(polys, id_col, geom_col)
    a, b = v.alias("a"), v.alias("b")
    pairs = (a.join(b, (F.col("a.x") == F.col("b.x")) & (F.col("a.y") == F.col("b.y")))
             .where(F.col("a.id") != F.col("b.id"))
             .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())
    return pairs.withColumn("weight", F.lit(1.0))


def polygon_segments(polys: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """Distinct undirected segments (id, ax, ay, bx, by) with a ≤ b, repeats ignored."""
    cleaned = _with_geometry(polys, geom_col).select(
        F.col(id_col).alias("id"), G.repair_polygon(geom_col).alias("g"))
    segs = cleaned.select("id", F.explode(F.expr(G.segment_table_sql("g"))).alias("s"))
    s = segs.select("id", "s.x1", "s.y1", "s.x2", "s.y2").where(
        (F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))
    return s.select(
        "id",
        F.when(first, F.col("x1")).otherwise(F.col("x2")).alias("ax"),
        F.when(first, F.col("y1")).otherwise(F.col("y2")).alias("ay"),
        F.when(first, F.col("x2")).otherwise(F.col("x1")).alias("bx"),
        F.when(first, F.col("y2")).otherwise(F.col("y1")).alias("by"),
    ).distinct()


def rook_edges(polys: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """Polygons sharing a ring segment with the same two endpoints."""
    s = polygon_segments(polys, id_col, geom_col)
    keys = ["ax", "ay", "bx", "by"]
    a, b = s.alias("a"), s.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    pairs = (a.join(b, cond).where(F.col("a.id") != F.col("b.id"))
             .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())
    return pairs.withColumn("weight", F.lit(1.0))


def row_standardize(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """weight / row sum; rows without links stay absent (islands)."""
    by = by or []
    sums = edges.groupBy(*by, "src").agg(F.sum("weight").alias("_rs"))
    return (edges.join(sums, by + ["src"])
            .withColumn("weight", F.col("weight") / F.col("_rs")).drop("_rs"))


def subset_edges(edges: DataFrame, keep_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Induced subgraph on ``keep_ids`` (both ends kept)."""
    k = keep_ids.select(F.col(id_col).alias("_k")).distinct()
    e = edges.join(k.withColumnRenamed("_k", "src"), "src", "left_semi")
    return e.join(k.withColumnRenamed("_k", "dst"), "dst", "left_semi").select(*edges.columns)


def spatial_lag(values: DataFrame, edges: DataFrame, id_col: str, cols: list[str],
                prefix: str = "w_") -> DataFrame:
    """Add Σ_j w_ij·x_j for every column; nodes without links get 0."""
    v = values.select(F.col(id_col).alias("dst"), *[F.col(c).alias(f"_v_{c}") for c in cols])
    lagged = (edges.join(v, "dst")
              .groupBy("src").agg(*[F.sum(F.col("weight") * F.col(f"_v_{c}")).alias(f"{prefix}{c}")
                                    for c in cols]))
    out = values.join(lagged.withColumnRenamed("src", id_col), id_col, "left")
    return out.fillna(0.0, subset=[f"{prefix}{c}" for c in cols])


def degrees(nodes: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Out-degree per node (0 for islands)."""
    d = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.select(F.col(id_col).alias("id")).distinct()
            .join(d.withColumnRenamed("src", "id"), "id", "left")
            .fillna(0, subset=["degree"]))


def symmetry_counts(edges: DataFrame, tol: float = 1e-12) -> DataFrame:
    """One row: links, missing_reverse, weight_mismatch, symmetric."""
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("weight").alias("rw"))
    j = edges.join(rev, ["src", "dst"], "left")
    return j.agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("rw").isNull()).alias("missing_reverse"),
        F.count_if(F.col("rw").isNotNull() & (F.abs(F.col("weight") - F.col("rw")) > tol)).alias("weight_mismatch"),
    ).withColumn("symmetric", (F.col("missing_reverse") == 0) & (F.col("weight_mismatch") == 0))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
