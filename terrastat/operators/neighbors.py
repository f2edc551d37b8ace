"""Nearest-neighbour and distance-band links between points as grid-cell equi-joins.

Points are ``(id, x, y)`` in metres.  A bare distance predicate in a join
condition is a nested loop; here each query point is replicated to the 3 × 3
block of grid cells around it and joined on the cell with the candidate
points, so the join is an ordinary hash or sort-merge equi-join.

k nearest neighbours within one table are found tile by tile (``nearest_tiles``).
Between two tables, or limited to linked groups, they use a ladder of grid levels.  At level L the cell side
is ``c·2^L``; a point is settled when its k-th candidate lies strictly closer
than the edge of its 3 × 3 block, since nothing outside the block can be
nearer.  Only unsettled points go on to the next, coarser level, so dense
areas finish on fine cells and sparse ones widen.  Every level's settled
links and the unsettled points are written out, which cuts the lineage.

Coordinates shared by many points (geocoding piles) would make the candidate
side quadratic.  Ties are broken by the smaller id, so from any one coordinate
only its k + 1 smallest ids can ever be among anyone's k nearest; the
candidate side keeps just those.  They are found with a salted window so no
single task holds a whole pile.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .nearest_tiles import nearest_in_tiles

PILE_SALTS = 1024


def as_points(df: DataFrame, id_col: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    return (df.select(F.col(id_col).alias("id"), F.col(x).cast("double").alias("x"),
                      F.col(y).cast("double").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()
                   & ~F.isnan("x") & ~F.isnan("y")))


def pile_representatives(points: DataFrame, keep: int, by: list[str] | None = None) -> DataFrame:
    """The ``keep`` smallest ids at every exact coordinate (and group), all of them where fewer."""
    by = by or []
    salt = F.pmod(F.xxhash64(F.col("id")), F.lit(PILE_SALTS))
    w1 = Window.partitionBy("x", "y", *by, "_s").orderBy("id")
    first = (points.withColumn("_s", salt).withColumn("_r", F.row_number().over(w1))
             .where(F.col("_r") <= keep).drop("_r", "_s"))
    w2 = Window.partitionBy("x", "y", *by).orderBy("id")
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= keep).drop("_r")


def _extent(points: DataFrame):
    """Count, full extent, and the central 98 % box (far outliers must not set the cell size)."""
    return points.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                      F.min("y").alias("y0"), F.max("y").alias("y1"),
                      F.percentile_approx("x", [0.01, 0.99], 1000).alias("qx"),
                      F.percentile_approx("y", [0.01, 0.99], 1000).alias("qy")).first()


def _block_pairs(queries: DataFrame, cands: DataFrame, cs: float) -> DataFrame:
    """(id, x, y, margin, dst, d) for candidates in the 3 × 3 block of cells around each query."""
    c = F.lit(cs)
    q = (queries.withColumn("_cx", F.floor(F.col("x") / c)).withColumn("_cy", F.floor(F.col("y") / c))
         .withColumn("margin", c + F.least(F.col("x") - F.col("_cx") * c, (F.col("_cx") + 1) * c - F.col("x"),
                                           F.col("y") - F.col("_cy") * c, (F.col("_cy") + 1) * c - F.col("y")))
         .withColumn("_dx", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
         .withColumn("_dy", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
         .select("id", "x", "y", "margin", (F.col("_cx") + F.col("_dx")).alias("cx"),
                 (F.col("_cy") + F.col("_dy")).alias("cy")))
    k = cands.select(F.col("id").alias("dst"), F.col("x").alias("x2"), F.col("y").alias("y2"),
                     F.floor(F.col("x") / c).alias("cx"), F.floor(F.col("y") / c).alias("cy"))
    pairs = q.join(k, ["cx", "cy"]).where(F.col("id") != F.col("dst"))
    return pairs.select("id", "x", "y", "margin", "dst",
                        F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2")).alias("d"))


def _level_pairs(queries: DataFrame, cands: DataFrame, levels: list[int], c0: float,
                 exclude_self: bool = True, allowed: DataFrame | None = None) -> DataFrame:
    """Like ``_block_pairs`` but each query uses the cell side c0·2^L of its own level L.

    Candidates are replicated once per level in use (a handful), so all levels
    run as one equi-join on (L, cx, cy).
    """
    side = F.lit(c0) * F.pow(F.lit(2.0), F.col("L"))
    q = (queries.withColumn("_s", side)
         .withColumn("_cx", F.floor(F.col("x") / F.col("_s"))).withColumn("_cy", F.floor(F.col("y") / F.col("_s")))
         .withColumn("margin", F.col("_s") + F.least(
             F.col("x") - F.col("_cx") * F.col("_s"), (F.col("_cx") + 1) * F.col("_s") - F.col("x"),
             F.col("y") - F.col("_cy") * F.col("_s"), (F.col("_cy") + 1) * F.col("_s") - F.col("y")))
         .withColumn("_dx", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
         .withColumn("_dy", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
         .select("id", "x", "y", "L", "margin", (F.col("_cx") + F.col("_dx")).alias("cx"),
                 (F.col("_cy") + F.col("_dy")).alias("cy"), *(["g"] if allowed is not None else [])))
    k = (cands.withColumn("L", F.explode(F.array(*[F.lit(v) for v in levels])))
         .withColumn("_s", side)
         .select(F.col("id").alias("dst"), F.col("x").alias("x2"), F.col("y").alias("y2"), "L",
                 F.floor(F.col("x") / F.col("_s")).alias("cx"), F.floor(F.col("y") / F.col("_s")).alias("cy"),
                 *([F.col("g").alias("g2")] if allowed is not None else [])))
    pairs = q.join(k, ["L", "cx", "cy"])
    if exclude_self:
        pairs = pairs.where(F.col("id") != F.col("dst"))
    if allowed is not None:
        pairs = pairs.join(allowed.select("g", "g2"), ["g", "g2"], "left_semi")
    return pairs.select("id", "x", "y", "L", "margin", "dst",
                        F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2")).alias("d"))


def knn_edges(spark: SparkSession, points: DataFrame, k: int, cell: float | None = None,
              name: str = "knn", candidates: DataFrame | None = None,
              allowed: DataFrame | None = None) -> DataFrame:
    """Exactly min(k, n − 1) nearest other points per point: (src, dst, d, rank).

    ``points`` has columns id, x, y.  Order is by distance, then by smaller id;
    the point itself is excluded by id, so coincident points link at d = 0.

    Every point starts at a grid level chosen from the density of its base
    cell, so the points of a crowded zone search small cells and isolated
    points large ones; unsettled points move one level up, and a level whose
    cell spans the whole extent settles everyone.

    ``candidates`` (id, x, y) searches another table (nothing is excluded as
    self).  ``allowed`` restricts the links to pairs of groups: points and
    candidates then carry a group column ``g`` and only (g, g2) pairs listed
    in ``allowed`` count; the settling rule stays exact for any such filter.
    """
    gcols = ["g"] if allowed is not None else []
    pts = materialize(spark, points.select("id", "x", "y", *gcols), f"{name}-points")
    cand_src = pts if candidates is None else materialize(
        spark, candidates.select("id", "x", "y", *gcols), f"{name}-cands")
    ext = _extent(pts if candidates is None else pts.select("x", "y").unionByName(cand_src.select("x", "y")))
    n_c = ext["n"] if candidates is None else cand_src.count()
    kk = min(k, n_c - 1) if candidates is None else min(k, n_c)
    schema = "src bigint, dst bigint, d double, rank int"
    if kk <= 0:
        return spark.createDataFrame([], schema)
    if candidates is None and allowed is None:
        return nearest_in_tiles(spark, pts, n_c, kk, name)
    span = max(ext["x1"] - ext["x0"], ext["y1"] - ext["y0"], 1.0)
    if cell is None:
        cw = max(ext["qx"][1] - ext["qx"][0], 1.0)
        ch = max(ext["qy"][1] - ext["qy"][0], 1.0)
        cell = max(math.sqrt(cw * ch * kk / n_c), 1e-3)
    top_level = max(0, math.ceil(math.log2(span / cell)))
    reps = materialize(spark, pile_representatives(cand_src, kk + 1, gcols), f"{name}-candidates")
    # Level from the base cell's candidate count m: a 3 × 3 block at level L
    # holds about 9·m·4^L candidates; aim for at least 2k of them.
    c = F.lit(cell)
    dens = reps.groupBy(F.floor(F.col("x") / c).alias("bx"), F.floor(F.col("y") / c).alias("by")) \
        .agg(F.count(F.lit(1)).alias("m"))
    lvl = F.ceil(F.log(4.0, F.lit(2.0 * kk) / (9.0 * F.col("m"))))
    start = (pts.withColumn("bx", F.floor(F.col("x") / c)).withColumn("by", F.floor(F.col("y") / c))
             .join(dens, ["bx", "by"], "left")
             .withColumn("L", F.least(F.lit(top_level), F.coalesce(lvl, F.lit(1))).cast("int"))
             .select("id", "x", "y", "L", *gcols))
    pending = materialize(spark, start, f"{name}-start")
    settled = []
    rnd = 0
    while True:
        levels = sorted(r[0] for r in pending.select("L").distinct().collect())
        if not levels:
            break
        pairs = _level_pairs(pending, reps, levels, cell, candidates is None, allowed)
        w = Window.partitionBy("id").orderBy("d", "dst")
        top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= kk)
        wa = Window.partitionBy("id")
        top = top.withColumn("_cnt", F.count(F.lit(1)).over(wa)).withColumn("_dk", F.max("d").over(wa))
        final = F.col("L") >= top_level
        ok = final | ((F.col("_cnt") >= kk) & (F.col("_dk") < F.col("margin")))
        top = materialize(spark, top.withColumn("_ok", ok), f"{name}-round{rnd}")
        settled.append(top.where("_ok").select(F.col("id").alias("src"), "dst", "d",
                                               F.col("rank").cast("int").alias("rank")))
        # Next level: one whose cell side reaches the k-th distance found so far
        # (which settles the point), or three levels up when fewer than k were seen.
        need = (top.where(~F.col("_ok")).groupBy("id")
                .agg(F.first("L").alias("L0"), F.first("_cnt").alias("c"), F.first("_dk").alias("dk")))
        jump = F.when(F.col("c") >= kk, F.greatest(F.col("L0") + 1, F.ceil(F.log2(F.col("dk") / F.lit(cell)))))
        # A point searched at the top level has seen every candidate, even if none is allowed.
        nxt = pending.where(F.col("L") < top_level).join(top.where("_ok").select("id").distinct(), "id", "left_anti").join(need, "id", "left")
        nxt = nxt.withColumn("L", F.least(F.lit(top_level), F.coalesce(jump, F.col("L") + 3)).cast("int"))
        pending = materialize(spark, nxt.select("id", "x", "y", "L", *gcols), f"{name}-pending{rnd}")
        rnd += 1
    out = settled[0]
    for s_ in settled[1:]:
        out = out.unionByName(s_)
    return out


def band_edges(points: DataFrame, threshold: float) -> DataFrame:
    """Every ordered pair of different ids at distance ≤ threshold: (src, dst, d)."""
    cs = max(threshold, 1e-6)
    pairs = _block_pairs(points, points, cs).where(F.col("d") <= F.lit(threshold))
    return pairs.select(F.col("id").alias("src"), "dst", "d")


def nearest_positive_distance(spark: SparkSession, points: DataFrame, name: str = "nearest") -> DataFrame:
    """Per distinct coordinate, the distance to the nearest other coordinate: (x, y, d)."""
    coords = points.select("x", "y").distinct().withColumn("id", F.xxhash64("x", "y"))
    nn = knn_edges(spark, coords.select("id", "x", "y"), 1, name=name)
    return nn.select(F.col("src").alias("id"), "d").join(coords, "id").select("x", "y", "d")
