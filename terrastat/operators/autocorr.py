"""Global and local Moran statistics over node values and an edge table.

Every sum that grows with the data (z'Wz, z'z, S0, S1, S2) is a join of the
edge table with the centred node values followed by an aggregate; the
results are single-row DataFrames, so nothing but scalars reaches the
driver.  ``by`` columns let one job test many variables, graphs or scenarios.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import normal_two_sided_p


def centred(values: DataFrame, by: list[str], id_col: str, value_col: str) -> DataFrame:
    """(by, id, z) with z = v − mean(v) per group, plus n and z'z."""
    v = values.select(*by, F.col(id_col).alias("id"), F.col(value_col).alias("v"))
    stats = v.groupBy(*by).agg(F.avg("v").alias("_mean"), F.count(F.lit(1)).alias("n"))
    z = v.join(stats, by) if by else v.crossJoin(stats)
    return z.select(*by, "id", (F.col("v") - F.col("_mean")).alias("z"), "n")


def moran_global(values: DataFrame, edges: DataFrame, id_col: str = "id", value_col: str = "v",
                 by: list[str] | None = None, s0: str = "sum", with_variance: bool = True) -> DataFrame:
    """Moran's I per group.

    ``edges`` holds (by..., src, dst, weight) among the ids of ``values``.
    ``s0="sum"`` uses the true weight sum; ``s0="n"`` uses n (a row-standardised
    W without islands).  Columns: by..., n, links, s0, moran_i, expected_i and,
    with variance, var_norm, z_norm, p_norm.  Null statistics when n < 3,
    z'z = 0 or S0 = 0.
    """
    by = by or []
    z = centred(values, by, id_col, value_col)
    zz = z.groupBy(*by).agg(F.first("n").alias("n"), F.sum(F.col("z") * F.col("z")).alias("zz"))
    zs = z.select(*by, F.col("id").alias("src"), F.col("z").alias("zs"))
    zd = z.select(*by, F.col("id").alias("dst"), F.col("z").alias("zd"))
    e = edges.join(zs, by + ["src"]).join(zd, by + ["dst"])
    cross = e.groupBy(*by).agg(F.sum(F.col("weight") * F.col("zs") * F.col("zd")).alias("zwz"),
                               F.sum("weight").alias("s0w"),
                               F.count_if(F.col("weight") != 0).alias("links"))
    out = zz.join(cross, by, "left") if by else zz.crossJoin(cross)
    n = F.col("n").cast("double")
    s0c = F.col("s0w") if s0 == "sum" else n
    ok = (F.col("n") >= 3) & (F.col("zz") > 0) & (F.coalesce(F.col("s0w"), F.lit(0.0)) > 0)
    out = out.select(
        *by, "n", F.coalesce(F.col("links"), F.lit(0)).alias("links"),
        F.when(ok, s0c).alias("s0"),
        F.when(ok, n / s0c * F.col("zwz") / F.col("zz")).alias("moran_i"),
        F.when(F.col("n") >= 3, F.lit(-1.0) / (n - 1)).alias("expected_i"),
        F.col("zz"))
    if not with_variance:
        return out.drop("zz")
    sums = weight_moments(edges, by)
    out = out.join(sums, by, "left") if by else out.crossJoin(sums)
    nn = F.col("n").cast("double")
    e_i = F.col("expected_i")
    s0v = F.col("s0")
    var = ((nn * nn * F.col("s1") - nn * F.col("s2") + 3 * s0v * s0v)
           / ((nn * nn - 1) * s0v * s0v) - e_i * e_i)
    out = out.withColumn("var_norm", F.when(F.col("moran_i").isNotNull(), var))
    out = out.withColumn("z_norm", F.when(F.col("var_norm") > 0,
                                          (F.col("moran_i") - e_i) / F.sqrt("var_norm")))
    out = out.withColumn("p_norm", normal_two_sided_p(F.col("z_norm")))
    return out.drop("zz", "s1", "s2")


def moran_shared(values: DataFrame, edges: DataFrame, by: list[str], id_col: str = "id", value_col: str = "v") -> DataFrame:
    """(by..., n, moran_i): Moran's I with S0 = n for few groups of values on one graph.

    The same as :func:`moran_global` with the graph repeated for every group, but each link is joined once.
    """
    spark, z = values.sparkSession, centred(values, by, id_col, value_col)
    groups = z.groupBy(*by).agg(F.first("n").alias("n"), F.sum(F.col("z") * F.col("z")).alias("zz")).collect()
    schema = [*[values.schema[c] for c in by], T.StructField("n", T.LongType()), T.StructField("moran_i", T.DoubleType())]
    if not groups:
        return spark.createDataFrame([], T.StructType(schema))

    def member(g) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(g[c])) for c in by], F.lit(True))

    # Values of a repeated id are added up, as each of them meets every neighbour.
    wide = z.groupBy("id").agg(*[F.sum(F.when(member(g), F.col("z"))).alias(f"z{i}") for i, g in enumerate(groups)])
    ends = [wide.select(F.col("id").alias(end), *[F.col(f"z{i}").alias(f"{end}{i}") for i in range(len(groups))]) for end in ("src", "dst")]
    products = [F.col(f"src{i}") * F.col(f"dst{i}") for i in range(len(groups))]
    found = edges.join(ends[0], "src").join(ends[1], "dst").agg(
        *[F.sum(F.col("weight") * p).alias(f"zwz{i}") for i, p in enumerate(products)],
        *[F.sum(F.when(p.isNotNull(), F.col("weight"))).alias(f"w{i}") for i, p in enumerate(products)]).first()
    return spark.createDataFrame([(*[g[c] for c in by], g["n"], found[f"zwz{i}"] / g["zz"] if g["n"] >= 3 and g["zz"] and found[f"w{i}"] else None)
                                  for i, g in enumerate(groups)], T.StructType(schema))


def weight_moments(edges: DataFrame, by: list[str]) -> DataFrame:
    """S1 = ½Σ(w_ij + w_ji)², S2 = Σ_i (row_i + col_i)², per group."""
    rev = edges.select(*by, F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("weight").alias("rw"))
    both = edges.join(rev, by + ["src", "dst"], "full_outer")
    s1 = both.groupBy(*by).agg(
        (F.sum(F.pow(F.coalesce(F.col("weight"), F.lit(0.0)) + F.coalesce(F.col("rw"), F.lit(0.0)), 2)) / 2)
        .alias("s1"))
    rows = edges.groupBy(*by, F.col("src").alias("id")).agg(F.sum("weight").alias("r"))
    cols = edges.groupBy(*by, F.col("dst").alias("id")).agg(F.sum("weight").alias("c"))
    rc = rows.join(cols, by + ["id"], "full_outer")
    s2 = rc.groupBy(*by).agg(
        F.sum(F.pow(F.coalesce(F.col("r"), F.lit(0.0)) + F.coalesce(F.col("c"), F.lit(0.0)), 2)).alias("s2"))
    return s1.join(s2, by, "full_outer") if by else s1.crossJoin(s2)


def lagged_values(values: DataFrame, edges: DataFrame, id_col: str, value_col: str,
                  by: list[str] | None = None) -> DataFrame:
    """(by, id, v, lag, degree) with lag = Σ w·v (0 and degree 0 on islands)."""
    by = by or []
    v = values.select(*by, F.col(id_col).alias("id"), F.col(value_col).alias("v"))
    vd = v.select(*by, F.col("id").alias("dst"), F.col("v").alias("vd"))
    lag = (edges.join(vd, by + ["dst"]).groupBy(*by, F.col("src").alias("id"))
           .agg(F.sum(F.col("weight") * F.col("vd")).alias("lag"), F.count(F.lit(1)).alias("degree")))
    return (v.join(lag, by + ["id"], "left")
            .fillna(0.0, subset=["lag"]).fillna(0, subset=["degree"]))
