"""Connected components of an undirected graph with the large-star / small-star method.

Kiveris et al. (2014), "Connected Components in MapReduce and Beyond".  Each
round is a few grouped minimums and joins over the edge table; the number of
rounds grows with log²(n), not with the graph's diameter, so long chains of
zones do not need hundreds of passes.  Every round's edges are written out,
which cuts the lineage of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize


def _symmetric(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    s = _symmetric(e)
    m = s.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
    return (s.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = o.groupBy("u").agg(F.min("v").alias("_m"))
    j = o.join(m, "u")
    out = j.where(F.col("v") != F.col("_m")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return out.unionByName(m.select("u", F.col("_m").alias("v"))).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Edge count and two order-free 64-bit hash sums of the edge set."""
    r = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
              F.sum(F.hash("v", "u").cast("decimal(38,0)"))).first()
    return tuple(r)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = 100, name: str = "components") -> DataFrame:
    """(id, component, size): component is the smallest id reachable; isolated nodes are their own."""
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    e = materialize(spark, e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                    f"{name}-0")
    prev = _fingerprint(e)
    for r in range(max_rounds):
        e = materialize(spark, _small_star(_large_star(e)), f"{name}-{r + 1}")
        cur = _fingerprint(e)
        if cur == prev:
            break
        prev = cur
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node points at its root.
    label = e.select(F.greatest("u", "v").alias("id"), F.least("u", "v").alias("root")) \
        .groupBy("id").agg(F.min("root").alias("root"))
    ids = nodes.select(F.col("id")).distinct()
    lab = ids.join(label, "id", "left").withColumn("component", F.coalesce(F.col("root"), F.col("id")))
    sizes = lab.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return lab.join(sizes, "component").select("id", "component", F.col("size").cast("bigint"))
