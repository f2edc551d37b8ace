"""Distributed quantiles against Spark's percentile, which holds each group in memory."""

import random

from pyspark.sql import functions as F

from terrastat.functions.quantiles import pct, summarise


def test_quantiles_equal_percentile(spark):
    rng = random.Random(2)
    values = [None, 0.0, -0.0, 1e-12, -3.5, 7.0, 1e300, 1234.5, 1234.5000001]
    rows = [(g, rng.choice((rng.choice(values), rng.gauss(0, 5), float(rng.randint(-3, 3)))), rng.randint(0, 9))
            for g in (["a"] * 300 + ["b"] * 7 + [None] * 40 + ["c"]) for _ in range(2)] + [("d", None, None)]
    df = spark.createDataFrame(rows, "g string, v double, n int").repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.9, 1.0]
    found = df.transform(summarise, [F.col("g").alias("key")], pct("v", probs).alias("q"), F.count("v").alias("n"),
                         pct("n", 0.5).alias("m"))
    assert found.columns == ["key", "q", "n", "m"]
    expected = df.groupBy(F.col("g").alias("key")).agg(F.percentile("v", F.array(*map(F.lit, probs))), F.count("v"),
                                                       F.percentile("n", F.lit(0.5)))
    assert {str(tuple(r)) for r in found.collect()} == {str(tuple(r)) for r in expected.collect()}
    whole = df.transform(summarise, [], pct("v", 0.3).alias("q"), F.max("n").alias("top")).collect()
    assert [tuple(r) for r in whole] == [tuple(df.agg(F.percentile("v", F.lit(0.3)), F.max("n")).first())]


def test_quantiles_of_no_rows(spark):
    none = spark.createDataFrame([], "g string, v double")
    assert [tuple(r) for r in none.transform(summarise, [], pct("v", 0.5).alias("q")).collect()] == [(None,)]
    assert none.transform(summarise, ["g"], pct("v", 0.5).alias("q")).collect() == []
