"""How much a zone's mean price inflates the measured accuracy of a price model.

The mean log price of a listing's zone is a strong feature, but where held-out listings take
part in it, their own prices reach the model. The same folds are predicted without the mean,
with the mean of all listings, and with a mean of training listings only; the gap between the
last two is the leak.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ridge as R
from ..operators.split_fits import fit_splits
from ..session import materialize
from . import features as FT

FOLDS = 3
FEWEST = 20
VARIANTS = ("none", "leaky", "fold_safe")


def with_zone_means(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add the zone's mean target over all rows (``mean_all``) and over the rows outside each fold (``mean_0``, ...).

    A zone without rows outside a fold gets the mean of all rows outside it.
    """
    def sums(f: int | None) -> tuple:
        used = F.lit(True) if f is None else F.col("fold") != f
        return F.sum(F.when(used, F.col("target"))), F.count_if(used)

    names = {"mean_all": None} | {f"mean_{f}": f for f in range(folds)}
    overall = rows.agg(*[F.try_divide(*sums(f)).alias(name) for name, f in names.items()]).first()
    zones = rows.groupBy(F.col("zone_id").alias("_zone")).agg(
        *[F.coalesce(F.try_divide(*sums(f)), F.lit(overall[name]), F.lit(0.0)).alias(name) for name, f in names.items()])
    return rows.join(zones, F.col("zone_id").eqNullSafe(F.col("_zone"))).drop("_zone")


def leakage_of(spark: SparkSession, rows: DataFrame, numeric: list[str], categorical: list[str], folds: int = FOLDS) -> DataFrame:
    """Held-out metrics per variant and fold; ``rows`` has zone_id, fold, target and the features."""
    rows = materialize(spark, with_zone_means(rows, folds), "target-leakage")
    sizes = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = {f: sum(sizes.values()) - sizes.get(f, 0) for f in range(folds)}
    every = list(range(folds))
    runs = [("none", every, []), ("leaky", every, ["mean_all"])] + [("fold_safe", [f], [f"mean_{f}"]) for f in every]
    held = []
    for variant, own, added in runs:
        split = rows.withColumn("train", F.array(*[F.col("fold") != f for f in own]))
        wide, fits = fit_splits(split, len(own), numeric + added, categorical, "target")
        for s, f in enumerate(own):
            if fits[s] is not None and train[f] >= FEWEST:
                held.append(wide.where(F.col("fold") == f).select(
                    F.lit(variant).alias("variant"), "fold", "target", F.col(f"p{s}").alias("pred")))
    found = {(r["variant"], r["fold"]): r for r in R.metrics(
        reduce(DataFrame.unionByName, held), F.col("pred"), "target", by=["variant", "fold"]).collect()} if held else {}
    out = []
    for variant in VARIANTS:
        for f in every:
            m = found.get((variant, f))
            out.append((variant, f, train[f], sizes.get(f, 0), *((m["rmse"], m["mae"], m["r2"]) if m else (None, None, None))))
    return spark.createDataFrame(out, "variant string, fold int, n_train long, n_test long, rmse double, mae double, r2 double")


def target_mean_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy without a zone mean, with a leaking one and with one of training listings only."""
    table = FT.feature_table(spark, folder, "target-leakage-features")
    rows = table.withColumn("target", F.col("log_price")).withColumn("fold", F.pmod("fid", F.lit(FOLDS)).cast("int"))
    return leakage_of(spark, rows, FT.NUMERIC, FT.CATEGORICAL)
