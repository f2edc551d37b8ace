"""Exact quantiles beside ordinary aggregates, for groups of any size.

Spark's own ``percentile`` keeps all distinct values of a group in one buffer.  Here values
are first reduced to counts and dealt to narrow ranges that keep their order.  Running totals
of the ranges tell which of them hold the positions asked for, and only the values of those
are put in order.  A task therefore sees the range totals of a group, or the distinct values
of one range, never the values of a whole group.

Quantiles interpolate linearly at position p·(n − 1); nulls do not count.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES = float(1 << 18)  # ranges per factor of e


@dataclass(frozen=True)
class Quantile:
    """A quantile of a column, or an array of several, to be given to ``summarise``."""

    column: str
    p: float | tuple[float, ...]
    name: str = "quantile"

    def alias(self, name: str) -> Quantile:
        return replace(self, name=name)

    @property
    def positions(self) -> tuple[float, ...]:
        return self.p if isinstance(self.p, tuple) else (self.p,)


def pct(column: str, p: float | list[float]) -> Quantile:
    """Exact quantile ``p`` of a column; a list of them gives an array."""
    return Quantile(column, tuple(p) if isinstance(p, (list, tuple)) else p)


def quantile_columns(column: str, probs: dict[str, float]) -> tuple[list[Quantile], list[Column], str]:
    """One array of the named quantiles for ``summarise``, the columns that name its elements, and the array's name."""
    held = f"__q_{column}"
    return [pct(column, list(probs.values())).alias(held)], [F.col(held)[i].alias(n) for i, n in enumerate(probs)], held


def _same(left: list[str], right: list[str]) -> list[Column]:
    return [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)]


def _quantiles(df: DataFrame, keys: list[Column], wanted: list[Quantile]) -> DataFrame:
    """One row per group with a non-null value: _g0, _g1, ... and the quantiles."""
    columns = sorted({q.column for q in wanted})
    groups = [f"_g{i}" for i in range(len(keys))]
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("value"))
                               for i, c in enumerate(columns)]))
    values = df.select(*[k.alias(g) for k, g in zip(keys, groups)], each.alias("_v")).select(*groups, "_v.k", "_v.value")
    values = values.where(F.col("value").isNotNull()).groupBy(*groups, "k", "value").agg(F.count(F.lit(1)).alias("c"))
    values = values.withColumn("range", F.floor(F.signum("value") * F.log1p(F.abs("value")) * _RANGES))

    whole = Window.partitionBy(*groups, "k")
    ranges = values.groupBy(*groups, "k", "range").agg(F.sum("c").alias("held"))
    ranges = ranges.select("*", F.sum("held").over(whole).alias("n"), (F.sum("held").over(
        whole.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("held")).alias("before"))

    def place(p: float) -> Column:
        return F.lit(float(p)) * (F.col("n") - 1)

    asked = F.lit(False)
    for p in sorted({p for q in wanted for p in q.positions}):
        for at in (F.floor(place(p)), F.ceil(place(p))):
            asked = asked | ((at >= F.col("before")) & (at < F.col("before") + F.col("held")))
    keyed = [*groups, "k", "range"]
    chosen = ranges.where(asked).select(*[F.col(c).alias(f"_{c}") for c in keyed], "n", "before")
    inside = Window.partitionBy(*keyed).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ordered = values.join(chosen, _same(keyed, [f"_{c}" for c in keyed])).withColumn(
        "end", F.col("before") + F.sum("c").over(inside))

    def at(k: int, place: Column) -> Column:
        return F.max(F.when((F.col("k") == k) & (place < F.col("end")) & (place >= F.col("end") - F.col("c")), F.col("value")))

    found, out = [], []
    for i, q in enumerate(wanted):
        k, parts = columns.index(q.column), []
        found.append(F.max(F.when(F.col("k") == k, F.col("n"))).alias(f"n{i}"))
        for j, p in enumerate(q.positions):
            low, high = f"low{i}_{j}", f"high{i}_{j}"
            found += [at(k, F.floor(place(p))).alias(low), at(k, F.ceil(place(p))).alias(high)]
            position = F.lit(float(p)) * (F.col(f"n{i}") - 1)
            parts.append(F.when(F.col(low) == F.col(high), F.col(low)).otherwise(
                (F.ceil(position) - position) * F.col(low) + (position - F.floor(position)) * F.col(high)))
        out.append((F.when(F.col(f"n{i}") > 0, F.array(*parts)) if isinstance(q.p, tuple) else parts[0]).alias(q.name))
    return ordered.groupBy(*groups).agg(*found).select(*groups, *out)


def summarise(df: DataFrame, by: list[str | Column], *items: Column | Quantile) -> DataFrame:
    """``df.groupBy(*by).agg(*items)`` where items may be quantiles; made for ``df.transform(summarise, by, ...)``."""
    plain = [x for x in items if not isinstance(x, Quantile)]
    wanted = [x for x in items if isinstance(x, Quantile)]
    base = df.groupBy(*by).agg(*(plain or [F.count(F.lit(1)).alias("_rows")]))
    if not wanted:
        return base
    names = base.columns[:len(by)]
    keys = [F.col(k) if isinstance(k, str) else k for k in by] or [F.lit(0)]
    if not by:
        base, names = base.withColumn("_all", F.lit(0)), ["_all"]
    found = _quantiles(df, keys, wanted)
    joined = base.join(found, _same(names, found.columns[:len(names)]), "left")
    order = iter(base.columns[len(by):])
    return joined.select(*(names if by else []), *[x.name if isinstance(x, Quantile) else next(order) for x in items])
