"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package, and send whole texts to the workers in batches of 1,000 rows unless the session says otherwise."""
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS) == "10000":  # Spark's own default, meant for narrow rows
        spark.conf.set(_BATCH_ROWS, "1000")


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds`` (a null id counts as an empty text)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % folds


def count_of_kind(spans: str, rank: int) -> Column:
    """How many spans of a column of spans have this rank."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def with_struct(df: DataFrame, value: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct as columns; columns of the same names are replaced."""
    held = "_" + "_".join(fields)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in {f.lower() for f in fields}]
    wide = df.select("*", value.alias(held))
    return wide.select(*kept, *[F.col(held)[f].alias(f) for f in fields])


def free_name(columns: list[str], name: str) -> str:
    """The name, with as many underscores before it as it takes to clash with no column."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
