"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the one before
kept, as a table that was written and read again, so that a lost executor repeats
one step at most; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.decontamination import without_items
from terrastat.llm.jaccard_join import without_near_duplicates
from terrastat.llm.language_id import fit_on_training_folds, identify_languages
from terrastat.llm.packing import pack_documents, word_vocabulary
from terrastat.llm.pii import mask_personal_data
from terrastat.session import materialize
from terrastat.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without letters, or far from every known language, go."""
    found = identify_languages(docs, fit_on_training_folds(docs))
    return found.where(~F.col("rejected")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents the one with the smallest id stays."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return without_items(docs, read_table(spark, folder, "benchmark"))


def mask_persons(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data is masked; the number of characters follows the text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal size, with the place of every document in them."""
    return pack_documents(spark, docs, word_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("personal data", mask_persons),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
