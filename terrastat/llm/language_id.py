"""Language identification by the nearest of several centroids per language.

A text becomes the TF-IDF vector of its letter n-grams (one to three letters,
words bounded by a blank), hashed to a fixed number of cells and normalised.
Each language is a few centroids from spherical k-means, so that a language with
several kinds of text (prose, tables, capitals) has one near each of them. The
language of the most similar centroid wins. A text that is much farther from
every centroid than any training text of its length is marked as rejected.

Defined results: a null, empty or letterless text has language ``und``, score 0
and is rejected. Ties go to the language that comes first in the alphabet. The
same text always gets the same answer; extra columns stay as they are, and
columns named like a result are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..sources.tables import read_table
from .common import fold, prepare_workers, with_struct

CELLS = 1 << 13
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Centroids (rows), their languages, IDF per cell, and the least similarity to accept by length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, int]:
    """Counts of the hashed letter n-grams of a text, and its number of letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    known = _letters()[codes]
    letters = int(np.count_nonzero(known))
    x = np.where(known, codes, 0)
    x = np.concatenate([[0], x[(x != 0) | np.concatenate([[True], x[:-1] != 0])], [0]]).astype(np.uint64)
    pair = x[:-1] * np.uint64(0x9E3779B1) + x[1:]
    triple = pair[:-1] * np.uint64(0x85EBCA77) + x[2:]
    grams = np.concatenate([x[1:-1], pair, triple]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((grams >> np.uint64(51)).astype(np.int64), minlength=CELLS), letters


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts.astype(np.float32)) * idf
    return v / max(float(np.linalg.norm(v)), 1e-12)


def _length_class(letters: int) -> int:
    return min(int(letters).bit_length(), 20)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are mutually distant vectors."""
    chosen = [int(np.argmax(vectors @ vectors.mean(0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen].copy()
    for _ in range(rounds):
        label = np.argmax(vectors @ centres.T, axis=1)
        for i in range(len(centres)):
            if np.any(label == i):
                mean = vectors[label == i].mean(0)
                centres[i] = mean / max(float(np.linalg.norm(mean)), 1e-12)
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 800,
                  centroids: int = 4) -> LanguageModel:
    """Fit the centroids on at most ``per_language`` different labelled texts of each language.

    These are the texts with the smallest hashes, so they do not depend on how the
    table is partitioned, and copies count once. Rows without text or label do not count.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("hash"))
    known = {r["lang"]: r["n"] for r in rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not known:
        return LanguageModel([], np.zeros((0, CELLS), np.float32), np.ones(CELLS, np.float32), np.zeros(21))
    # Hashes are spread evenly: the smallest ones lie below twice their share, and only those are ranked.
    share = F.create_map(*[F.lit(x) for k, n in known.items() for x in (k, min(1.0, (2 * per_language + 50) / n))])
    picked = rows.where(F.col("hash") <= share[F.col("lang")] * float(1 << 63)).dropDuplicates(["lang", "hash"])
    picked = picked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    picked = picked.where(F.col("rank") <= per_language)
    sample = [(r["lang"], *ngram_counts(r["text"])) for r in picked.orderBy("hash", "lang").toLocalIterator()]
    sample = [x for x in sample if x[2]]
    seen = np.zeros(CELLS)
    for _, counts, _ in sample:
        seen += counts > 0
    idf = np.log((1 + len(sample)) / (1 + seen)).astype(np.float32) + np.float32(0.05)
    names, centres, least = [], [], np.full(21, np.inf)
    for name in sorted({x[0] for x in sample}):
        vectors = np.stack([_vector(c, idf) for lang_, c, _ in sample if lang_ == name])
        own = _cluster(vectors, centroids)
        names += [name] * len(own)
        centres.append(own)
        for similarity, letters in zip((vectors @ own.T).max(1), [n for lang_, _, n in sample if lang_ == name]):
            least[_length_class(letters)] = min(least[_length_class(letters)], similarity)
    near = np.minimum(least, np.minimum(np.append(least[1:], np.inf), np.append(np.inf, least[:-1])))
    near = np.minimum.accumulate(near[::-1])[::-1]  # a short text may be as far off as any longer one
    return LanguageModel(names, np.concatenate(centres), idf, np.where(np.isinf(near), 0, near))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       tolerance: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to each document.

    A text is rejected if its best similarity is below ``tolerance`` times the
    least that any training text of about its length or more had.
    """
    prepare_workers(docs.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for value in texts:
            counts, letters = ngram_counts(value.as_py() or "")
            if not letters or not model.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                rejected.append(True)
                continue
            similarity = model.centroids @ _vector(counts, model.idf)
            best = int(np.argmax(similarity))
            score = min(1.0, max(0.0, float(similarity[best])))
            names.append(model.languages[best])
            scores.append(score)
            rejected.append(score < tolerance * model.least[_length_class(letters)])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(rejected, pa.bool_())], ["lang_pred", "score", "rejected"])

    found = arrow_udf(predict, "lang_pred string, score double, rejected boolean")
    return with_struct(docs, found(F.col(text)), ["lang_pred", "score", "rejected"])


def fit_on_training_folds(docs: DataFrame) -> LanguageModel:
    """Learn from the labelled documents outside the held-out fold 0."""
    return fit_languages(docs.where(fold("doc_id") != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; fold 0 is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_on_training_folds(docs))
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "rejected")
