"""Similarity join of documents on word shingles by parity sketches.

A document is the set of its five-word shingles (with fewer words, the whole
sequence). Two link when their Jaccard similarity is at least ``least``, so that
their symmetric difference has at most d elements for sets of a size band.

A parity sketch deals the hashes of a set to k cells by their leading bits and keeps
of each cell the XOR of its hashes. A differing element changes one cell, so the
number of differing cells is a lower bound of the symmetric difference, and all but
d of a set's filled cells must be equal in a linked one (pigeonhole). Documents that
share a cell's value are candidates, and no others need be looked at. Sets of more
than ``SAMPLED`` shingles are compared by the first cells only, which hold about that
many of their shingles. Each of a set's filled cells is equal in a linked one with a
chance of ``EQUAL`` or more, which bounds from below how many are equal, but for a
chance of one in a million.

A set that must share s cell values with a linked one still shares m of them when
each set leaves out its s - m most frequent values. So the cells that only hold a
passage which many documents have are left out, and such documents do not meet.
Of the candidates, those whose parity bits differ in more places than linked sets may
are dropped; the others are verified on the exact sets.

Equal sets are one class with one representative. Within a cell value the first
representative is compared with the others, and what that links becomes one
component; only pairs that are still apart are compared one by one, by the cells of
their whole sketches, of which far more can be left out. So a large group of near
copies, or of documents around one passage, costs its size, not its square.

Defined results: a document without words has an empty set, is linked with nothing
and is its own component. Repeated rows share a set. Rows without an id have none
in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.components import connected_components
from ..session import materialize
from ..sources.tables import read_table
from .common import free_name, prepare_workers
from .words import chain, mix, slices, word_hashes

SHINGLE = 5
SAMPLED = 48
CELLS_EACH = 8  # cells per shingle, so that few shingles meet in a cell
EQUAL = 0.73  # at a similarity of 0.75, less the cells that also hold a differing shingle
SHARED_CELLS = 3  # what candidates must have in common


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in slices(column):
        hashes, first = word_hashes(data, offsets)
        runs = chain(hashes, SHINGLE)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(runs[a:b - SHINGLE + 1])
            else:
                yield chain(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def size_band(n: int, least: float) -> int:
    """Bands grow by 1 / least, so that linked sets lie in the same band or in neighbouring ones."""
    return int(np.floor(np.log(n) / -np.log(least) + 1e-9))


def sketch_keys(shingles: np.ndarray, level: int, least: float, whole: bool = False) -> np.ndarray:
    """Keys of the non-empty cells of the parity sketch for pairs whose smaller set lies in band ``level``.

    Of large sets only the first cells are taken, unless the ``whole`` sketch is asked for.
    """
    largest = least ** -(level + 1)  # above every size in the band
    whole = whole or largest <= SAMPLED
    cells = CELLS_EACH * max(SAMPLED, int(largest) + 1)
    cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
    if not whole:
        cell = cell[:np.searchsorted(cell, CELLS_EACH * SAMPLED)]
    if not len(cell):
        return np.zeros(0, np.uint64)
    begin = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    keys = mix(np.bitwise_xor.reduceat(shingles[:len(cell)], begin) + mix(cell[begin]))
    return (keys & ~np.uint64(255)) | np.uint64(2 * min(level, 127) + whole)


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit per cell, the parity of its shingles, in the least power of two of cells that is twice the set's size.

    Halves of a longer sketch XOR to the shorter one, so that sketches of any two sets can be compared.
    """
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def bits_apart(a: bytes, b: bytes) -> int:
    """Cells whose parity differs: never more than the elements that only one of the sets has."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _bits_apart(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([bits_apart(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.int64())


def _sketches(docs: DataFrame, least: float, whole: bool = False) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, keys, bits, band, below, within): the set's size and hashes, its cells in the
    sketches of the size band below its own and of its own, its parity bits, and how many cells each sketch has."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixed, keys, bits, bands = [], [], [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                sums.append(int(s.sum(dtype=np.uint64)))
                bits.append(parity_bits(s))
                mixed.append(int(np.bitwise_xor.reduce(mix(s), initial=0)))
                if len(s):
                    band = size_band(len(s), least)
                    below, within = (sketch_keys(s, x, least, whole) if x >= 0 else np.zeros(0, np.uint64) for x in (band - 1, band))
                    keys.append(np.concatenate([below, within]).view(np.int64))
                    bands.append((band, len(below), len(within)))
                else:
                    keys.append(np.zeros(0, np.int64))
                    bands.append((0, 0, 0))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            values = np.concatenate([*keys, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(mixed, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(bits, pa.binary()),
                 *(pa.array([b[i] for b in bands], pa.int32()) for i in range(3))],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "bits", "band", "below", "within"])

    return docs.mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_a long, set_b long, keys array<long>, bits binary, "
                           "band int, below int, within int")


def _packed_set(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                        assume_unique=True)) for x, y in zip(a, b)], pa.int64())


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs (src, dst) of document ids whose sets are similar enough."""
    bits = classes.select("doc_id", "n_shingles", "bits").dropDuplicates(["doc_id"])
    pairs = (pairs.join(bits.toDF("src", "size", "a"), "src").join(bits.toDF("dst", "size_dst", "b"), "dst")
             .where(arrow_udf(_bits_apart, "long")("a", "b") <= (F.col("size") + F.col("size_dst")) * ((1 - least) / (1 + least)) + 1e-6))
    pairs = materialize(docs.sparkSession, pairs.select("src", "dst"), "candidates")
    used = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    sets = docs.join(used, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = sets.select("doc_id", arrow_udf(_packed_set, "binary")("text").alias("set"))
    both = (pairs.join(sets.withColumnsRenamed({"doc_id": "src", "set": "a"}), "src")
            .join(sets.withColumnsRenamed({"doc_id": "dst", "set": "b"}), "dst"))
    both = both.select("src", "dst", arrow_udf(_common, "long")("a", "b").alias("n"),
                       ((F.length("a") + F.length("b")) / 8).cast("long").alias("total"))
    return both.where(F.col("n") * 100 >= F.lit(round(least * 100)) * (F.col("total") - F.col("n"))).select("src", "dst")


def _sure(key: str, least: float) -> Column:
    """How many cells of a sketch a set shares with every linked one, from the columns of its class."""
    level = F.shiftright(F.col(key).bitwiseAND(F.lit(255)), 1)
    cells = F.when(level == F.col("band"), F.col("within")).otherwise(F.col("below"))
    # a linked set lacks at most 1 - least of the shingles; its own others hardly ever change more than two cells beyond that
    apart = F.least(F.floor(F.col("n_shingles") * ((1 - least) / least) + 1e-6), F.floor(F.col("n_shingles") * (1 - least) + 1e-6) + 2)
    likely = F.floor(cells * EQUAL - F.sqrt(cells) * 2.3)  # the millionth quantile of the binomial distribution
    return F.greatest(F.when(F.col(key) % 2 == 0, likely).otherwise(cells - apart), F.lit(1)).cast("int")


def _telling_cells(classes: DataFrame, least: float) -> DataFrame:
    """(key, doc_id, size, sure): the cell values that several sets have, without each set's most frequent ones."""
    keyed = classes.select(F.explode("keys").alias("key"), "doc_id", "n_shingles", "band", "below", "within")
    keyed = keyed.select("key", "doc_id", F.col("n_shingles").alias("size"), _sure("key", least).alias("sure"))
    often = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = keyed.join(often, "key").groupBy("doc_id", "size", "sure", F.col("key").bitwiseAND(F.lit(255)).alias("sketch")).agg(
        F.sort_array(F.collect_set(F.struct("n", "key"))).alias("cells"))
    kept = F.size("cells") - F.greatest(F.col("sure") - SHARED_CELLS, F.lit(0))
    linkable = F.size("cells") >= F.col("sure")  # the others have too much that no other set has
    return own.where(linkable & (kept > 0)).select(F.explode(F.slice("cells", F.lit(1), kept)).alias("cell"), "doc_id", "size", "sure").select(
        "cell.key", "doc_id", "size", "sure")


def _agreeing(pairs: DataFrame, least: float) -> DataFrame:
    """Candidates once each: sets of similar size that share enough cells of one sketch."""
    similar = F.least("size", "size_dst") >= F.greatest("size", "size_dst") * least - 1e-6
    pairs = pairs.where(similar).groupBy("src", "dst", F.col("key").bitwiseAND(F.lit(255)).alias("sketch")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.greatest("sure", "sure_dst")).alias("sure"))
    return pairs.where(F.col("n") >= F.least("sure", F.lit(SHARED_CELLS))).select("src", "dst").distinct()


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, component) of every linked document."""
    spark = links.sparkSession
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    found = connected_components(spark, nodes, links, name="near")
    return materialize(spark, found.select(F.col("id").alias("doc_id"), "component"), "near")


def _still_apart(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The cells, with each document's component, whose value sets of several components have."""
    labelled = keyed.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = labelled.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return labelled.join(apart.select("key"), "key", "left_semi")


def link_documents(docs: DataFrame, least: float = 0.75, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; the component is its smallest reachable id."""
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = materialize(spark, _sketches(docs, least), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    real = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = materialize(spark, real.groupBy(*same).agg(F.min(F.struct("doc_id", "keys", "bits", "band", "below", "within")).alias("first"))
                          .select(*same, "first.*"), "classes")
    keyed = materialize(spark, _telling_cells(classes, least), "cells")
    first = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "size", "sure")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select("key", F.col("first.doc_id").alias("src"), "first.size", "first.sure")
    others = keyed.withColumnsRenamed({"doc_id": "dst", "size": "size_dst", "sure": "sure_dst"})
    links = materialize(spark, _verified(_agreeing(first.join(others, "key").where("dst <> src"), least), classes, docs, least), "links")
    found = _components(links)

    meeting = materialize(spark, _still_apart(keyed, found).select("doc_id").distinct(), "meeting")
    whole = _sketches(docs.join(meeting, "doc_id", "left_semi"), least, whole=True)
    left = _still_apart(materialize(spark, _telling_cells(materialize(spark, whole, "sketches"), least), "cells"), found)
    left = left.withColumnRenamed("doc_id", "src")
    right = left.withColumnsRenamed({"src": "dst", "size": "size_dst", "sure": "sure_dst", "component": "other"})
    rest = _agreeing(left.join(right, "key").where("component < other"), least)
    more = materialize(spark, _verified(rest, classes, docs, least), "links")
    if more.limit(1).count():
        found = _components(links.unionByName(more))

    member = classes.join(found, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component"))
    return sketched.select("doc_id", *same).join(member, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each component stays, the one with the smallest id; of rows equal in id and text one stays."""
    key, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    name = free_name(docs.columns, "_id")
    found = materialize(docs.sparkSession, link_documents(docs, **options), "components")
    later = found.where("component_id <> doc_id").select("doc_id").distinct().withColumnRenamed("doc_id", name)
    twice = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias(name))
    same = F.col(f"`{key}`").eqNullSafe(F.col(name))
    first = docs.join(later, same, "left_anti")
    return first.join(twice, same, "left_anti").unionByName(first.join(twice, same, "left_semi").dropDuplicates([key, text]))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return link_documents(read_table(spark, folder, "documents"))
