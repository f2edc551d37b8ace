"""Packing token sequences by exact-complement hashing.

Documents become token ids with an end token; only those longer than a sequence
are cut. What is to be packed is then a histogram of lengths, of at most as many
entries as a sequence has tokens, however large the corpus is. The plan is made
on that histogram: single, pair and triple sums of the lengths that are still
available are looked up for combinations that fill a sequence exactly, each used
as often as the counts allow; what remains goes to the open sequence with the
least room that suffices (best fit, longest first). Spark numbers the pieces
within each length, and the number picks the place in the plan.

Defined results: a null text is an empty one, which is one end token. Equal rows
are packed like any others. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from ..session import materialize
from ..sources.tables import read_table
from .common import prepare_workers, with_struct
from .tokens import SLICE_BYTES, TextEncoder
from .words import slices


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document, cut only where it exceeds ``size`` tokens."""
    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition, "words")
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1), SLICE_BYTES):
                ids, first = encoder.encode(data, offsets)
                row, piece, start, length, crc = [], [], [], [], []
                for i in range(hi - lo):
                    own = np.append(ids[first[i]:first[i + 1]], np.uint32(end_id)).astype("<u4")
                    for k, s in enumerate(range(0, len(own), size)):
                        part = own[s:s + size]
                        row.append(lo + i)
                        piece.append(k)
                        start.append(s)
                        length.append(len(part))
                        crc.append(zlib.crc32(part.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, schema)


def _complements(counts: np.ndarray, size: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Combinations of two, three and four lengths that sum to ``size``, with how often each is used."""

    def use(*lengths: int) -> Iterator[tuple[tuple[int, ...], int]]:
        distinct = {x: lengths.count(x) for x in lengths}
        times = int(min(counts[x] // k for x, k in distinct.items()))
        if times:
            for x, k in distinct.items():
                counts[x] -= times * k
            yield lengths, times

    for x in range(size - 1, (size - 1) // 2, -1):
        yield from use(x, size - x)
    for x in range(size - 2, 0, -1):
        rest = size - x
        while counts[x]:
            a = np.arange(1, rest // 2 + 1)
            fits = a[(counts[a] > 0) & (counts[rest - a] > 0)]
            found = next((got for y in fits[::-1].tolist() if (got := list(use(x, int(rest - y), y)))), None)
            if not found:
                break
            yield from found

    def pair_sums() -> np.ndarray:
        have = (counts > 0).astype(np.float32)
        width = 1 << int(2 * len(have)).bit_length()
        spectrum = np.fft.rfft(have, width)
        return np.fft.irfft(spectrum * spectrum, width)[:size + 1] > 0.5

    sums = pair_sums()
    for x in range(size - 3, 0, -1):
        while counts[x]:
            rest = size - x
            a = np.arange(1, rest - 1)
            found = None
            for y in a[(counts[a] > 0) & sums[rest - a]][::-1].tolist():
                b = np.arange(1, (rest - y) // 2 + 1)
                for z in b[(counts[b] > 0) & (counts[rest - y - b] > 0)][::-1].tolist():
                    if found := list(use(x, y, int(rest - y - z), z)):
                        break
                if found:
                    break
            if not found:
                break
            yield from found
            sums = pair_sums()


def _best_fit(counts: np.ndarray, size: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Place the remaining lengths, longest first, where the least room that suffices is left."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for x in range(size, 0, -1):
        left = int(counts[x])
        while left:
            room = min((r for r in open_ if r >= x), default=None)
            if room is None:
                fill = size // x  # new sequences, each with as many of this length as it holds
                times, over = divmod(left, fill)
                for lengths, n in (((x,) * fill, times), ((x,) * over, 1)):
                    if n and lengths:
                        open_.setdefault(size - x * len(lengths), []).append((lengths, n))
                break
            lengths, n = open_[room].pop()
            used = min(n, left)
            if used < n:
                open_[room].append((lengths, n - used))
            if not open_[room]:
                del open_[room]
            open_.setdefault(room - x, []).append(((*lengths, x), used))
            left -= used
        counts[x] = 0
    for groups in open_.values():
        yield from groups


def plan_sequences(histogram: dict[int, int], size: int = 2048) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that share a sequence, and how many sequences each fills."""
    counts = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = [((size,), int(counts[size]))] if counts[size] else []
    counts[size] = 0
    plan += _complements(counts, size)
    return plan + list(_best_fit(counts, size))


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """(length, first number, first sequence, offset) of each run of pieces, ordered by length and number."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for x in lengths:
            rows.append((x, used.get(x, 0), sequence, offset))
            used[x] = used.get(x, 0) + times
            offset += x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_sequences(spark: SparkSession, pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``size``.

    Pieces are numbered within (length, salt), and the salts' counts shift the
    numbers, so that a length that most pieces share is no single task.
    """
    prepare_workers(spark)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(spark, pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                                                  F.lit(salts))), "pieces")
    groups = pieces.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_sequences(histogram, size))
    keys = places[:, 0] * (1 << 44) + places[:, 1]

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(False), numbers.to_numpy(False)
        at = np.searchsorted(keys, length * (1 << 44) + number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(places[at, 2] + number - places[at, 1]), pa.array(places[at, 3])],
                                          ["sequence_id", "offset"])

    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("_k", F.row_number().over(own)).join(groups, ["length", "_salt"])
    numbered = numbered.withColumn("_number", (F.col("_before") + F.col("_k") - 1).cast("long"))
    found = arrow_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("_number"))
    return with_struct(numbered, found, ["sequence_id", "offset"]).drop("_salt", "_k", "_n", "_before", "_number")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    packed = pack_sequences(spark, token_pieces(docs, tokenizer_file, size), size)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def word_vocabulary() -> str:
    """The public word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents").select("doc_id", "text"), word_vocabulary())
