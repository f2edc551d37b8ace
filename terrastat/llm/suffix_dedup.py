"""Removal of repeated passages by a distributed merge sort of suffixes.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Every such string has an anchor: the one of its
``CORE``-byte substrings with the least hash. Equal strings have equal anchors, so
only suffixes that begin at anchors need sorting, about one in fourteen.

1. Each task sends the distinct hashes of its anchors; those of two documents are
   kept as sorted arrays below the shared checkpoint folder, which workers map into
   memory. All other anchors belong to unique text.
2. The suffixes at the remaining anchors are sorted in each task and sent as
   front-coded runs (length of the prefix shared with the one before, and the rest).
3. Each shard merges its runs with a loser tree. The tree keeps for every run the
   length of the prefix that its head shares with the last winner, so that only
   bytes behind it are compared, and a suffix equal to the last winner needs no
   comparison at all.
4. In the merged order, suffixes with a common prefix are neighbours. For every place
   of the anchor inside a string, those that also agree before the anchor are one
   string, and its smallest document keeps it.

The shared folder must be mounted as a file system on the workers.

Defined results: a null text is an empty one. Rows with equal ids do not remove each
other's text. Rows without an id are taken to come after all others. Texts shorter
than ``LENGTH`` bytes are never touched.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .common import prepare_workers, with_struct
from .words import prefix_hashes, slices, stretch_hashes

LENGTH = 50
CORE = 24
_SIDE = LENGTH - CORE  # bytes that a string can have before or behind its anchor
_HELD = 400_000
_SHARD_BYTES = 1 << 21  # text per shard, so that the memory of a merge does not grow with the corpus


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The best of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:-(width - span)], values[width - span:]) if width > span else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors in a slice, and their hashes. Strings never reach from one text into the next."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begin = np.arange(len(data) - CORE + 1)
    hashes = stretch_hashes(prefix_hashes(data, fold_case=False), begin, begin + CORE)
    least = _sliding(np.minimum, hashes, _SIDE + 1)
    for end in offsets[1:-1].tolist():
        least[max(0, end - LENGTH + 1):end] = 0
    none = np.zeros(_SIDE, np.uint64)
    at = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([none, least, none]), _SIDE + 1))
    return at, hashes[at]


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _within(hashes: np.ndarray, shards: int) -> np.ndarray:
    """32 bits that tell hashes of one shard apart."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)).astype(np.uint32) ^ hashes.astype(np.uint32)


def _run_edges(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shards that occur in a sorted column, and where the rows of each begin (one more entry than shards)."""
    used, begin = np.unique(shard, return_index=True)
    return used, np.append(begin, len(shard))


def _binaries(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for the rows between each two edges."""
    values = np.ascontiguousarray(values)
    width = values.itemsize * int(np.prod(values.shape[1:]))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * width).astype(np.int32)), pa.py_buffer(values)])


def _anchor_sets(docs: DataFrame, shards: int) -> DataFrame:
    """(shard, once, often): hashes of a task's anchors, by whether they lie in one of its texts or in several."""

    def sets(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, doc = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(hashes, kind="stable")
        hashes, doc = hashes[order], doc[order]
        begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        often = np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin)
        hashes = hashes[begin]
        used, edges = _run_edges(_shard(hashes, shards))
        keys = _within(hashes, shards)
        several = np.concatenate([[0], np.cumsum(often)])[edges]
        yield pa.RecordBatch.from_pydict({"shard": pa.array(used, pa.int32()), "once": _binaries(keys[~often], edges - several),
                                          "often": _binaries(keys[often], several)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, row = [], 0, 0
        for batch in batches:
            for lo, _, data, offsets in slices(batch.column(0)):
                at, hashes = anchors(data, offsets)
                held.append((hashes, row + lo + np.searchsorted(offsets, at, "right")))
                n += len(at)
                if n > _HELD:
                    yield from sets(held)
                    held, n = [], 0
            row += batch.num_rows
        if n:
            yield from sets(held)

    return docs.select("text").mapInArrow(run, "shard int, once binary, often binary")


def _save_repeated(folder: str, table: pa.Table) -> pa.Table:
    """Keep the hashes that several texts have, as one sorted array; a repeated task replaces its file in one step."""
    once, often = ([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column(c)] for c in ("once", "often"))
    keys, n = np.unique(np.concatenate(once), return_counts=True)
    mixed = np.concatenate(often)
    keys = np.union1d(keys[n > 1], mixed)
    path = os.path.join(folder, f"{table.column('shard')[0].as_py():06d}.npy")
    os.makedirs(folder, exist_ok=True)
    with open(f"{path}.{os.getpid()}", "wb") as f:
        np.save(f, keys)
    os.replace(f"{path}.{os.getpid()}", path)
    return pa.table({"n": pa.array([len(keys)], pa.int64())})


@cache
def _repeated(folder: str, shard: int) -> np.ndarray:
    path = os.path.join(folder, f"{shard:06d}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint32)


def _is_repeated(folder: str, hashes: np.ndarray, shards: int) -> np.ndarray:
    shard, keys = _shard(hashes, shards), _within(hashes, shards)
    out, order = np.zeros(len(hashes), bool), np.lexsort((keys, shard))
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        have, own = _repeated(folder, i), order[bounds[i]:bounds[i + 1]]
        if len(have):
            out[own] = have[np.minimum(np.searchsorted(have, keys[own]), len(have) - 1)] == keys[own]
    return out


def shared_prefixes(suffixes: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before; 0 for the first."""
    same = suffixes[1:] == suffixes[:-1]
    return np.concatenate([[0], np.where(same.all(1), suffixes.shape[1], same.argmin(1))]).astype(np.uint8)


def front_coded(suffixes: np.ndarray, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Shared prefix lengths of sorted rows, and what follows them. A new run may begin at some rows."""
    shared = shared_prefixes(suffixes)
    if begins is not None:
        shared[begins] = 0
    return shared, suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]]


def front_decoded(shared: np.ndarray, rest: np.ndarray, width: int = LENGTH) -> np.ndarray:
    """The rows of a front-coded run, or of several, one after another."""
    own = np.arange(width) >= shared[:, None]
    out = np.zeros((len(shared), width), np.uint8)
    out[own] = rest
    rows = np.arange(len(shared))
    for k in range(width):
        out[:, k] = out[np.maximum.accumulate(np.where(own[:, k], rows, 0)), k]
    return out


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], width: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of (shared prefix lengths, rows): the order of all rows put one after another, and their
    shared prefix lengths in that order."""
    bits, total = 8 * width, sum(len(s) for s, _ in runs)
    first = np.cumsum([0, *(len(s) for s, _ in runs)]).tolist()
    raw, shared = [r.tobytes() for _, r in runs], [s.tolist() for s, _ in runs]
    k = 1 << max(0, len(runs) - 1).bit_length()
    place, head, common = [0] * k, [1 << (bits + 1)] * k, [0] * k  # an ended run has a head above all suffixes
    for r, text in enumerate(raw):
        if text:
            head[r] = int.from_bytes(text[:width])
    ended, loser = 1 << bits, [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. Both know what they share with the last winner; the loser learns what it shares with this one."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        x, y = head[a], head[b]
        if x > y:
            a, b = b, a
        common[b] = 0 if y >= ended or x >= ended else (bits - (x ^ y).bit_length()) >> 3
        return a, b

    def build(node: int) -> int:
        if node >= k:
            return node - k
        winner, loser[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    order, prefixes = [0] * total, [0] * total
    winner = build(1) if k > 1 else 0
    for i in range(total):
        at = place[winner]
        order[i], prefixes[i] = first[winner] + at, common[winner]
        at += 1
        place[winner] = at
        own = shared[winner]
        if at == len(own):
            head[winner], common[winner] = 1 << (bits + 1), -1
        elif own[at] == width:  # equal to the winner: it wins again, and no one else need be asked
            common[winner] = width
            continue
        else:
            head[winner], common[winner] = int.from_bytes(raw[winner][at * width:(at + 1) * width]), own[at]
        node = (winner + k) >> 1
        while node:
            winner, loser[node] = play(winner, loser[node])
            node >>= 1
    return np.array(order, np.int64), np.array(prefixes, np.int64)


_RUN = {"shared": np.uint8, "rest": np.uint8, "before": np.uint8, "room": np.uint8, "doc": np.int64, "row": np.int64,
        "place": np.int32}


def _suffix_runs(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """(shard, ...): each task's suffixes at repeated anchors as sorted front-coded runs, with what stands before them."""

    def runs(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        shard, around, room, doc, row, place = (np.concatenate(x) for x in zip(*held))
        behind = np.ascontiguousarray(around[:, _SIDE:])
        # the eight-byte words of the suffixes sort as their bytes do
        padded = np.zeros((len(behind), 56), np.uint8)
        padded[:, :LENGTH] = behind
        columns = padded.view(">u8").astype(np.uint64)
        order = np.lexsort((*columns.T[::-1], shard))
        used, edges = _run_edges(shard[order])
        shared, rest = front_coded(behind[order], edges[:-1])
        told = np.concatenate([[0], np.cumsum(LENGTH - shared.astype(np.int64))])[edges]
        values = shared, rest, around[order, :_SIDE], room[order], doc[order], row[order], place[order]
        yield pa.RecordBatch.from_pydict({"shard": pa.array(used, pa.int32()),
                                          **{c: _binaries(v.astype(t), told if c == "rest" else edges)
                                             for (c, t), v in zip(_RUN.items(), values)}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, rows = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for lo, _, data, offsets in slices(batch.column(2)):
                at, hashes = anchors(data, offsets)
                keep = _is_repeated(folder, hashes, shards)
                at, hashes = at[keep], hashes[keep]
                text = np.searchsorted(offsets, at, "right") - 1
                wide = np.concatenate([np.zeros(_SIDE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(wide, _SIDE + LENGTH)[at]
                left = np.minimum(at - offsets[text], _SIDE)
                right = np.minimum(offsets[text + 1] - at, LENGTH) - CORE
                held.append((_shard(hashes, shards), around, np.stack([left, right], 1).astype(np.uint8), ids[lo + text],
                             rows[lo + text], at - offsets[text]))
                n += len(at)
                if n > _HELD // 4:
                    yield from runs(held)
                    held, n = [], 0
        if n:
            yield from runs(held)

    return docs.mapInArrow(run, "shard int, " + ", ".join(f"{c} binary" for c in _RUN))


def repeated_strings(before: np.ndarray, room: np.ndarray, doc: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in sorted order: the most and least bytes before the anchor at which a string of a smaller
    document begins; -1 where there is none."""
    most, least = np.full(len(doc), -1), np.full(len(doc), -1)
    left = np.zeros(len(doc), np.uint64)
    for k in range(_SIDE + 1):
        if k:
            left = left * np.uint64(0x9E3779B97F4A7C15) + before[:, _SIDE - k].astype(np.uint64) + np.uint64(1)
        group = np.cumsum(shared < LENGTH - k).astype(np.uint64)
        own = np.flatnonzero((room[:, 0] >= k) & (room[:, 1] >= _SIDE - k))
        if not len(own):
            continue
        order = own[np.lexsort((left[own], group[own]))]
        new = np.concatenate([[True], (group[order][1:] != group[order][:-1]) | (left[order][1:] != left[order][:-1])])
        begin = np.flatnonzero(new)
        smallest = np.repeat(np.minimum.reduceat(doc[order], begin), np.diff(np.append(begin, len(order))))
        hit = order[doc[order] > smallest]
        most[hit] = k
        least[hit] = np.where(least[hit] < 0, k, least[hit])
    return most, least


def _merged(table: pa.Table) -> pa.Table:
    """Merge a shard's runs and report the stretches that smaller documents have too."""
    parts = {c: [np.frombuffer(x.as_buffer(), t) for x in table.column(c)] for c, t in _RUN.items()}
    rows = front_decoded(np.concatenate(parts["shared"]), np.concatenate(parts.pop("rest")))
    ends = np.cumsum([len(s) for s in parts["shared"]])
    order, shared = merge_runs(list(zip(parts["shared"], np.split(rows, ends[:-1]))))
    before, room = (np.concatenate(parts[c]).reshape(-1, n)[order] for c, n in (("before", _SIDE), ("room", 2)))
    doc, row, place = (np.concatenate(parts[c])[order] for c in ("doc", "row", "place"))
    most, least = repeated_strings(before, room, doc, shared)
    hit = most >= 0
    start, end = (place - most)[hit].astype(np.int64), (place - least)[hit].astype(np.int64) + LENGTH
    return pa.table({"row": row[hit], "start": start, "end": end})


def shard_count(text_bytes: int, partitions: int) -> int:
    """Shards for a corpus of this size: two for each partition, and more where these would be large."""
    return max(2 * partitions, -(-text_bytes // _SHARD_BYTES))


def find_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(row, removed): per document that loses text, its stretches as (start, end); ``row`` is ``row_key``."""
    spark = docs.sparkSession
    prepare_workers(spark)
    place = urlparse(scratch_path(spark, "anchors"))
    if place.scheme not in ("", "file"):
        raise ValueError("suffix sorting needs a checkpoint folder that workers see as a file system")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    folder, shards = place.path, shard_count(size, int(spark.conf.get("spark.sql.shuffle.partitions")))
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), last).alias("doc"), row_key(doc_id, text).alias("row"),
                       F.col(text).alias("text"))
    _anchor_sets(rows, shards).groupBy("shard").applyInArrow(lambda t: _save_repeated(folder, t), "n long").agg(F.sum("n")).collect()
    found = _suffix_runs(rows, folder, shards).groupBy("shard").applyInArrow(_merged, "row long, start long, end long")
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("removed"))


def row_key(doc_id: str = "doc_id", text: str = "text"):
    """Tells rows apart by id and text."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text))


def _kept(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """What is left of each text, and how much went."""
    kept, sizes, gone, spans = [], [], [], []
    for text, own in zip(texts, removed.to_pylist()):
        raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
        parts, end, n = [], 0, 0
        for start, stop in sorted((s["start"], s["end"]) for s in own or ()):
            if start > end or not n:
                parts.append(raw[end:start])
                n += 1
            end = max(end, stop)
        parts.append(raw[end:])
        kept.append(b"".join(parts))
        sizes.append(len(raw))
        gone.append(len(raw) - len(kept[-1]))
        spans.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, gone, spans))],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to each document."""
    found = materialize(docs.sparkSession, find_repeats(docs, text, doc_id), "repeats").withColumnRenamed("row", "_row")
    joined = docs.withColumn("_row", row_key(doc_id, text)).join(found.withColumnRenamed("removed", "_removed"), "_row", "left")
    value = arrow_udf(_kept, "kept binary, n_bytes long, n_removed long, n_spans long")(F.col(text), F.col("_removed"))
    return with_struct(joined, value, ["kept", "n_bytes", "n_removed", "n_spans"]).drop("_row", "_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
