"""Finding benchmark items in documents by SimHash windows and exact verification.

Every item has windows of one size, the longest of which one is sure to be left in any
passage that is similar enough. Every window of that size in every document gets a 64-bit SimHash
of its words. Windows within ``RADIUS`` bits of an item's
window are candidates: their fingerprints are cut into ``RADIUS + 1`` blocks, of
which at least one must then be equal, so that the look-up by blocks misses none.
A candidate's place in the document is compared with the whole item by weighted
Jaccard similarity of their five-word shingles (a shingle that few items have
weighs more; the counts cover the whole benchmark). The window size follows from the same
weights, so that a passage with the telling part of an item is found without the part
that many items share.

Letters count in either case, and ASCII punctuation only separates words. Items are
taken in blocks of bounded size, each against all documents, so that no task and
not the driver holds more than one block. The counts of shingles that several items
have are sorted arrays below the shared checkpoint folder, which workers map into memory.

Defined results: null, empty and shorter texts contain nothing. Items with fewer
than five words are never found. A document row is listed once per item, at its
most similar place; equal documents are listed each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..session import materialize
from ..sources.tables import read_table
from .common import free_name, prepare_workers
from .mapped import look_up, save_table
from .words import PUNCTUATION, chain, slices, word_hashes

SHINGLE = 5
RADIUS = 3
SIZES = np.array([5, 6, 7, 8, 10, 12, 14, 17, 20, 24, 29, 35])
_BITS = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)


def word_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of the set bits of word hashes, eight bits to a lane of eight 64-bit sums."""
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for k in range(8):
        np.cumsum((hashes >> np.uint64(k)) & _BITS, out=sums[k, 1:])
    return sums


def simhashes(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words (at most 200): bit by bit, what most of its words have."""
    out = np.zeros(max(0, sums.shape[1] - size), np.uint64)
    for k in range(8 if len(out) else 0):
        counts = sums[k, size:] - sums[k, :-size] + np.uint64(127 - size // 2) * _BITS
        out |= ((counts & _TOPS) >> np.uint64(7)) << np.uint64(k)
    return out


def break_costs(weights: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """The least weight an item loses when none of its windows of ``size`` words stays as it was.

    ``weights`` has a row per place and a column per item: the weight of the
    shingle that starts there, 0 behind the last. A text is broken between two of its
    words, which costs every shingle across the break; a changed word costs more. Breaks
    lie fewer than ``size`` words apart, and shingles that two of them share are lost once.
    """
    upto = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights, axis=0)])
    cost = np.full(upto.shape, np.inf)
    cost[0] = 0
    least = np.full(weights.shape[1], np.inf)
    for at in range(1, len(weights)):
        far, first = max(0, at - SHINGLE + 1), max(0, at - size + 1)
        cost[at] = cost[first:far + 1].min(axis=0) + upto[at] - upto[far]
        for before in range(far + 1, at):
            np.minimum(cost[at], cost[before] + upto[at] - upto[before], out=cost[at])
        last = (at < words) & (at > words - size)
        least[last] = np.minimum(least[last], cost[at][last])
    return least


def window_sizes(hashes: list[np.ndarray], shingles: list[np.ndarray], weights: list[np.ndarray], least: float) -> np.ndarray:
    """For each item the longest window of which one is sure to be left in a passage that reaches the least similarity.

    Items come with their distinct shingles in order and the weights of these. Such a passage has at least that share of the item's own weight. A shingle that
    an item repeats may be lost at one place and stay at another, and counts nothing here.
    """
    words = np.array([len(h) for h in hashes], np.int64)
    sizes, order = np.full(len(words), SIZES[0]), np.argsort(words, kind="stable")
    order = order[words[order] >= SHINGLE]
    while len(order):
        longest = int(words[order[-1]])
        own, order = order[-max(1, 1_000_000 // longest):], order[:-max(1, 1_000_000 // longest)]
        at_place, spare = np.zeros((longest, len(own))), np.zeros(len(own))
        for column, item in enumerate(own):
            which = np.searchsorted(shingles[item], chain(hashes[item], SHINGLE))
            at_place[:len(which), column] = np.where(np.bincount(which) == 1, weights[item], 0)[which]
            spare[column] = (1 - least) * weights[item].sum() * (1 + 1e-9)
        for size in SIZES[1:]:
            sure = (words[own] >= size) & (break_costs(at_place, words[own], int(size)) > spare)
            if not sure.any():
                break
            sizes[own[sure]] = size
    return sizes


class ItemIndex:
    """Fingerprints and shingle weights of a block of benchmark items."""

    def __init__(self, hashes: list[np.ndarray], least: float, weigh: Callable[[np.ndarray], np.ndarray]):
        self.shingles = [np.unique(chain(h, SHINGLE)) for h in hashes]
        self.words = [len(h) for h in hashes]
        weights = weigh(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))
        self.weights = np.split(weights, np.cumsum([len(s) for s in self.shingles])[:-1])
        rows: dict[int, list[tuple[np.uint64, int, int]]] = {}
        sizes = window_sizes(hashes, self.shingles, self.weights, least)
        for item, h in enumerate(hashes):
            if len(h) < SHINGLE:
                continue
            size = int(sizes[item])
            for at, fingerprint in enumerate(simhashes(word_sums(h), size)):
                rows.setdefault(size, []).append((fingerprint, item, at))
        self.windows = {}
        for size, own in rows.items():
            prints, item, at = (np.array(x, t) for x, t in zip(zip(*own), (np.uint64, np.int64, np.int64)))
            blocks = []
            for b in range(RADIUS + 1):
                key = (prints >> np.uint64(16 * b)).astype(np.uint16)
                order = np.argsort(key, kind="stable")
                first = np.searchsorted(key[order], np.arange(65537)).astype(np.int32)
                blocks.append((order, first, np.diff(first) > 0))
            self.windows[size] = (prints, item, at, blocks)

    def candidates(self, hashes: np.ndarray, first_words: np.ndarray) -> np.ndarray:
        """Distinct (item, first word, text) at which an item would lie, by windows of one text within the radius.

        The first word may lie before the text, where the text has only the end of an item.
        """
        sums, found = word_sums(hashes), [np.zeros((0, 3), np.int64)]
        for size, (prints, item, at, blocks) in self.windows.items():
            own = simhashes(sums, size)
            for b, (order, first, used) in enumerate(blocks):
                key = (own >> np.uint64(16 * b)).astype(np.uint16)
                hit = np.flatnonzero(used[key])
                lo, hi = first[key[hit]], first[key[hit].astype(np.int64) + 1]
                n = hi - lo
                place = np.repeat(hit, n)
                window = order[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
                text = np.searchsorted(first_words, place, "right") - 1
                near = (np.bitwise_count(own[place] ^ prints[window]) <= RADIUS) & (place + size <= first_words[text + 1])
                found.append(np.stack([item[window[near]], place[near] - at[window[near]], text[near]], 1))
        return np.unique(np.concatenate(found), axis=0)

    def similarity(self, item: int, shingles: np.ndarray, weights: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a passage, given the passage's shingles and their weights."""
        shingles, first = np.unique(shingles, return_index=True)
        _, common, _ = np.intersect1d(self.shingles[item], shingles, assume_unique=True, return_indices=True)
        shared = float(self.weights[item][common].sum())
        return shared / (float(self.weights[item].sum() + weights[first].sum()) - shared)


def _item_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The word hashes of each item."""
    hashes = []
    for _, _, data, offsets in slices(pc.utf8_lower(texts)):
        h, first = word_hashes(data, offsets, PUNCTUATION)
        hashes += [h[a:b] for a, b in zip(first[:-1], first[1:])]
    return hashes


def _shared_shingles(items: DataFrame) -> DataFrame:
    """(shingle, items): in how many items each shingle stands, if in more than one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(chain(h, SHINGLE)) for h in _item_hashes(batch.column(0))]
            found, n = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "items"])

    counted = items.select("text").mapInArrow(count, "shingle long, items long")
    return counted.groupBy("shingle").agg(F.sum("items").alias("items")).where(F.col("items") > 1)


def _blocks(items: DataFrame, size: int) -> Iterator[list]:
    rows = items.toLocalIterator()
    while block := list(islice(rows, size)):
        yield block


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id",
               item_text: str = "text", least: float = 0.75, block_items: int = 5_000) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every document that contains a benchmark item."""
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    kinds = rows.schema["doc_id"].dataType.simpleString(), wanted.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long"
    item_type = to_arrow_type(wanted.schema["item_id"].dataType)
    (folder, shards), total = save_table(_shared_shingles(wanted), "shingle", "items"), wanted.count()

    def weigh(shingles: np.ndarray) -> np.ndarray:
        known, which = np.unique(shingles, return_inverse=True)
        return np.log1p(total / np.maximum(1, look_up(folder, shards, known, "shingle", "items")[0]))[which]

    found = []
    for block in _blocks(wanted, block_items):
        ids, texts = [r["item_id"] for r in block], [r["text"] or "" for r in block]

        def search(batches: Iterator[pa.RecordBatch], ids: list = ids, texts: list = texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(_item_hashes(pa.array(texts, pa.large_string())), least, weigh)
            for batch in batches:
                row, item, score, place = [], [], [], []
                for lo, _, data, offsets in slices(pc.utf8_lower(batch.column(1))):
                    h, first = word_hashes(data, offsets, PUNCTUATION)
                    best: dict[tuple[int, int], tuple[float, int]] = {}
                    near = index.candidates(h, first).tolist()
                    shingles = chain(h, SHINGLE) if near else h[:0]
                    weights = weigh(shingles)
                    for i, at, doc in near:
                        begin, end = max(at, int(first[doc])), min(at + index.words[i], int(first[doc + 1]))
                        if end - begin < SHINGLE:
                            continue
                        similarity = index.similarity(i, *(x[begin:end - SHINGLE + 1] for x in (shingles, weights)))
                        if similarity >= least:
                            found_at = (similarity, int(first[doc]) - begin)
                            best[doc, i] = max(best.get((doc, i), found_at), found_at)
                    for (doc, i), (similarity, at) in best.items():
                        row.append(lo + doc)
                        item.append(ids[i])
                        score.append(similarity)
                        place.append(-at)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).take(pa.array(row, pa.int64())),
                                                  "item_id": pa.array(item, item_type), "similarity": pa.array(score, pa.float64()),
                                                  "first_word": pa.array(place, pa.int64())})

        found.append(materialize(spark, rows.mapInArrow(search, schema), "items"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item; documents without an id are judged like any other."""
    name = free_name(docs.columns, "_found")
    found = find_items(docs, items, **options).select(F.col("doc_id").alias(name)).distinct()
    key = options.get("doc_id", "doc_id")
    return docs.join(found, F.col(f"`{key}`").eqNullSafe(F.col(name)), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how similar the passage is."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
