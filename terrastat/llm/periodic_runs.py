"""Periodic runs of words, such as a line or a phrase that repeats over and over, by dyadic square catching.

A square is a stretch of words followed by itself. While words are appended, every
completed block of 1, 2, 4, ... words becomes a catcher for squares whose half
covers it. A catcher of b words watches for periods of 2b - 1 to 4b - 2 words, so
that one level or another watches for every period, and each new word completes a
suffix that only two catchers per level have to be compared with. Catches of
neighbouring blocks at the same distance belong to one square after another; they
are merged, and their ends advanced by comparisons of halving length, which gives
the runs: stretches that no neighbouring word extends keeping the period. The
words of a slice of texts are appended level by level in array operations, which
take a time in proportion to n log n for n words, however periodic they are.

Defined results: a word is a run of characters other than ASCII white space, and
upper case differs from lower case. A null, empty or blank text has no runs and an
empty collapsed text. Equal rows get equal results; other columns are kept, and
columns named like a result are replaced. An empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .common import prepare_workers, with_struct
from .words import prefix_hashes, sequence_sums, slices, stretch_hashes, words

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _caught(sums: np.ndarray, text_of: np.ndarray, block: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first block, last block, distance) of catches in a row that may belong to ``repeats`` repeats of a period."""
    n = len(text_of)
    at = np.arange(n - block + 1)
    suffix = stretch_hashes(sums, at, at + block)
    near = (at - (2 * block - 1)) // block * block
    found = []
    for catcher in (near, near - block):
        new = np.flatnonzero(catcher >= 0)
        old = catcher[new]
        same = (suffix[old] == suffix[new]) & (text_of[old] == text_of[new + block - 1])
        found.append((old[same], (new - old)[same]))
    old, distance = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((old, distance))
    old, distance = old[order], distance[order]
    if not len(old):
        return old, old, distance
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(old) != block)]))
    ends = np.append(begins[1:], len(old)) - 1
    enough = ends - begins + 1 >= ((repeats - 1) * (2 * block - 1) - block + 1) // block
    return old[begins[enough]], old[ends[enough]], distance[begins[enough]]


def find_runs(hashes: np.ndarray, first: np.ndarray, shortest: int = 6, repeats: int = 4) -> np.ndarray:
    """(start, end, period) of all runs in texts given by their words' hashes, by start, then period.

    ``first`` has the index of each text's first word and the number of words. A run has its smallest
    period at least ``repeats`` times and at least ``shortest`` words; ``repeats`` is 2 or more.
    """
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    sums, found, block = sequence_sums(hashes), [np.zeros((0, 3), np.int64)], 1
    while repeats * (2 * block - 1) <= counts.max(initial=0):
        left, right, period = _caught(sums, text_of, block, repeats)
        low, high = first[text_of[left]], first[text_of[left] + 1]
        right = right + block
        step = block // 2
        while step and len(left):
            a = np.maximum(left - step, low)
            more = (left - step >= low) & (stretch_hashes(sums, a, left) == stretch_hashes(sums, a + period, left + period))
            left = np.where(more, a, left)
            b = np.minimum(right + step, high - period)
            more = (right + step + period <= high) & (
                stretch_hashes(sums, right, b) == stretch_hashes(sums, right + period, b + period))
            right = np.where(more, b, right)
            step //= 2
        runs = np.stack([left, right + period, period], axis=1)
        found.append(runs[runs[:, 1] - left >= np.maximum(shortest, repeats * period)])
        block *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period give the same stretch again.
    smallest = np.concatenate([[True], np.any(np.diff(runs[:, :2], axis=0) != 0, axis=1)])[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray,
              runs: np.ndarray) -> pa.Array:
    """Each text's words outside of repeats, joined by one space."""
    inside = np.zeros(len(begins) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    text_of = np.searchsorted(first, kept, "right")
    followed = np.append(text_of[1:] == text_of[:-1], False)[:len(kept)]  # a blank follows all but a text's last word
    spaced = data.copy()
    spaced[ends[kept[followed]]] = 32
    edge = np.zeros(len(data) + 2, np.int8)
    np.add.at(edge, begins[kept], 1)
    np.add.at(edge, ends[kept] + followed, -1)
    used = np.cumsum(edge, dtype=np.int8)[:len(data)].astype(bool)
    places = np.concatenate([[0], np.cumsum(used, dtype=np.int64)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places), pa.py_buffer(spaced[used]))


def _runs_and_rest(texts: pa.Array, shortest: int, repeats: int) -> pa.Array:
    parts = []
    for _, _, data, offsets in slices(texts):
        begins, ends, first = words(data, offsets)
        hashes = stretch_hashes(prefix_hashes(data, fold_case=False), begins, ends)
        runs = find_runs(hashes, first, shortest, repeats)
        own = np.searchsorted(runs[:, 0], first)
        base = first[np.searchsorted(first, runs[:, 0], "right") - 1]
        listed = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - base), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN))
        rest = _collapse(data, offsets, begins, ends, first, runs).cast(pa.string())
        parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(own, pa.int32()), listed), rest],
                                                ["runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())]))


def with_periodic_runs(docs: DataFrame, text: str = "text", shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Add ``runs`` (start, length and period in words) and ``collapsed``, the text with each run cut to one period.

    A word stays out of ``collapsed`` if any run has it behind its first period.
    """
    prepare_workers(docs.sparkSession)

    def found(texts: pa.Array) -> pa.Array:
        return _runs_and_rest(texts, shortest, repeats)

    return with_struct(docs, arrow_udf(found, _FOUND)(F.col(f"`{text}`")), ["runs", "collapsed"])


def run_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the one with the smallest start is the longest, then the one with the smallest period.
    """
    rows = with_periodic_runs(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")))
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("back"), r["start"].alias("start"),
                                                   r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = F.col("best")
    return rows.withColumn("best", F.array_min(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), (-best["back"]).alias("length"),
        best["period"].alias("period"), F.expr("1000 * (-best.back) div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
