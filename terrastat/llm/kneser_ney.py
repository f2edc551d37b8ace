"""Interpolated modified Kneser-Ney word model, counted in Spark and memory-mapped for scoring.

Tokens are words (A-Z as a-z) and one end token after each text. The model counts all
runs of ``order`` tokens; a text's first tokens follow start marks, so that nothing
depends on the text before. Each task counts its runs and sends them to shards by the
hash of the context (all tokens but the last); a shard adds them up and writes sorted
arrays of 64-bit hashes with their counts below the shared checkpoint folder. It then
passes on the runs without their first token, each with the number of different tokens
that were seen before it, which is what the next lower order counts; a run at the start
of a text has nothing before it and keeps its own count. Workers map the files into
memory and look up the sorted hashes of a slice of text at a time, so that the model
never has to fit a heap, and one copy serves all workers of a machine. That folder must
therefore be mounted as a file system on the workers.

The probability of a word after a context interpolates its discounted count there with
its probability after the context without the first token, and so on down to a uniform
distribution; the discounts for counts one, two, and three or more follow from the
numbers of runs of that length that occur once to four times.

Defined results: a null or empty text is its end token alone. Without training
text every token has the uniform probability 1 / (V + 1) = 1. Repeated rows count
as often as they stand in the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import scratch_path
from ..sources.tables import read_table
from .common import fold, prepare_workers, with_struct
from .mapped import look_up, runs_of, save_arrays, shard_of
from .words import mix, slices, word_hashes

END = np.uint64(0x5BD1E995CC9E2D51)
START = np.uint64(0x2545F4914F6CDD1D)
HELD_RUNS = 2_500_000


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a slice, and where each text's tokens begin (one more entry than texts)."""
    hashes, first = word_hashes(data, offsets)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _token_runs(own: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """The run of ``order`` tokens that ends at each token, one per column; start marks stand before a text."""
    place = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
    return np.stack([np.where(place >= k, np.roll(own, k), START) for k in range(order - 1, -1, -1)])


def _contexts(runs: np.ndarray) -> np.ndarray:
    """Hash of all tokens but the last; a single token counts as its own context."""
    context = runs[0]
    for token in runs[1:-1]:
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) + token)
    return context


def _run_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Run hashes that begin with 16 bits of the context's, so that they follow the order of the shards."""
    run = mix(context * np.uint64(0x9E3779B97F4A7C15) + word)
    return (context & np.uint64(0xFFFF << 48)) | (run >> np.uint64(16))


def _summed(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, runs, counts) with equal runs added up, ordered by key."""
    keys = _run_keys(_contexts(runs), runs[-1])
    order = np.argsort(keys)
    keys = keys[order]
    begin, _ = runs_of(keys)
    return keys[begin], runs[:, order[begin]], np.add.reduceat(counts[:, order], begin, axis=1)


_BLOCK = "shard int, words int, runs int, packed binary, sums array<bigint>"
_BLOCK_TYPE = pa.schema([("shard", pa.int32()), ("words", pa.int32()), ("runs", pa.int32()), ("packed", pa.binary()),
                         ("sums", pa.list_(pa.int64()))])


def _packed(runs: np.ndarray, counts: np.ndarray, shards: int, sums: list[int]) -> Iterator[dict]:
    """One row per shard: its different words, then runs as places among them, then counts; ``sums`` go with the first."""
    keys, runs, counts = _summed(runs, counts)
    shard = shard_of(keys, shards)
    for a, n in zip(*runs_of(shard)):
        words, places = np.unique(runs[:, a:a + n], return_inverse=True)
        places = places.reshape(len(runs), n).astype(np.uint16 if len(words) <= 1 << 16 else np.uint32)
        order = np.lexsort(places[::-1])
        raw = words.tobytes() + places[:, order].tobytes() + counts[:, a:a + n][:, order].tobytes()
        yield {"shard": int(shard[a]), "words": len(words), "runs": int(n),
               "packed": pa.compress(raw, "zstd", asbytes=True), "sums": sums}
        sums = []


def _unpacked(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs and counts of all blocks of a shard."""
    runs, counts = [], []
    for row in table.select(["words", "runs", "packed"]).to_pylist():
        words, n, kind = row["words"], row["runs"], np.dtype(np.uint16 if row["words"] <= 1 << 16 else np.uint32)
        middle = 8 * words + order * n * kind.itemsize
        raw = pa.decompress(row["packed"], middle + 16 * n, "zstd", asbytes=True)
        places = np.frombuffer(raw, kind, order * n, 8 * words)
        runs.append(np.frombuffer(raw, np.uint64, words)[places].reshape(order, n))
        counts.append(np.frombuffer(raw, np.int64, 2 * n, middle).reshape(2, n))
    return np.concatenate(runs, axis=1), np.concatenate(counts, axis=1)


def _run_blocks(docs: DataFrame, text: str, order: int, shards: int) -> DataFrame:
    """Each task's counts of token runs, packed by shard."""

    def blocks(held: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.concatenate(held, axis=1)
        return pa.RecordBatch.from_pylist(list(_packed(runs, np.ones((2, runs.shape[1]), np.int64), shards, [])), _BLOCK_TYPE)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                own, first = tokens(data, offsets)
                held.append(_token_runs(own, first[:-1], order))
                n += len(own)
                if n >= HELD_RUNS:
                    yield blocks(held)
                    held, n = [], 0
        if held:
            yield blocks(held)

    return docs.select(text).mapInArrow(count_runs, _BLOCK)


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _count_classes(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _discounts(n: list[int]) -> list[float]:
    """Discounts of counts 0, 1, 2 and more, from the numbers of counts 1 to 4."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return [0.0, *(min(k, max(0.05 * k, k - (k + 1) * y * n[k] / max(1, n[k - 1]))) for k in (1, 2, 3))]


@dataclass
class WordModel:
    """Where the model's arrays lie, and its totals."""

    folder: str
    shards: int
    order: int
    n_tokens: int
    n_words: int
    n_pairs: int
    discounts: list[list[float]]  # by order, from single words on
    word_classes: list[int]  # words with one, two, and more different words before them

    def probabilities(self, own: np.ndarray, starts: np.ndarray = np.zeros(1, np.int64)) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after those before it in its text, and its count in the training text."""
        runs = _token_runs(own, starts, self.order)
        keys, which = np.unique(_run_keys(own, own), return_inverse=True)
        spread, count = look_up(self.folder, self.shards, keys, "run1", "times1", "count1")
        d, n = np.array(self.discounts[0]), self.word_classes
        left = (d[1] * n[0] + d[2] * n[1] + d[3] * n[2]) / max(1, self.n_pairs) if self.n_pairs else 1.0
        likely = np.maximum(0, spread - d[np.minimum(spread, 3).astype(np.int64)]) / max(1, self.n_pairs)
        likely, count = (likely + left / (self.n_words + 1))[which], count[which]
        for k in range(2, self.order + 1):
            d, context = np.array(self.discounts[k - 1]), _contexts(runs[-k:])
            keys, which = np.unique(context, return_inverse=True)
            total, ones, twos, more = look_up(self.folder, self.shards, keys, f"context{k}", *(f"{x}{k}" for x in ("total", "ones", "twos", "more")))
            back = np.where(total > 0, (d[1] * ones + d[2] * twos + d[3] * more) / np.maximum(1, total), 1.0)[which]
            total = np.maximum(1, total)[which]
            keys, which = np.unique(_run_keys(context, own), return_inverse=True)
            (seen,) = look_up(self.folder, self.shards, keys, f"run{k}", f"times{k}")
            direct = np.maximum(0, seen - d[np.minimum(seen, 3).astype(np.int64)])[which] / total
            likely = direct + back * likely
        return likely, count


def fit_word_model(docs: DataFrame, text: str = "text", order: int = 3) -> WordModel:
    """Count the model over all given documents; a word's probability depends on the ``order`` - 1 tokens before it."""
    if order < 2:
        raise ValueError("the word model needs an order of at least 2")
    spark = docs.sparkSession
    prepare_workers(spark)
    place = urlparse(scratch_path(spark, "word-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("the word model needs a checkpoint folder that workers see as a file system")
    folder, shards = place.path, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add_up(table: pa.Table, k: int) -> pa.Table:
        """Save a shard's runs of k tokens, and pass on those of k - 1 with the sums of each order so far."""
        sums = np.zeros((order, 6), np.int64)
        for own in table.column("sums").to_pylist():
            if own:
                sums += np.reshape(own, sums.shape)
        shard = table.column("shard")[0].as_py()
        keys, runs, counts = _summed(*_unpacked(table, k))
        inside = runs[1] != START if k > 1 else np.ones(len(keys), bool)
        times = counts[0][inside]
        sums[k - 1] += [*_count_classes(times), len(times), counts[1].sum()]
        if len(times):
            save_arrays(folder, shard, **{f"run{k}": keys[inside], f"times{k}": _narrow(times)})
        if k == 1:
            save_arrays(folder, shard, count1=_narrow(counts[1]))
            return pa.Table.from_pylist([{"shard": shard, "sums": sums.ravel().tolist()}], _BLOCK_TYPE)
        context = _contexts(runs[:, inside])
        by_context = np.argsort(context, kind="stable")
        context, ordered = context[by_context], times[by_context]
        if len(context):
            begin, _ = runs_of(context)
            numbers = {"total": ordered, "ones": ordered == 1, "twos": ordered == 2, "more": ordered > 2}
            save_arrays(folder, shard, **{f"context{k}": context[begin]}, **{
                f"{name}{k}": _narrow(np.add.reduceat(x, begin, dtype=np.int64)) for name, x in numbers.items()})
        lower = np.stack([np.where(inside, 1, counts[0]), counts[1]])
        return pa.Table.from_pylist(list(_packed(runs[1:], lower, shards, sums.ravel().tolist())), _BLOCK_TYPE)

    def step(k: int) -> Callable[[pa.Table], pa.Table]:
        return lambda table: add_up(table, k)

    counted = _run_blocks(docs, text, order, shards)
    for k in range(order, 0, -1):
        counted = counted.groupBy("shard").applyInArrow(step(k), _BLOCK)
    sums = sum((np.reshape(r["sums"], (order, 6)) for r in counted.select("sums").collect()),
               np.zeros((order, 6), np.int64)).tolist()
    once, twice, _, _, n_words, n_tokens = sums[0]
    return WordModel(folder, shards, order, n_tokens, n_words, sums[1][4], [_discounts(x[:4]) for x in sums],
                     [once, twice, n_words - once - twice])


def score_texts(docs: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` (smoothed word frequencies) and ``score`` (log10 probability)."""
    prepare_workers(docs.sparkSession)
    names = ["n_tokens", "n_known", "base_score", "score"]
    least = model.n_tokens + 0.5 * (model.n_words + 1)

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in slices(texts):
            own, first = tokens(data, offsets)
            likely, count = model.probabilities(own, first[:-1])
            values = np.ones(len(own)), count > 0, np.log10((count + 0.5) / least), np.log10(likely)
            out.append([np.add.reduceat(v.astype(np.float64), first[:-1]) for v in values])
        columns = [np.concatenate([o[i] for o in out]) if out else np.zeros(0) for i in range(4)]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64) if i < 2 else c) for i, c in enumerate(columns)],
                                          names)

    found = arrow_udf(score, "n_tokens long, n_known long, base_score double, score double")(F.col(text))
    return with_struct(docs, found, names)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document by a model that has not seen fold 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_word_model(docs.where(fold("doc_id") != 1))
    return score_texts(docs, model).select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
