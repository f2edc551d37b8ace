"""Phrases whose words keep company, by Toivonen's sampling method.

A phrase is frequent only if the phrases without its first and without its last
word are. A sample of the texts proposes phrases that may be frequent. A full pass
then counts all words, the proposed phrases and their negative border: those that
were not proposed although both of their parts were. Where a phrase of the border
turns out frequent, longer ones may have been overlooked. A last pass counts what
such phrases admit, and what that admits in turn, up to the longest length, which
closes the search; it also gives the phrases found so far their text. The sample
therefore decides how much is left for the last pass, never what is found.

The first counts go by hashes, and sets of phrases are held as a table of bits,
one per value of a hash, of a fixed size. Phrases that share a hash or a bit only
cause counts that prove unnecessary, for the last pass counts texts.

Texts are cut into pieces at punctuation and line ends; A-Z count as a-z. The score
of a phrase is its count times the number of words, over the product of the counts
of its two parts, in thousandths, at the cut where that is lowest. Phrases that
always occur within the same longer one are left out.

Defined results: a null text is an empty one; a null language is ``und``. Repeated
rows count each time. Ties in score and count go by the bytes of the phrase. Other
columns are ignored. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from ..sources.tables import read_table
from .common import prepare_workers
from .words import mix, prefix_hashes, slices, stretch_hashes, words

LONGEST = 5
SLICE_BYTES = 1 << 20
_BITS = 27
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?\n\x0b\x0c\r"]] = True
_APART = _PIECE_END.copy()
_APART[[9, 32]] = True
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
#: Hashes are counted by their leading 40 bits; the rest would only make rows longer.
_COUNTED = np.uint64(2**64 - 2**24)
_COUNTS = "lang string, phrase string, words int, n long"


class Proposals:
    """Phrases that may be frequent, as one bit per value of the leading bits of their hash."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: DataFrame) -> Proposals:
        """Collect the bits of a column ``hash``; at most 4096 rows of 4 KB come to the driver."""
        slot = F.shiftrightunsigned("hash", 64 - _BITS) + 1
        rows = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        table = np.zeros(1 << (_BITS - 3), np.uint8)
        for row in rows.toLocalIterator():
            bits = np.frombuffer(row["bits"], np.uint8)
            table[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
        return cls(table)

    def __or__(self, other: Proposals) -> Proposals:
        return Proposals(self.table | other.table)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - _BITS)
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Slice:
    """Words of some texts, with the hashes of all phrases that begin at each of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        self.data = data
        self.begins, self.ends, first = words(data, offsets, _APART)
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(_PIECE_END[data])])
        self.piece = breaks[self.begins] + self.text_of
        names = langs.dictionary_encode()
        own = np.array([hash_of_text(x) for x in names.dictionary.to_pylist()], np.uint64)
        self.lang = names.indices.to_numpy()[self.text_of]
        self.names = names.dictionary
        self.word = stretch_hashes(prefix_hashes(data), self.begins, self.ends)
        self.first = mix(self.word ^ own[self.lang]) if len(own) else self.word

    def phrases(self, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of words, hashes, whether the words lie in one piece) for each length."""
        hashes = self.first
        for k in range(1, min(longest, len(hashes)) + 1):
            if k > 1:
                hashes = mix(hashes[:-1] * _FACTOR + self.word[k - 1:])
            yield k, hashes, self.piece[:len(hashes)] == self.piece[k - 1:]

    def texts(self, at: np.ndarray, k: np.ndarray) -> pa.Array:
        """The phrases of ``k`` words from word ``at`` on, in lower case and with single blanks."""
        lengths = self.ends - self.begins + 1
        place = np.concatenate([[0], np.cumsum(lengths)])
        spaced = np.full(place[-1], 32, np.uint8)
        inside = np.ones(place[-1], bool)
        inside[place[1:] - 1] = False
        spaced[inside] = self.data[~_APART[self.data]]
        spaced[(spaced >= 65) & (spaced <= 90)] += 32
        size = place[at + k] - 1 - place[at]
        offsets = np.concatenate([[0], np.cumsum(size)])
        gather = np.arange(offsets[-1]) + np.repeat(place[at] - offsets[:-1], size)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(spaced[gather])).cast(pa.string())


def hash_of_text(text: str) -> int:
    """A 64-bit hash of a short text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(stretch_hashes(prefix_hashes(data, fold_case=False), np.array([0]), np.array([len(data)]))[0])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        for lo, hi, data, offsets in slices(batch.column(1), SLICE_BYTES):
            yield _Slice(data, offsets, batch.column(0).slice(lo, hi - lo))


def _count_hashes(texts: DataFrame, longest: int, proposed: Proposals | None = None) -> DataFrame:
    """(hash, n) of all phrases, or of those whose parts are proposed."""
    table = proposed and texts.sparkSession.sparkContext.broadcast(proposed.table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        admitted = table and Proposals(table.value)
        for part in _slices(batches):
            found, known = [np.zeros(0, np.uint64)], None
            for k, hashes, whole in part.phrases(longest):
                if admitted:
                    if k > 1:
                        whole &= known[:-1] & known[1:]
                    known = admitted.hold(hashes)
                found.append(hashes[whole] & _COUNTED)
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _count_phrases(texts: DataFrame, frequent: Proposals, proposed: Proposals) -> DataFrame:
    """Exact counts of the phrases with frequent hashes, and of all that these admit and the proposals did not.

    A phrase of no words has the number of all words of its language.
    """
    spark = texts.sparkSession
    tables = [spark.sparkContext.broadcast(x.table) for x in (frequent, proposed)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, proposed = (Proposals(t.value) for t in tables)
        for part in _slices(batches):
            keys, at, sizes, known, before = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)], None, None
            for k, hashes, whole in part.phrases():
                often, held = frequent.hold(hashes), proposed.hold(hashes)
                new = whole & known[:-1] & known[1:] & ~(before[:-1] & before[1:]) if k > 1 else np.zeros(len(hashes), bool)
                known, before = often | held | new, held
                found = np.flatnonzero(whole & often | new)
                keys.append(hashes[found])
                at.append(found)
                sizes.append(np.full(len(found), k))
            _, one, n = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            at, sizes = np.concatenate(at)[one], np.concatenate(sizes)[one]
            total = np.bincount(part.lang, minlength=len(part.names))
            for columns in ((part.names.take(pa.array(part.lang[at])), part.texts(at, sizes), sizes, n),
                            (part.names, pa.array([""] * len(total), pa.string()), total * 0, total)):
                lang, phrase, size, n = columns
                yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(size, pa.int32()), pa.array(n, pa.int64())],
                                                 ["lang", "phrase", "words", "n"])

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, at_least: int = 100, share: float = 1 / 16, text: str = "text",
                     lang: str = "lang") -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to five words that occur ``at_least`` times in their language.

    ``share`` of the rows make up the sample. The row with an empty phrase has the number of all words of the language.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    sampled = _count_hashes(texts.sample(share, seed=11), LONGEST - 1)
    proposed = Proposals.of(sampled.where(F.col("n") >= max(2, at_least * share / 4)))
    frequent = Proposals.of(_count_hashes(texts, LONGEST, proposed).where(F.col("n") >= at_least))
    found = _count_phrases(texts, frequent, proposed).where((F.col("n") >= at_least) | (F.col("words") == 0))
    return materialize(spark, found, "phrases")


def _joined(begin: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("list", begin, length), " ")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of all frequent phrases of two or more words that no longer one always holds.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its parts at the cut, ``n`` the number of words.
    """
    wide = "decimal(20,0)"
    counts = frequent.where("words > 0").select("lang", "phrase", F.col("n").alias("a"), "words")
    long = counts.where("words > 1").withColumn("list", F.split("phrase", " "))
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _joined(1, F.col("cut")).alias("left"),
                       _joined(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    salts = int(frequent.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # spread the phrases of a language
    total = frequent.where("words = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("part"))
    value = F.expr(f"(cast(a as {wide}) * cast(n as {wide}) * 1000) div (cast(l as {wide}) * cast(r as {wide}))")
    cuts = cuts.withColumn("part", F.pmod(F.hash("phrase"), F.lit(salts)))
    cuts = cuts.join(total, ["lang", "part"]).withColumn("score", value)
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # A phrase that a much longer one always holds is also always held by one with a single word more.
    held = long.where("words > 2").select("lang", "a", F.explode(F.array(
        _joined(1, F.col("words") - 1), _joined(2, F.col("words") - 1))).alias("phrase"))
    return best.join(held, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_phrases(scored: DataFrame, limit: int = 2000) -> DataFrame:
    """The first phrases of each language with their rank; parts of a language are ranked first, so that none is one task."""
    salts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", "part").orderBy(*order)
    first = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(salts))).withColumn("rank", F.row_number().over(part))
    whole = Window.partitionBy("lang").orderBy(*order)
    ranked = first.where(F.col("rank") <= limit).withColumn("rank", F.row_number().over(whole).cast("long"))
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return top_phrases(score_phrases(frequent_phrases(read_table(spark, folder, "documents").select("lang", "text"))))
