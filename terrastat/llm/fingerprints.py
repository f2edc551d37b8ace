"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

Every five-word shingle is hashed once; its leading bits choose one of ``BINS`` bins,
and each bin keeps its least hash. An empty bin takes the value of the first filled
one in an order of its own (optimal densification), so that equal bins stay as
likely as the sets are similar. Of each value only the lowest eight bits are kept;
different values agree on them by chance in one of 256 cases, for which the
estimate of the likeness is corrected.

Defined results: a null text is an empty one. Texts without words have an empty
fingerprint, which is like another empty one (1) and unlike all others (0). A text
of fewer than five words is one shingle. Equal texts have equal fingerprints, and
repeated rows stay apart. An empty table gives an empty one.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
_SHIFT = 57  # leaves the leading bits that number the bins


def _places() -> Column:
    """For each bin, the place of every bin in an order of its own, times ``BINS``, plus that bin."""
    rows = []
    for i in range(BINS):
        order = sorted(range(BINS), key=lambda b, i=i: zlib.crc32(f"{i} {b}".encode()))
        rows.append([order.index(b) * BINS + b for b in range(BINS)])
    return F.expr("array(" + ", ".join(f"array({', '.join(map(str, row))})" for row in rows) + ")")


def shingle_hashes(text: Column) -> Column:
    """One hash per five-word shingle, in the order of the text."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def chained(h: Column) -> Column:
        runs = F.transform(F.slice(h, 1, F.size(h) - 4), lambda x, i: F.xxhash64(
            x, F.get(h, i + 1), F.get(h, i + 2), F.get(h, i + 3), F.get(h, i + 4)))
        return F.when(F.size(h) >= 5, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
            F.array().cast("array<bigint>"))

    return F.get(F.transform(F.array(hashes), chained), 0)


def fingerprint(text: Column) -> Column:
    """The packed bins of a text as two hexadecimal digits each."""
    last = [(b << _SHIFT) + (1 << _SHIFT) - 1 for b in range(-BINS // 2, BINS // 2)]  # stands for "no shingle" in each bin
    digits = F.expr("array(" + ", ".join(f"'{i:02x}'" for i in range(256)) + ")")

    def empty(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << _SHIFT) - 1)) == (1 << _SHIFT) - 1

    def least(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(h, i - 1), _SHIFT)))

    def packed(found: Column) -> Column:
        values, filled = found["values"], found["filled"]

        def digit(x: Column, b: Column) -> Column:
            places = F.get(_places(), b)
            donor = F.array_min(F.transform(filled, lambda f: F.get(places, f))) % BINS
            other = F.get(values, donor)
            return F.get(digits, F.when(empty(x), other).otherwise(x).bitwiseAND(F.lit(255)).cast("int"))

        return F.when(F.size(filled) == 0, "").otherwise(F.array_join(F.transform(values, digit), ""))

    ends = F.expr("array(" + ", ".join(f"{x}L" for x in last) + ")")
    values = F.transform(F.array(F.sort_array(F.concat(shingle_hashes(text), ends))), least)
    marked = F.transform(values, lambda v: F.struct(v.alias("values"), F.transform(
        F.filter(v, lambda x: ~empty(x)), lambda x: (F.shiftright(x, _SHIFT) + BINS // 2).cast("int")).alias("filled")))
    return F.get(F.transform(marked, packed), 0)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, corrected for chance agreement."""
    chance = 1 / 256
    equal = F.aggregate(F.sequence(F.lit(1), F.lit(2 * BINS), F.lit(2)), F.lit(0), lambda n, i: n + (
        F.substr(a, i, F.lit(2)) == F.substr(b, i, F.lit(2))).cast("int"))
    corrected = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``fingerprint``; one of that name is replaced, all rows and other columns stay."""
    return docs.withColumn("fingerprint", fingerprint(F.coalesce(F.col(f"`{text}`"), F.lit(""))))
