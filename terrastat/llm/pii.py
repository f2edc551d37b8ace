"""Personal data: patterns, and terms that give a person away by co-occurrence.

Mentions of e-mail addresses, IP addresses, payment cards and telephone numbers
are the protected entities. A name or nickname beside them can reveal an entity
just as well. How much it does is estimated over the whole corpus: of a term's
occurrences, the share within a few words of the entity is the probability of the
entity given the term. With p its lower confidence limit, -log2 p bits of doubt
are left about who is meant, and the disclosure is

    1 + log2(p) / 10,

1 where the term settles the entity and 0 where the entity stays hidden among 1,024.
It depends on the evidence only, not on the size of the corpus. Terms above one threshold
are generalised, above a higher one removed, wherever they stand in any document.
Copies of a passage are one piece of evidence. Where an entity has ``min_contexts``
different surroundings, a term must be in as many of them. A rarer entity is judged
with the help of all entities of its kind: each missing surrounding counts as much as
a further surrounding of a term beside such an entity has, on average, the same
entity again.

The disclosing terms are sorted arrays below the shared checkpoint folder, which
workers map into memory; it must be mounted as a file system on them.

Defined results: a null text stays null and has no spans; repeated rows are judged
each. Terms are words of letters in either case of A-Z. Columns named like a result
are replaced, all others are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import materialize
from ..sources.tables import read_table
from .common import count_of_kind, free_name, prepare_workers
from .mapped import look_up, save_table
from .words import PUNCTUATION, prefix_hashes, slices, stretch_hashes, word_hashes, words

KINDS = ("email", "ip", "card", "phone", "term", "name")
#: What replaces a span of each kind; a ``name`` gives its entity away by itself and is removed.
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]", "name": ""}
SPANS = "array<struct<start:int,rank:int,end:int>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
#: Every text with an entity matches; only such texts are searched for them.
_LIKELY = r"@|[0-9][ ().0-9-]{6}"
_REACH = 6  # terms on either side of a mention
_HIDDEN = 10.0  # bits of doubt at which nothing is disclosed
_Z = 0.8416  # normal quantile of the one-sided confidence of 80 %


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of every entity, ordered; ends are exclusive."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _terms_beside(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The nearest whole terms before and after a mention."""
    lo, hi = max(0, start - 40 * _REACH), end + 40 * _REACH
    before = [m.span() for m in _TERM.finditer(text, lo, start) if m.start() > lo or not lo][-_REACH:]
    after = [m.span() for m in _TERM.finditer(text, end, hi) if m.end() < hi or hi >= len(text)][:_REACH]
    return before + after


def _hashes(values: list[str]) -> list[int]:
    """One hash per value, equal to that of the same word in any text."""
    out = []
    for _, _, data, offsets in slices(pa.array(values, pa.large_string())):
        hashes, first = word_hashes(data, offsets, PUNCTUATION)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
        out += (sums[first[1:]] - sums[first[:-1]]).view(np.int64).tolist()
    return out


def _spaced(data: np.ndarray) -> np.ndarray:
    """The bytes with blanks for typographic marks (U+00A0 to U+00BF and U+2000 to U+207F), which end a term as well."""
    out = data.copy()
    for lead, low, high, size in ((0xC2, 0xA0, 0xBF, 2), (0xE2, 0x80, 0x81, 3)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at[(data[at + 1] >= low) & (data[at + 1] <= high)]
        for k in range(size):
            out[at + k] = 32
    return out


_BESIDE = "array<struct<kind:int,entity:bigint,term:bigint,context:bigint>>"


def _beside(texts: pa.Array) -> pa.Array:
    """The terms beside the entities of each text."""
    beside, found = [], []
    for value in texts:
        text = value.as_py() or ""
        spans = entity_spans(text)
        own = []
        for s, rank, e in spans:
            terms = [(a, b) for a, b in _terms_beside(text, s, e) if not any(x < b and a < y for x, _, y in spans)]
            around = "".join(text[a:b] for a, b in terms)
            for a, b in terms:
                own.append((len(found), rank))
                found += [re.sub(r"[^0-9A-Za-z]", "", text[s:e]) + KINDS[rank], text[a:b], around]
        beside.append(own)
    hashed = _hashes(found)
    near = pa.list_(pa.struct([("kind", pa.int32()), *((n, pa.int64()) for n in ("entity", "term", "context"))]))
    return pa.array([[{"kind": rank, "entity": hashed[k], "term": hashed[k + 1], "context": hashed[k + 2]}
                      for k, rank in own] for own in beside], near)


def term_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, n): occurrences of every word of the corpus, by its hash; each task sends each word once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            terms = np.concatenate([t for t, _ in held])
            order = np.argsort(terms, kind="stable")
            terms, counts = terms[order], np.concatenate([n for _, n in held])[order]
            begin = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
            return terms[begin], np.add.reduceat(counts, begin)

        def rows(limit: int) -> Iterator[pa.RecordBatch]:
            if sum(len(t) for t, _ in held) > limit:
                terms, counts = merged()
                held[:] = [(terms, counts)]
                if len(terms) > limit // 2:
                    held.clear()
                    yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                held.append(np.unique(word_hashes(_spaced(data), offsets, PUNCTUATION)[0], return_counts=True))
                yield from rows(4_000_000)
        yield from rows(0)

    return docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def lower_limit(hits: Column, trials: Column) -> Column:
    """Lower confidence limit of a probability (Wilson's score interval)."""
    share = hits / trials
    spread = _Z * F.sqrt(share * (1 - share) / trials + _Z ** 2 / (4 * trials * trials))
    return (share + _Z ** 2 / (2 * trials) - spread) / (1 + _Z ** 2 / trials)


def _disclosing(docs: DataFrame, text: str, min_contexts: int, general: float, remove: float) -> DataFrame:
    """(term, rank): terms whose disclosure of any entity exceeds a threshold."""
    likely = F.regexp_like(F.col(f"`{text}`"), F.lit(_LIKELY))
    beside = docs.where(likely).select(F.explode(arrow_udf(_beside, _BESIDE)(F.col(f"`{text}`"))).alias("b")).select("b.*")
    beside = materialize(docs.sparkSession, beside, "beside")
    pairs = beside.groupBy("kind", "entity", "term", "context").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "kind", "entity", "term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("contexts"))
    mentions = beside.groupBy("entity").agg(F.count_distinct("context").alias("surroundings"))
    pairs = materialize(docs.sparkSession, pairs.join(mentions, "entity").join(term_counts(docs, text), "term"), "pairs")
    further = F.col("contexts") - 1
    elsewhere = F.greatest(F.lit(0), F.col("n") - F.col("n_both"))
    others = further + elsewhere
    again = {r["kind"]: r["again"] for r in pairs.where(others > 0).groupBy("kind").agg(F.avg(further / others).alias("again")).collect()}
    pooled = F.get(F.array(*[F.lit(float(again.get(k, 0))) for k in range(4)]), F.col("kind"))
    missing = F.greatest(F.lit(0), min_contexts - F.col("contexts"))
    certain = lower_limit(F.col("contexts") + missing * pooled, F.col("contexts") + missing + elsewhere)
    disclosure = 1 + F.log2(certain) / _HIDDEN
    rank = F.when(disclosure >= remove, KINDS.index("name")).otherwise(KINDS.index("term"))
    judged = (F.col("contexts") >= min_contexts) | (F.col("surroundings") < min_contexts)
    return pairs.where(judged & (disclosure >= general)).groupBy("term").agg(F.max(rank).cast("int").alias("rank"))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None, min_contexts: int = 3,
                       general: float = 0.9, remove: float = 0.97) -> DataFrame:
    """The kept columns of every document with ``base`` (entities) and ``all`` (entities and disclosing terms).

    Both are arrays of (start, rank, end), where rank is the index in ``KINDS``.
    """
    prepare_workers(docs.sparkSession)
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("base", "all")]
    folder, shards = save_table(_disclosing(docs, text, min_contexts, general, remove), "term", "rank")

    def find(texts: pa.Array) -> pa.Array:
        base, every = [], []
        for lo, hi, data, offsets in slices(texts):
            plain = _spaced(data)
            starts, ends, first = words(plain, offsets, PUNCTUATION)
            keys, which = np.unique(stretch_hashes(prefix_hashes(plain), starts, ends), return_inverse=True)
            rank = look_up(folder, shards, keys, "term", "rank")[0].astype(int)[which]
            own = texts.slice(lo, hi - lo)
            hits = [np.flatnonzero(rank[a:b]) + a for a, b in zip(first[:-1], first[1:])] if rank.any() else [()] * (hi - lo)
            for i, likely in enumerate(pc.match_substring_regex(own, _LIKELY).to_pylist()):
                entities = entity_spans(own[i].as_py()) if likely else []
                spans = list(entities)
                if len(hits[i]):
                    raw = data[offsets[i]:offsets[i + 1]].tobytes()
                    at = end = 0
                    for k in hits[i]:
                        at += len(raw[end:starts[k] - offsets[i]].decode())
                        begin, end = at, int(ends[k] - offsets[i])
                        at += len(raw[starts[k] - offsets[i]:end].decode())
                        if not any(s < at and begin < e for s, _, e in entities):
                            spans.append((begin, int(rank[k]), at))
                base.append(entities)
                every.append(sorted(spans))
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "rank", "end")]))
        return pa.StructArray.from_arrays([pa.array([[dict(zip(("start", "rank", "end"), s)) for s in own] for own in x], kind)
                                           for x in (base, every)], ["base", "all"])

    found = arrow_udf(find, f"base {SPANS}, all {SPANS}")(F.col(f"`{text}`"))
    name = free_name(keep, "_found")
    return docs.select(*[F.col(f"`{c}`") for c in keep], found.alias(name)).select(
        *[F.col(f"`{c}`") for c in keep], f"{name}.base", f"{name}.all")


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        if text is not None and own:
            parts, end = [], 0
            for s in own:
                if s["start"] >= end:
                    parts += [text[end:s["start"]], MASKS[KINDS[s["rank"]]]]
                end = max(end, s["end"])
            text = "".join(parts) + text[end:]
        out.append(text)
    return pa.array(out, pa.string())


def mask_personal_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with every span replaced by its mask; all columns stay."""
    found = find_personal_data(docs, text, **options)
    masked = arrow_udf(_mask, "string")(F.col(f"`{text}`"), F.col("all"))
    return found.select(*[masked.alias(c) if c == text else F.col(f"`{c}`") for c in found.columns[:-2]])


def span_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"])
    counts = [count_of_kind("base", k).alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("all")).alias("spans"))
