r"""Secrets in texts: patterns, and tokens that look random, in Spark SQL functions only.

Passwords and tokens in assignments, access keys and long hexadecimal strings have
patterns. A key pasted on its own has none, but its characters follow each other
differently from those of an ordinary identifier. Two first-order Markov models of
characters, one of secrets and one of ordinary words, are counted from labelled
samples; a token of 8 or more characters whose log-likelihood ratio exceeds the
margin for its length is reported as ``random``. ``labelled_tokens`` takes the samples from the texts themselves: the
values that patterns find, and the words outside them.

Defined results: a null text is an empty one and holds nothing. Texts without any
secret give no ``random`` spans, since there is nothing to learn from. Equal texts
have equal spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import count_of_kind

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}+"
TOKEN = r"[A-Za-z0-9+/_=-]{8,}+"
LONG = 20  # tokens from this length on share one margin
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def matches(text: Column, pattern: str, rank: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all leftmost matches, or of the wanted ones: the text between them gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    sized = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(
        F.length(b).alias("gap"), F.length(m).alias("n"), m.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(held: Column, m: Column) -> Column:
        begin = held["at"] + m["gap"]
        own = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + m["n"]).alias("end"), m["value"].alias("value"))
        spans = F.concat(held["spans"], F.array(own))
        spans = F.when(wanted(m["value"]), spans).otherwise(held["spans"]) if wanted else spans
        return F.struct((begin + m["n"]).alias("at"), spans.alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(sized, start, add, lambda x: x["spans"])).otherwise(
        F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans of assigned secrets, access keys and long hexadecimal strings; ``value`` is the secret itself."""
    assigned = F.transform(matches(text, ASSIGN, 0), lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGN, 2)))
    return F.array_sort(F.concat(F.filter(assigned, lambda s: F.length(s["value"]) >= 8),
                                 F.filter(matches(text, ACCESS, 1), lambda s: s["end"] - s["start"] >= 16),
                                 matches(text, HEX, 2)))


def labelled_tokens(docs: DataFrame, text: str = "text", most_rows: int = 50_000) -> DataFrame:
    """(token, secret) from at most about ``most_rows`` texts, chosen by a hash of the text."""
    share = min(1.0, most_rows / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20)))
    some = some.select(F.col(text).alias("text"), pattern_spans(F.coalesce(F.col(text), F.lit(""))).alias("s"))
    secrets = some.select(F.explode("s.value").alias("token"), F.lit(True).alias("secret"))
    plain = F.filter(F.split("text", r"[^A-Za-z0-9+/_=.-]+"), lambda w: F.length(w) >= 6)
    return secrets.unionByName(some.where(F.size("s") == 0).select(F.explode(plain).alias("token"), F.lit(False).alias("secret")))


def fit_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, secrets against ordinary words."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substr(F.col("token"), i, F.lit(2)))
    counts = labelled.where(F.length("token") > 1).select("secret", F.explode(pairs).alias("pair"))
    seen = {(r["secret"], r["pair"]): r["n"] for r in counts.where(F.col("pair").rlike(f"^[{ALPHABET[:-2]}.-]{{2}}$"))
            .groupBy("secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not any(secret for secret, _ in seen):
        return []
    size = len(ALPHABET)

    def model(secret: bool) -> list[float]:
        """Log probability of each character after each other; rare contexts lean on the characters' own shares."""
        rows = [[seen.get((secret, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        totals = [sum(column) + 0.5 for column in zip(*rows)]
        shares = [x / sum(totals) for x in totals]
        return [math.log((x + size * share) / (sum(row) + size)) for row in rows for x, share in zip(row, shares)]

    return [round(a - b, 3) for a, b in zip(model(True), model(False))]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, secret against ordinary word."""
    table = F.expr(f"array({', '.join(f'{x}D' for x in ratios)})")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                       lambda a, b: F.get(table, a * len(ALPHABET) + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def fit_margins(labelled: DataFrame, ratios: list[float], margin: float = 15.0) -> list[float]:
    """The margin for each length up to ``LONG``: the one with the fewest errors on labelled tokens not used for ``ratios``.

    Secrets are also cut to each shorter length. ``margin`` holds from ``LONG`` on, and where no secret is labelled.
    """
    margins = [margin] * (LONG + 1)
    if not ratios:
        return margins
    most = F.least(F.length("token"), F.lit(LONG - 1))
    sizes = F.when(F.col("secret"), F.sequence(F.lit(8), most)).otherwise(F.array(F.length("token")))
    cut = labelled.where(F.length("token") >= 8).where(F.col("secret") | (F.length("token") < LONG))
    cut = cut.select("secret", "token", F.explode(sizes).alias("n"))
    counts = cut.groupBy("n", "secret", F.ceil(log_ratio(F.substr("token", F.lit(1), F.col("n")), ratios)).alias("above")).count().collect()
    for n in {r["n"] for r in counts if r["secret"]}:
        own = [r for r in counts if r["n"] == n]
        errors = {m: sum(r["count"] for r in own if r["secret"] != (r["above"] > m)) for m in {r["above"] + k for r in own for k in (-1, 0)}}
        margins[n] = float(max(errors, key=lambda m: (-errors[m], m)))
    return margins


def random_spans(text: Column, ratios: list[float], margin: float | list[float]) -> Column:
    """Spans of tokens that the model of secrets explains better by ``margin``, which may be a list by length."""
    if not ratios:
        return F.array().cast(SPANS)
    margins = F.array(*[F.lit(float(m)) for m in (margin if isinstance(margin, list) else [margin])])
    return matches(text, TOKEN, 3, lambda token: log_ratio(token, ratios) > F.get(
        margins, F.least(F.length(token), F.size(margins) - 1)))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", margin: float | list[float] = 15.0) -> DataFrame:
    """Add ``base`` (pattern spans) and ``all`` (with random tokens outside them) to each document."""
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("base", "all", "_likely")]
    found = docs.select(*kept, pattern_spans(value).alias("base"), random_spans(value, ratios, margin).alias("_likely"))
    apart = F.filter("_likely", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.select(*kept, "base", F.array_sort(F.concat("base", apart)).alias("all"))


def span_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled, held_out = labelled_tokens(docs), F.pmod(F.xxhash64("token"), F.lit(5)) == 0
    ratios = fit_ratios(labelled.where(~held_out))
    found = find_secrets(docs, ratios, margin=fit_margins(labelled.where(held_out), ratios))
    counts = [count_of_kind("base", k).alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("all")).alias("spans"))
