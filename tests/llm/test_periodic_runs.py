"""Periodic runs against a search of all periods. All texts are made up for the tests."""

import hashlib
import random
import re

from terrastat.llm.periodic_runs import run_report, with_periodic_runs


def all_runs(words, shortest=6, repeats=4):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        s = 0
        while s + p < len(words):
            e = s
            while e + p < len(words) and words[e] == words[e + p]:
                e += 1
            if e + p - s >= max(shortest, repeats * p):
                found.setdefault((s, e + p), p)  # the smallest period comes first
            s = max(e, s) + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def texts():
    rng = random.Random(5)
    out = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 3000, "a\x0bb\x0ca\rb " * 9]
    for _ in range(400):
        parts = []
        for _ in range(rng.randint(0, 8)):
            phrase = [rng.choice("abc") for _ in range(rng.randint(1, rng.choice((2, 5, 40))))]
            parts += phrase * rng.choice((1, 1, 4, 5, 9)) + phrase[:rng.randint(0, len(phrase))]
        out.append(rng.choice((" ", "  ", "\n")).join(parts) + rng.choice(("", " ", "\n")))
    nested = ["a", "a", "a", "a", "a", "a", "b"] * 5 + ["c"]
    return [*out, " ".join(nested * 4), " ".join(str(i % 700) for i in range(3500))]


def test_runs_equal_a_search_of_all_periods(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows + [(0, "a a a a a a a")], "doc_id long, text string").repartition(3)
    found = with_periodic_runs(docs).collect()
    assert len(found) == len(rows) + 1
    seen = 0
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = all_runs(words)
        seen += len(runs)
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert seen > 500


def test_report_names_the_longest_run(spark):
    rows = [(1, "a a a a a a b b b b b b c", 1), (2, "nothing here", 2), (None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    one, two, none = (next(r for r in run_report(docs).collect() if r["doc_id"] == i) for i in (1, 2, None))
    assert tuple(one)[1:6] == (2, 0, 6, 1, 6000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(two)[1:6] == tuple(none)[1:6] == (0, None, None, None, None)
    assert none["runs_sha256"] == none["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
