"""Phrases against a count of all of them. All texts are made up for the tests."""

import random
import re
from collections import Counter

from terrastat.llm import collocations


def expected(rows, at_least, limit):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {x: a for x, a in counts.items() if a >= at_least}
    found = {}
    for (lang, p), a in often.items():
        if len(p) < 2 or any(b >= a and len(q) > len(p) and m == lang and any(
                q[i:i + len(p)] == p for i in range(len(q))) for (m, q), b in often.items()):
            continue
        cuts = [(1000 * a * total[lang] // (often[lang, p[:k]] * often[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), often[lang, p[:k]], often[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, rows in found.items()
            for i, (s, a, p, l, r) in enumerate(sorted(rows)[:limit])}


def made_up(seed=3, n=700):
    rng = random.Random(seed)
    common = ["New York", "as well as", "the one and only thing", "ça va", "x_y z", "été"]
    rows = []
    for i in range(n):
        words = [rng.choice(common) if rng.random() < 0.3 else rng.choice("abcdefghij") for _ in range(rng.randint(0, 60))]
        rows.append(("".join(w + rng.choice((" ", " ", "  ", "\t", ". ", ",", "\n", " ")) for w in words), ["en", "fr", None][i % 3]))
    return rows + [(None, "en"), ("", None), (" .. ", "de"), ("go " * 300, "de"), ("Hot dog! " * 40, "und")] + [("same old text", "en")] * 30


def test_phrases_equal_a_count_of_all(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, n int").repartition(4)
    for share, at_least in ((0.5, 12), (0.01, 12)):  # the second sample overlooks nearly everything
        frequent = collocations.frequent_phrases(docs, at_least, share)
        found = collocations.top_phrases(collocations.score_phrases(frequent), 40).collect()
        assert len(found) > 80 and {tuple(r) for r in found} == expected(rows, at_least, 40)


def test_scores_beyond_64_bits_are_exact(spark):
    n = 9 * 10**15
    rows = [("en", "", 0, n), ("en", "a", 1, 3 * 10**12 + 1), ("en", "b", 1, 7 * 10**12), ("en", "a b", 2, 2 * 10**12 + 3)]
    found = collocations.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert found["score"] == 1000 * (2 * 10**12 + 3) * n // ((3 * 10**12 + 1) * 7 * 10**12)


def test_no_documents(spark):
    frequent = collocations.frequent_phrases(spark.createDataFrame([], "text string, lang string"))
    assert collocations.top_phrases(collocations.score_phrases(frequent)).collect() == []
