"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses, card numbers and keys here are made up for the tests.
"""

import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from terrastat.llm import (decontamination, fingerprints, html_text, jaccard_join, kneser_ney, language_id, packing, pii,
                           secret_scan, suffix_dedup)

DOCS = "doc_id bigint, text string"
WORDS = ["".join(p) for p in itertools.product("bdfg", "aeiou", "lmnr")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_rows(rng):
    """Null, empty, blank and one-word texts, a repeated row, and a very long text."""
    return [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "one"), (904, "one"), (905, prose(rng, 30_000))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(3, 120))) for i in range(60)]
    for i in range(60, 90):
        words = rows[i - 60][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    return rows + odd_rows(rng)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(spark, texts):
    rng, passage = random.Random(12), prose(random.Random(13), 25)
    for i in range(1000, 1200, 2):  # three of four shingles are the same
        short = prose(rng, 7)
        texts = texts + [(i, short), (i + 1, short + " more")]
    texts = texts + [(i, prose(rng, 20) + " " + passage + " " + prose(rng, 20)) for i in range(1200, 1260)]
    texts = texts + [(i + 100, t + " " + prose(rng, 9)) for i, t in texts if 1200 <= i < 1230]
    sets, root = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    found = jaccard_join.link_documents(spark.createDataFrame(texts, DOCS)).collect()
    assert len(found) == len(texts)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(sets[i]), find(i)) for i in sets}


def test_parity_bits_bound_the_difference():
    rng = np.random.default_rng(3)
    for common, a, b in itertools.product((0, 1, 40, 900), (0, 3, 70), (0, 5, 2000)):
        x = rng.integers(0, 2**63, common + a + b, dtype=np.uint64)
        apart = jaccard_join.bits_apart(jaccard_join.parity_bits(x[:common + a]),
                                        jaccard_join.parity_bits(np.delete(x, slice(common, common + a))))
        assert apart <= a + b and (apart > 0 or (a + b) % 2 == 0)


def test_repeats_equal_a_scan_of_all_strings(spark):
    rng = random.Random(8)
    shared = prose(rng, 30)
    rows = [(i, prose(rng, 40) + shared[i:60 + 7 * i] + "é" + prose(rng, 20)) for i in range(15)] + odd_rows(rng)
    seen, want = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], i) < i:
                gone[k:k + 50] = True
        want[i] = (len(raw), int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes())
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows) and any(r["n_removed"] for r in found)
    assert all((r["n_bytes"], r["n_removed"], bytes(r["kept"])) == want[r["doc_id"]] for r in found)


def test_items_are_found_despite_case_marks_and_a_changed_word(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, 45)) for i in range(8)] + [(8, None), (9, "too short")]
    changed = items[2][1].split()
    changed[20] = "changed"
    rows = [(1, prose(rng, 50) + " " + items[0][1].upper() + "! " + prose(rng, 9)), (2, " ".join(changed)),
            (3, items[1][1][:80]), (4, prose(rng, 200))] + odd_rows(rng)
    docs, wanted = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_items(docs, wanted).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 2)}
    assert decontamination.without_items(docs, wanted).count() == len(rows) - 2


def test_items_do_not_depend_on_their_block(spark):
    rng = random.Random(31)
    template = prose(rng, 22)
    items = [(i, template + " " + prose(rng, 22)) for i in range(41)]
    rows = []
    for i, text in items:
        words = text.split()
        words[32] = "changed"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, DOCS)
    wanted = spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)
    one, many = ({(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_items(
        docs, wanted, least=0.5, block_items=n).collect()} for n in (100, 20))
    assert len(one) >= 41 and one == pytest.approx(many)


def test_the_telling_part_of_an_item_is_found_without_the_shared_part(spark):
    rng = random.Random(41)
    template = prose(rng, 37)
    own = [prose(rng, 28) for _ in range(60)]
    items = [(i, template + " " + text) for i, text in enumerate(own)] + [(i, template + " " + prose(rng, 28)) for i in range(60, 2000)]
    docs = spark.createDataFrame(list(enumerate(own)) + [(99, template)], DOCS)
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(60)}


def test_break_costs_equal_all_ways_to_break_a_text():
    rng = np.random.default_rng(8)
    for n, size in itertools.product((6, 9, 12), (6, 7, 8)):
        if size > n:
            continue
        weights = np.concatenate([rng.random(n - 4), np.zeros(4)])
        best = math.inf
        for breaks in itertools.product((0, 1), repeat=n - 1):
            at = [k + 1 for k, b in enumerate(breaks) if b]
            if all(any(a < b < a + size for b in at) for a in range(n - size + 1)):
                lost = {s for b in at for s in range(max(0, b - 4), b)}
                best = min(best, sum(weights[s] for s in lost))
        found = decontamination.break_costs(weights[:, None], np.array([n]), size)
        assert found[0] == pytest.approx(best)


def test_personal_data_is_masked(spark):
    rows = [(1, "mail a.b@c.org, card 4111 1111 1111 1111, call +1 (555) 010-9999 from 10.0.0.1"), (2, "1.2.3.999 x@y")]
    found = pii.mask_personal_data(spark.createDataFrame(rows + odd_rows(random.Random(1)), DOCS)).collect()
    by_id = {r["doc_id"]: r["text"] for r in found}
    assert by_id[1] == "mail [EMAIL], card [CARD], call [PHONE] from [IP]"
    assert by_id[2] == rows[1][1] and by_id[900] is None and len(found) == 9


def test_addresses_with_thousands_of_zeros():
    zeros = "0" * 5000
    assert [s[1] for s in pii.entity_spans(f"{zeros}.1.1.1 and {zeros}256.1.1.1 and 0.0.0.0")] == [1, 1]


def test_a_name_seen_only_with_one_address_is_removed(spark):
    rows = [(i, f"{w} wrote Zorro to bob@x.org on {w}day") for i, w in enumerate(["mon", "tues", "wednes", "thurs"])]
    rows += [(i, "someone wrote on") for i in range(10, 200)]
    found = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == "mon wrote  to [EMAIL] on monday" and found[10] == "someone wrote on"


@pytest.mark.parametrize("others", [50, 20_000])
def test_a_term_is_judged_alike_in_a_small_and_a_large_corpus(spark, others):
    rows = [(i, f"{w} wrote Zorro to bob@x.org on {w}day") for i, w in enumerate(["mon", "tues", "wednes", "thurs"])]
    rows += [(5, "once Mirabel met cat@z.org near Oldtown"), (6, "Mirabel"), (7, "Oldtown"), (8, "once met near")]
    rows += [(i, "someone wrote on") for i in range(10, 10 + others)]
    found = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == "mon wrote  to [EMAIL] on monday"
    assert found[5] == "once Mirabel met [EMAIL] near Oldtown"


def test_a_disclosing_name_goes_from_all_documents(spark):
    rows = [(i, f"{w} wrote Zorro to bob@x.org on {w}day") for i, w in enumerate(["mon", "tues", "wednes", "thurs"])]
    rows += [(5, "“Zorro”, é zorro’s " + "and so on " * 8 + "bob@x.org")] + [(i, "someone wrote on") for i in range(10, 4000)]
    rows += [(6, "Zorro"), (7, None), (8, "someone on Quimby ann@y.org wrote on"), (9, "on ann@y.org Quimby someone wrote")]
    found = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(spark.createDataFrame(rows, DOCS), general=0.85).collect()}
    assert found[6] in ("", "[TERM]") and found[7] is None and "orro" not in found[5] and found[10] == "someone wrote on"
    assert "Quimby" not in found[8] + found[9] and found[8].startswith("someone on ")


def test_secrets_and_their_places(spark):
    key = "".join(random.Random(5).choice("0123456789abcdef") for _ in range(40))
    rows = [(1, f'ä token = "{key}" then AKIA{"A1" * 8} and PASSWORD: short'), (2, "token=secret: abcdefgh")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows + odd_rows(random.Random(1)), DOCS), [])
    found = {r["doc_id"]: [(secret_scan.KINDS[s["rank"]], s["start"], s["end"]) for s in r["base"]] for r in found.collect()}
    text = rows[0][1]
    assert found[1] == [("assign", 2, text.index(key) + 40), ("hex", text.index(key), text.index(key) + 40),
                        ("access", text.index("AKIA"), text.index("AKIA") + 20)]
    assert not any(found[i] for i in found if i != 1)


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(6)
    chars = secret_scan.ALPHABET[:62]
    secrets = ["".join(rng.choice(chars) for _ in range(32)) for _ in range(80)]
    labelled = [(s, True) for s in secrets[:60]] + [("".join(rng.sample(WORDS, 8)), False) for _ in range(60)]
    ratios = secret_scan.fit_ratios(spark.createDataFrame(labelled, "token string, secret boolean"))
    plain = ["".join(rng.sample(WORDS, 9)) for _ in range(20)]
    rows = list(enumerate([f"see {t} here" for t in secrets[60:] + plain]))
    found = {r["doc_id"]: len(r["all"]) for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCS), ratios).collect()}
    assert [found[i] for i in range(40)] == [1] * 20 + [0] * 20


def test_short_random_tokens_are_found(spark):
    rng = random.Random(16)
    secrets = ["".join(rng.choice(secret_scan.ALPHABET[:62]) for _ in range(32)) for _ in range(200)]
    labelled = [(s, True) for s in secrets] + [("".join(rng.sample(WORDS, rng.randint(3, 6))), False) for _ in range(400)]
    first, second = (spark.createDataFrame(labelled[i::2], "token string, secret boolean") for i in (0, 1))
    ratios = secret_scan.fit_ratios(first)
    margins = secret_scan.fit_margins(second, ratios)
    tokens = ["".join(rng.choice(secret_scan.ALPHABET[:62]) for _ in range(n)) for n in range(10, 20)]
    rows = list(enumerate(f"see {t} here" for t in tokens + ["".join(rng.sample(WORDS, 4)) for _ in range(10)]))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, DOCS), ratios, margin=margins).collect()
    assert [len(r["all"]) for r in sorted(found, key=lambda r: r["doc_id"])] == [1] * 10 + [0] * 10


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(9)
    base = prose(rng, 300).split()
    pairs = [(" ".join(base), " ".join(base[:n] + prose(rng, 300 - n).split())) for n in (300, 250, 150, 0)] + [("", ""), ("", "a b")]
    df = spark.createDataFrame(pairs, "a string, b string")
    prints = df.select("a", "b", fingerprints.fingerprint(df["a"]).alias("p"), fingerprints.fingerprint(df["b"]).alias("q"))
    for r in prints.select("a", "b", fingerprints.likeness(prints["p"], prints["q"]).alias("s")).collect():
        a, b = shingles(r["a"]), shingles(r["b"])
        assert abs(r["s"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.15


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "y"), (None, "", "z"), (2, "A b", "z"), (3, "a  B", "z")]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {r["text"]: r["fingerprint"] for r in found}
    assert len(found) == 5 and prints[None] == prints[""] == "" and prints["A b"] == prints["a  B"] != ""
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = texts + [(950, "<|endoftext|> It's ΣΑΣ é   x")]
    found = [r.asDict() for r in packing.pack_documents(spark, spark.createDataFrame(rows, DOCS), file, 256).collect()]
    tokenizer, want = Tokenizer.from_file(file), []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, s // 256, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256)]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == sorted(want)
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= math.ceil(sum(ends.values()) / 256) + 1


def test_word_model_probabilities_sum_to_one(spark):
    rng = random.Random(3)
    words = WORDS[:12]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, 13), k=20))) for i in range(50)]
    model = kneser_ney.fit_word_model(spark.createDataFrame(rows, DOCS))
    tests = [(i, f"{words[3]} {w}") for i, w in enumerate([*words, "unseen", ""])] + [(99, words[3]), (98, None)]
    found = {r["doc_id"]: r for r in kneser_ney.score_texts(spark.createDataFrame(tests, DOCS), model).collect()}
    assert model.n_words == 13 and found[98]["n_tokens"] == 1 and found[12]["n_known"] == 2
    context = [kneser_ney.tokens(*_slice(f"{words[3]} {w}"))[0][:2] for w in [*words, "unseen"]]
    ends = kneser_ney.tokens(*_slice(words[3]))[0]
    total = sum(model.probabilities(own)[0][1] for own in [*context, ends])
    assert abs(total - 1) < 1e-9


def test_word_model_equals_counts_of_three_words(spark):
    rng = random.Random(21)
    rows = [(i, " ".join(rng.choices(WORDS[:9], weights=range(1, 10), k=rng.randint(0, 25)))) for i in range(80)]
    runs = {k: {} for k in (1, 2, 3)}
    for _, text in rows:
        own = ["<s>", *text.split(), "</s>"]
        for i in range(1, len(own)):
            if i > 1:
                runs[3][tuple(own[i - 2:i + 1])] = runs[3].get(tuple(own[i - 2:i + 1]), 0) + 1
            else:
                runs[2][tuple(own[:2])] = runs[2].get(tuple(own[:2]), 0) + 1
    for k in (3, 2):
        for run in runs[k]:
            runs[k - 1][run[1:]] = runs[k - 1].get(run[1:], 0) + 1
    classes = {k: [sum(c == n for c in runs[k].values()) for n in (1, 2, 3, 4)] for k in runs}
    discounts = {k: kneser_ney._discounts(classes[k]) for k in runs}

    def probability(run):
        if not run:
            return 1 / (len(runs[1]) + 1)
        after = [c for other, c in runs[len(run)].items() if other[:-1] == run[:-1]]
        if not after:
            return probability(run[1:])
        d, c = discounts[len(run)], runs[len(run)].get(run, 0)
        return (max(0, c - d[min(c, 3)]) + sum(d[min(x, 3)] for x in after) * probability(run[1:])) / sum(after)

    tests = rows[:20] + [(90, f"{WORDS[0]} unseen {WORDS[8]} {WORDS[7]}"), (91, "")]
    model = kneser_ney.fit_word_model(spark.createDataFrame(rows, DOCS))
    found = {r["doc_id"]: r["score"] for r in kneser_ney.score_texts(spark.createDataFrame(tests, DOCS).coalesce(1), model).collect()}
    for i, text in tests:
        own = ["<s>", *text.split(), "</s>"]
        want = sum(math.log10(probability(tuple(own[max(0, k - 2):k + 1]))) for k in range(1, len(own)))
        assert abs(found[i] - want) < 1e-9


def _slice(text):
    raw = np.frombuffer(text.encode(), np.uint8)
    return raw, np.array([0, len(raw)])


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    kinds = {"aa": WORDS[:40], "bb": ["".join(p) for p in itertools.product("ptk", "öüy", "sx")]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=rng.randint(4, 60))), k) for i in range(200) for k in [rng.choice(["aa", "bb"])]]
    model = language_id.fit_languages(spark.createDataFrame(rows[:150], DOCS + ", lang string"))
    tests = [(i, t) for i, t, _ in rows[150:]] + [(900, None), (901, "123 !"), (902, "")]
    found = {r["doc_id"]: r for r in language_id.identify_languages(spark.createDataFrame(tests, DOCS), model).collect()}
    assert all(found[i]["lang_pred"] == k and not found[i]["rejected"] for i, _, k in rows[150:])
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] for i in (900, 901, 902))


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(17)
    kinds = {"aa": WORDS[:40], "bb": ["".join(p) for p in itertools.product("ptk", "öüy", "sx")]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=30)), k) for i in range(60) for k in kinds]
    rows += [(i, "zzz qqq zzz", "aa") for i in range(100, 6000)]
    model = language_id.fit_languages(spark.createDataFrame(rows, DOCS + ", lang string"), per_language=20)
    tests = [(i, " ".join(rng.choices(kinds["aa"], k=30))) for i in range(20)]
    found = language_id.identify_languages(spark.createDataFrame(tests, DOCS), model).collect()
    assert all(r["lang_pred"] == "aa" and not r["rejected"] and r["score"] > 0.3 for r in found)


def test_main_text_of_held_out_layouts(spark):
    words = [prose(random.Random(1), 400) + " It is. So, it was! "]
    model = html_text.fit_field(html_text.labelled_layouts(words, 300))
    tests = html_text.labelled_layouts(words, 100, seed=77)
    right = sum(model.main_text(page) == "\n".join(" ".join(t.split()) for t in main) for page, main in tests)
    assert right >= 90
    page = "<body><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One  <b>two</b><br>three.<p>Four.</article><footer>&copy; me"
    rows = [(1, page), (2, None), (3, ""), (4, "<script>x")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, html string"), model).collect()
    assert [r["text"] for r in sorted(found)] == ["A & B\nOne two three.\nFour.", "", "", ""]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert jaccard_join.link_documents(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert pii.mask_personal_data(empty).count() == 0
    assert language_id.identify_languages(empty, language_id.fit_on_training_folds(
        spark.createDataFrame([], DOCS + ", lang string"))).count() == 0
    assert kneser_ney.score_texts(empty, kneser_ney.fit_word_model(empty)).count() == 0
    assert packing.pack_documents(spark, empty, packing.word_vocabulary()).count() == 0
    assert secret_scan.fit_ratios(secret_scan.labelled_tokens(empty)) == []
