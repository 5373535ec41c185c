"""Operators on texts, against plain versions and small hand-built rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from sitetally.llm import language_id, quality_rules, simhash, token_counts

ODD_TEXTS = [None, "", " ", "\n\n", "one", "É É a\tb", "x" * 200_000, "w " * 50_000, "😀 é\x00"]


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string"] + [
        f"{name} string" for name in more]))


# -- quality rules --------------------------------------------------------------

def plain_repeats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in twice for k in range(5)})


def test_repeated_windows_match_a_plain_count():
    rng = random.Random(1)
    for size in (0, 4, 5, 6, 30, 300):
        for kinds in (1, 2, 5, 100):
            text = " ".join(f"w{rng.randrange(kinds)}" for _ in range(size))
            assert quality_rules.TextFacts(text).n_repeat_words == plain_repeats(text)


def test_facts_of_a_text():
    t = quality_rules.TextFacts("a b#\n\n a b#\na b#\n$ é x\n$ é x")
    assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines) == (10, 17, 5, 2)


def test_verdicts_do_not_depend_on_the_order_of_rules(spark):
    good = " ".join(f"word{i}" for i in range(40))
    texts = [good, good.upper(), "# ".join(good.split()), "same old line of text here\n" * 9, None, "short"]
    docs = table(spark, texts)
    kept = {frozenset(r.doc_id for r in quality_rules.keep_good(docs, rules).collect())
            for rules in (quality_rules.RULES, quality_rules.RULES[::-1])}
    assert kept == {frozenset({0})}


def test_measures_and_verdicts_match_a_plain_version(spark, scratch_dir):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(["w#", "W", "word", "longer", "\n"]) + str(rng.randrange(kinds)) for _ in range(size))
                           for size in (9, 10, 11, 60, 400) for kinds in (1, 3, 40, 10_000))]
    table(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in quality_rules.quality_rules_query(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n, chars, symbols = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or ""))
        repeats = len(lines) - len(set(lines))
        upper, lower = sum(c.isupper() for c in text or ""), sum(c.islower() for c in text or "")
        broken = {"too_few_words": n < 10, "repeats_itself": 100 * plain_repeats(text or "") > 20 * n,
                  "full_of_symbols": symbols > n / 10, "shouts": upper > 0.6 * max(1, upper + lower),
                  "repeats_lines": repeats > len(lines) / 3, "odd_word_length": chars < 1.5 * n or chars > 200 * n}
        first = next((name for name, is_broken in broken.items() if is_broken), None)
        assert tuple(got[i]) == (i, n, chars, symbols, repeats, plain_repeats(text or ""),
                                 broken["too_few_words"] or broken["repeats_itself"], first is None, first)


def test_costly_rules_that_reject_nothing_run_last():
    never = quality_rules.Rule("never", lambda t: t.n_repeat_words < 0)
    always = quality_rules.Rule("always", lambda t: True)
    assert quality_rules.order_rules(["a b c"] * 5, [never, always]) == [always, never]


def test_quality_keeps_columns_and_bears_odd_rows(spark):
    docs = table(spark, ODD_TEXTS, quality=["q"] * len(ODD_TEXTS))
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs).count() == 0
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


# -- SimHash --------------------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    for text in [*ODD_TEXTS[:6], "A b", "The cat sat on THE mat É", "a b c " * 30, ODD_TEXTS[8]]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_shares_a_key():
    masks = simhash.covering_masks()
    for a, b in combinations(range(64), 2):
        assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def plain_groups(values):
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            x, y = sorted((top(a), top(b)))
            group[y] = x
    return {frozenset(v for v in values if top(v) == t) for t in map(top, values)}


def test_groups_of_fingerprints_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(30)} | {0}
    crowd = rng.getrandbits(64)
    for _ in range(120):  # many near one value, and chains that wander off from others
        values.add(crowd ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    for start in list(values)[:5]:
        for _ in range(8):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(start)
    prints = spark.createDataFrame([(simhash._signed(v),) for v in values], "fp long")
    found: dict[int, set[int]] = {}
    for r in simhash.group_prints(prints.union(prints)).collect():
        found.setdefault(r.root, set()).add(r.fp % 2**64)
    assert {frozenset(g) for g in found.values()} == plain_groups(sorted(values))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    texts = [text, "other words in here", text, text.upper(), None, "", "last one of them all"]
    docs = table(spark, texts, row_key=["k"] * 7)
    ids = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert ids == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6}
    kept = simhash.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 6] and kept.columns == docs.columns
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.keep_one_of_each(nameless).count() == 4


# -- language -------------------------------------------------------------------

# Invented languages for the test: words made of each one's own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "un", "ge", "ver"], "cc": ["ão", "qu", "el", "ña"]}


def invented(lang, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    learn = table(spark, [invented(k, rng) for k in langs], lang=langs).withColumnRenamed("doc_id", "id")
    model = language_id.train(learn)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(200)]
    found = language_id.predict(model, [invented(k, rng, rng.randint(3, 60)) for k in langs])
    assert (found["lang"] == langs).mean() > 0.98 and found["rejected"].mean() < 0.02
    noise = "".join(rng.choices("bcdfgjlpqwxyz ", k=400))  # gibberish made for the test
    odd = language_id.predict(model, [noise, *ODD_TEXTS, "12 34"])
    assert odd["rejected"][0] and odd["score"].between(0, 1).all()
    assert (odd["lang"][[1, 2, 3, 4, 10]] == "und").all() and odd["lang"][5] != "und"


def test_probabilities_add_up_to_one():
    import numpy as np
    import pandas as pd
    text = " abracadabra abba "
    grams = Counter(text[i:i + 3] for i in range(len(text) - 2))
    model = language_id.learn(pd.DataFrame([("x", g, n) for g, n in grams.items()],
                                           columns=["lang", "gram", "n"]), ["x"], order=3)
    alphabet = sorted({g[-1] for g in grams}) + ["?"]  # one unseen character stands for all
    for context in ("ab", "zz", "br", " a"):
        columns = [np.full(len(alphabet), ord(c), np.uint64) for c in context]
        columns.append(np.array([ord(c) for c in alphabet], np.uint64))
        assert np.exp(language_id.log_probabilities(model, columns)).sum() == pytest.approx(1, abs=1e-4)


def plain_probability(tables, discounts, floor, gram):
    """Interpolated Kneser-Ney from dictionaries of counts, one per n-gram length."""
    if not gram:
        return floor
    seen, cut = tables[len(gram)], discounts[len(gram)]
    mates = [n for g, n in seen.items() if g[:-1] == gram[:-1]]
    shorter = plain_probability(tables, discounts, floor, gram[1:])
    if not mates:
        return shorter
    return (max(seen[gram] - cut, 0) + cut * len(mates) * shorter) / sum(mates)


def test_models_match_plain_dictionaries():
    import numpy as np
    import pandas as pd
    texts = {"x": " abracadabra abba barbara ", "y": " cacao banana cabana nada "}
    counts = {k: Counter(t[i:i + 3] for i in range(len(t) - 2)) for k, t in texts.items()}
    model = language_id.learn(pd.DataFrame([(k, g, n) for k, c in counts.items() for g, n in c.items()],
                                           columns=["lang", "gram", "n"]), list(texts), order=3)
    alphabet = sorted({g[-1] for c in counts.values() for g in c})
    wanted = [a + b + c for a in "ab ?" for b in [*alphabet, "?"] for c in [*alphabet, "?"]]
    columns = [np.array([ord(g[i]) for g in wanted], np.uint64) for i in range(3)]
    got = language_id.log_probabilities(model, columns)
    for k, c in enumerate(counts.values()):
        tables = {3: c}
        for size in (2, 1):
            tables[size] = Counter(g[1:] for g in tables[size + 1])
        discounts = {}
        for size, seen in tables.items():
            once, twice = (sum(n == times for n in seen.values()) for times in (1, 2))
            discounts[size] = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        plain = [plain_probability(tables, discounts, 1 / (len(alphabet) + 1), g) for g in wanted]
        assert np.exp(got[:, k]) == pytest.approx(plain, rel=1e-4)


def test_a_language_with_few_texts_is_learnt_from_them(spark):
    rng = random.Random(8)
    aside = [r.id for r in spark.range(1000).where(
        F.pmod(F.hash("id"), F.lit(language_id.CALIBRATION_SHARE)) == 0).limit(2).collect()]
    rows = [(i, "rare", invented("aa", rng, 60).replace("mi", "im")) if i in aside else (i, k, invented(k, rng, 60))
            for i, k in enumerate(["aa", "bb"] * (150 + max(aside)))]
    model = language_id.train(spark.createDataFrame(rows, "id long, lang string, text string"))
    found = language_id.predict(model, [invented("aa", rng, 40).replace("mi", "im") for _ in range(20)])
    assert (found["lang"] == "rare").all() and not found["rejected"].any()


def test_without_labels_everything_is_rejected(spark):
    docs = table(spark, ["some text", None], lang=[None, "xx"])
    assert language_id.train_on(docs) is None
    assert language_id.keep_identified(docs, None).count() == 0


# -- token counts ---------------------------------------------------------------

@pytest.fixture(scope="module")
def piece_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, token_counts.MODEL)


def test_counts_match_the_library(spark, piece_model):
    rng = random.Random(4)
    bits = ["a", "b", " ", "   ", "the", "ing", "é", "\n", "199", "-", "==", "▁", "中文", "http://", "\t", "<s>"]
    texts = [*ODD_TEXTS, " " * 5000 + "x", "abab" * 900, "=-" * 700,
             *("".join(rng.choices(bits, k=rng.randint(1, 50))) for _ in range(500)),
             "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000))]
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    counted = table(spark, texts).select("doc_id", token_counts.token_count(piece_model, F.col("text")).alias("n"))
    got = {r.doc_id: r.n for r in counted.collect()}
    assert [got[i] for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]
