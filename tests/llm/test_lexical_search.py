"""Ranked search against a plain scan that scores every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from sitetally.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, best):
    held = [(i, plain_terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_terms = len(held), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        scores = []
        wanted = set(plain_terms(text))
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in t for _, t in held) + 1)))
                  for w in wanted}
        for doc, terms in held:
            m = 100 - 50 + (50 * len(terms) * n_docs) // n_terms
            score = sum(weight[w] * ((1_000_000_000 * n) // (1000 * n + 20 * m))
                        for w in wanted if (n := terms.count(w)))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(out)


@pytest.mark.parametrize("bucket, best, chars", [(16, 5, 4 << 20), (2048, 50, 4 << 20), (64, 7, 400)])
def test_ranks_equal_a_plain_scan(spark, monkeypatch, bucket, best, chars):
    rng = random.Random(bucket)
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", chars)
    words = ["été", "Été", "a", "A", "x1", "über", "日本", *(f"w{i}" for i in range(200))]
    spread = [1 / (k + 1) for k in range(len(words))]

    def text(n):
        return "".join(w + rng.choice([" ", ", ", "-", "\n", "\x7f"]) for w in rng.choices(words, spread, k=n))

    docs = [(i, text(rng.choice([0, 1, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1] + " w150 w151") for i in range(150)] + [(5000, None), (5001, "!?"), (5002, "w9 " * 3000)]
    items = [(i, text(rng.randint(1, 25))) for i in range(20)] + [(20, "w150 w151 w150"), (21, "unseen")]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame([*items, (22, None), (23, "...")], "item_id long, text string")
    got = lexical_search.search(rows, asked, best=best).collect()
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == plain_search(docs, items, best)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "b a"), (3, "a b"), (3, "a b"), (4, "c"), (5, "d"), (6, "e")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(None, "A"), (None, "b"), (1, "c"), (1, "c")], "item_id long, text string")
    got = sorted(((r.item_id or -1, r.rank, r.doc_id) for r in lexical_search.search(docs, items).collect()))
    assert got == [(-1, 1, None), (-1, 2, 3), (-1, 3, 3), (1, 1, 4)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
