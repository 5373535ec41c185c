"""The stages of the training-set pipeline one after another."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "un", "ge", "ver"]}  # invented languages
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, slot string, fingerprint string"


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_every_stage_takes_effect(spark, scratch_dir, tokenizer):
    rng = random.Random(4)
    texts = [(lang, " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(60)))
             for lang in ["aa", "bb"] * 100]
    good = set(range(len(texts)))
    copies = {200: 0, 201: 0, 202: 1}  # the same words as another document
    texts += [(None, texts[k][1] + " ") for k in copies.values()]
    texts += [(None, "".join(rng.choices("bcdfgjlpqwxyz ", k=600))), (None, "kato mire"), (None, None), (None, ""),
              (None, "kato mire toka remi kato\n" * 40)]  # gibberish, short, missing, empty and repetitive
    rows = [(i, "web", lang, len(t or ""), t, "s", None) for i, (lang, t) in enumerate(texts)]
    rows.append(rows[5])  # a repeated row
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    found = {r.doc_id for r in pieces}
    groups = {copies.get(i, i) for i in found}
    assert len(groups) == len(found) and groups <= good and len(groups) > 0.95 * len(good)
    filled = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048


def test_no_documents_give_no_sequences(spark, scratch_dir, tokenizer):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
