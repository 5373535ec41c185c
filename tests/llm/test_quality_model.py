"""The byte network: whole coverage, right slopes, and accuracy on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sitetally.llm import quality_model as model


@pytest.mark.parametrize("size", [0, 1, 7, 255, 256, 257, 506, 507, 5000])
def test_chunks_hold_every_filter_position_once(size):
    text = np.random.default_rng(size).integers(0, 256, size).astype(np.uint8).tobytes()
    rows = model.chunks(text)
    places = [(k * model.STEP + p, row[p:p + model.WIDTH].tolist()) for k, row in enumerate(rows)
              for p in range(0, model.CHUNK - model.WIDTH + 1, model.STRIDE)]
    assert [at for at, _ in places] == list(range(0, len(places) * model.STRIDE, model.STRIDE))
    padded = list(text) + [model.PADDING] * model.CHUNK
    assert all(seen == padded[at:at + model.WIDTH] for at, seen in places if at + model.WIDTH <= len(padded))
    assert places[-1][0] + model.WIDTH >= size


def test_network_equals_a_plain_one_byte_by_byte():
    net = model.new_network(np.random.default_rng(3))._replace(base=np.array([0.3], "f4"))
    text = bytes(random.Random(1).choices(range(256), k=700))
    want = []
    for codes in model.chunks(text):
        strongest = [max(sum(float(net.numbers[codes[p + k], j]) * float(net.filters[k * model.BYTE_NUMBERS + j, f])
                             for k in range(model.WIDTH) for j in range(model.BYTE_NUMBERS))
                         for p in range(0, model.CHUNK - model.WIDTH + 1, model.STRIDE)) for f in range(3)]
        seen = model.answers(net, model.windows(net, codes[None])).max(axis=1)[0]
        assert seen[:3] == pytest.approx(strongest, rel=1e-4)
        want.append(model.judged(net, seen[None], codes[None])[2][0])
    assert model.evidence(net, model.chunks(text)) == pytest.approx(want, rel=1e-4)
    assert model.scores(model.Model(0.5, net), [text.decode("latin-1")]).shape == (1,)


def test_slopes_match_small_changes():
    rng = np.random.default_rng(4)
    net = model.new_network(rng)
    codes = np.concatenate([model.chunks(rng.integers(0, 256, n).astype(np.uint8).tobytes()) for n in (90, 400)])
    text, good = np.array([0, 1, 1]), np.array([1.0, 0.0])

    def loss(changed):
        told = np.bincount(text, model.evidence(changed, codes).astype(float)) / np.bincount(text)
        return np.mean(np.log1p(np.exp(np.where(good > 0, -told, told))))

    slope = model.slopes(net, codes, text, good)
    for name in net._fields[1:]:
        way = slope._asdict()[name].astype("f4")
        step = 1e-2 / max(1e-9, float(np.abs(way).max()))
        after, before = (loss(net._replace(**{name: net._asdict()[name] + s * step * way})) for s in (0.5, -0.5))
        assert (after - before) / step == pytest.approx(float((way.astype(float) ** 2).sum()), rel=0.1)


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(5)
    parts = ["the", "on", "er", "ing", "ash", "tor", "men", "li", "ou", "sta"]

    def text(good):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 300))]
        kind = 3 if good else rng.randint(0, 2)
        return [" ".join(w + "$$$" for w in words), " ".join(w.upper() + "!!" for w in words),
                " ".join(w for w in words[:30] for _ in range(20)), " ".join(words) + "."][kind]

    rows = [(i, text(i % 4 > 0), i % 4 > 0) for i in range(1600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9998, None, "x"), (9999, "", "x")],
                                 "doc_id long, text string, good string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows if i < 1200] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    learned = model.train(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", model.quality_score(learned, docs.text).alias("score")).collect()}
    assert got[9998] == got[9999] and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) == g for i, _, g in rows[1200:]) > 0.97 * 400


def test_without_both_labels_the_share_is_the_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, share in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)):
        learned = model.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert learned == model.Model(share)
        assert [r[0] for r in docs.select(model.quality_score(learned, docs.text)).collect()] == [share] * 2
    assert docs.limit(0).select(model.quality_score(model.Model(0.5), docs.text)).count() == 0
