"""Quality of texts from 0 to 1 by a small convolutional network over their bytes.

A text is read whole, in chunks that overlap by less than a filter's width, so
that every run of bytes lies in one of them.  Learned filters slide over each
chunk, and each keeps its strongest answer there.  A hidden layer turns a
chunk's answers into evidence for or against it: what it holds, and what it
lacks, such as the variety of ordinary prose.  The mean evidence of all chunks
gives the probability.

The network is plain numpy.  It learns from a bounded sample of labelled texts,
as many good as bad ones, of which a few chunks each reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import read_table

CHUNK = 256
#: Bytes a filter sees, and by how many it moves on.
WIDTH, STRIDE = 8, 2
#: From the start of one chunk to the next: the first filter position that the chunk has no room for.
STEP = (CHUNK - WIDTH) // STRIDE * STRIDE + STRIDE
BYTE_NUMBERS, FILTERS, HIDDEN = 8, 32, 16
#: Texts of each label to learn from, as an expected number, and chunks taken from each at most.
TEXTS_PER_LABEL = 1500
CHUNKS_PER_TEXT = 6
EPOCHS, BATCH_TEXTS, RATE = 10, 32, 0.004
#: Chunks put through the filters at a time; bounds the memory of a task.
GROUP = 64
#: Stands for bytes beyond the end of a text.
PADDING = 256


class Network(NamedTuple):
    numbers: np.ndarray  # of each byte value, and of padding
    filters: np.ndarray
    filter_base: np.ndarray
    hidden: np.ndarray  # from filter answers and the filled share of the chunk
    hidden_base: np.ndarray
    out: np.ndarray
    base: np.ndarray


def new_network(rng: np.random.Generator) -> Network:
    def drawn(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype("f4")

    return Network(rng.standard_normal((PADDING + 1, BYTE_NUMBERS)).astype("f4") * 0.5,
                   drawn(WIDTH * BYTE_NUMBERS, FILTERS), np.zeros(FILTERS, "f4"), drawn(FILTERS + 1, HIDDEN),
                   np.zeros(HIDDEN, "f4"), drawn(HIDDEN), np.zeros(1, "f4"))


def chunks(text: bytes) -> np.ndarray:
    """All chunks of a text, one a row; the last one is filled up, an empty text is padding alone."""
    n = max(0, -(-(len(text) - CHUNK) // STEP)) + 1
    codes = np.full((n - 1) * STEP + CHUNK, PADDING, np.uint16)
    codes[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(codes, CHUNK)[::STEP]


def windows(net: Network, codes: np.ndarray) -> np.ndarray:
    """What the filters see at each of their positions: an array (chunk, position, number)."""
    numbers = net.numbers[codes].reshape(len(codes), -1)
    return np.lib.stride_tricks.sliding_window_view(numbers, WIDTH * BYTE_NUMBERS, axis=1)[:, ::STRIDE * BYTE_NUMBERS]


def answers(net: Network, seen: np.ndarray) -> np.ndarray:
    return (np.ascontiguousarray(seen).reshape(-1, seen.shape[2]) @ net.filters).reshape(*seen.shape[:2], -1)


def judged(net: Network, strongest: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and outputs of the hidden layer and the evidence of each chunk."""
    filled = (codes != PADDING).mean(axis=1, dtype="f4")
    given = np.column_stack([np.maximum(strongest + net.filter_base, 0), filled])
    hidden = np.maximum(given @ net.hidden + net.hidden_base, 0)
    return given, hidden, hidden @ net.out + net.base


def evidence(net: Network, codes: np.ndarray) -> np.ndarray:
    """Evidence of each chunk for a good text."""
    out = [np.zeros(0, "f4")]
    for i in range(0, len(codes), GROUP):
        part = codes[i:i + GROUP]
        out.append(judged(net, answers(net, windows(net, part)).max(axis=1), part)[2])
    return np.concatenate(out)


def slopes(net: Network, codes: np.ndarray, text: np.ndarray, good: np.ndarray) -> Network:
    """How the loss of some texts rises with each parameter; ``text`` numbers the text of each chunk."""
    seen = windows(net, codes)
    found = answers(net, seen)
    place = found.argmax(axis=1)
    strongest = np.take_along_axis(found, place[:, None], axis=1)[:, 0]
    given, hidden, told = judged(net, strongest, codes)
    size = np.bincount(text, minlength=len(good))
    p = 1 / (1 + np.exp(-np.bincount(text, told, len(good)) / size))
    d_told = ((p - good) / size / len(good))[text].astype("f4")
    d_hidden = np.outer(d_told, net.out) * (hidden > 0)
    d_found = (d_hidden @ net.hidden.T)[:, :FILTERS] * (given[:, :FILTERS] > 0)
    row = np.arange(len(codes))[:, None]
    best = seen[row, place]  # what each filter saw where it answered strongest
    d_seen = (d_found[:, :, None] * net.filters.T).reshape(-1, BYTE_NUMBERS)
    byte = codes[row[:, :, None], place[:, :, None] * STRIDE + np.arange(WIDTH)].ravel()
    d_numbers = np.stack([np.bincount(byte, d_seen[:, k], PADDING + 1) for k in range(BYTE_NUMBERS)], axis=1)
    return Network(d_numbers, np.einsum("cf,cfw->wf", d_found, best), d_found.sum(axis=0), given.T @ d_hidden,
                   d_hidden.sum(axis=0), hidden.T @ d_told, d_told.sum(keepdims=True))


def learn(texts: Sequence[np.ndarray], good: np.ndarray, epochs: int = EPOCHS) -> Network:
    """A network from chunks of texts and their labels, by stochastic descent with momentum and scaled steps."""
    rng = np.random.default_rng(0)
    net = new_network(rng)
    mean = [np.zeros(p.shape) for p in net]
    square = [np.zeros(p.shape) for p in net]
    steps, total = 0, epochs * -(-len(texts) // BATCH_TEXTS)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH_TEXTS):
            rows = order[i:i + BATCH_TEXTS]
            text = np.repeat(np.arange(len(rows)), [len(texts[r]) for r in rows])
            slope = slopes(net, np.concatenate([texts[r] for r in rows]), text, good[rows])
            steps += 1
            rate = RATE * (1 - steps / (total + 1))
            changed = []
            for k, (p, g) in enumerate(zip(net, slope)):
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                move = mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)
                changed.append((p - rate * move).astype("f4"))
            net = Network(*changed)
    return net


class Model(NamedTuple):
    """``share`` of good texts among the labelled ones; it is the score of all texts where there is no network."""
    share: float
    network: Network | None = None


def some_chunks(text: str | None) -> np.ndarray:
    """A few chunks spread evenly over a text."""
    all_ = chunks((text or "").encode("utf-8", "surrogatepass"))
    return all_[np.unique(np.linspace(0, len(all_) - 1, CHUNKS_PER_TEXT).astype(int))]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          per_label: int = TEXTS_PER_LABEL) -> Model:
    """Learn from the rows of ``docs`` that ``labels`` marks 1 (good) or 0, matched by ``key``.

    About ``per_label`` texts of each label are used, chosen by a hash of the key;
    fewer if there are no more.  Rows without key or label don't count.  With one
    label alone, or none, there is nothing to tell apart and no network.
    """
    labels = labels.select(F.col(f"`{key}`").alias("id"), (F.col(f"`{label}`") > 0).cast("int").alias("good")).where(
        "id IS NOT NULL AND good IS NOT NULL")
    sizes = {r.good: r.n for r in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values())) if sizes else 0.5
    if len(sizes) < 2:
        return Model(share)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)
    chosen = labels.where(draw < F.when(F.col("good") == 1, per_label / sizes[1]).otherwise(per_label / sizes[0]))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [some_chunks(t).astype("i2").ravel() for t in batch["text"]]
            yield pd.DataFrame({"order": batch["order"], "good": batch["good"], "codes": codes})

    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    found = texts.join(F.broadcast(chosen), "id").select(  # at most about per_label rows of each label
        F.xxhash64("id").alias("order"), "good", "text").mapInPandas(sample, "order long, good int, codes array<short>")
    rows = found.toPandas().sort_values(["order", "good"], kind="stable")
    good = rows["good"].to_numpy(float)
    if good.all() or not good.any():
        return Model(share)
    codes = [np.asarray(c, np.uint16).reshape(-1, CHUNK) for c in rows["codes"]]
    few = np.flatnonzero(good == (good.mean() < 0.5))
    again = np.resize(few, max(0, len(good) - 2 * len(few)))  # repeat the rarer label up to as many texts
    order = np.append(np.arange(len(good)), again)
    return Model(share, learn([codes[i] for i in order], good[order]))


def scores(model: Model, texts: Sequence[str | None]) -> np.ndarray:
    """Probability that each text is good, from all of its chunks."""
    out, group, sizes = np.full(len(texts), model.share), [], []
    if model.network is None:
        return out

    def settle(end: int) -> None:
        told = np.add.reduceat(evidence(model.network, np.concatenate(group)), np.cumsum([0, *sizes[:-1]]), dtype=float)
        out[end - len(sizes):end] = 1 / (1 + np.exp(-told / sizes))
        group.clear()
        sizes.clear()

    for i, text in enumerate(texts):
        group.append(chunks((text or "").encode("utf-8", "surrogatepass")))
        sizes.append(len(group[-1]))
        if sum(sizes) >= 8 * GROUP:
            settle(i + 1)
    if group:
        settle(len(texts))
    return out


def quality_score(model: Model, text: Column) -> Column:
    """Column of scores from 0 to 1; a NULL text counts as empty, and an empty one is scored too."""
    def each(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(scores(model, batch.tolist()))

    return F.pandas_udf(each, "double")(text)


def quality_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
