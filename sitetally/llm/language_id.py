"""Language identification with interpolated Kneser-Ney character models.

One character model per language is learned from labelled texts.  The models
share their storage: for each n-gram order, one sorted array of 64-bit n-gram
hashes and beside it one column of log-probabilities per language, so a single
binary search scores an n-gram in every language.  N-grams that no language
has seen fall back to their shorter suffix with the interpolation weight of
their context.

A text gets the language with the lowest cross-entropy per character.  It is
rejected when even that is nearer to what texts of other languages score than
to what its own do.  Both are measured on labelled texts that the counts did
not use.  The limit widens for short texts, whose averages scatter more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import free_name, read_table

ORDER = 4
#: Labelled texts to learn from, per language, as an expected number.
TEXTS_PER_LANGUAGE = 2000
#: One labelled text in this many calibrates the model instead of being counted.
CALIBRATION_SHARE = 4
#: Scatter counts as that of at most so many characters, however long the text.
STEADY_CHARS = 400
#: How far beyond the worst calibration texts the rejection limit lies.
SLACK = 1.5
#: Characters scored at a time; bounds the memory of a batch.
CHUNK = 1 << 20
UNKNOWN = "und"
SPACE = 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def to_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with every run of other characters as one space.

    Each text starts with a space and ends with one.  Returns the code points
    of all texts in a row, and where each text starts.
    """
    lowered = [" " + t.lower() + " " for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = letter_table()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    starts = np.cumsum(sizes) - sizes
    keep[starts] = True
    if len(codes):  # the space after a text's start is the start's own
        codes = np.where(letter, codes, SPACE)
    place = np.cumsum(keep) - keep
    return codes[keep], place[starts]


def grams(codes: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """For each character, the ``order - 1`` characters before it and itself, as columns.

    Characters before the start of a text count as spaces.
    """
    columns = []
    for back in range(order - 1, -1, -1):
        column = np.full(len(codes), SPACE, np.uint64)
        column[back:] = codes[:len(codes) - back]
        for k in range(back):
            inside = starts + k < np.append(starts[1:], len(codes))
            column[(starts + k)[inside]] = SPACE
        columns.append(column)
    return columns


def hashed(columns: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(columns[0]), np.uint64) if columns else np.zeros(1, np.uint64)
    for column in columns:
        out = (out ^ column) * FACTOR
        out ^= out >> np.uint64(29)
    return out


class Level(NamedTuple):
    """One n-gram order: probabilities by n-gram hash, fallback weights by context hash."""
    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]
    floor: float
    mean: np.ndarray | None = None  # cross-entropy of texts in the language
    gap: np.ndarray | None = None  # half-way from there to texts in other languages
    limit: np.ndarray | None = None  # scatter allowed around the mean
    sharpness: float = 1.0


def learn(counts: pd.DataFrame, languages: list[str], order: int = ORDER) -> Model:
    """Models from the counts (lang, gram, n) of all n-grams of the highest order."""
    texts, row = np.unique(counts["gram"].to_numpy(str), return_inverse=True)
    column = pd.Index(languages).get_indexer(counts["lang"])
    seen = np.zeros((len(texts), len(languages)))
    np.add.at(seen, (row, column), counts["n"].to_numpy(float))
    chars = np.array([[ord(c) for c in t] for t in texts], np.uint64).reshape(len(texts), order)

    tables = [(chars, seen)]  # lower orders count in how many contexts a suffix is found
    for _ in range(order - 1):
        chars, seen = tables[0]
        suffix, which = np.unique(chars[:, 1:], axis=0, return_inverse=True)
        found = np.zeros((len(suffix), len(languages)))
        np.add.at(found, which.reshape(-1), seen > 0)
        tables.insert(0, (suffix, found))

    floor = 1.0 / (len(tables[0][0]) + 1)
    levels: list[Level] = []
    for chars, seen in tables:
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        context, which = np.unique(chars[:, :-1], axis=0, return_inverse=True)
        which = which.reshape(-1)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, which, seen)
        np.add.at(kinds, which, seen > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if levels:
            below = levels[-1]
            lower = np.exp(below.log_p[np.searchsorted(below.keys, hashed(list(chars[:, 1:].T)))])
        else:
            lower = np.full(seen.shape, floor)
        own = np.maximum(seen - discount, 0) / np.maximum(total[which], 1)
        p = own + weight[which] * lower
        keys = hashed(list(chars.T))
        context_keys = hashed(list(context.T)) if context.shape[1] else np.zeros(1, np.uint64)
        by_key, by_context = np.argsort(keys), np.argsort(context_keys)
        levels.append(Level(keys[by_key], np.log(p)[by_key].astype("f4"),
                            context_keys[by_context], np.log(weight)[by_context].astype("f4")))
    return Model(languages, levels, float(np.log(floor)))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def log_probabilities(model: Model, columns: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each n-gram's last character in every language."""
    out = np.zeros((len(columns[0]), len(model.languages)), "f4")
    rows: np.ndarray | slice = slice(None)
    for level in reversed(model.levels):
        place, known = find(level.keys, hashed(columns))
        if known.all():
            out[rows] += level.log_p[place]
            return out
        rows = np.arange(len(out)) if isinstance(rows, slice) else rows
        out[rows[known]] += level.log_p[place[known]]
        rows, columns = rows[~known], [c[~known] for c in columns]
        context = columns[:-1]
        place, known = find(level.contexts, hashed(context)) if context else (
            np.zeros(len(rows), int), np.ones(len(rows), bool))
        out[rows[known]] += level.log_weight[place[known]]
        columns = columns[1:]
    out[rows] += model.floor
    return out


def cross_entropies(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character in every language, and the number of characters, of whole texts."""
    sums = np.zeros((len(texts), len(model.languages)))
    n = np.zeros(len(texts), np.int64)
    if not texts:
        return sums, n
    codes, starts = to_letters(texts)
    ends = np.append(starts[1:], len(codes))
    n[:] = ends - starts
    columns = grams(codes, starts, len(model.levels))
    for a in range(0, len(codes), CHUNK):
        b = min(a + CHUNK, len(codes))
        scores = log_probabilities(model, [c[a:b] for c in columns])
        first, last = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b)
        cuts = np.maximum(starts[first:last], a) - a
        sums[first:last] += np.add.reduceat(scores, cuts, axis=0, dtype=float)
    return -sums / n[:, None], n


def in_groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about CHUNK characters together; a longer text goes alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHUNK:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def scatter(n: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / n + 1 / STEADY_CHARS)


def calibrate(model: Model, scored: pd.DataFrame) -> Model:
    """Set the rejection limits and the sharpness of scores from (lang, entropies, n) rows."""
    own = pd.Index(model.languages).get_indexer(scored["lang"])
    h = np.array(scored["entropies"].tolist()).reshape(len(scored), len(model.languages))
    n = scored["n"].to_numpy(float)
    mean, gap, limit = np.zeros((3, len(model.languages)))
    for k in range(len(model.languages)):
        mine = own == k
        if not mine.any():
            mean[k], limit[k] = 0, np.inf
            continue
        mean[k] = np.average(h[mine, k], weights=n[mine])
        over = (h[mine, k] - mean[k]) / scatter(n[mine])
        limit[k] = SLACK * max(float(np.quantile(over, 0.999)), 1.0)
        if not mine.all():
            gap[k] = (np.average(h[~mine, k], weights=n[~mine]) - mean[k]) / 2
    best = (np.inf, 1.0)
    for sharpness in np.geomspace(0.1, 100, 31):
        p = shares(h, n, sharpness)[np.arange(len(h)), own]
        best = min(best, (float(-np.log(np.maximum(p, 1e-9)).sum()), float(sharpness)))
    return model._replace(mean=mean, gap=gap, limit=limit, sharpness=best[1])


def shares(h: np.ndarray, n: np.ndarray, sharpness: float) -> np.ndarray:
    """Cross-entropies as shares that add up to one, more even for short texts."""
    z = -h * (sharpness * np.sqrt(np.minimum(n, STEADY_CHARS)))[:, None]
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def predict(model: Model, texts: list[str | None]) -> pd.DataFrame:
    """Language, score, cross-entropy and rejection of each text."""
    size = len(texts)
    lang, score = np.full(size, UNKNOWN, object), np.zeros(size)
    entropy, rejected = np.full(size, np.nan), np.ones(size, bool)
    at = 0
    for group in in_groups([t or "" for t in texts]):
        h, n = cross_entropies(model, group)
        has_letter = n > 1
        best = h.argmin(axis=1)
        rows = at + np.flatnonzero(has_letter)
        best, h, n = best[has_letter], h[has_letter], n[has_letter]
        lang[rows] = np.array(model.languages, object)[best]
        entropy[rows] = h[np.arange(len(h)), best]
        score[rows] = shares(h, n, model.sharpness)[np.arange(len(h)), best]
        rejected[rows] = entropy[rows] - model.mean[best] > np.maximum(
            model.gap[best], model.limit[best] * scatter(n))
        at += len(group)
    return pd.DataFrame({"lang": lang, "score": score, "cross_entropy": entropy,
                         "rejected": rejected})


def count_grams(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts (lang, gram, n) of all character n-grams of labelled texts."""
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for group in in_groups(texts.tolist()):
                    codes, starts = to_letters(group)
                    columns = grams(codes, starts, order)
                    _, first, n = np.unique(hashed(columns), return_index=True, return_counts=True)
                    chars = np.stack([c[first] for c in columns], axis=1).astype("<u4")
                    text = chars.tobytes().decode("utf-32-le", "surrogatepass")
                    yield pd.DataFrame({
                        "lang": lang, "n": n,
                        "gram": [text[i:i + order] for i in range(0, len(text), order)]})

    counted = labelled.select("lang", "text").mapInPandas(per_batch, "lang string, n long, gram string")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE,
          order: int = ORDER) -> Model | None:
    """Learn from (id, lang, text) rows; None when no text has a label.

    About ``per_language`` texts of each language are used, chosen by a hash
    of ``id``; languages with fewer texts are used in full.  This bounds what
    reaches the driver: n-gram counts and a few numbers per calibration text.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    spread = 1 << 20
    share = F.create_map(*[x for k in languages for x in (
        F.lit(k), F.lit(int(np.ceil(spread * min(1, per_language / sizes[k])))))])
    draw = F.pmod(F.xxhash64("id"), F.lit(spread))
    chosen = labelled.where(draw < share[F.col("lang")]).select("id", "lang", "text")
    held = F.pmod(F.hash("id"), F.lit(CALIBRATION_SHARE)) == 0
    counts = count_grams(chosen.where(~held), order).toPandas()
    unseen = sorted(set(languages) - set(counts["lang"]))
    if unseen:  # all texts of these languages were set aside: learn from them instead
        rare = F.col("lang").isin(unseen)
        counts = pd.concat([counts, count_grams(chosen.where(rare), order).toPandas()], ignore_index=True)
        held = held & ~rare
    model = learn(counts, languages, order)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for group in in_groups(batch["text"].tolist()):
                h, n = cross_entropies(model, group)
                lang = batch["lang"].iloc[at:at + len(group)]
                at += len(group)
                yield pd.DataFrame({"lang": lang.to_numpy(), "entropies": h.tolist(), "n": n})[n > 1]

    scored = chosen.where(held).select("lang", "text").mapInPandas(
        score, "lang string, entropies array<double>, n long").toPandas()
    return calibrate(model, scored)


def identify(model: Model | None, text: Column) -> Column:
    """Column of struct(lang, score, cross_entropy, rejected) for whole texts.

    A NULL text, or one without a letter, is ``und`` with score 0 and rejected;
    so is every text when there is no model.
    """
    def each(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            if model is None:
                yield pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "cross_entropy": np.nan,
                                    "rejected": True}, index=range(len(batch)))
            else:
                yield predict(model, batch.tolist())

    schema = "lang string, score double, cross_entropy double, rejected boolean"
    return F.pandas_udf(each, schema).asNondeterministic()(text)


def keep_identified(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text is in one of the model's languages, columns unchanged."""
    found = free_name(docs, "language")
    return docs.withColumn(found, identify(model, F.col(text))).where(
        ~F.col(found)["rejected"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def held_out() -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def train_on(docs: DataFrame) -> Model | None:
    """A model from the labelled documents outside the held-out third."""
    return train(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "lang", "text"))


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"),
                        identify(train_on(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.cross_entropy", "found.rejected")
