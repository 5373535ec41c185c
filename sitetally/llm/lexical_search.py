"""Ranked lexical search: the best documents for each item of a query set.

A document is a vector of impacts, one for each term that some item holds; an
item is a vector of term weights, and a score is their product.  Documents are
sorted by the length of their vectors and read in buckets of similar length.
Length times length bounds every score in a bucket, so a bucket whose longest
vector can't reach an item's limit is passed over.  Inside a bucket the item's
heaviest coordinates are multiplied first; what the others can still add is
bounded by the lengths that remain, and only documents that may reach the limit
are scored in full, in whole numbers.

The longest vectors are searched first.  What an item finds there is its limit
for all other documents, so it rises with the corpus.  Weights and impacts count
whole texts and all documents.  Items come in passes of bounded size, each
against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.llm.common import read_table, stored

BEST = 50
#: Documents whose vectors are compared together.
BUCKET_ROWS = 2048
#: Characters of items searched in one pass over the documents; bounds what tasks hold of them.
ITEM_CHARS = 4 << 20
#: Share of the documents, longest vectors first, that set the limits for the others.
FIRST_SHARE = 1 / 32
#: Bounds are raised by this much, so that rounding never hides a document.
SLACK = 1e-6
#: ASCII letters in lower case, digits and every byte of other characters; all else becomes a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands for a missing id inside the search, where ids are plain numbers.
NO_ID = -2**63


class Item(NamedTuple):
    id: int
    terms: np.ndarray  # heaviest first
    weights: np.ndarray


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def plain_id(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("long"), F.lit(NO_ID))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists in a row, and the size of each list."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """For each document its length in terms, and which numbered terms it holds how often."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                held, count = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(held)
                times.append(count)
            sizes = np.array([len(t) for t in terms])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(lengths, pa.int64()), lists(np.concatenate(terms), sizes),
                lists(np.concatenate(times), sizes)], ["id", "length", "terms", "times"])

    return docs.mapInArrow(each, "id long, length long, terms array<int>, times array<int>")


def documents_with(counts: DataFrame, n_terms: int) -> np.ndarray:
    """For each term the number of documents that hold it; each task adds up its own first."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(flat(batch.column("terms"))[0], minlength=n_terms)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "held"])

    out = np.zeros(n_terms, np.int64)
    for r in counts.select("terms").mapInArrow(each, "term long, held long").groupBy("term").agg(
            F.sum("held").alias("held")).collect():
        out[r.term] = r.held
    return out


def impacts(counts: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """Impact vectors over the weighted terms, and their lengths."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, sizes = flat(batch.column("terms"))
            times = flat(batch.column("times"))[0].astype(np.int64)
            norm = 50 + 50 * batch.column("length").to_numpy() * n_docs // n_terms
            impact = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(norm, sizes))
            square = weights[terms] * impact.astype(float) ** 2
            size = np.sqrt(np.add.reduceat(square, np.cumsum(sizes) - sizes)) if len(sizes) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("terms"), lists(impact, sizes),
                                              pa.array(size)], ["id", "terms", "impacts", "size"])

    return counts.where(F.size("terms") > 0).select("id", "length", "terms", "times").mapInArrow(
        each, "id long, terms array<int>, impacts array<int>, size double")


class Bucket:
    """Vectors of similar length, turned round: for each term the documents that hold it."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, impacts: np.ndarray, size: np.ndarray, ids: np.ndarray,
                 n_terms: int):
        self.rows, self.impacts, self.size, self.ids = rows, impacts, size, ids
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1)).tolist()
        self.longest = size.max()

    def add(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, squares: np.ndarray | None) -> None:
        """Add the products of these coordinates to ``scores``, and what they use up of the squared lengths."""
        for term, weight in zip(terms.tolist(), weights.tolist()):
            at = slice(self.starts[term], self.starts[term + 1])
            if at.start < at.stop:  # a document holds a term once, so no row repeats here
                rows, impact = self.rows[at], self.impacts[at]
                scores[rows] += weight * impact
                if squares is not None:
                    squares[rows] -= weight * impact.astype(float) ** 2

    def reaching(self, item: Item, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score at least ``limit``."""
        cut = (len(item.terms) + 1) // 2
        scores, left = np.zeros(len(self.ids), np.int64), self.size**2
        self.add(item.terms[:cut], item.weights[:cut], scores, left)
        rest = math.sqrt(item.weights[cut:].sum())
        bound = scores + rest * np.sqrt(np.maximum(left, 0) + SLACK * self.size**2)
        if not (bound * (1 + SLACK) >= limit).any():
            return self.ids[:0], scores[:0]
        self.add(item.terms[cut:], item.weights[cut:], scores, None)
        found = scores >= limit
        return self.ids[found], scores[found]


def buckets(batch: pa.RecordBatch, n_terms: int) -> Iterator[Bucket]:
    """The vectors of a batch, longest first, in buckets."""
    size, ids = batch.column("size").to_numpy(), batch.column("id").to_numpy()
    (terms, sizes), (impact, _) = flat(batch.column("terms")), flat(batch.column("impacts"))
    order = np.argsort(-size, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    place = np.repeat(place, sizes)
    by_term = np.argsort(place // BUCKET_ROWS * n_terms + terms, kind="stable")
    terms, place, impact = terms[by_term], place[by_term], impact[by_term].astype(np.int64)
    for first in range(0, len(order), BUCKET_ROWS):
        rows = order[first:first + BUCKET_ROWS]
        held = slice(*np.searchsorted(place // BUCKET_ROWS, [first // BUCKET_ROWS, first // BUCKET_ROWS + 1]))
        yield Bucket(terms[held], place[held] - first, impact[held], size[rows], ids[rows], n_terms)


def best_of(vectors: DataFrame, items: list[Item], limits: np.ndarray, n_terms: int, best: int) -> DataFrame:
    """Per task the best documents of every item, of those that score at least its limit."""
    lengths = np.array([math.sqrt(item.weights.sum()) for item in items])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = limits.copy()
        found = {k: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for k in range(len(items))}
        for batch in batches:
            for bucket in buckets(batch, n_terms):
                for k in np.flatnonzero(lengths * bucket.longest * (1 + SLACK) >= limit).tolist():
                    ids, scores = bucket.reaching(items[k], limit[k])
                    if len(ids):
                        ids, scores = np.append(found[k][0], ids), np.append(found[k][1], scores)
                        top = np.lexsort((ids, -scores))[:best]
                        found[k] = ids[top], scores[top]
                        if len(top) == best:
                            limit[k] = scores[top[-1]]
        for k, (ids, scores) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), items[k].id)), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(each, "item_id long, doc_id long, score long")


def ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_pass(docs: DataFrame, texts: dict[int, set[bytes]], best: int) -> DataFrame:
    """Best documents of the items in ``texts`` (id -> terms)."""
    number = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    counts = stored(term_counts(docs, number), "lexical-counts")
    n_docs, n_terms = counts.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = documents_with(counts, len(number))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    items = []
    for item, words in texts.items():
        terms = np.array(sorted(number[w] for w in words), np.int64)
        terms = terms[np.argsort(-weights[terms], kind="stable")]
        items.append(Item(item, terms, weights[terms]))

    # equal vectors are told apart by id, so that many copies do not meet in one task
    vectors = stored(impacts(counts, weights, n_docs, max(1, n_terms)).repartitionByRange(
        F.desc("size"), "id").sortWithinPartitions(F.desc("size"), "id"), "lexical-vectors")
    cut = vectors.agg(F.percentile_approx("size", 1 - FIRST_SHARE, 1000)).first()[0] or 0.0
    limits = np.ones(len(items), np.int64)
    first = stored(best_of(vectors.where(F.col("size") >= cut), items, limits, len(number), best), "lexical-first")
    place = {item.id: k for k, item in enumerate(items)}
    for r in ranked(first, best).where(F.col("rank") == best).collect():  # at most one row per item
        limits[place[r.item_id]] = r.score
    rest = best_of(vectors.where(F.col("size") < cut), items, limits, len(number), best)
    return ranked(first.union(rest), best)


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id",
           item_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones are ranked by document id.  A NULL or
    textless document counts as none, and such an item finds nothing.  Rows of
    ``items`` with the same id are one item with the terms of all.  Repeated
    documents are ranked each on its own.  Ids are whole numbers; a missing one
    comes before the others.
    """
    spark = docs.sparkSession
    docs = docs.select(plain_id(doc_id).alias("id"), F.col(f"`{doc_text}`").alias("text"))
    items = items.select(plain_id(item_id).alias("id"), F.col(f"`{item_text}`").alias("text")).where("text IS NOT NULL")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS)
    results = []
    for k in range(passes):
        texts: dict[int, set[bytes]] = {}
        for r in items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).collect():
            if terms := terms_of(r.text.encode("utf-8", "surrogatepass")):
                texts.setdefault(r.id, set()).update(terms)
        if texts:
            results.append(search_pass(docs, texts, best))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results).select(
        F.nullif("item_id", F.lit(NO_ID)).alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "score")


def lexical_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
