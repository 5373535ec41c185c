"""Near-duplicate groups by SimHash fingerprints and covering bit masks.

A text's fingerprint holds, for each of 64 bits, the majority over the hashes
of its three-word shingles.  Texts whose fingerprints differ in at most two
bits are linked, and groups are the connected components of those links.

Candidates come from covering locality-sensitive hashing.  Every bit position
is given a non-zero vector of three bits.  For each of the seven non-zero
vectors v, one table groups fingerprints by the bits whose vector has an odd
inner product with v.  Any two bit positions leave some v with an even product
for both, so two fingerprints that differ in two bits at most agree on the
whole key of that table: no link can be missed.

Equal fingerprints are merged first, so a group of copies counts once.  In a
table key that exactly two fingerprints share, the two are compared.  Where
more share it, comparing all pairs would grow with the square of the group;
there each fingerprint is listed under itself and its 64 one-bit neighbours,
and those that meet under one value are linked to the smallest of them.  Two
fingerprints meet that way exactly when they differ in at most two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import free_name, read_table, row_key, stored

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
MAX_DISTANCE = 2
#: Shingles whose bits are added up at a time; bounds the memory of a very long text.
CHUNK = 1 << 15


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def covering_masks(distance: int = MAX_DISTANCE) -> list[int]:
    """Key masks such that bits i1..i_distance all lie outside at least one of them."""
    n = 2 ** (distance + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % n + 1) & v).bit_count() % 2)
            for v in range(1, n + 1)]


def fingerprint(text: str | None) -> int:
    """64-bit fingerprint of one text; zero when it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(SHINGLE_WORDS, len(words))
    starts = (ends - sizes)[:len(words) - width + 1]
    ends = ends[width - 1:]
    n, ones, digest = len(starts), np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, CHUNK):
        spans = zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column) -> Column:
    """Column of whole texts' fingerprints as signed 64-bit numbers."""
    def each(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_signed(fingerprint(t)) for t in batch], dtype="int64")

    return F.pandas_udf(each, "long").asNondeterministic()(text)


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct values of ``fp`` that join all pairs within two bits.

    Not every close pair is listed, but any two close fingerprints are
    connected through listed links, and every link is itself close.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("tab"),
                              F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(covering_masks())])
    placed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")
    shared = placed.groupBy("tab", "key").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1")
    shared = stored(shared, "simhash-keys")
    pairs = shared.where("n = 2").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).select("a", "b")
    crowded = placed.join(shared.where("n > 2").select("tab", "key"), ["tab", "key"], "left_semi")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    near = crowded.select("fp").distinct().select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    first = near.groupBy("near").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = near.join(first, "near").where("fp <> a").select("a", F.col("fp").alias("b"))
    return pairs.union(met).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b) as (node, root), root being the smallest node.

    Alternates two star operations: every node hangs its larger neighbours on
    its smallest neighbour, then its smaller ones.  The links shrink to stars
    around the roots in a number of steps that grows with the logarithm of the
    size of a component.  Each step is written to shared storage.
    """
    def smallest(both: DataFrame) -> DataFrame:
        return both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(
            F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where("u <> v").distinct(), "simhash-links")
    seen = mark(now)
    while seen[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large.where("u <> v"), "simhash-links")
        least = smallest(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        now = stored(small, "simhash-links")
        before, seen = seen, mark(now)
        if before == seen:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))


def group_prints(prints: DataFrame) -> DataFrame:
    """Distinct values of ``fp`` with the smallest fingerprint of their group as ``root``."""
    distinct = stored(prints.select("fp").distinct(), "simhash-distinct")
    grouped = components(links(distinct)).select(F.col("node").alias("fp"), "root")
    return distinct.join(grouped, "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (hex) and component_id.

    ``component_id`` is the smallest ``doc_id`` of the group.  Texts without a
    word, NULL among them, share fingerprint zero.  Rows whose ``doc_id`` is
    NULL take part in links; a group of such rows alone has component NULL.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"),
                                fingerprints(F.col(text)).alias("fp")), "simhash-prints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    by_print = group_prints(prints).join(first, "fp")
    by_root = by_print.groupBy("root").agg(F.min("first").alias("component_id"))
    group = by_print.select("fp", "root").join(by_root, "root").select("fp", "component_id")
    return prints.join(group, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of every near-duplicate group, columns unchanged.

    The row with the smallest ``doc_id`` stays (NULL last).  Of rows that are
    equal in every column, one stays.

    The texts are matched with the rows to leave out, as a corpus has fewer of
    those than of rows that stay.  Rows are told apart by 96 bits of hashes.
    """
    key, check = free_name(docs, "row_key"), free_name(docs, "row_check")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.withColumns({key: row_key(docs), check: F.hash(*columns)})
    prints = stored(keyed.select(
        F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"),
                 F.col(key).alias("row"), F.col(check).alias("check")).alias("who"),
        fingerprints(F.col(text)).alias("fp")), "simhash-prints")
    rows = prints.groupBy("fp", "who").agg(F.count("*").alias("n"))
    grouped = stored(rows.join(group_prints(prints), "fp"), "simhash-grouped")
    first = grouped.groupBy("root").agg(F.min("who").alias("first"))
    leave = grouped.join(first, "root").where("n > 1 OR who <> first").select(
        F.col("who.row").alias(key), F.col("who.check").alias(check), (F.col("who") == F.col("first")).alias("one"))
    leave = stored(leave, "simhash-left-out")
    repeated = keyed.join(leave.where("one").drop("one"), [key, check], "left_semi")
    return keyed.join(leave.drop("one"), [key, check], "left_anti").select(*columns).union(
        repeated.dropDuplicates([key, check]).select(*columns))


def simhash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
