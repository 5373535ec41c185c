"""Nearest neighbours by inner product over balanced posting lists.

A bounded sample is halved again and again across its direction of largest
spread, which gives lists of equal size; their means are the centroids.  Every
vector joins the list of its nearest centroid and, near a boundary, further
lists whose centroid is hardly farther and lies in another direction.
Centroids are found by a best-first walk over a graph of near centroids held
in memory.  A query reads the lists whose centroid lies within a ratio of its
nearest one; the ratio is the smallest that finds enough of the true
neighbours inside the sample.

Largest inner product becomes smallest distance by one more coordinate that
brings all vectors to the length of the longest.

Before a query reads its lists it is compared with the sampled vectors that lie
in them.  A list sends back only vectors as good as enough of those, so a query's
candidates do not grow in number with the lists it reads.

Equal vectors are searched once.  Of those only the smallest ids can be among
the nearest, so a vector that fills a third of the table costs no more than
any other.  Lists and their queries are dealt out in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.llm.common import read_table, stored

NEIGHBOURS = 20
#: The sample that the lists are fitted on: bytes of 32-bit numbers.
SAMPLE_BYTES = 8 << 20
#: Sampled vectors that set the scores worth sending back.
FIRST_VECTORS = 8192
#: Vectors a list should hold, before replicas, and how many sampled ones shape a list at least.
LIST_VECTORS = 250
SAMPLED_PER_LIST = 12
#: Rows of a list, and queries to it, that meet in one task.
BLOCK_ROWS = 4096
LINKS = 16
REPLICAS = 4
#: How much farther than the nearest centroid a further list of a vector may be.
BOUNDARY = 1.05
#: Share of the true neighbours to be found when the search ratio is set, and sample queries for it.
RECALL = 0.97
TRIALS = 200


class Index(NamedTuple):
    centroids: np.ndarray
    graph: np.ndarray  # for each centroid, near ones and a few far ones
    longest: float  # length all indexed vectors are brought to
    ratio: float  # of distances to centroids, up to which a query reads lists


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that brings them to equal length."""
    rest = np.maximum(longest**2 - (vectors.astype(float) ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)]).astype("f4")


def aimed(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries at that length, with nothing in the added coordinate."""
    size = np.sqrt((queries.astype(float) ** 2).sum(axis=1, keepdims=True))
    return np.column_stack([queries * (longest / size), np.zeros(len(queries))]).astype("f4")


def halves(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Row numbers in ``parts`` groups of equal size, cut across the largest spread."""
    rng, done, todo = np.random.default_rng(0), [], [(np.arange(len(points)), parts)]
    while todo:
        rows, n = todo.pop()
        if n < 2 or len(rows) < 2:
            done.append(rows)
            continue
        x = points[rows] - points[rows].mean(axis=0)
        way = rng.standard_normal(x.shape[1])
        for _ in range(8):
            way = x.T @ (x @ way)
            way /= max(float(np.linalg.norm(way)), 1e-30)
        order = rows[np.argsort(x @ way, kind="stable")]
        cut = len(rows) * (n // 2) // n
        todo += [(order[:cut], n // 2), (order[cut:], n - n // 2)]
    return done


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def link(centroids: np.ndarray) -> np.ndarray:
    """Neighbour table of the centroid graph: mostly near centroids, some drawn at random."""
    n = len(centroids)
    near = min(LINKS, n - 1)
    rows = [np.argsort(distances(centroids[i:i + 256], centroids), axis=1, kind="stable")[:, 1:near + 1]
            for i in range(0, n, 256)]
    far = np.random.default_rng(1).integers(0, n, (n, 4))
    return np.column_stack([np.concatenate(rows), far])


def walk(index: Index, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids found for each point, nearest first, and their distances.

    All points walk at once: each expands its nearest centroid not yet
    expanded, until every one among its ``width`` best has been.
    """
    n, k = len(points), len(index.centroids)
    width = min(width, k)
    each = np.arange(n)[:, None]
    entry = np.linspace(0, k - 1, min(k, max(width, 16))).astype(int)
    best = np.broadcast_to(entry, (n, len(entry)))
    far = distances(points, index.centroids[entry])
    seen = np.zeros((n, k), bool)
    seen[:, entry] = True
    expanded = np.zeros(best.shape, bool)
    while True:
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        best, far, expanded = best[each, order], far[each, order], expanded[each, order]
        going = np.flatnonzero((~expanded & np.isfinite(far)).any(axis=1))
        if not len(going):
            return best, far
        turn = np.argmin(expanded[going], axis=1)
        expanded[going, turn] = True
        new = np.zeros((n, index.graph.shape[1]), int)
        new[going] = index.graph[best[going, turn]]
        reach = np.full(new.shape, np.inf, "f4")
        reach[going] = np.sqrt(((index.centroids[new[going]] - points[going, None]) ** 2).sum(axis=2))
        reach[seen[each, new]] = np.inf
        new_order = np.sort(new[going], axis=1)
        if (new_order[:, 1:] == new_order[:, :-1]).any():  # a random link may repeat a near one
            for j in range(1, new.shape[1]):
                reach[(new[:, :j] == new[:, j:j + 1]).any(axis=1), j] = np.inf
        seen[each, new] = True
        best = np.concatenate([best, new], axis=1)
        far = np.concatenate([far, reach], axis=1)
        expanded = np.concatenate([expanded, ~np.isfinite(reach)], axis=1)


def fit(sample: np.ndarray, longest: float, vectors: int, neighbours: int = NEIGHBOURS) -> Index:
    """Lists, centroid graph and search ratio from sampled vectors of a table of ``vectors`` rows."""
    points = lifted(sample, longest)
    lists = max(1, min(-(-vectors // LIST_VECTORS), len(points) // SAMPLED_PER_LIST))
    groups = halves(points.astype(float), lists)
    centroids = np.stack([points[g].mean(axis=0) for g in groups])
    index = Index(centroids, link(centroids) if lists > 1 else np.zeros((1, 1), int), longest, np.inf)
    trial = np.unique(np.linspace(0, len(points) - 1, min(TRIALS, len(points))).astype(int))
    near = np.argsort(-(sample[trial].astype(float) @ sample.T.astype(float)), axis=1,
                      kind="stable")[:, 1:neighbours + 1]
    if lists < 3 or not near.size:
        return index
    to_lists = distances(aimed(sample[trial], longest), centroids)
    kept = [lists_of(index, points[near.ravel()])]
    own = np.full((near.size, REPLICAS), -1)
    for row, one in enumerate(kept[0]):
        own[row, :len(one)] = one
    own = own.reshape(*near.shape, REPLICAS)
    reach = np.where(own >= 0, np.take_along_axis(
        to_lists[:, None, :].repeat(near.shape[1], axis=1), np.maximum(own, 0), axis=2), np.inf)
    needed = reach.min(axis=2) / to_lists.min(axis=1)[:, None]
    return index._replace(ratio=float(np.quantile(needed, RECALL)) + 1e-4)


def lists_of(index: Index, points: np.ndarray) -> list[list[int]]:
    """Lists that each vector belongs to: its nearest, and more near a boundary."""
    best, far = walk(index, points, 8)
    between = distances(index.centroids, index.centroids) if len(index.centroids) <= 2048 else None
    out = []
    for row, reach in zip(best.tolist(), far.tolist()):
        chosen = row[:1]
        for c, d in zip(row[1:], reach[1:]):
            if d > BOUNDARY * reach[0] or len(chosen) == REPLICAS:
                break
            apart = (between[c, chosen] if between is not None else np.linalg.norm(
                index.centroids[chosen] - index.centroids[c], axis=1))
            if (apart > d).all():  # a list that lies the same way as a chosen one adds nothing
                chosen.append(c)
        out.append(chosen)
    return out


def lists_to_read(index: Index, queries: np.ndarray, sizes: np.ndarray, enough: int) -> list[list[int]]:
    """Lists within the ratio of the nearest, and on until they hold ``enough`` rows."""
    out: list[list[int]] = []
    points, width = aimed(queries, index.longest), 32
    left = np.arange(len(points))
    found: dict[int, list[int]] = {}
    while len(left):
        best, far = walk(index, points[left], width)
        held = np.cumsum(sizes[best], axis=1) - sizes[best]
        wanted = (far <= index.ratio * far[:, :1]) | (held < enough)
        open_ = wanted.all(axis=1) & (best.shape[1] < len(index.centroids))
        for row in np.flatnonzero(~open_):
            found[int(left[row])] = best[row][wanted[row]].tolist()
        left, width = left[open_], 4 * width
    out = [found[i] for i in range(len(points))]
    return out


def sure_scores(queries: np.ndarray, read: list[list[int]], sample: np.ndarray, lists: np.ndarray,
                enough: int) -> np.ndarray:
    """Scores that at least ``enough`` vectors reach in the lists each query reads.

    ``lists`` holds the lists of each sampled vector, filled up with -1.  Where the
    lists read hold fewer of those vectors than ``enough``, any score will do.
    """
    if len(sample) < enough:
        return np.full(len(queries), -np.inf)
    reads = np.zeros((len(queries), max(int(lists.max()), max(map(max, read))) + 2), bool)
    for row, some in enumerate(read):
        reads[row, some] = True
    held = reads[:, lists].any(axis=2)  # the last column, for -1, stays empty
    score = np.where(held, queries.astype(float) @ sample.T.astype(float), -np.inf)
    sure = np.partition(score, -enough, axis=1)[:, -enough]
    return sure - 1e-9 * np.abs(np.where(np.isfinite(sure), sure, 0))


def usable(vector: Column) -> Column:
    """True for vectors with finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("f4")


def search(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
           neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other rows of each row chosen by ``is_query`` (over the column ``id``).

    Columns: query_id, rank, vec_id, score.  Scores are inner products in
    double precision; ties go to the smaller id.  Vectors that are NULL, zero or
    hold NULL or non-finite components take no part, nor do those of another
    length than most.  Rows equal in id and vector count once.  A table with no
    usable vector gives an empty result.
    """
    result = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"),
                          F.col(vector).cast("array<float>").alias("v")).where(usable(F.col("v")))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == length.n).withColumn("k", F.xxhash64("v"))
    order = Window.partitionBy("k").orderBy("id")
    points = stored(rows.distinct().withColumn("at", F.row_number().over(order)).where(
        F.col("at") <= neighbours + 1).groupBy("k").agg(
        F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")), "search-vectors")
    asked = stored(rows.where(is_query).select("id", "k").distinct(), "search-queries")

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, longest = points.agg(F.count("*"), F.max(norm)).first()
    limit = SAMPLE_BYTES // (4 * length.n)
    draw = F.pmod(F.hash("k"), F.lit(1 << 20)) < int(np.ceil((1 << 20) * min(1.0, limit / n)))
    sample = points.where(draw).select("k", "v", "ids").toPandas().sort_values("k")
    sampled = matrix(sample["v"])
    index = fit(sampled, longest * (1 + 1e-6), n, neighbours)
    sampled = sampled[:FIRST_VECTORS]
    sampled_lists = np.full((len(sampled), REPLICAS), -1)
    for row, some in enumerate(lists_of(index, lifted(sampled, index.longest))):
        sampled_lists[row, :len(some)] = some

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.iloc[i:i + 1024]
                yield part.assign(list=lists_of(index, lifted(matrix(part["v"]), index.longest)))

    posted = points.mapInPandas(post, "k long, v array<float>, ids array<long>, list array<int>")
    posted = stored(posted.withColumn("list", F.explode("list")), "search-lists")
    sizes = np.zeros(len(index.centroids), np.int64)  # one number per centroid
    for r in posted.groupBy("list").count().collect():
        sizes[r.list] = r["count"]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.iloc[i:i + 1024]
                v = matrix(part["v"])
                read = lists_to_read(index, v, sizes, REPLICAS * (neighbours + 1))
                yield part.assign(sure=sure_scores(v, read, sampled, sampled_lists, neighbours + 1), list=read)

    queries = points.join(asked.select("k").distinct(), "k", "left_semi").select("k", "v")
    asking = stored(queries.mapInPandas(
        ask, "k long, v array<float>, sure double, list array<int>"), "search-requests")
    queries = asking.select("k", "v", "sure", F.explode("list").alias("list"))
    requests = np.zeros(len(sizes), np.int64)
    for r in queries.groupBy("list").count().collect():
        requests[r.list] = r["count"]

    def blocks(counts: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(int(b)) for b in -(-counts // BLOCK_ROWS)]),
                            F.col("list") + 1).cast("long")

    def dealt(side: DataFrame, own: np.ndarray, other: np.ndarray, mine: str, theirs: str) -> DataFrame:
        """Each row to its own block of its list, once for every block of the other side."""
        counts = np.maximum(own, 1), np.maximum(other, 1)
        return side.withColumn(mine, F.pmod("k", blocks(counts[0]))).withColumn(
            theirs, F.explode(F.sequence(F.lit(0).cast("long"), blocks(counts[1]) - 1)))

    key = ["list", "vector_block", "query_block"]
    left = dealt(posted, sizes, requests, "vector_block", "query_block").groupBy(*key)
    right = dealt(queries, requests, sizes, "query_block", "vector_block").groupBy(*key)

    def compare(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if near.empty or asking.empty:
            nothing = pd.Series(dtype=object)  # an empty column of numbers can't become one of arrays
            return pd.DataFrame({"k": pd.Series(dtype="int64"), "ids": nothing, "score": pd.Series(dtype=float)})
        near = near.assign(first=[ids[0] for ids in near["ids"]]).sort_values("first")
        to, ids, out = matrix(near["v"]).astype(float), near["ids"].to_numpy(), []
        for i in range(0, len(asking), 256):
            part = asking.iloc[i:i + 256]
            score = matrix(part["v"]).astype(float) @ to.T
            row, column = np.nonzero(score >= part["sure"].to_numpy()[:, None])
            order = np.lexsort((column, -score[row, column], row))
            row, column = row[order], column[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) <= neighbours
            row, column = row[top], column[top]
            out.append(pd.DataFrame({"k": part["k"].to_numpy()[row], "ids": ids[column],
                                     "score": score[row, column]}))
        return pd.concat(out)

    found = left.cogroup(right).applyInPandas(compare, "k long, ids array<long>, score double")
    each = found.select("k", F.explode("ids").alias("vec_id"), "score").groupBy("k", "vec_id").agg(
        F.max("score").alias("score"))
    nearest = Window.partitionBy("k").orderBy(F.desc("score"), "vec_id")
    each = each.withColumn("at", F.row_number().over(nearest)).where(
        F.col("at") <= neighbours + 1).drop("at")
    ranked = Window.partitionBy("query_id", "k").orderBy(F.desc("score"), "vec_id")
    return asked.withColumnRenamed("id", "query_id").join(each, "k").where(
        "vec_id <> query_id").withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def vector_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
