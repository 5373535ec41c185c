"""Mix sources to target weights along a training run.

Each source has a weight schedule: its weight at evenly spaced moments of the
run, with straight lines between.  The integral of the schedule gives the
source's share of all words.  No source is repeated more than ``MAX_EPOCHS``
times; what a small source cannot fill goes to the others by weight.

Within a source the documents stand in the order of a hash.  The words before
a document, divided by the source's target, say which part of the source's
demand has been served when it is due; inverting the integrated schedule turns
that into the moment of the run, its training position.  Sorting all copies by
position gives the curriculum.

Everything runs as DataFrame expressions.  Running sums are taken within
buckets of a source and stitched by the buckets' totals, so a source that
holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.llm.common import free_name, read_table, stored

#: Schedules dealt to the sources in order of name, repeating: their integrals are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
MAX_EPOCHS = 3
ROWS_PER_BUCKET = 1000


def integral(schedule: Sequence[float]) -> float:
    """Weight of a source over the whole run, whose length is one."""
    return sum(a + b for a, b in zip(schedule, schedule[1:])) / 2 / (len(schedule) - 1)


def moment(served: Column, schedule: Sequence[float]) -> Column:
    """The time at which a share ``served`` of a source's whole demand has been asked for."""
    width, total = 1 / (len(schedule) - 1), integral(schedule)
    pieces, before = [], 0.0
    for k, (a, b) in enumerate(zip(schedule, schedule[1:])):
        area = (a + b) / 2 * width
        y = F.greatest(served * total - before, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(a * a) + 2 * (b - a) / width * y, F.lit(0.0)))
        pieces.append(((before + area) / total, k * width + 2 * y / (a + root)))
        before += area
    out = F.when(served < pieces[0][0], pieces[0][1])
    for end, at in pieces[1:-1]:
        out = out.when(served < end, at)
    return F.least(out.otherwise(pieces[-1][1]), F.lit(1.0)) if len(pieces) > 1 else pieces[0][1]


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    The share of an uncapped source is its weight times one common level.  With
    the sources in order of cap per weight, those before the level are capped,
    so running sums over that order find it in one pass.  The table has one
    small row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    kind = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules)))
    weight = F.element_at(F.array(*[F.lit(integral(s)) for s in schedules]), F.col("kind") + 1)
    rated = sizes.withColumn("kind", kind).withColumn("weight", weight).withColumn(
        "cap", F.lit(float(max_epochs)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = rated.withColumn("level", left / weights)
    full = F.col("cap") <= F.col("level") * F.col("weight")
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(everything)
    return levels.select("source", "source_size", "kind", F.when(full, F.col("cap")).otherwise(
        level * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, source: str = "source", text: str = "text",
             schedules: Sequence[Sequence[float]] = SCHEDULES,
             max_epochs: int = MAX_EPOCHS, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: size, source_size, target, copies and its place in the source.

    ``carry`` names columns of ``docs`` to keep, as one struct ``doc``.  ``size``
    counts words; a NULL or empty text has none.  NULL is a source of its own.
    ``ahead`` holds the words of the source before the document.  A copy is
    taken when its middle lies inside the target, so a source ends within half
    a document of it.  Rows equal in all carried columns are interchangeable.
    """
    # a split leaves an empty string before leading and after trailing white space
    words = F.when(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\v\f\r")) == "", 0).otherwise(
        F.size(F.split(F.trim(F.col(text), F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+")))
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    n = docs.count()
    buckets = max(1, n // ROWS_PER_BUCKET)
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in dict.fromkeys([*carry, text])])
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.col(source).alias("source"),
        words.cast("long").alias("size"), spread.alias("spread")).withColumn(
        "bucket", F.pmod("spread", F.lit(buckets))).withColumn(
        "group", group)
    if text not in carry:  # without the texts the rows are small: read those once only
        sized = stored(sized, "mix-sizes")

    totals = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("n")), "mix-totals")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("source", "bucket", F.coalesce(
        F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    sizes = totals.groupBy("source").agg(F.sum("n").alias("source_size"))
    places = offsets.alias("o").join(source_targets(sizes, schedules, max_epochs).alias("t"),
                                     F.expr("o.source <=> t.source")).select("o.*", "source_size", "kind", "target")

    # a key without NULL lets the join below use the rows as the running sums have dealt them
    places = places.withColumn("group", group)
    within = Window.partitionBy("group", "bucket").orderBy("spread").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    ahead = F.col("offset") + F.col("inside")
    middle = ahead + F.col("size") / 2
    copies = sum((F.when(epoch * F.col("source_size") + middle < F.col("target"), 1).otherwise(0)
                  for epoch in range(max_epochs)), F.lit(0))
    return placed.alias("p").join(
        places.alias("q"), F.expr("p.group = q.group AND p.bucket = q.bucket")).select(
        "doc", "p.source", "size", "source_size", "target", "kind", ahead.alias("ahead"),
        copies.alias("copies"))


def training_position(epoch: Column, schedules: Sequence[Sequence[float]] = SCHEDULES) -> Column:
    """Moment of the run at which a planned document's copy of that epoch is due."""
    served = (epoch * F.col("source_size") + F.col("ahead")) / F.nullif(F.col("target"), F.lit(0.0))
    return F.coalesce(*[F.when(F.col("kind") == k, moment(served, s))
                        for k, s in enumerate(schedules)], F.lit(0.0))


def mix(docs: DataFrame, source: str = "source", text: str = "text",
        schedules: Sequence[Sequence[float]] = SCHEDULES, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents taken, each as often as it is taken, in training order.

    Columns are those of ``docs``.  The result is sorted by range, so written
    files follow the training order.
    """
    columns = docs.columns
    planned = plan_mix(docs, source, text, schedules, max_epochs, carry=columns)
    copy = planned.where("copies > 0").withColumn("epoch", F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1)))
    sort_by = free_name(docs, "position")
    taken = copy.withColumn(sort_by, training_position(F.col("epoch"), schedules)).select("doc.*", sort_by)
    return taken.orderBy(sort_by).select(*[F.col(f"`{c}`") for c in columns])


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's target, and what the mix takes of it and when.

    ``positions`` holds the training position of each copy.  Documents are sorted
    by range of their first one; those not taken come last.
    """
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(docs, carry=["doc_id", "text"])
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(
        F.array().cast("array<int>"))
    positions = F.transform(epochs, lambda epoch: training_position(epoch))
    return planned.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies", positions.alias("positions"), "doc.text").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
