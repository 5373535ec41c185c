"""Processor demand of tool jobs, for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.tools import WAITING

HOUR_MICROS = 3_600_000_000


def peak_processor_use(jobs: DataFrame) -> DataFrame:
    """Per venue and month: most processors in use at one moment, the first such moment, most jobs waiting.

    Every job adds its processors when it starts and takes them back when it ends,
    so demand is a running sum over these changes.  The sum runs within
    an hour and starts from the total of the hours before, which spreads a busy
    venue over many tasks.  A job that outlasts a month counts from the next one's start.
    """
    start = F.unix_micros("start")
    events = jobs.where((F.col("job") > 0) & (F.col("ncpus") > 0) & (F.col("walltime") > 0)).distinct().select(
        F.coalesce("venue", F.lit("")).alias("venue"), start.alias("_from"),
        (start + F.round(F.col("walltime") * 1_000_000).cast("long")).alias("_to"),
        F.when(F.col("event").eqNullSafe(WAITING), 0).otherwise(F.col("ncpus")).cast("long").alias("cpus"),
        F.col("event").eqNullSafe(WAITING).cast("long").alias("waiting"))
    months = F.sequence(F.trunc(F.timestamp_micros("_from"), "month"),
                        F.trunc(F.timestamp_micros(F.col("_to") - 1), "month"), F.expr("interval 1 month"))
    parts = events.where(F.col("_to") > F.col("_from")).withColumn("month", F.explode(months))
    opens = F.unix_micros(F.col("month").cast("timestamp"))
    closes = F.unix_micros(F.add_months("month", 1).cast("timestamp"))
    steps = F.array(F.struct(F.greatest("_from", opens).alias("at"), "cpus", "waiting"),
                    F.struct(F.col("_to").alias("at"), (-F.col("cpus")).alias("cpus"),
                             (-F.col("waiting")).alias("waiting")))
    changes = parts.withColumn("_closes", closes).select("venue", "month", "_closes", F.explode(steps).alias("_s")).where(
        F.col("_s.at") < F.col("_closes")).groupBy(
        "venue", "month", F.floor(F.col("_s.at") / HOUR_MICROS).alias("hour"), F.col("_s.at").alias("at")).agg(
        F.sum("_s.cpus").alias("cpus"), F.sum("_s.waiting").alias("waiting"))

    hours = Window.partitionBy("venue", "month").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = changes.groupBy("venue", "month", "hour").agg(
        F.sum("cpus").alias("cpus"), F.sum("waiting").alias("waiting")).select(
        "venue", "month", "hour", F.coalesce(F.sum("cpus").over(hours), F.lit(0)).alias("_cpus"),
        F.coalesce(F.sum("waiting").over(hours), F.lit(0)).alias("_waiting"))
    moments = Window.partitionBy("venue", "month", "hour").orderBy("at")
    level = changes.withColumns({c: F.sum(c).over(moments) for c in ("cpus", "waiting")}).join(
        before, ["venue", "month", "hour"]).select(
        "venue", "month", "at", (F.col("cpus") + F.col("_cpus")).alias("cpus"),
        (F.col("waiting") + F.col("_waiting")).alias("waiting"))
    peaks = level.groupBy("venue", "month").agg(
        F.max(F.struct("cpus", (-F.col("at")).alias("_ago"))).alias("_p"), F.max("waiting").alias("peak_waiting"))
    return peaks.select("venue", "month", F.col("_p.cpus").alias("peak_cpus"),
                        F.when(F.col("_p.cpus") > 0, F.timestamp_micros(-F.col("_p._ago"))).alias("peak_at"),
                        "peak_waiting")
