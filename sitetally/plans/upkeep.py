"""Keeping the hits table small: monthly visitors, and requests no report needs.

Reports count distinct visitors over any span of months, which one row per
visitor and month answers as well as the requests do.  Requests themselves
are needed further on only as downloads and as hits on catalog resources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.config import fresh_store, stored
from sitetally.operators import resources as RS
from sitetally.plans import incremental
from sitetally.plans.reports import ReportInputs
from sitetally.sources.store import Store
from sitetally.sources.tables import SourceTables

HIT_COLUMNS = ["source_file", "line_no", "ts", "ip", "url", "dnload"]


# -- visitors per month ---------------------------------------------------------------------

def monthly_visitors(hits: DataFrame) -> DataFrame:
    """One row per month, address and host, with its requests and downloads."""
    # Domain and country follow from the host and the address.
    return hits.groupBy(F.trunc("ts", "month").alias("month"), "ip", "host").agg(
        F.min("domain").alias("domain"), F.min("ipcountry").alias("ipcountry"),
        F.count(F.lit(1)).alias("hits"), F.count_if("dnload").alias("downloads"))


def roll_up_monthly_visitors(store: Store, hits: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Write the visitors of ``months`` (default: all in ``hits``) and return all stored ones.

    Other months stay as stored.  ``first_month``, a visitor's earliest stored
    month, is found on reading, since late requests can lower it in later months.
    """
    if months is not None:
        hits = hits.join(months.withColumnRenamed("month", "_month"),
                         F.trunc("ts", "month") == F.col("_month"), "left_semi")
    rows = store.publish_slices("monthly_visitors", monthly_visitors(hits), keys=("month",), slices=months)
    # A visitor has one row a month at most, so these groups stay small.
    first = F.min("month").over(Window.partitionBy("ip", "host"))
    return rows.select("month", "ip", "host", "domain", "ipcountry", "hits", "downloads",
                       first.alias("first_month"))


def roll_up_monthly_visitors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the requests of all visits that are not bots into a fresh store."""
    inputs = ReportInputs(SourceTables(spark, data_dir))
    return roll_up_monthly_visitors(Store(spark, fresh_store(spark, "visitors")), inputs.web_hits)


# -- requests that no report needs ------------------------------------------------------------

def reported_hits(hits: DataFrame, closed: DataFrame, patterns: DataFrame) -> DataFrame:
    """Hits of months not in ``closed``, downloads, and hits on a resource's URL patterns."""
    month = F.trunc("ts", "month")
    rows = hits.join(closed.select("month", F.lit(True).alias("_closed")), month == F.col("month"), "left")
    needed = F.col("_closed").isNull() | F.coalesce("dnload", F.lit(False))
    urls = RS.matching_urls(hits.select("url").distinct(), patterns).select("url").distinct()
    return rows.where(needed).select(*hits.columns).unionByName(
        rows.where(~needed).join(urls, "url", "left_semi").select(*hits.columns))


def resource_visits(hits: DataFrame, patterns: DataFrame) -> int:
    """Number of distinct (resource, month, visitor), which all resource reports count."""
    visits = hits.select("url", F.trunc("ts", "month").alias("ts"), "ip", "host").distinct()
    return RS.match_resource_hits(visits, patterns).distinct().count()


def prune_unreported_hits(store: Store, closed: DataFrame, patterns: DataFrame) -> DataFrame:
    """Delete hits of ``closed`` months that no report will count from the stored table.

    Visits and daily counts are tables of their own and stay as they are.  The
    smaller table takes over only if it shows the same visitors per resource.
    """
    hits = store.current("web_hits")
    kept = stored(reported_hits(hits, closed, patterns), "reported-hits")
    if resource_visits(kept, patterns) != resource_visits(hits, patterns):
        raise ValueError("pruning would change the visitors of a resource; the hits stay as they are")
    return store.replace("web_hits", kept)


def prune_unreported_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the requests of all visits that are not bots, then prune the closed months."""
    t = SourceTables(spark, data_dir)
    inputs = ReportInputs(t)
    store = Store(spark, fresh_store(spark, "prune"))
    store.replace("web_hits", inputs.web_hits)
    months = incremental.complete_months(inputs.hits, incremental.access_file_days(t))
    patterns = RS.resource_url_patterns(RS.resource_closure(t.resources(), t.resource_edges()),
                                        t.resources())
    return prune_unreported_hits(store, stored(months.where("complete"), "closed-months"),
                                 stored(patterns, "patterns")).select(*HIT_COLUMNS)
