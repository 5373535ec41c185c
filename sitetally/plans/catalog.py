"""Catalog usage: resource closures, URL patterns and visitors per root resource."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.config import fresh_store, stored
from sitetally.operators import resources as RS
from sitetally.plans.reports import ReportInputs
from sitetally.plans.tools import ToolInputs
from sitetally.sources.store import Store
from sitetally.sources.tables import SourceTables

RESOURCE_PERIODS = (1, 12, 14)


# Reference SQL (DuckDB) for the resource closure; UNION makes the recursion stop on cycles.
RESOURCE_CLOSURE_SQL = """
WITH RECURSIVE reach(root_id, member_id) AS (
  SELECT id, id FROM resources WHERE published = 1 AND standalone = 1 AND type <> 7
  UNION
  SELECT r.root_id, e.child_id FROM reach r JOIN resource_edges e ON e.parent_id = r.member_id
)
SELECT root_id, member_id FROM reach
"""


def resource_closure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return RS.resource_closure(t.resources(), t.resource_edges())


def resource_url_patterns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return RS.resource_url_patterns(RS.resource_closure(t.resources(), t.resource_edges()),
                                    t.resources())


def resource_users(inputs: ReportInputs) -> DataFrame:
    t = inputs.t
    patterns = RS.resource_url_patterns(RS.resource_closure(t.resources(), t.resource_edges()),
                                        t.resources())
    # Visitors are counted by month, so a month's repeated requests are one row.
    visits = stored(inputs.web_hits.select("url", F.trunc("ts", "month").cast("timestamp").alias("ts"),
                                           "ip", "host").distinct(), "monthly-visits")
    windows = inputs.windows.where(F.col("period").isin(*RESOURCE_PERIODS))
    matches = RS.match_resource_hits(visits, patterns)
    return RS.resource_users(matches, patterns, windows)


def resource_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per root resource, written to a fresh store by anchor and period."""
    inputs = ReportInputs(SourceTables(spark, data_dir))
    store = Store(spark, fresh_store(spark, "resource-stats"))
    return store.publish_slices("resource_stats", resource_users(inputs)).select(
        "root_id", "anchor", "period", "users")


def resource_stat_measures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of tools and other resources, written to one table of a fresh store."""
    inputs = ToolInputs(SourceTables(spark, data_dir))
    visitors = resource_users(inputs)
    stats = RS.resource_stat_measures(inputs.t.resources(), inputs.stats(), visitors)
    store = Store(spark, fresh_store(spark, "resource-measures"))
    return store.publish_slices("resource_measures", stats, slices=inputs.windows).select(
        "resid", "restype", "anchor", "period", "users", "jobs", "avg_wall", "tot_wall", "avg_cpu",
        "tot_cpu")
