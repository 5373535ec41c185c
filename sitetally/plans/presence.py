"""Who is online now: active visitors, counts per place and domain, map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.config import fresh_store
from sitetally.operators import presence as PR
from sitetally.sources.tables import SourceTables


# Reference SQL (DuckDB) for the active live sessions at 2025-07-01 00:00 UTC.
ACTIVE_PRESENCE_SQL = """
WITH beats AS (
  SELECT *, CAST(time AS BIGINT) AS t FROM live_sessions
  WHERE regexp_full_match(time, '-?[0-9]+')
), fresh AS (
  SELECT *, row_number() OVER (PARTITION BY ip, username ORDER BY t DESC, session_id) AS rn
  FROM beats WHERE epoch(TIMESTAMP '2025-07-01 00:00:00') - t < 3600
)
SELECT ip, username, session_id, guest, userid, make_timestamp(t * 1000000) AS seen
FROM fresh WHERE rn = 1
"""


def active_presence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.active_presence(SourceTables(spark, data_dir).live_sessions())


def presence_domain_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return PR.presence_domains(PR.active_presence(t.live_sessions()), t.ip_lookups())


def presence_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return PR.presence_counts(PR.active_presence(t.live_sessions()), t.ip_lookups(),
                              t.exclude_rules())


def presence_markers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return PR.presence_markers(PR.active_presence(t.live_sessions()), t.ip_lookups(),
                               t.exclude_rules())


def export_markers_xml_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marker document to a fresh folder and read the markers back."""
    t = SourceTables(spark, data_dir)
    markers = PR.presence_markers(PR.active_presence(t.live_sessions()), t.ip_lookups(),
                                  t.exclude_rules())
    path = fresh_store(spark, "markers")
    PR.export_markers_xml(markers, path)
    return (spark.read.format("xml").option("rowTag", "marker")
            .option("attributePrefix", "_").load(path))
