"""Usage analysis: enriched hits, visits, sessions with launches, bot purge.

The chain is kept requests -> host, domain and country from cached lookups
-> visits -> session rows -> launch attribution -> bot-host purge.  The
main shuffle is by visitor and time bucket; everything else is joins on
addresses and sessions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.config import fresh_store, stored
from sitetally.operators import enrich, sessions as S
from sitetally.plans.imports import kept_requests
from sitetally.sources.store import Store
from sitetally.sources.tables import SourceTables

ENRICHED_HIT_COLUMNS = ["source_file", "line_no", "ts", "ip", "user", "uid", "url", "referrer",
                        "agent", "dnload", "host", "domain", "ipcountry"]


def enriched_hits(t: SourceTables, hits: DataFrame | None = None) -> DataFrame:
    """Kept requests with host, domain and country."""
    hits = kept_requests(t) if hits is None else hits
    return enrich.enrich_hosts_geo(hits, t.ip_lookups()).select(*ENRICHED_HIT_COLUMNS)


def web_visits(t: SourceTables, hits: DataFrame | None = None) -> DataFrame:
    """Enriched hits with the visit they belong to.

    Cutting visits reads the hits twice, so without ``hits``, a stored table, the
    kept requests are written first and the log is parsed once.
    """
    return S.sessionize(enriched_hits(t, stored(kept_requests(t), "hits") if hits is None else hits))


@dataclass
class UsageResult:
    sessions: DataFrame      # purged sessions with jobs and first download, keyed by session_id
    launch_sessions: DataFrame  # (id, sessionid) for attributed launches
    visits: Callable[[], DataFrame]  # enriched hits with session_id
    purged: DataFrame        # session_id of the sessions removed

    @cached_property
    def hits(self) -> DataFrame:
        """Enriched hits with session_id, without those of purged sessions; worked out only where asked for."""
        return self.visits().join(self.purged, "session_id", "left_anti")


def usage_sessions(t: SourceTables, hits: DataFrame | None = None,
                   materialize: bool = False, launches: DataFrame | None = None) -> UsageResult:
    """Sessions of the enriched hits, with attributed launches and bot hosts removed.

    The requests are summed up per address and stretch of time as they are read, and
    only then given a host, domain and country.  With ``materialize`` the sessions are
    written under the checkpoint folder before and after launches are attributed, so
    what derives from them does not read the requests again.
    """
    parts = S.visit_parts(kept_requests(t) if hits is None else hits)
    built = S.join_visit_parts(enrich.enrich_hosts_geo(parts, t.ip_lookups()))
    if materialize:
        built = stored(built, "visits")
    counted, launch_sessions = S.attribute_jobs(
        built, t.launches() if launches is None else launches)
    flagged = S.flag_bot_sessions(counted, t.exclude_rules())
    if materialize:
        flagged = stored(flagged, "sessions")
    kept = flagged.where(~F.col("_bot")).drop("_bot")
    purged_ids = flagged.where(F.col("_bot")).select("session_id")
    kept_launches = launch_sessions.join(
        purged_ids.withColumnRenamed("session_id", "sessionid"), "sessionid", "left_anti")
    return UsageResult(kept, kept_launches, lambda: web_visits(t, hits), purged_ids)


def session_rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(*S.SESSION_COLUMNS)


def write_usage(t: SourceTables, store: Store, hits: DataFrame | None = None) -> UsageResult:
    """Write enriched hits, sessions (by start month) and launch session ids.

    ``hits`` is the stored table of kept requests; without it they are taken from the log.

    Each table is replaced as a new version, so a rerun replaces rather than
    adds rows.
    """
    hits = stored(kept_requests(t), "hits") if hits is None else hits
    r = usage_sessions(t, hits, materialize=True)
    sessions = store.replace(
        "sessions", r.sessions.withColumn("start_month", F.trunc("start", "month")),
        partition_by=["start_month"]).drop("start_month")
    r.hits = store.replace("web_hits", r.hits.select(*ENRICHED_HIT_COLUMNS, "session_id"))
    launches = t.launches().drop("sessionid").join(
        r.launch_sessions, "id", "left")
    store.replace("launch_sessions", launches.select("id", "sessionid"))
    r.sessions = sessions
    return r


# -- query functions ---------------------------------------------------------------------

def fill_hosts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return enrich.fill_hosts(kept_requests(t), t.ip_lookups()).select(
        "source_file", "line_no", "ip", "host")


def org_domain_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return enriched_hits(t).select("source_file", "line_no", "host", "domain")


def fill_geo_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return enrich.fill_geo_country(kept_requests(t), t.ip_lookups()).select(
        "source_file", "line_no", "ip", "ipcountry")


def unresolved_ips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unresolved_ips(enriched_hits(SourceTables(spark, data_dir)))


def update_geo_cache(store: Store, answers: DataFrame) -> DataFrame:
    """Upsert fresh lookup answers into the stored IP cache and switch to the new version.

    The merged cache is written as a new version and the pointer to the
    current one is replaced last, so readers see either the old or the new
    cache, never a partial one.
    """
    return store.replace("ip_cache", enrich.merge_geo_cache(store.current("ip_cache"), answers))


def sessionize_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = web_visits(SourceTables(spark, data_dir))
    return visits.select("source_file", "line_no", "visitor", "visit_start", "session_id")


def build_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = web_visits(SourceTables(spark, data_dir))
    return session_rows(S.build_sessions(visits))


def attribute_jobs_to_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    built = stored(S.build_sessions(web_visits(t)), "sessions")  # read for both kinds of match and for the result
    counted, _ = S.attribute_jobs(built, t.launches())
    return session_rows(counted)


def purge_bot_hosts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_rows(usage_sessions(SourceTables(spark, data_dir), materialize=True).sessions)


def build_usage_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the usage job into a fresh store twice (rerun replaces) and read sessions back."""
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "usage"))
    hits = stored(kept_requests(t), "hits")
    write_usage(t, store, hits)
    return session_rows(write_usage(t, store, hits).sessions)
