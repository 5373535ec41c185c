"""Operational views and data-quality audits over loaded tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.config import fresh_store, stored
from sitetally.operators import audit as Q
from sitetally.operators import enrich, traffic
from sitetally.operators import reports as R
from sitetally.operators.windows import PERIODS
from sitetally.plans import imports, incremental, usage
from sitetally.plans.reports import ROW_GROUPS, ReportInputs
from sitetally.sources.store import Store
from sitetally.sources.tables import SourceTables

AUDIT_AS_OF = "2025-07-01"
SERVICE_ACCOUNTS = imports.SERVICE_ACCOUNTS


def traffic_spikes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.traffic_spikes(ReportInputs(SourceTables(spark, data_dir)).daily_hits)


def crawler_signatures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.crawler_signatures(imports.kept_requests(SourceTables(spark, data_dir)))


def exclusion_rule_effect_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of every exclusion rule on the successful requests of the chosen deliveries."""
    t = SourceTables(spark, data_dir)
    requests = traffic.filter_successful(imports.chosen_requests(t))
    return Q.exclusion_rule_effect(enrich.enrich_hosts_geo(requests, t.ip_lookups()), t.exclude_rules())


def find_disguised_bots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents of the kept requests, judged by how they behave rather than by their name."""
    return Q.find_disguised_bots(imports.kept_requests(SourceTables(spark, data_dir)))


def pending_days(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per kind, delivered days with no loaded file: count, first and last day.

    ``deliveries`` has (kind, file_day); ``ledger`` has (kind, file_day) of loaded files.
    """
    days = deliveries.select("kind", "file_day").distinct()
    loaded = ledger.select("kind", "file_day").distinct()
    pending = days.join(loaded, ["kind", "file_day"], "left_anti")
    return pending.groupBy("kind").agg(F.count(F.lit(1)).alias("days"),
                                       F.min("file_day").alias("first_day"),
                                       F.max("file_day").alias("last_day"))


def delivered_files(t: SourceTables) -> DataFrame:
    """(source_file, kind, file_day) of the preferred delivery of each day, both logs."""
    from sitetally.operators.logs import chosen_files
    return chosen_files(t.access_log().select("source_file")
                        .unionByName(t.auth_log().select("source_file")))


def audit_enrichment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.audit_enrichment(usage.enriched_hits(SourceTables(spark, data_dir)), AUDIT_AS_OF)


def covered_days(t: SourceTables, hits: DataFrame) -> DataFrame:
    files = delivered_files(t).where(F.col("kind") == "access").select(F.col("file_day").alias("day"))
    return hits.select(F.to_date("ts").alias("day")).unionByName(files).distinct()


def audit_coverage_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return Q.audit_coverage_gaps(covered_days(t, imports.kept_requests(t)))


def audit_hit_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hit cells to a fresh store, then check them against daily counts and requests."""
    inputs = ReportInputs(SourceTables(spark, data_dir))
    hits = inputs.hits
    store = Store(spark, fresh_store(spark, "hit-totals"))
    cells = store.publish_slices("hit_cells", R.period_hits(inputs.daily_hits, inputs.windows))
    return Q.audit_hit_totals(cells, inputs.daily_hits, hits)


def audit_provenance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs into a fresh store, then check stored rows against the ledger."""
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "provenance"))
    imports.load_access_logs(t, store)
    imports.load_auth_logs(t, store)
    ledger, events = store.ledger(), store.ledger_events()
    hits = Q.audit_provenance(store.read("hits"), ledger, events, "hits", may_shrink=True)
    logins = Q.audit_provenance(store.read("logins"), ledger, events, "logins", may_shrink=False)
    return hits.unionByName(logins)


def audit_orphan_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usage sessions to a fresh store and look for hits pointing at missing sessions."""
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "orphans"))
    written = usage.write_usage(t, store)
    return Q.audit_orphan_sessions(written.hits, written.sessions)


def audit_report_coverage(t: SourceTables, store: Store, hits: DataFrame) -> DataFrame:
    """Check the reports published in ``store`` against the present tables and kept requests.

    Finds months without a report, reports that lack a period or hold nothing, and
    those whose inputs have changed since.
    """
    inputs = ReportInputs(t, hits=hits)
    anchors = inputs.windows.select("anchor").distinct()
    launches = R.successful_launches(inputs.launches).groupBy(
        F.trunc("datetime", "month").alias("month")).agg(F.count(F.lit(1)).alias("launches"))
    stale = incremental.stale_reports(store, inputs, stored(incremental.input_record(inputs), "input-record"))
    reports = F.coalesce(*[F.when(F.col("rows") == rows, F.lit(report)) for rows, (report, _) in ROW_GROUPS.items()])
    return Q.audit_report_coverage(store.read("summary_cells"), anchors, launches, PERIODS,
                                   stale.select(reports.alias("report"), "anchor", "period").distinct())


def user_cells(inputs: ReportInputs) -> DataFrame:
    """User report rows 1, 6, 7 and 8 as long cells (rowid, colid, anchor, period, value)."""
    parts = [(1, inputs.total_users()), (6, inputs.registered_users()),
             (7, inputs.guest_interactive_users()), (8, inputs.guest_download_users())]
    out = None
    for rowid, df in parts:
        row = df.select(F.lit(rowid).alias("rowid"), "colid", "anchor", "period", "value")
        out = row if out is None else out.unionByName(row)
    return out


def audit_invariants(cells: DataFrame, inputs: ReportInputs, profiles: DataFrame,
                     logins: DataFrame) -> DataFrame:
    """One row per invariant: how many rows or cells violate it.

    ``cells`` are stored user-report cells (rowid, colid, anchor, period,
    value); row 1 must equal the sum of rows 6, 7 and 8 in every cell.
    ``profiles`` is the stored snapshot of confirmed accounts and ``logins``
    the stored login events.
    """
    by_row = cells.groupBy("anchor", "period", "colid").agg(
        F.sum(F.when(F.col("rowid") == 1, F.col("value"))).alias("total"),
        F.sum(F.when(F.col("rowid").isin(6, 7, 8), F.col("value"))).alias("parts"))
    row_sum = (by_row.where(~F.coalesce(F.col("total").eqNullSafe(F.col("parts")), F.lit(False)))
               .agg(F.count(F.lit(1)).alias("n")))
    flag_null = inputs.hits.where(F.col("dnload").isNull()).agg(F.count(F.lit(1)).alias("n"))
    negative = inputs.sessions.where(F.col("duration") < 0).agg(F.count(F.lit(1)).alias("n"))
    service = logins.where(F.col("user").isin(*SERVICE_ACCOUNTS)).agg(F.count(F.lit(1)).alias("n"))
    confirmed = inputs.t.profiles().where(F.col("emailConfirmed") > 0).agg(F.count(F.lit(1)).alias("a"))
    snapshot = profiles.agg(F.count(F.lit(1)).alias("b"))
    profiles = confirmed.select(F.abs(F.col("a") - snapshot.scalar()).alias("n"))
    checks = [("total_is_sum_of_parts", row_sum), ("download_flag_set", flag_null),
              ("duration_non_negative", negative), ("no_service_accounts", service),
              ("profile_snapshot_count", profiles)]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.col("n").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("ok", F.col("violations") == 0)


def audit_invariants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user rows to a fresh store, then check them and the base tables."""
    inputs = ReportInputs(SourceTables(spark, data_dir))
    store = Store(spark, fresh_store(spark, "invariants"))
    published = store.publish_slices("user_cells", user_cells(inputs))
    profiles = store.replace("profiles", inputs.profiles)
    return audit_invariants(published, inputs, profiles, imports.load_auth_logs(inputs.t, store))
