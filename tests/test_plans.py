"""Physical plans stay on the JVM and never pair whole fact tables."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from sitetally.operators.presence import locate
from sitetally.plans import imports, reports, usage
from sitetally.sources.tables import SourceTables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct"]


@pytest.mark.parametrize("query", [reports.visit_counts_query, reports.registered_users_query,
                                   usage.build_sessions_query])
def test_plan_has_no_python_eval_or_cartesian_product(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan


def test_choosing_files_moves_no_log_line(spark, small_dir):
    """Even where the log itself is far too large to send to all tasks."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        lines = imports.dedupe_log_deliveries_query(spark, small_dir)
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("query", [usage.sessionize_hits_query, usage.build_sessions_query, usage.purge_bot_hosts_query,
                                   usage.attribute_jobs_to_sessions_query, usage.unresolved_ips_query])
def test_results_made_in_several_reads_do_not_parse_the_log_again(spark, small_dir, query):
    assert not [f for f in query(spark, small_dir).inputFiles() if "access_log" in f]


def test_total_users_parse_the_log_once(spark, small_dir):
    inputs = reports.ReportInputs(SourceTables(spark, small_dir))
    inputs.total_users()
    assert "hits" in inputs.__dict__
    assert sum(r.hits for r in inputs.daily_hits.collect()) == inputs.hits.count()


def test_placing_visitors_sends_no_lookup_table_through_the_driver(spark):
    active = spark.createDataFrame([("10.0.0.1", "ana"), ("10.0.0.9", "ben")], "ip string, username string")
    lookups = spark.createDataFrame([("10.0.0.1", "a.example.org", "R", "C", "US", 1.0, 2.0)],
                                    "ip string, host string, region string, city string, country_short string, "
                                    "latitude double, longitude double")
    located = locate(active, lookups)
    assert {(r.ip, r.host) for r in located.collect()} == {("10.0.0.1", "a.example.org"), ("10.0.0.9", None)}
    assert "BroadcastHashJoin" not in located._jdf.queryExecution().executedPlan().toString()


def test_reports_that_several_rows_need_are_counted_once(spark, monkeypatch):
    cells = spark.createDataFrame([(dt.date(2024, 5, 1), 1, 1, 5)], "anchor date, period int, colid int, value long")
    counted = []
    for name in ("registered_users", "guest_interactive_users", "guest_download_users", "linked_interactive_users",
                 "linked_download_users"):
        monkeypatch.setattr(reports.A, name, lambda *_, name=name: counted.append(name) or cells)
    inputs = reports.ReportInputs(SimpleNamespace(spark=spark, continents=lambda: None), hits=cells, windows=cells)
    for shared in ("logins", "launches", "aliases", "profiles", "address_sessions"):
        inputs.__dict__[shared] = None
    rows = inputs.row_groups(["visitors", "linked users"]).collect()
    assert {r.rowid: r.value for r in rows} == {1: 15, 3: 10, 4: 10, 6: 5, 7: 5, 8: 5}
    assert len(counted) == len(set(counted)) == 5


def _usage_tables(spark, scratch_dir):
    """Empty tables in ``scratch_dir`` and two kept requests of one address."""
    for name, columns in {
            "ip_lookups": "ip string, ip_num long, host string, country_short string, country_long string, region string, "
                          "city string, latitude double, longitude double, lookup_datetime timestamp",
            "ref_codes": "list string, code string, value string",
            "launches": "id long, datetime timestamp, success int, user string, ip string, host string, tool string, "
                        "execunit string, walltime double, cputime double, countryresident string, "
                        "countrycitizen string, orgtype string, sessionid long"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch_dir}/{name}.parquet")
    return spark.createDataFrame(
        [("access-20240501.log", n, dt.datetime(2024, 5, 1, 10, n), "10.0.0.1", "-", 0, "/", "-", "Firefox", False)
         for n in (1, 2)], "source_file string, line_no long, ts timestamp, ip string, user string, uid long, url string, "
                           "referrer string, agent string, dnload boolean")


def test_repeated_usage_run_does_not_parse_the_log_again(spark, scratch_dir, monkeypatch):
    hits = _usage_tables(spark, scratch_dir)
    parsed = []
    monkeypatch.setattr(usage, "kept_requests", lambda t: parsed.append(t) or hits)
    (visit,) = usage.build_usage_sessions_query(spark, scratch_dir).collect()
    assert (visit.ip, visit.duration, visit.webevents, len(parsed)) == ("10.0.0.1", 60, 2, 1)


def test_sessions_alone_give_no_request_its_visit(spark, scratch_dir, monkeypatch):
    hits = _usage_tables(spark, scratch_dir)
    monkeypatch.setattr(usage.S, "sessionize", lambda *_: pytest.fail("visits of single requests are not needed"))
    result = usage.usage_sessions(SourceTables(spark, scratch_dir), hits, materialize=True)
    (session,) = result.sessions.collect()
    assert (session.ip, session.duration, session.webevents, session.first_download) == ("10.0.0.1", 60, 2, None)
