"""Visits and session rows: the 1800-second gap, visitor identity, first set values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sitetally.operators import sessions as S

HIT_SCHEMA = "source_file string, line_no long, ts timestamp, ip string, host string, domain string, ipcountry string"


def _hits(spark, rows):
    return spark.createDataFrame(rows, HIT_SCHEMA)


def test_gap_of_exactly_1800_seconds_keeps_the_visit(spark):
    t0 = dt.datetime(2024, 2, 29, 23, 50, 0)
    rows = [
        ("f", 1, t0, "10.0.0.1", "", "", ""),
        ("f", 2, t0 + dt.timedelta(seconds=1800), "10.0.0.1", "h.example.com", "example.com", "US"),
        ("f", 3, t0 + dt.timedelta(seconds=3601), "10.0.0.1", "", "", ""),
        ("f", 4, t0 + dt.timedelta(seconds=3601), "10.0.0.1", "", "", ""),
    ]
    sessions = S.build_sessions(S.sessionize(_hits(spark, rows))).orderBy("start").collect()
    assert [(s.duration, s.webevents) for s in sessions] == [(1800, 2), (0, 2)]
    first = sessions[0]
    assert (first.ip, first.host, first.domain, first.ipcountry) == (
        "10.0.0.1", "h.example.com", "example.com", "US")
    assert sessions[1].host == ""


def test_visits_cross_hour_buckets_and_month_ends(spark):
    t0 = dt.datetime(2024, 1, 31, 23, 0, 0)
    rows = [("f", i, t0 + dt.timedelta(seconds=1700 * i), "10.0.0.2", "", "", "") for i in range(6)]
    sessions = S.build_sessions(S.sessionize(_hits(spark, rows))).collect()
    assert len(sessions) == 1
    assert sessions[0].duration == 1700 * 5 and sessions[0].webevents == 6


def test_host_is_the_visitor_only_without_an_ip(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = [
        ("f", 1, t0, "", "a.example.org", "example.org", ""),
        ("f", 2, t0 + dt.timedelta(seconds=60), "", "a.example.org", "example.org", ""),
        ("f", 3, t0 + dt.timedelta(seconds=90), "10.0.0.3", "a.example.org", "example.org", ""),
        ("f", 4, t0, "", "?", "", ""),
        ("f", 5, t0, None, None, None, None),
    ]
    visits = S.sessionize(_hits(spark, rows))
    assert sorted(r.visitor for r in visits.select("visitor").distinct().collect()) == [
        "10.0.0.3", "a.example.org"]
    assert visits.count() == 3


def test_session_ids_are_repeatable(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = [("f", i, t0 + dt.timedelta(minutes=i), "10.0.0.4", "", "", "") for i in range(5)]
    a = {r.session_id for r in S.sessionize(_hits(spark, rows)).collect()}
    b = {r.session_id for r in S.sessionize(_hits(spark, rows).repartition(3)).collect()}
    assert a == b and len(a) == 1


def test_sessions_from_summed_requests_equal_those_from_visits(spark):
    """Random requests, made up for the test: pauses around the limit, and visitors known by host only."""
    rng = random.Random(5)
    t0 = dt.datetime(2024, 12, 31, 12, 0, 0)
    hosts = {"10.0.0.1": ("a.example.org", "example.org", "US"), "10.0.0.2": ("?", "?", ""), "": ("10.0.0.1", "h", "DE")}
    rows, at = [], 0
    for n in range(600):
        at += rng.choice([0, 1, 500, 900, 1799, 1800, 1801, 3600])
        rows.append(("f", n, t0 + dt.timedelta(seconds=at), (ip := rng.choice(list(hosts))), *hosts[ip], rng.random() < 0.3))
    hits = spark.createDataFrame(rows, HIT_SCHEMA + ", dnload boolean")
    visits = S.sessionize(hits)
    want = S.build_sessions(visits).join(visits.where("dnload").groupBy("session_id").agg(
        F.min("ts").alias("first_download")), "session_id", "left")
    parts = S.visit_parts(hits).join(hits.select("ip", "host", "domain", "ipcountry").distinct(), "ip")
    got = S.join_visit_parts(parts)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))

    # the same visits, cut one request after the other
    last, starts = {}, set()
    for _, _, ts, ip, host, *_ in rows:
        visitor = ip or host
        if visitor != "?" and (visitor not in last or (ts - last[visitor]).total_seconds() > 1800):
            starts.add((visitor, ts))
        last[visitor] = ts
    assert {(r.visitor, r.visit_start) for r in visits.select("visitor", "visit_start").distinct().collect()} == starts
