"""Distinct counts per reporting window: the first-month path equals tagging every window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sitetally.operators.audience import ADDRESS_FLAGS, months_of_users
from sitetally.operators.windows import (reporting_windows, windowed_distinct,
                                         windowed_distinct_counts)


def _facts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        month_start = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 900))
        month_start = month_start.replace(day=1, hour=0, minute=0, second=0)
        # Some facts sit exactly on a month's first instant, the open start of windows.
        ts = month_start if rng.random() < 0.2 else month_start + dt.timedelta(
            seconds=rng.randrange(1, 27 * 86400))
        rows.append((f"u{rng.randrange(40)}", ts, rng.random() < 0.3, rng.random() < 0.5))
    rows.append(("u-null-flags", dt.datetime(2024, 10, 1), None, None))
    return spark.createDataFrame(rows, "user string, ts timestamp, fa boolean, fb boolean")


def _anchors(spark):
    months = [dt.date(2023 + (m // 12), m % 12 + 1, 1) for m in range(30)]
    return spark.createDataFrame([(m,) for m in months], "anchor date")


def _expected(facts, windows, open_start):
    rows = windowed_distinct(facts, windows, "ts", ["user"], ["fa", "fb"], open_start)
    got = rows.groupBy("anchor", "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fa").alias("fa"), F.sum("fb").alias("fb"))
    return {(r.anchor, r.period): (r.n, r.fa or 0, r.fb or 0) for r in got.collect()}


def _got(df):
    return {(r.anchor, r.period): (r.n or 0, r.fa or 0, r.fb or 0) for r in df.collect()
            if (r.n or 0) > 0}


def test_counts_match_tagging_every_window(spark):
    facts, windows = _facts(spark), reporting_windows(_anchors(spark))
    for open_start in (True, False):
        got = _got(windowed_distinct_counts(facts, windows, "ts", ["user"], ["fa", "fb"],
                                            open_start=open_start))
        assert got == _expected(facts, windows, open_start)


def test_static_flags_join_after_reduction(spark):
    facts, windows = _facts(spark), reporting_windows(_anchors(spark))
    static = spark.createDataFrame([(f"u{i}", i % 3 == 0) for i in range(40)], "user string, fb boolean")
    got = _got(windowed_distinct_counts(facts.drop("fb"), windows, "ts", ["user"], ["fa", "fb"],
                                        static=static))
    joined = facts.drop("fb").join(static, "user", "left").fillna(False, ["fb"])
    assert got == _expected(joined, windows, True)


def test_a_subset_of_windows(spark):
    facts = _facts(spark)
    windows = reporting_windows(_anchors(spark)).where(F.col("anchor") >= F.lit("2024-06-01"))
    got = _got(windowed_distinct_counts(facts, windows, "ts", ["user"], ["fa", "fb"]))
    assert got == _expected(facts, windows, True)


def test_counts_per_key(spark):
    facts = _facts(spark).withColumn("tool", F.when(F.col("fa"), "a").otherwise("b"))
    windows = reporting_windows(_anchors(spark))
    got = {(r.anchor, r.period, r.tool): r.n for r in
           windowed_distinct_counts(facts, windows, "ts", ["user"], keys=["tool"]).collect()}
    rows = windowed_distinct(facts, windows, "ts", ["tool", "user"]).groupBy(
        "anchor", "period", "tool").count()
    assert got == {(r.anchor, r.period, r.tool): r["count"] for r in rows.collect()}


def test_peak_login_day_leaves_out_the_window_start_instant(spark):
    from sitetally.operators.reports import peak_login_day
    logins = spark.createDataFrame([
        ("a", dt.datetime(2024, 1, 1, 0, 0, 0)), ("b", dt.datetime(2024, 1, 1, 0, 0, 0)),
        ("c", dt.datetime(2024, 1, 1, 0, 0, 0)), ("a", dt.datetime(2024, 1, 2, 9, 0, 0)),
        ("b", dt.datetime(2024, 1, 2, 9, 30, 0)), ("c", dt.datetime(2023, 12, 31, 23, 0, 0)),
    ], "user string, ts timestamp")
    anchors = spark.createDataFrame([(dt.date(2024, 1, 1),)], "anchor date")
    got = {r.period: (r.value, r.value_text) for r in
           peak_login_day(logins, reporting_windows(anchors)).collect()}
    # The month window opens after 2024-01-01 00:00:00, so that day has no users there;
    # the rolling and all-time windows started earlier and count all three.
    assert got[1] == (2, "2 users on 2024-01-02")
    assert got[12] == (3, "3 users on 2024-01-01")
    assert got[14] == (3, "3 users on 2024-01-01")


def test_counts_do_not_depend_on_partitioning(spark):
    facts, windows = _facts(spark), reporting_windows(_anchors(spark))
    a = _got(windowed_distinct_counts(facts, windows, "ts", ["user"], ["fa", "fb"]))
    b = _got(windowed_distinct_counts(facts.repartition(7, "ts"), windows, "ts", ["user"],
                                      ["fa", "fb"]))
    assert a == b


def test_months_of_a_users_addresses_are_counted_once(spark):
    flags = {f: f in ("c2", "c3") for f in ADDRESS_FLAGS}
    new_year, spring = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 31, 23)
    sessions = spark.createDataFrame(
        [(f"10.0.0.{i}", start + dt.timedelta(minutes=m), 1, start + dt.timedelta(minutes=m + 90), *flags.values())
         for i in range(5) for start in (new_year, spring) for m in (0, 7, 8)],
        "ip string, start timestamp, _class int, first_download timestamp, " + ", ".join(f"{f} boolean" for f in flags))
    user_ips = spark.createDataFrame([(f"10.0.0.{i}", u, None) for i in range(5) for u in ("ann", "bob")],
                                     "ip string, user string, _local boolean")
    rows = months_of_users(sessions, user_ips, "first_download").collect()
    second = dt.timedelta(seconds=1)
    march, april = dt.datetime(2024, 3, 1) + second, dt.date(2024, 4, 1)
    assert sorted((r.user, r.start, r.first_download) for r in rows) == [
        (u, start, ready) for u in ("ann", "bob") for start, ready in (
            (new_year, new_year.date()), (new_year + second, new_year.date()), (march, april))]
    assert all((r.c2, r.c3, r.c4, r.c8) == (True, True, False, False) for r in rows)


def test_repeating_months_per_window_moves_no_identity(spark):
    facts, windows = _facts(spark), reporting_windows(_anchors(spark))
    counts = windowed_distinct_counts(facts, windows, "ts", ["user"], ["fa", "fb"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    by_user_and_window = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line
                          and "user#" in line and ("anchor#" in line or "_gs#" in line)]
    assert not by_user_and_window
