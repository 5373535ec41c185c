"""The monthly visitor roll-up and pruning of the hits table, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sitetally.plans import upkeep
from sitetally.sources.store import Store

HITS = ("source_file string, line_no long, ts timestamp, ip string, host string, domain string, "
        "ipcountry string, url string, dnload boolean")


def hit(n, day, ip="a", url="/x", dnload=False):
    return ("f", n, dt.datetime.fromisoformat(day), ip, "?", "?", "", url, dnload)


def test_late_requests_lower_the_first_month_and_leave_other_months_alone(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    rows = [hit(1, "2024-02-01"), hit(2, "2024-02-09", dnload=True), hit(3, "2024-03-01", "b")]
    upkeep.roll_up_monthly_visitors(store, spark.createDataFrame(rows, HITS))
    january = spark.createDataFrame([(dt.date(2024, 1, 1),)], "month date")
    late = spark.createDataFrame([hit(4, "2024-01-31"), hit(5, "2024-03-02", "c")], HITS)
    for _ in range(2):  # the rerun adds nothing
        out = upkeep.roll_up_monthly_visitors(store, late, january)
    got = sorted((r.month.month, r.ip, r.hits, r.downloads, r.first_month.month) for r in out.collect())
    assert got == [(1, "a", 1, 0, 1), (2, "a", 2, 1, 1), (3, "b", 1, 0, 3)]


@pytest.fixture()
def patterns(spark):
    return spark.createDataFrame([(1, "exact", "/Doc"), (2, "prefix", "/topics/")],
                                 "root_id long, kind string, pattern string")


def test_only_unreported_hits_of_closed_months_go(spark, scratch_dir, patterns):
    store = Store(spark, f"{scratch_dir}/store")
    rows = [hit(1, "2024-01-05"), hit(1, "2024-01-05"), hit(2, "2024-01-05", dnload=True),
            hit(3, "2024-01-05", url="/Doc"), hit(4, "2024-01-05", url="/doc"),
            hit(5, "2024-01-05", url="/topics/a"), hit(6, "2024-02-05"),
            hit(7, "2024-02-05"), hit(7, "2024-02-05"), hit(8, "2024-01-09", url=None)]
    store.replace("web_hits", spark.createDataFrame(rows, HITS))
    closed = spark.createDataFrame([(dt.date(2024, 1, 1),)], "month date")
    for _ in range(2):  # the second run deletes nothing
        kept = upkeep.prune_unreported_hits(store, closed, patterns)
        assert sorted(r.line_no for r in kept.collect()) == [2, 3, 5, 6, 7, 7]
