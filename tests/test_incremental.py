"""Late data: closed months, stale slices, and restatement equal to a full rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitetally.operators import audit
from sitetally.plans.reports import ReportInputs
from sitetally.sources.tables import SourceTables


def _rows(cells):
    cols = ["report", "rowid", "colid", "anchor", "period", "value", "value_text"]
    return sorted(map(tuple, cells.select(*cols).collect()), key=repr)


def test_the_audit_finds_missing_empty_and_stale_reports(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    anchors = spark.createDataFrame([(m,) for m in months], "anchor date")
    cells = spark.createDataFrame(
        [(report, m, p, 0 if report == "user" and m.month == 3 else 5, None) for report in ("user", "misc") for m in months[1:]
         for p in (1, 3) if (report, m.month, p) != ("misc", 2, 3)],
        "report string, anchor date, period int, value long, value_text string")
    stale = spark.createDataFrame([("user", months[1], 3), ("user", months[1], 1), ("misc", months[1], 3)],
                                  "report string, anchor date, period int")
    launches = spark.createDataFrame([(months[0], 4)], "month date, launches long")
    got = audit.audit_report_coverage(cells, anchors, launches, (1, 3), stale).collect()
    assert sorted((r.report, r.anchor.month, r.finding, r.detail) for r in got if r.finding != "empty_report") == [
        ("misc", 2, "missing_periods", "3"), ("user", 2, "stale_report", "1,3")]
    assert sorted((r.report, r.anchor.month) for r in got if r.finding == "empty_report") == [
        ("misc", 1), ("simulation", 1), ("user", 1), ("user", 3)]


def _spring(spark, folder):
    """The tables with the log files of May and June 2025 only."""
    t = SourceTables(spark, folder)
    lines = t.access_log().withColumn("kind", F.lit("access")).unionByName(
        t.auth_log().withColumn("kind", F.lit("auth")))
    return SourceTables(spark, folder, lines.where(
        F.regexp_extract("source_file", r"(\d{6})\d\d", 1).isin("202505", "202506")).checkpoint(eager=True))
