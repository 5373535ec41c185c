"""Row-level rules: reporting windows, organisation domains and import filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitetally.functions.hosts import org_domain
from sitetally.functions.parsing import wall_clock
from sitetally.operators import traffic
from sitetally.operators.windows import reporting_windows


def test_reporting_window_starts(spark):
    anchors = spark.createDataFrame([(dt.date(2024, 11, 1),), (dt.date(2024, 3, 1),)], "anchor date")
    got = {(r.anchor, r.period): (r.start, r.stop) for r in reporting_windows(anchors).collect()}
    nov, mar = dt.date(2024, 11, 1), dt.date(2024, 3, 1)
    assert got[(nov, 1)] == (nov, dt.date(2024, 12, 1))
    assert got[(nov, 3)][0] == dt.date(2024, 10, 1)
    assert got[(nov, 0)][0] == dt.date(2024, 1, 1)
    assert got[(nov, 13)][0] == dt.date(2024, 10, 1)
    assert got[(mar, 13)][0] == dt.date(2023, 10, 1)
    assert got[(nov, 12)][0] == dt.date(2023, 12, 1)
    assert got[(nov, 14)][0] == dt.date(1995, 1, 1)
    assert len(got) == 12


def test_unknown_period_is_an_error(spark):
    anchors = spark.createDataFrame([(dt.date(2024, 1, 1),)], "anchor date")
    with pytest.raises(ValueError):
        reporting_windows(anchors, periods=(1, 7))


@pytest.mark.parametrize("host,domain", [
    ("www.physics.example.edu", "example.edu"),
    ("mail.abc.co.uk", "abc.co.uk"),
    ("host.abc.com.au", "abc.com.au"),
    ("host.uni.ub.ca", "ub.ca"),
    ("gw.base.army.mil", "base.army.mil"),
    ("gw.base.other.mil", "other.mil"),
    ("www.school.k12.ca.us", "school.k12.ca.us"),
    ("www.city.ca.us", "city.ca.us"),
    ("LocalHost", "?"),
    ("Example.ORG", "example.org"),
])
def test_org_domain(spark, host, domain):
    df = spark.createDataFrame([(host,)], "host string")
    assert df.select(org_domain(F.col("host")).alias("d")).first().d == domain


def _requests(spark, rows):
    schema = ("ts timestamp, url string, referrer string, agent string, status int, "
              "bytes long, method string")
    return spark.createDataFrame(rows, schema)


def test_successful_requests(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    df = _requests(spark, [
        (t, "/a", "-", "x", 200, 10, "GET"),
        (t, "/b", "-", "x", 200, 0, "GET"),
        (t, "/c", "-", "x", 404, 10, "GET"),
        (t, "/d", "-", "x", 200, 10, "HEAD"),
        (t, "/e", "-", "x", 200, 10, "POST"),
        (t, "/f", "-", "x", None, None, None),
    ])
    kept = {r.url for r in traffic.filter_successful(df).collect()}
    assert kept == {"/a", "/e"}


def test_referrer_spam_needs_missing_referrer(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    df = _requests(spark, [
        (t, "/register", "-", "x", 200, 1, "GET"),
        (t, "/register/", None, "x", 200, 1, "GET"),
        (t, "/register-info", "", "x", 200, 1, "GET"),
        (t, "/register", "https://site.example/home", "x", 200, 1, "GET"),
        (t, "/members/browse?page=2", "", "x", 200, 1, "GET"),
        (t, "/resources/browse", "", "x", 200, 1, "GET"),
        (t, "/resources/browse?type=all", "", "x", 200, 1, "GET"),
    ])
    kept = sorted((r.url, r.referrer) for r in traffic.filter_referrer_spam(df).collect())
    assert kept == [("/register", "https://site.example/home"), ("/register-info", ""),
                    ("/resources/browse", "")]


def test_archive_crawl_is_relative_to_the_request_year(spark):
    df = _requests(spark, [
        (dt.datetime(2025, 3, 1), "/events/2022", "-", "x", 200, 1, "GET"),
        (dt.datetime(2025, 3, 1), "/events/2023/details", "-", "x", 200, 1, "GET"),
        (dt.datetime(2024, 3, 1), "/events/2022", "-", "x", 200, 1, "GET"),
        (dt.datetime(2025, 3, 1), "/events/2020", "https://a.example/", "x", 200, 1, "GET"),
    ])
    kept = sorted((r.ts.year, r.url) for r in traffic.filter_archive_crawl(df).collect())
    assert kept == [(2024, "/events/2022"), (2025, "/events/2020"), (2025, "/events/2023/details")]


def test_obsolete_browsers_from_2022(spark):
    ie7 = "Mozilla/4.0 (compatible; MSIE 7.0; Windows NT 6.0)"
    ie6 = "Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1)"
    df = _requests(spark, [
        (dt.datetime(2022, 1, 1, 0, 0, 0), "/a", "-", ie7, 200, 1, "GET"),
        (dt.datetime(2021, 12, 31, 23, 59, 59), "/b", "-", ie7, 200, 1, "GET"),
        (dt.datetime(2023, 6, 1), "/c", "-", ie6, 200, 1, "GET"),
        (dt.datetime(2023, 6, 1), "/d", "-", None, 200, 1, "GET"),
    ])
    kept = sorted(r.url for r in traffic.filter_obsolete_browsers(df).collect())
    assert kept == ["/b", "/c", "/d"]


def test_download_flag(spark):
    df = _requests(spark, [
        (dt.datetime(2024, 1, 1), u, "-", "x", 200, 1, "GET") for u in
        ["/resources/12/download/file.bin", "/resources/tool/manual.PDF",
         "/resources/tool/manual.pdf?v=2", "/resources/tool/page", "/site/manual.pdf",
         "/resources/tool/manual.pdfx"]])
    flags = {r.url: r.dnload for r in traffic.flag_downloads(df).collect()}
    assert flags == {"/resources/12/download/file.bin": True, "/resources/tool/manual.PDF": True,
                     "/resources/tool/manual.pdf?v=2": True, "/resources/tool/page": False,
                     "/site/manual.pdf": False, "/resources/tool/manual.pdfx": False}


def test_log_times_are_read_strictly(spark):
    rows = spark.createDataFrame([
        ("2024-02-29", "7", "05:09"), ("2024-02-29", "23", "59:59"), ("2023-02-29", "10", "00:00"), ("2024-05-01", "24", "00:00"),
        ("2024-05-01", "10", "60:00"), ("2024-05-01", "10", "00:60"), ("0000-05-01", "10", "00:00"), (None, "10", "00:00")],
        "d string, h string, m string")
    got = [str(r[0]) for r in rows.select(wall_clock(rows.d, rows.h, rows.m).cast("string")).collect()]
    assert got == ["2024-02-29 07:05:09", "2024-02-29 23:59:59"] + ["None"] * 6
