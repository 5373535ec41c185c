"""Launches, sessions, tools, reports, catalog and presence on hand-built rows with hand-counted results."""

from __future__ import annotations

import datetime as dt
import glob
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from sitetally.functions.hosts import presence_domain
from sitetally.operators import audience, audit, enrich, logs, presence, reports, resources, sessions, tools, traffic
from sitetally.operators.windows import reporting_windows

AT = dt.datetime(2024, 5, 10, 9)
MAY = dt.date(2024, 5, 1)
LAUNCHES = ("id long, datetime timestamp, success int, user string, ip string, host string, tool string, "
            "execunit string, walltime double, cputime double, countryresident string, countrycitizen string, "
            "orgtype string, sessionid long")
JOBS = ("sessnum long, job long, superjob long, event string, start timestamp, walltime double, cputime double, "
        "ncpus int, venue string")
TOOL_SESSIONS = ("sessnum long, username string, remoteip string, exechost string, start timestamp, appname string, "
                 "walltime double, viewtime double, cputime double")
RESOURCES = "id long, title string, type int, alias string, path string, published int, standalone int"


def later(**span):
    return AT + dt.timedelta(**span)


@pytest.fixture(scope="module")
def may(spark):
    """The windows of May 2024; tests look at the month alone (period 1) unless they say otherwise."""
    return reporting_windows(spark.createDataFrame([(MAY,)], "anchor date")).cache()


def launch(id, at, user, ip="192.0.2.1", success=1, wall=-1.0, cpu=0.0, host=""):
    return (id, at, success, user, ip, host, "t", "u", wall, cpu, "", "", "", None)


# -- launches ------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def work(spark):
    held = [(1, "ann", "192.0.2.1", "x", AT, "grid", 100.0, 50.0, 9.0), (2, "gridstat", "192.0.2.2", "x", AT, "grid", 1.0, 1.0, 1.0)]
    ran = [(1, 1, 0, "run", AT, 10.5, 3.4, 1, ""), (1, 2, 0, "run", AT, 20.0, 0.0, 1, ""),
           (1, 3, 0, "[waiting]", later(hours=1), 30.0, 7.0, 1, ""), (2, 1, 0, "run", AT, 40.0, 8.0, 1, "")]
    return spark.createDataFrame(ran, JOBS), spark.createDataFrame(held, TOOL_SESSIONS)


def test_launches_pair_with_jobs_one_to_one(spark, work):
    jobs, held = work
    known = spark.createDataFrame([launch(5, AT, "ann"), launch(6, later(hours=1), "ann")], LAUNCHES)
    rows = sorted(tools.merge_job_launches(known, jobs, held).collect(), key=lambda r: r.id)
    # The first job repairs launch 5, the second has no launch yet, waiting and test jobs count for nothing.
    assert [(r.id, r.walltime) for r in rows[:2]] == [(5, 11.0), (6, -1.0)]
    assert [(r.id > 6, r.datetime, r.user, r.ip, r.success, r.walltime, r.cputime) for r in rows[2:]] == [
        (True, AT, "ann", "192.0.2.1", 1, 20.0, 0.0)]


def test_cpu_times_come_from_waiting_jobs_too_but_replace_no_known_value(spark, work):
    known = spark.createDataFrame([launch(5, AT, "ann"), launch(6, later(hours=1), "ann"), launch(7, AT, "ann", cpu=9.0),
                                   launch(8, AT, "bob")], LAUNCHES)
    got = tools.fill_launch_cpu(known, *work)
    assert {r.id: r.cputime for r in got.collect()} == {5: 3.0, 6: 7.0, 7: 9.0, 8: 0.0}


def test_jobs_belong_to_the_latest_session_they_fit(spark):
    rows = [(1, "192.0.2.1", "h.example.org", AT, 600), (2, "192.0.2.9", "h.example.org", later(minutes=20), 0),
            (3, "192.0.2.1", "?", later(days=1), 0)]
    visits = spark.createDataFrame(rows, "session_id long, ip string, host string, start timestamp, duration long")
    end = later(seconds=600 + 1799)  # the last second that still belongs to session 1
    started = spark.createDataFrame([launch(1, AT, "a"), launch(2, end, "a"), launch(3, end + dt.timedelta(seconds=1), "a"),
                                     launch(4, later(minutes=25), "a", ip="192.0.2.1", host="h.example.org"),
                                     launch(5, AT, "a", success=0), launch(6, later(days=1), "a", ip="", host="?")], LAUNCHES)
    counted, owner = sessions.attribute_jobs(visits, started)
    assert {r.session_id: r.jobs for r in counted.collect()} == {1: 3, 2: 1, 3: 0}
    assert {r.id: r.sessionid for r in owner.collect()} == {1: 1, 2: 1, 4: 2}


def test_profile_values_fill_only_empty_details(spark):
    people = spark.createDataFrame([(1, "ann"), (2, "bob")], "uidNumber long, username string")
    attrs = spark.createDataFrame([
        (3, 1, "orgtype", "industry"), (2, 1, "orgtype", " "), (4, 1, "orgtype", "government"), (5, 1, "countryorigin", "fr"),
        (6, 2, "countryresident", "de"), (7, 2, "color", "red")], "id long, user_id long, profile_key string, profile_value string")
    rows = spark.createDataFrame([("ann", "US", None, ""), ("bob", "US", "", "x"), ("eve", "", None, "")],
                                 "user string, countryresident string, countrycitizen string, orgtype string")
    got = enrich.fill_user_info(rows, people, attrs)
    assert sorted(tuple(r) for r in got.collect()) == [("ann", "US", "FR", "INDUSTRY"), ("bob", "US", "", "x"), ("eve", "", "", "")]


def test_hosts_come_from_stored_answers(spark):
    answers = spark.createDataFrame([("192.0.2.1", "a.example.org", "US", AT), ("192.0.2.2", None, "US", AT)],
                                    "ip string, host string, country_short string, lookup_datetime timestamp")
    got = enrich.fill_hosts(spark.createDataFrame([("192.0.2.1",), ("192.0.2.2",), ("192.0.2.3",), (None,)], "ip string"), answers)
    assert {r.ip: r.host for r in got.collect()} == {"192.0.2.1": "a.example.org", "192.0.2.2": "?", "192.0.2.3": "?", None: "?"}


def test_sessions_of_bot_hosts_go(spark):
    rules = spark.createDataFrame([("Bad.org", "domain"), ("crawl-%", "host"), ("10.", "ip")], "rule string, kind string")
    rows = [("a.bad.org", "BAD.org"), ("a.notbad.org", "notbad.org"), ("CRAWL-7.net", "net"), ("my-crawl-7.net", "net"),
            (None, None), ("10.0.0.1", "?")]
    got = sessions.purge_bot_hosts(spark.createDataFrame(rows, "host string, domain string"), rules)
    assert {r.host for r in got.collect()} == {"a.notbad.org", "my-crawl-7.net", None, "10.0.0.1"}


# -- tools ---------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(1, "Grid", 7, "Grid", "", 1, 1), (2, "Idle", 7, "idle", "", 1, 0), (3, "Draft", 7, "draft", "", 0, 1),
                                  (4, "Paper", 2, "grid2", "1/a b.pdf", 1, 1)], RESOURCES)


@pytest.fixture(scope="module")
def aliases(spark, catalog):
    versions = spark.createDataFrame([("grid_r1", "GRID"), ("grid_dev", "grid"), ("other_r1", "other")], "instance string, toolname string")
    return tools.expand_tool_aliases(catalog, versions).cache()


def test_instances_of_tools(aliases):
    assert sorted(tuple(r) for r in aliases.collect()) == [("draft", "draft"), ("grid", "grid"), ("grid", "grid_r1"), ("idle", "idle")]


@pytest.fixture(scope="module")
def tool_use(spark):
    held = [(1, "ann", "192.0.2.1", "x", AT, "GRID_r1", 100.0, 50.0, 9.0), (2, "ann", "192.0.2.1", "x", AT, "grid", 20.0, 5.0, 1.0),
            (3, "bob", "192.0.2.2", "x", AT, "grid", 30.0, 5.0, 1.0), (4, "cat", "192.0.2.3", "x", AT, "grid_dev", 7.0, 7.0, 7.0),
            (5, "dan", "192.0.2.3", "x", dt.datetime(2024, 5, 1), "grid", 7.0, 7.0, 7.0)]  # a month's first instant is outside it
    ran = [(1, 1, 0, "run", AT, 10.0, 3.0, 2, ""), (1, 2, 0, "[waiting]", AT, 4.0, 8.0, 2, ""),
           (1, 0, 0, "application", AT, 90.0, 90.0, 1, ""), (3, 1, 5, "run", AT, 10.0, 2.0, 2, "")]
    return spark.createDataFrame(held, TOOL_SESSIONS), spark.createDataFrame(ran, JOBS)


def test_tool_statistics(tool_use, aliases, may):
    stats = tools.tool_stats(*tool_use, aliases, may).where("period = 1")
    got = {r.tool: tuple(r)[3:] for r in stats.collect()}
    # users, sessions, simulations, jobs; wall, CPU, view and waiting time; processors; then averages per simulation
    assert got == {"grid": (2, 3, 2, 2, 150.0, 5.0, 60.0, 4.0, 7, 75.0, 2.5, 30.0, 2.0, 4),
                   "idle": (0, 0, 0, 0, *[0.0] * 4, 0, *[0.0] * 4, 0), "draft": (0, 0, 0, 0, *[0.0] * 4, 0, *[0.0] * 4, 0)}


def test_leaderboards_rank_published_tools_below_a_total(tool_use, aliases, catalog, may):
    stats = tools.tool_stats(*tool_use, aliases, may)
    got = tools.tool_leaderboards(stats, catalog, tool_use[0], may).where("period = 1 AND code IN (2, 6)")
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (2, 0, "Total Simulation Users", 3), (2, 1, "1 ~ Grid", 2), (2, 2, "2 ~ Idle", 0),
        (6, 0, "Total Simulation Wall Time", 150), (6, 1, "1 ~ Grid", 150), (6, 2, "2 ~ Idle", 0)]


def test_where_the_users_of_a_tool_come_from(spark, aliases, may):
    cols = "user string, ip string, start timestamp, appname string, domain string, ipcountry string"
    synced = spark.createDataFrame([("ann", "1", AT, "grid", "b.org", "us"), ("ann", "1", AT, "grid", "b.org", "US "),
                                    ("bob", "2", AT, "grid", "a.org", "FR"), ("cat", "3", AT, "grid", "", "fr"),
                                    ("dan", "4", AT, "grid", "b.org", "")], cols)
    names = spark.createDataFrame([("US", "United States"), ("FR", "France")], "code string, name string")
    people = spark.createDataFrame([("ann", "industry"), ("bob", ""), ("cat", "industry")], "username string, orgtype string")
    totals = spark.createDataFrame([("grid", MAY, 1, 4), ("idle", MAY, 1, 0)], "tool string, anchor date, period int, users long")

    def ranked(df):
        return sorted((r.tool, r["rank"], r.label, r.users) for r in df.where("period = 1").collect())
    none = [("idle", 0, "Total", 0)]
    assert ranked(tools.tool_top_countries(synced, names, aliases, may, totals)) == [
        ("grid", 0, "Total", 4), ("grid", 1, "France", 2), ("grid", 2, "Unknown", 1), ("grid", 3, "United States", 1),
        *none, ("idle", 1, "Unknown", 0)]
    assert ranked(tools.tool_top_domains(synced, aliases, may, totals)) == [
        ("grid", 0, "Total", 4), ("grid", 1, "b.org", 2), ("grid", 2, "Unknown", 1), ("grid", 3, "a.org", 1), *none]
    assert ranked(tools.tool_top_orgtypes(synced, people, aliases, may, totals)) == [
        ("grid", 0, "Total", 4), ("grid", 1, "industry", 2), ("grid", 2, "Unknown", 1), *none, ("idle", 1, "Unknown", 0)]


def test_copied_tool_sessions_keep_what_is_stored(spark, tool_use):
    stored = spark.createDataFrame([(1, "old", "1.1.1.1", AT, "grid", "h", "d", "US")],
                                   "sessnum long, user string, ip string, start timestamp, appname string, host string, domain string, ipcountry string")
    name = lambda df: df.withColumns({c: F.lit("new") for c in ("host", "domain", "ipcountry")})
    got = tools.sync_tool_sessions(stored, tool_use[0], name)
    assert sorted((r.sessnum, r.user, r.host) for r in got.collect()) == [
        (1, "old", "h"), (2, "ann", "new"), (3, "bob", "new"), (4, "cat", "new"), (5, "dan", "new")]


# -- report rows ---------------------------------------------------------------------------

def month_rows(df):
    return {r.rowid: r.value for r in df.where("period = 1").collect()}


def test_simulation_rows(spark, tool_use, may):
    started = spark.createDataFrame([launch(1, AT, "ann"), launch(2, AT, "ann"), launch(3, AT, "bob"), launch(4, AT, "bob", success=0),
                                     launch(5, AT, ""), launch(6, later(days=-30), "cat")], LAUNCHES)
    assert month_rows(reports.simulation_counts(started, may)) == {1: 2, 2: 3, 7: 2}
    held, ran = tool_use
    metered = spark.createDataFrame([("grid_r1",)], "name string")
    # Session 1 is metered by its one finished job (3 s); sessions 2, 3 and 4 count their own 1, 1 and 7 s.
    assert month_rows(reports.simulation_cpu(held, ran, metered, started, may)) == {3: 12}
    assert month_rows(reports.simulation_time(held, started, may)) == {4: 157, 5: 67}
    assert month_rows(reports.simulation_counts(started.limit(0), may)) == {1: 0}


def test_visit_rows(spark, may):
    rows = [("192.0.2.1", "h", "a.org", AT, 1000, 0), ("192.0.2.1", "h", "a.org", later(days=1), 10, 2),
            ("192.0.2.1", "i", "b.org", AT, 899, 0), ("192.0.2.2", "h", "a.org", later(days=40), 5000, 0)]
    visits = spark.createDataFrame(rows, "ip string, host string, domain string, start timestamp, duration long, jobs long")
    assert month_rows(reports.visit_counts(visits, may)) == {1: 2, 4: 2, 5: 3}
    assert month_rows(reports.engaged_sessions(visits, may)) == {2: 2, 3: 1010}
    people = spark.createDataFrame([(1, AT), (2, later(days=-20)), (3, later(days=2))], "uidNumber long, registerDate timestamp")
    assert month_rows(reports.new_accounts(people, may)) == {6: 2}
    daily = spark.createDataFrame([(MAY, 5), (dt.date(2024, 5, 31), 2), (dt.date(2024, 6, 1), 9)], "day date, hits long")
    assert month_rows(reports.period_hits(daily, may)) == {8: 7}


def test_registered_users_by_residence_and_organisation(spark, may):
    people = spark.createDataFrame([(1, "ann", "us", "University"), (2, "bob", "JP", "industry"), (3, "cat", "BR", ""), (4, "dan", "FR", "club")],
                                   "uidNumber long, username string, countryresident string, orgtype string")
    continents = spark.createDataFrame([("US", "NA"), ("JP", "AS"), ("BR", "SA"), ("FR", "EU")], "country string, continent string")
    columns = {}
    for r in audience.classify_accounts(people, continents).collect():
        columns.setdefault(r.uidNumber, set()).add(r.colid)
    assert columns == {1: {1, 2, 3, 7, 8}, 2: {1, 2, 4, 7, 9}, 3: {1, 2, 6}, 4: {1, 2, 5, 7, 11}}
    logins = spark.createDataFrame([("ann", "1", AT), ("ann", "1", AT), ("bob", "1", AT), ("cat", "1", later(days=60))],
                                   "user string, ip string, ts timestamp")
    cells = audience.registered_users(logins, people, continents, may)
    got = {r.colid: r.value for r in cells.where("period = 1").collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0, 7: 2, 8: 1, 9: 1, 10: 0, 11: 0}
    shares = {r.colid: r.share for r in audience.audience_shares(cells).where("period = 1").collect()}
    assert shares == {3: 50.0, 4: 50.0, 5: 0.0, 6: 0.0, 8: 50.0, 9: 50.0, 10: 0.0, 11: 0.0}
    total = audience.total_users(cells, cells, cells)
    assert {r.colid: r.value for r in total.where("period = 1").collect()} == {k: 3 * v for k, v in got.items()}


# -- catalog -------------------------------------------------------------------------------

def test_resources_reach_their_descendants_even_in_circles(spark, catalog, may):
    more = spark.createDataFrame([(10, "", 2, "", "/resources/10/x", 1, 1), (11, "", 2, "", "2020/007/a b.pdf", 0, 0),
                                  (12, "", 2, "", "/topics/t", 1, 0), (13, "", 2, "", "http://x", 1, 0)], RESOURCES)
    edges = spark.createDataFrame([(10, 11), (11, 12), (12, 10), (12, 13)], "parent_id long, child_id long")
    closure = resources.resource_closure(more, edges, checkpoint=False)
    assert sorted(tuple(r) for r in closure.collect()) == [(10, 10), (10, 11), (10, 12), (10, 13)]
    patterns = resources.resource_url_patterns(closure, more)
    assert sorted(tuple(r)[1:] for r in patterns.collect()) == [
        ("exact", "/resources/10/x"), ("exact", "/resources/7/download/a%20b.pdf"), ("exact", "/site/resources/2020/007/a%20b.pdf"),
        ("prefix", "/topics/t")]
    urls = ["/resources/10/x", "/topics/t/2", "/resources/10/xy", "/topics/t"]
    hits = spark.createDataFrame([(u, AT, "192.0.2.1", f"h{i % 2}") for i, u in enumerate(urls)] + [(urls[0], AT, "192.0.2.9", None)],
                                 "url string, ts timestamp, ip string, host string")
    got = resources.resource_users(resources.match_resource_hits(hits, patterns), patterns, may)
    assert [(r.root_id, r.users) for r in got.where("period = 1").collect()] == [(10, 2)]


# -- presence ------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def live(spark):
    beat = int(dt.datetime(2025, 6, 30, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    rows = [("s1", str(beat), "192.0.2.1", "ann", 0, 5), ("s2", str(beat + 9), "192.0.2.1", "ann", 0, 5), ("s3", str(beat), "192.0.2.2", "", 1, 0),
            ("s4", str(beat - 1800), "192.0.2.1", "idle", 0, 6), ("s5", "soon", "192.0.2.1", "odd", 0, 7), ("s6", str(beat), "192.0.2.3", "", 1, 0)]
    return presence.active_presence(spark.createDataFrame(rows, "session_id string, time string, ip string, username string, guest int, userid long")).cache()


def test_live_visitors_by_place(spark, live, scratch_dir):
    assert {r.session_id for r in live.collect()} == {"s2", "s3", "s6"}  # the latest of ann's, none idle for an hour
    places = spark.createDataFrame([("192.0.2.1", "a.lab.org", "IN", "Gary", "US", 1.5, 2.5), ("192.0.2.2", "x.bot.net", "IN", "Gary", "US", 1.5, 2.5)],
                                   "ip string, host string, region string, city string, country_short string, latitude double, longitude double")
    rules = spark.createDataFrame([("BOT.net", "domain")], "rule string, kind string")
    got = presence.presence_counts(live, places, rules)
    assert {(r.city, r.domain): (r.users, r.guests, r.bots) for r in got.collect()} == {
        ("Gary", "lab.org"): (1, 0, 0), ("Gary", "bot.net"): (0, 1, 1), (None, "(unknown)"): (0, 1, 0)}
    markers = presence.presence_markers(live, places, rules)
    text = "bot.net: 0 users, 1 guests, 1 bots; lab.org: 1 users, 0 guests, 0 bots"
    assert [tuple(r) for r in markers.collect()] == [(1.5, 2.5, "Gary, IN, US", text, 1)]
    presence.export_markers_xml(markers, f"{scratch_dir}/markers")
    written = [m.attrib for part in glob.glob(f"{scratch_dir}/markers/part-*") for m in ET.parse(part).getroot()]
    assert written == [{"lat": "1.5", "lng": "2.5", "info": f"Gary, IN, US | {text}", "bot": "1"}]


def test_domains_on_the_map(spark):
    want = {"1-2-3-4-isp.net": "isp.net", "x.crawl.yahoo.net": "crawl.yahoo.net", "a.b.example.com": "example.com", "box": "box", "": "(unknown)",
            "192.0.2.1": "(unknown)", None: "(unknown)"}
    rows = spark.createDataFrame([(h, "192.0.2.1") for h in want], "host string, ip string")
    assert [r[0] for r in rows.select(presence_domain(F.col("host"), F.col("ip"))).collect()] == list(want.values())


# -- operations ----------------------------------------------------------------------------

def test_lines_that_fit_no_layout(spark):
    # Log lines made up for the test.
    lines = "source_file string, line_no long, line string"
    access = spark.createDataFrame([("a", 1, '2024-05-01 10:00:00 UTC - "GET / HTTP/1.1" 200 5 192.0.2.7 "-" "X" - 1 1 c'), ("a", 2, "broken")], lines)
    auth = spark.createDataFrame([("b", 1, "2024-05-01 09:02:04 bob 192.0.2.8 login"), ("b", 2, "")], lines)
    assert sorted(tuple(r) for r in logs.quarantine_lines(access, auth).collect()) == [("access", "a", 2, "broken"), ("auth", "b", 2, "")]


def test_spikes_and_crawled_prefixes(spark):
    days = [(MAY + dt.timedelta(days=i), 10) for i in range(audit.SPIKE_DAYS)]
    after = MAY + dt.timedelta(days=audit.SPIKE_DAYS)
    daily = spark.createDataFrame([*days, (after, int(10 * audit.SPIKE_FACTOR) + 1)], "day date, hits long")
    assert [(r.day, r.prior_avg) for r in audit.traffic_spikes(daily).collect()] == [(after, 10.0)]
    hits = spark.createDataFrame([(AT, "/a/1", "-"), (AT, "/a/1", "r"), (AT, "/b", "r"), (later(days=30), "/b", None)], "ts timestamp, url string, referrer string")
    assert sorted(tuple(r) for r in audit.crawler_signatures(hits, chars=2).collect()) == [
        (MAY, 1, "/a", 2, 0.5), (MAY, 2, "/b", 1, 0.0), (dt.date(2024, 6, 1), 1, "/b", 1, 1.0)]


def test_months_that_lack_countries_form_one_range(spark):
    months = [dt.datetime(2024, m, 2) for m in range(1, 8)]
    rows = [(m, "h", "d", "" if m.month in (4, 5) else "US") for m in months for _ in range(audit.ENRICH_MIN_ROWS)]
    got = audit.audit_enrichment(spark.createDataFrame(rows, "ts timestamp, host string, domain string, ipcountry string"), "2024-08-01")
    assert [tuple(r) for r in got.collect()] == [("country", dt.date(2024, 4, 1), MAY, 1.0)]


def test_gaps_and_lost_sessions(spark):
    covered = [MAY, MAY + dt.timedelta(days=1), MAY + dt.timedelta(days=2 + audit.GAP_MIN_DAYS)]
    got = audit.audit_coverage_gaps(spark.createDataFrame([(d,) for d in covered], "day date"))
    assert [tuple(r) for r in got.collect()] == [
        (MAY + dt.timedelta(days=2), MAY + dt.timedelta(days=1 + audit.GAP_MIN_DAYS), audit.GAP_MIN_DAYS)]
    hits = spark.createDataFrame([(AT, 1), (AT, 2), (AT, 2), (AT, None)], "ts timestamp, session_id long")
    assert [tuple(r) for r in audit.audit_orphan_sessions(hits, spark.createDataFrame([(1,)], "session_id long")).collect()] == [(MAY, 2)]


def test_each_dropped_request_has_its_first_reason(spark):
    rules = spark.createDataFrame([("10.", "ip")], "rule string, kind string")
    bots = spark.createDataFrame([("Listed",)], "useragent string")
    rows = [(404, "10.1.1.1", "Listed", "/"), (200, "10.1.1.1", "Listed", "/"), (200, "192.0.2.1", "Listed", "/a.css"),
            (200, "192.0.2.1", "Mozilla/5.0 Firefox/130.0", "/a.css"), (200, "192.0.2.1", "Mozilla/5.0 Firefox/130.0", "/page")]
    requests = spark.createDataFrame([(*r, AT, 5, "GET", "https://hub.example/") for r in rows],
                                     "status int, ip string, agent string, url string, ts timestamp, bytes long, method string, referrer string")
    assert {r.reason: r.rows for r in traffic.import_drop_reasons(requests, rules, bots).collect()} == {
        "unsuccessful": 1, "excluded": 1, "bot_agent": 1, "non_content": 1, "kept": 1}
