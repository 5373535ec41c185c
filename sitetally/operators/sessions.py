"""Web sessions: visits from requests, session rows, launch attribution, bot purge.

Requests of a visitor less than the longest pause apart always share a visit.  So
time is cut into stretches of that length, the requests of each visitor and
stretch are summed up where they are read, and only these much smaller parts
are put in order to find where visits begin.  A busy proxy address is spread
over as many tasks as it has stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.common import definitely, list_column

SESSION_GAP = 1800
ATTRIBUTION_TAIL = 1799
# Width of the time buckets in which launches are matched with sessions.
BUCKET_SECONDS = 3600

SESSION_COLUMNS = ["ip", "host", "domain", "start", "duration", "webevents", "jobs", "ipcountry"]


def visitor_of(ip: Column, host: Column) -> Column:
    """The address, or the host when the address is empty; NULL when neither is usable."""
    usable_host = ~F.coalesce(host.isin("", "?"), F.lit(True))
    return (F.when(F.coalesce(ip != "", F.lit(False)), ip)
            .when(usable_host, host))


def _visit_times(parts: DataFrame, gap: int) -> DataFrame:
    """Add ``_visit_t``, the start of the visit that each part (visitor, _from, _to) belongs to."""
    in_order = Window.partitionBy("visitor").orderBy("_from", "_to")
    seen_until = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = seen_until.isNull() | (F.col("_from") - seen_until > gap)
    return parts.withColumn("_begins", F.when(begins, F.col("_from"))).withColumn(
        "_visit_t", F.max("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_begins")


def sessionize(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add ``visitor``, ``visit_start`` and ``session_id`` to each hit with a visitor.

    A hit starts a new visit when it is the visitor's first or comes more than
    ``gap`` seconds after the previous one.  ``session_id`` is a hash of visitor and
    visit start, so it is repeatable across runs.
    """
    t = F.unix_seconds("ts")
    rows = (hits.withColumn("visitor", visitor_of(F.col("ip"), F.col("host")))
            .where(F.col("visitor").isNotNull()).withColumn("_b", F.floor(t / gap)))
    parts = rows.groupBy("visitor", "_b").agg(F.min(t).alias("_from"), F.max(t).alias("_to"))
    return (rows.join(_visit_times(parts, gap).select("visitor", "_b", "_visit_t"), ["visitor", "_b"])
            .withColumn("visit_start", F.timestamp_seconds("_visit_t"))
            .withColumn("session_id", F.xxhash64("visitor", "_visit_t"))
            .drop("_b", "_visit_t"))


def visit_parts(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Requests of one address within ``gap`` seconds as one row: first and last time, events, first download."""
    return requests.groupBy("ip", F.floor(F.unix_seconds("ts") / gap).alias("_b")).agg(
        F.min(F.struct("ts", "source_file", "line_no")).alias("_first"), F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_events"), F.min(F.when(F.col("dnload"), F.col("ts"))).alias("_download"))


def join_visit_parts(parts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Session rows from ``visit_parts`` with host, domain and country, and the time of their first download.

    They are those of ``build_sessions`` over ``sessionize``, without a visit for every request.
    """
    timed = parts.withColumn("visitor", visitor_of(F.col("ip"), F.col("host"))).where("visitor IS NOT NULL").withColumns(
        {"_from": F.unix_seconds("_first.ts"), "_to": F.unix_seconds("_last")})
    return _visit_times(timed, gap).groupBy("visitor", "_visit_t").agg(
        *[_first_set(c, F.col("_first")).alias(c) for c in ("ip", "host", "domain")],
        F.min("_first.ts").alias("start"), (F.max("_to") - F.min("_from")).alias("duration"),
        F.sum("_events").alias("webevents"), F.lit(0).cast("long").alias("jobs"),
        _first_set("ipcountry", F.col("_first")).alias("ipcountry"), F.min("_download").alias("first_download"),
    ).withColumn("session_id", F.xxhash64("visitor", "_visit_t")).drop("visitor", "_visit_t")


def _first_set(col: str, at: Column | None = None) -> Column:
    at = F.struct("ts", "source_file", "line_no") if at is None else at
    order = F.when(F.coalesce(F.col(col) != "", F.lit(False)), at)
    return F.coalesce(F.min_by(col, order), F.lit(""))


def build_sessions(visits: DataFrame) -> DataFrame:
    """One row per visit: start, whole-second duration, first set address fields, events."""
    return visits.groupBy("visitor", "visit_start", "session_id").agg(
        _first_set("ip").alias("ip"),
        _first_set("host").alias("host"),
        _first_set("domain").alias("domain"),
        F.min("ts").alias("start"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("duration"),
        F.count(F.lit(1)).alias("webevents"),
        F.lit(0).cast("long").alias("jobs"),
        _first_set("ipcountry").alias("ipcountry"),
    ).drop("visitor", "visit_start")


def _bucketed_sessions(sessions: DataFrame, key: str, tail: int, bucket_seconds: int) -> DataFrame:
    """Sessions exploded into the time buckets their attribution interval touches."""
    t0 = F.unix_seconds("start")
    t1 = t0 + F.col("duration") + tail
    return sessions.select(
        "session_id", "start", F.col(key).alias("_key"),
        t0.alias("_s0"), t1.alias("_s1"),
        F.explode(F.sequence(F.floor(t0 / bucket_seconds),
                             F.floor(t1 / bucket_seconds))).alias("_b"))


def session_launch_matches(sessions: DataFrame, launches: DataFrame,
                           tail: int = ATTRIBUTION_TAIL,
                           bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(session_id, start, launch id) for successful launches inside a session's interval.

    The interval is [start, start + duration + tail].  A launch matches on the
    same non-empty address or the same usable host.  Both matches are
    equi-joins on (key, time bucket) plus a range test, so a busy address
    only pairs launches with the sessions around the same time.
    """
    ok = launches.where(F.col("success") == 1).select(
        "id", "ip", "host", F.unix_seconds("datetime").alias("_lt"))
    ok = ok.withColumn("_b", F.floor(F.col("_lt") / bucket_seconds))
    found = []
    for key, usable in (("ip", lambda c: c != ""),
                        ("host", lambda c: (c != "") & (c != "?"))):
        side = ok.where(definitely(usable(F.col(key)))).select(
            "id", F.col(key).alias("_key"), "_lt", "_b")
        sess = _bucketed_sessions(
            sessions.where(definitely(usable(F.col(key)))), key, tail, bucket_seconds)
        m = (side.join(sess, ["_key", "_b"], "inner")
             .where((F.col("_lt") >= F.col("_s0")) & (F.col("_lt") <= F.col("_s1")))
             .select("session_id", "start", "id"))
        found.append(m)
    return found[0].unionByName(found[1]).distinct()


def attribute_jobs(sessions: DataFrame, launches: DataFrame,
                   tail: int = ATTRIBUTION_TAIL) -> tuple[DataFrame, DataFrame]:
    """Count matching launches per session and pick each launch's session.

    Returns (sessions with ``jobs``, launch ids with ``sessionid``); a launch
    matched by several sessions takes the latest-starting one.
    """
    matches = session_launch_matches(sessions, launches, tail)
    jobs = matches.groupBy("session_id").agg(F.count_distinct("id").alias("_jobs"))
    counted = (sessions.join(jobs, "session_id", "left")
               .withColumn("jobs", F.coalesce(F.col("_jobs"), F.lit(0)).cast("long"))
               .drop("_jobs"))
    launch_session = matches.groupBy("id").agg(
        F.max_by("session_id", F.struct("start", "session_id")).alias("sessionid"))
    return counted, launch_session


def purge_condition(domain_rules: Column, host_rules: Column) -> Column:
    dom = F.lower(F.col("domain"))
    host = F.lower(F.col("host"))
    by_domain = F.exists(domain_rules, lambda r: dom == r)
    by_host = F.coalesce(host != "", F.lit(False)) & F.exists(
        host_rules, lambda r: F.ilike(host, r))
    return definitely(by_domain) | definitely(by_host)


def bot_host_rules(rules: DataFrame) -> tuple[Column, Column]:
    dom = rules.where(F.col("kind") == "domain").select(F.lower("rule").alias("r")).distinct()
    host = rules.where(F.col("kind") == "host").select(F.lower("rule").alias("r")).distinct()
    return (list_column(dom, F.col("r")),
            list_column(host, F.col("r")))


def flag_bot_sessions(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``_bot``: the session's domain equals a domain rule or its host matches a host rule."""
    dom_rules, host_rules = bot_host_rules(rules)
    return (sessions.withColumn("_dr", dom_rules).withColumn("_hr", host_rules)
            .withColumn("_bot", purge_condition(F.col("_dr"), F.col("_hr")))
            .drop("_dr", "_hr"))


def purge_bot_hosts(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop sessions of bot domains (exact) and bot hosts (LIKE patterns, ignoring case)."""
    return flag_bot_sessions(sessions, rules).where(~F.col("_bot")).drop("_bot")
