"""Data-quality checks and operational views over the loaded tables.

Each check returns a findings DataFrame; an empty result means the check
passed.  Calendar series (days, months) are small and bounded by the time
span, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.common import list_column

SPIKE_FACTOR = 3.0
SPIKE_DAYS = 7
CRAWL_PREFIX_CHARS = 40
CRAWL_TOP = 25
ENRICH_MIN_ROWS = 100
ENRICH_FACTOR = 5.0
ENRICH_FLOOR = 0.05
ENRICH_LOOKBACK_MONTHS = 24
GAP_MIN_DAYS = 7


def zero_filled_days(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last present day, with 0 hits where absent."""
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(daily, "day", "left").select("day", F.coalesce("hits", F.lit(0)).alias("hits"))


def traffic_spikes(daily: DataFrame, factor: float = SPIKE_FACTOR, days: int = SPIKE_DAYS) -> DataFrame:
    """Days whose hits exceed ``factor`` times the mean of the ``days`` days before.

    Each day's hits are copied to the next ``days`` days and summed there, an
    equi-join on the day rather than a sliding window over the whole series.
    """
    series = zero_filled_days(daily)
    shifted = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k"), "day", "hits").select(
        F.date_add("day", F.col("_k")).alias("day"), F.col("hits").alias("_h"))
    prior = shifted.groupBy("day").agg(F.count(F.lit(1)).alias("_n"), F.sum("_h").alias("_s"))
    both = series.join(prior, "day", "inner").where(F.col("_n") == days)
    prior_avg = F.col("_s") / F.lit(float(days))
    return (both.where(F.col("hits") > factor * prior_avg)
            .select("day", F.col("hits").cast("long"), prior_avg.cast("double").alias("prior_avg")))


def crawler_signatures(hits: DataFrame, chars: int = CRAWL_PREFIX_CHARS, top: int = CRAWL_TOP) -> DataFrame:
    """Per month, the most requested URL prefixes and their share of referrer-less requests."""
    from sitetally.operators.traffic import no_referrer
    counts = hits.groupBy(F.trunc("ts", "month").alias("month"),
                          F.substring("url", 1, chars).alias("prefix")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(no_referrer(F.col("referrer"))).alias("_noref"))
    w = Window.partitionBy("month").orderBy(F.col("hits").desc(), F.col("prefix").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "prefix", "hits",
                    (F.col("_noref") / F.col("hits")).cast("double").alias("no_ref_share")))


def month_ranges(flags: DataFrame, key: str, value: str) -> DataFrame:
    """Merge consecutive flagged months of each ``key`` into (first, last, max value) ranges."""
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy(key).orderBy("month")
    grouped = flags.withColumn("_g", idx - F.row_number().over(w))
    return grouped.groupBy(key, "_g").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.max(value).alias(f"max_{value}")).drop("_g")


def _missing(col: Column, extra: tuple[str, ...] = ()) -> Column:
    return F.coalesce(col.isin("", "?", *extra), F.lit(True))


def audit_enrichment(enriched: DataFrame, as_of: str, lookback_months: int = ENRICH_LOOKBACK_MONTHS,
                     min_rows: int = ENRICH_MIN_ROWS) -> DataFrame:
    """Months whose missing share of host, domain or country is far above that column's median."""
    stop = F.trunc(F.to_date(F.lit(as_of)), "month")
    recent = enriched.where((F.col("ts") < stop.cast("timestamp"))
                            & (F.col("ts") >= F.add_months(stop, -lookback_months).cast("timestamp")))
    checks = F.array(
        F.struct(F.lit("host").alias("check"), _missing(F.col("host")).alias("miss")),
        F.struct(F.lit("domain").alias("check"), _missing(F.col("domain")).alias("miss")),
        F.struct(F.lit("country").alias("check"), _missing(F.col("ipcountry"), ("-",)).alias("miss")))
    per_month = (recent.select(F.trunc("ts", "month").alias("month"), F.explode(checks).alias("_c"))
                 .groupBy("_c.check", "month").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.count_if("_c.miss").alias("missing"))
                 .where(F.col("rows") >= min_rows)
                 .withColumn("share", F.col("missing") / F.col("rows")))
    medians = per_month.groupBy("check").agg(F.median("share").alias("_median"))
    flagged = (per_month.join(medians, "check")
               .where(F.col("share") > F.greatest(ENRICH_FACTOR * F.col("_median"),
                                                  F.lit(ENRICH_FLOOR))))
    return month_ranges(flagged.select("check", "month", "share"), "check", "share").select(
        "check", "first_month", "last_month", F.col("max_share").cast("double"))


def audit_coverage_gaps(covered_days: DataFrame, min_days: int = GAP_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` days with neither rows nor a loaded file.

    ``covered_days`` is a distinct list of days (bounded by the calendar),
    ordered once to find the next covered day.
    """
    days = covered_days.select("day").distinct()
    nxt = F.lead("day").over(Window.orderBy("day"))
    gaps = days.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    gaps = gaps.select(F.date_add("day", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "day") - 1).cast("long").alias("days"))
    return gaps.where(F.col("days") >= min_days)


def audit_hit_totals(period_cells: DataFrame, daily: DataFrame, hits: DataFrame,
                     low: float = 0.1, high: float = 10.0) -> DataFrame:
    """Months whose published hit cell differs from the daily counts, or whose ratio is implausible.

    ``mismatch`` flags a stored cell differing from the recomputed sum;
    ``implausible`` flags a ratio of daily totals to hit rows outside
    [low, high].
    """
    stored = period_cells.where(F.col("period") == 1).select(
        F.col("anchor").alias("month"), F.col("value").alias("stored"))
    recomputed = daily.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("hits").alias("recomputed"))
    rows = hits.groupBy(F.trunc("ts", "month").alias("month")).agg(F.count(F.lit(1)).alias("hit_rows"))
    both = stored.join(recomputed, "month", "full").join(rows, "month", "full")
    ratio = F.col("recomputed") / F.col("hit_rows")
    return both.select(
        "month", "stored", "recomputed", "hit_rows", ratio.cast("double").alias("ratio"),
        (~F.coalesce(F.col("stored").eqNullSafe(F.col("recomputed")), F.lit(False)))
        .alias("mismatch"),
        F.coalesce((ratio < low) | (ratio > high), F.lit(True)).alias("implausible")).where(
        "mismatch OR implausible")


def audit_provenance(rows: DataFrame, ledger: DataFrame, ledger_events: DataFrame, target: str,
                     may_shrink: bool) -> DataFrame:
    """Findings for one target: rows without a ledger entry, files claimed twice, count drift."""
    stored = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("stored_rows"))
    led = ledger.where(F.col("target") == target).select("source_file", "row_count")
    unrecorded = stored.join(led, "source_file", "left_anti").select(
        F.lit(target).alias("target"), "source_file", F.lit("no_ledger_entry").alias("finding"),
        F.lit(None).cast("long").alias("ledger_rows"), "stored_rows")
    # A file loaded anew after it was retracted is claimed once.
    events = ledger_events.where(F.col("target") == target)
    retracted = events.where(F.col("state") == "retracted").groupBy("source_file").agg(
        F.max("loaded_at").alias("_retracted_at"))
    claims = (events.where(F.col("state") == "loaded").join(retracted, "source_file", "left")
              .where(F.col("_retracted_at").isNull() | (F.col("loaded_at") > F.col("_retracted_at")))
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("_n")))
    live = ledger.where(F.col("target") == target).select("source_file")
    twice = claims.join(live, "source_file", "left_semi").where(F.col("_n") > 1).select(
        F.lit(target).alias("target"), "source_file", F.lit("claimed_twice").alias("finding"),
        F.col("_n").cast("long").alias("ledger_rows"), F.lit(None).cast("long").alias("stored_rows"))
    cmp = led.join(stored, "source_file", "left").withColumn(
        "stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("long"))
    bad = (F.col("stored_rows") > F.col("row_count")) if may_shrink else \
        (F.col("stored_rows") != F.col("row_count"))
    drift = cmp.where(bad).select(
        F.lit(target).alias("target"), "source_file", F.lit("count_drift").alias("finding"),
        F.col("row_count").alias("ledger_rows"), "stored_rows")
    return unrecorded.unionByName(twice).unionByName(drift)


def audit_orphan_sessions(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Months in which hits point to a session id that no stored session has."""
    orphans = (hits.where(F.col("session_id").isNotNull())
               .join(sessions.select("session_id"), "session_id", "left_anti"))
    return orphans.groupBy(F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orphans"))


def audit_report_coverage(cells: DataFrame, anchors: DataFrame, launches_by_month: DataFrame,
                          periods: tuple[int, ...], stale: DataFrame) -> DataFrame:
    """Findings per (report, anchor): report missing or all zero, periods missing or out of date.

    An empty simulation report is fine for a month without launches.  ``stale``
    lists (report, anchor, period) whose inputs have changed since they were published.
    """
    expected = anchors.select("anchor", F.explode(F.array(
        *[F.lit(r) for r in ("user", "simulation", "misc")])).alias("report"))
    present = cells.groupBy("report", "anchor").agg(
        F.collect_set("period").alias("_periods"),
        F.nullif(F.count_if((F.col("value") != 0) | F.col("value_text").isNotNull()), F.lit(0)).alias("_cells"))
    joined = expected.join(present, ["report", "anchor"], "left").join(
        launches_by_month.select(F.col("month").alias("anchor"), "launches"), "anchor", "left")
    want = F.array(*[F.lit(p) for p in periods])
    missing = F.array_except(want, F.coalesce(F.col("_periods"), F.array().cast("array<int>")))
    quiet_sim = (F.col("report") == "simulation") & (F.coalesce(F.col("launches"), F.lit(0)) == 0)
    outdated = stale.join(cells.select("report", "anchor", "period").distinct(), ["report", "anchor", "period"],
                          "left_semi").groupBy("report", "anchor").agg(
        F.array_join(F.sort_array(F.collect_set("period")), ",").alias("detail")).select(
        "report", "anchor", F.lit("stale_report").alias("finding"), "detail")
    finding = (F.when(F.col("_cells").isNull() & ~quiet_sim, F.lit("empty_report"))
               .when(F.col("_cells").isNotNull() & (F.size(missing) > 0), F.lit("missing_periods")))
    return joined.select("report", "anchor", finding.alias("finding"),
                         F.array_join(F.transform(missing, lambda p: p.cast("string")), ",")
                         .alias("detail")).where(F.col("finding").isNotNull()).unionByName(outdated)


# -- crawlers that pose as browsers -------------------------------------------------------

HOURLY_LIMIT = 300
NO_REFERRER_REQUESTS = 100
NO_REFERRER_SHARE = 0.95
VERSIONS_BEHIND = 24


def find_disguised_bots(hits: DataFrame) -> DataFrame:
    """Request rate, missing referrers and browser age of every agent, and whether it is suspect.

    An agent is suspect when one network sent over 300 of its requests within
    an hour, when nearly all of its 100 or more requests lack a referrer, or
    when its Chrome is over 24 versions older than the newest seen that month.
    """
    version = F.regexp_extract("agent", r"Chrome/(\d*)", 1).try_cast("long")
    rows = hits.where(~F.coalesce(F.col("agent").isin("", "-"), F.lit(True))).select(
        "agent", "ts", version.alias("version"), F.substring_index("ip", ".", 3).alias("network"),
        F.coalesce(F.col("referrer").isin("", "-"), F.lit(True)).alias("no_ref"))
    # One row per agent, network and hour feeds both the peak and the totals.
    hourly = rows.groupBy("agent", "version", "network", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("no_ref").alias("no_ref"), F.max("ts").alias("last"))
    agents = hourly.groupBy("agent", "version").agg(
        F.sum("n").alias("requests"), F.max("n").alias("peak_hourly"),
        (F.sum("no_ref") / F.sum("n")).alias("no_ref_share"),
        F.trunc(F.max("last"), "month").alias("month"))
    newest = hourly.groupBy(F.trunc("hour", "month").alias("month")).agg(F.max("version").alias("newest"))
    lag = F.col("newest") - F.col("version")
    suspect = ((F.col("peak_hourly") > HOURLY_LIMIT)
               | ((F.col("requests") >= NO_REFERRER_REQUESTS) & (F.col("no_ref_share") > NO_REFERRER_SHARE))
               | F.coalesce(lag > VERSIONS_BEHIND, F.lit(False)))
    return agents.join(newest, "month").select(
        "agent", "requests", "peak_hourly", "no_ref_share", lag.alias("chrome_lag"),
        suspect.alias("suspect"))


# -- effect of exclusion rules --------------------------------------------------------------

def exclusion_rule_effect(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """What each exclusion rule matches, what it alone matches, and when it last did.

    ``requests`` has ip, agent, url, host, domain and ts; ``rules`` has (rule,
    kind).  Address, agent and URL rules are substrings, domain rules equal the
    domain and host rules are patterns with '%', all ignoring case.  Requests
    are first reduced to one row per combination of the five tested values.
    Rules that match nothing are listed with zero.
    """
    listed = rules.where(F.col("kind").isin("ip", "useragent", "url", "domain", "host")).select(
        F.coalesce("rule", F.lit("")).alias("rule"), "kind").distinct()
    tested = {"ip": F.lower("ip"), "useragent": F.lower("agent"), "url": F.lower("url"),
              "domain": F.lower("domain"), "host": F.lower("host")}
    values = requests.groupBy(*[v.alias(k) for k, v in tested.items()]).agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))

    def matches(r: Column) -> Column:
        text = F.lower(r["rule"])
        hit = F.lit(False)
        for kind in ("ip", "useragent", "url"):
            hit = hit | ((r["kind"] == kind) & F.contains(F.col(kind), text))
        hit = hit | ((r["kind"] == "domain") & (F.col("domain") == text))
        hit = hit | ((r["kind"] == "host") & (F.col("host") != "") & F.ilike(F.col("host"), text))
        return F.coalesce(hit, F.lit(False)) & (text != "")

    found = values.withColumn("_rules", list_column(listed, F.struct("rule", "kind"))).withColumn(
        "_hit", F.filter("_rules", matches)).select(
        "n", "last", (F.size("_hit") == 1).alias("sole"), F.explode("_hit").alias("r"))
    effect = found.groupBy("r.rule", "r.kind").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("sole"), F.col("n")).otherwise(0)).alias("sole"),
        F.max("last").alias("last_match"))
    return listed.join(effect, ["rule", "kind"], "left").select(
        F.col("rule").alias("filter"), F.col("kind").alias("type"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("sole", F.lit(0)).cast("long").alias("sole_requests"), "last_match")
