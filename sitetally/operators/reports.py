"""Simulation and miscellaneous report rows.

Additive measures (launch counts, CPU, wall and view seconds, hits) are
summed per month first and then per window, since a window's sum is the
sum of its months.  Per-user thresholds and distinct counts are reduced to
per-(user, month) rows before the window fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.windows import (ROLLING_PERIODS, in_fixed_groups, window_months, windowed_distinct_counts,
                                         windows_from)

TEST_ACCOUNT = "gridstat"
TEST_ACCOUNT_PREFIX = "hctest"
HEAVY_CPU_SECONDS = 600
HEAVY_LAUNCHES = 10
TENURE_DAYS = 90
ENGAGED_SECONDS = 900


def is_test_account(user: Column) -> Column:
    return F.coalesce((user == TEST_ACCOUNT) | user.startswith(TEST_ACCOUNT_PREFIX), F.lit(False))


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("long")


def windowed_sums(facts: DataFrame, windows: DataFrame, ts_col: str, measures: dict[str, Column],
                  keys: list[str] = (), open_start: bool = True,
                  combine: dict | None = None) -> DataFrame:
    """Aggregate measures per (anchor, period, *keys) for facts inside each window.

    Each measure is aggregated per month first, then monthly values are
    combined per window with ``combine[name]`` (default: sum).
    """
    combine = combine or {}
    month = F.trunc(F.col(ts_col), "month")
    at_start = F.col(ts_col).cast("timestamp") == month.cast("timestamp")
    monthly = (facts.groupBy(*keys, month.alias("_month"), at_start.alias("_at_start"))
               .agg(*[v.alias(k) for k, v in measures.items()]))
    wm = F.broadcast(window_months(windows).select("anchor", "period", "start", "month"))
    tagged = monthly.join(wm, monthly["_month"] == wm["month"], "inner")
    if open_start:
        tagged = tagged.where(~(F.col("_at_start") & (F.col("month") == F.col("start"))))
    return tagged.groupBy("anchor", "period", *keys).agg(
        *[combine.get(k, F.sum)(k).alias(k) for k in measures])


def windowed_user_sums(facts: DataFrame, windows: DataFrame, ts_col: str, user: str, measures: dict[str, Column],
                       values: dict[str, Column], static: DataFrame | None = None,
                       combine: dict | None = None) -> DataFrame:
    """Sums over users of ``values``, which depend on a user's ``measures`` inside the window.

    In windows with a fixed start a user's running totals change only in months with
    facts, so each such month adds what ``values`` gain or lose in it (a user who passes
    a limit counts from then on), and a window adds up the changes until its
    anchor.  Only rolling windows repeat monthly rows.  ``static`` adds columns by user.
    """
    combine = {m: F.sum for m in measures} | (combine or {})
    month = F.trunc(F.col(ts_col), "month")
    monthly = facts.groupBy(user, month.alias("_m"), (F.col(ts_col).cast("timestamp") == month.cast("timestamp"))
                            .alias("_at_start")).agg(*[v.alias(k) for k, v in measures.items()])
    if static is not None:
        monthly = monthly.join(static, user)
    more = [] if static is None else [c for c in static.columns if c != user]
    order = Window.partitionBy("period", "_gs", user).orderBy("_m")
    running = in_fixed_groups(monthly, "_m", "_at_start").groupBy("period", "_gs", user, "_m", *more).agg(
        *[f(m).alias(m) for m, f in combine.items()]).withColumns({m: f(m).over(order) for m, f in combine.items()})
    worth = running.withColumns({k: v.cast("long") for k, v in values.items()})
    changes = worth.select("period", "_gs", "_m", *[
        (F.col(k) - F.coalesce(F.lag(k).over(order), F.lit(0))).alias(k) for k in values]).groupBy(
        "period", "_gs", "_m").agg(*[F.sum(k).alias(k) for k in values])
    fixed = windows_from(changes, windows).groupBy("anchor", "period").agg(*[F.sum(k).alias(k) for k in values])

    wm = F.broadcast(window_months(windows.where(F.col("period").isin(*ROLLING_PERIODS))).select(
        "anchor", "period", "start", "month"))
    rolling = monthly.join(wm, monthly["_m"] == wm["month"], "inner").where(
        ~(F.col("_at_start") & (F.col("month") == F.col("start")))).groupBy("anchor", "period", user, *more).agg(
        *[f(m).alias(m) for m, f in combine.items()]).groupBy("anchor", "period").agg(
        *[F.sum(v.cast("long")).alias(k) for k, v in values.items()])
    return fixed.unionByName(rolling)


def _rows(values: DataFrame, rows: dict[int, Column]) -> DataFrame:
    return values.select("anchor", "period", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rowid"), v.cast("long").alias("value"))
        for r, v in rows.items()])).alias("_r")).select("anchor", "period", "_r.*")


def successful_launches(launches: DataFrame) -> DataFrame:
    return launches.where((F.col("success") == 1) & (F.coalesce(F.col("user"), F.lit("")) != ""))


def simulation_users_per_window(launches: DataFrame, windows: DataFrame) -> DataFrame:
    """(anchor, period, users) for every window, 0 when none."""
    counts = windowed_distinct_counts(successful_launches(launches), windows, "datetime",
                                      ["user"]).select("anchor", "period", F.col("n").alias("users"))
    return (windows.select("anchor", "period").join(counts, ["anchor", "period"], "left")
            .withColumn("users", F.coalesce("users", F.lit(0)).cast("long")))


def _only_active(rows: DataFrame, users: DataFrame) -> DataFrame:
    active = users.where(F.col("users") > 0).select("anchor", "period")
    return rows.join(active, ["anchor", "period"], "left_semi")


def simulation_counts(launches: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows 1, 2, 7: distinct launching users, launches, launches per user (half up)."""
    ok = successful_launches(launches)
    users = simulation_users_per_window(launches, windows)
    counts = windowed_sums(ok, windows, "datetime", {"launches": F.count(F.lit(1))})
    both = users.join(counts, ["anchor", "period"], "left").withColumn(
        "launches", F.coalesce("launches", F.lit(0)))
    active = both.where(F.col("users") > 0)
    rows = _rows(active, {1: F.col("users"), 2: F.col("launches"),
                          7: round_half_up(F.col("launches") / F.col("users"))})
    empty = _rows(both.where(F.col("users") == 0), {1: F.lit(0)})
    return rows.unionByName(empty)


def simulation_cpu(tool_sessions: DataFrame, jobs: DataFrame, metered_names: DataFrame,
                   launches: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 3: CPU of ordinary tool sessions plus job CPU of job-metered tools."""
    names = metered_names.select(F.lower("name").alias("_app")).distinct()
    ts = tool_sessions.withColumn("_app", F.lower("appname"))
    ordinary = ts.join(names, "_app", "left_anti").select("start", "cputime")
    metered = (ts.join(names, "_app", "left_semi")
               .where(~is_test_account(F.col("username")))
               .select("sessnum", "start"))
    job_cpu = (jobs.where((F.col("job") > 0) & (F.col("event") != "[waiting]"))
               .select("sessnum", "cputime")
               .join(metered, "sessnum", "inner").select("start", "cputime"))
    cpu = windowed_sums(ordinary.unionByName(job_cpu), windows, "start",
                        {"cpu": F.sum("cputime")})
    users = simulation_users_per_window(launches, windows)
    rows = _rows(cpu, {3: round_half_up(F.col("cpu"))})
    grid = windows.select("anchor", "period").withColumn("rowid", F.lit(3))
    rows = grid.join(rows, ["anchor", "period", "rowid"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0).cast("long")))
    return _only_active(rows, users)


def simulation_time(tool_sessions: DataFrame, launches: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows 4, 5: wall and view seconds of non-test tool sessions."""
    real = tool_sessions.where(~is_test_account(F.col("username")))
    sums = windowed_sums(real, windows, "start",
                         {"wall": F.sum("walltime"), "view": F.sum("viewtime")})
    full = windows.select("anchor", "period").join(sums, ["anchor", "period"], "left")
    rows = _rows(full, {4: F.coalesce(round_half_up(F.col("wall")), F.lit(0)),
                        5: F.coalesce(round_half_up(F.col("view")), F.lit(0))})
    return _only_active(rows, simulation_users_per_window(launches, windows))


def heavy_users(tool_sessions: DataFrame, launches: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 6: non-test users with >= 600 s session CPU; row 9: users with >= 10 launches."""
    real = tool_sessions.where(~is_test_account(F.col("username")))
    heavy_cpu = windowed_user_sums(real, windows, "start", "username", {"cpu": F.sum("cputime")},
                                   {"r6": F.coalesce(F.col("cpu") >= HEAVY_CPU_SECONDS, F.lit(False))})
    ok = launches.where(F.col("success") == 1)
    heavy_n = windowed_user_sums(ok, windows, "datetime", "user", {"launches": F.count(F.lit(1))},
                                 {"r9": F.col("launches") >= HEAVY_LAUNCHES})
    full = (windows.select("anchor", "period").join(heavy_cpu, ["anchor", "period"], "left")
            .join(heavy_n, ["anchor", "period"], "left"))
    rows = _rows(full, {6: F.coalesce("r6", F.lit(0)), 9: F.coalesce("r9", F.lit(0))})
    return _only_active(rows, simulation_users_per_window(launches, windows))


def user_tenure(launches: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 8: summed spans of repeat users x 86400 / all users; row 10: users with span >= 90 days."""
    ok = successful_launches(launches)
    first = ok.groupBy("user").agg(F.min("datetime").alias("_first"))
    span = F.datediff(F.to_date("last"), F.to_date("_first"))
    agg = windowed_user_sums(
        ok, windows, "datetime", "user", {"launches": F.count(F.lit(1)), "last": F.max("datetime")},
        {"users": F.lit(1), "spans": F.when(F.col("launches") > 1, span).otherwise(0), "r10": span >= TENURE_DAYS},
        static=first, combine={"last": F.max})
    active = agg.where(F.col("users") > 0)
    return _rows(active, {8: round_half_up(F.col("spans") * 86400 / F.col("users")),
                          10: F.col("r10")})


# -- misc report ------------------------------------------------------------------------

def _misc(rows: DataFrame) -> DataFrame:
    return rows.withColumn("value_text", F.lit(None).cast("string")).select(
        "anchor", "period", "rowid", "value", "value_text")


def visit_counts(sessions: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows 1, 4, 5: distinct domains, distinct (ip, host) and visits per window."""
    domains = windowed_distinct_counts(sessions, windows, "start", ["domain"]).select(
        "anchor", "period", F.col("n").alias("r1"))
    counted = sessions.where((F.col("duration") >= 0) | (F.col("jobs") > 0))
    visitors = windowed_distinct_counts(counted, windows, "start", ["ip", "host"]).select(
        "anchor", "period", F.col("n").alias("r4"))
    visits = windowed_sums(counted, windows, "start", {"r5": F.count(F.lit(1))})
    full = (windows.select("anchor", "period").join(domains, ["anchor", "period"], "left")
            .join(visitors, ["anchor", "period"], "left").join(visits, ["anchor", "period"], "left"))
    return _misc(_rows(full, {1: F.coalesce("r1", F.lit(0)), 4: F.coalesce("r4", F.lit(0)),
                              5: F.coalesce("r5", F.lit(0))}))


def engaged_sessions(sessions: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows 2, 3: count and total duration of sessions >= 900 s or with a job."""
    engaged = sessions.where((F.col("duration") >= ENGAGED_SECONDS) | (F.col("jobs") > 0))
    sums = windowed_sums(engaged, windows, "start",
                         {"r2": F.count(F.lit(1)), "r3": F.sum("duration")})
    full = windows.select("anchor", "period").join(sums, ["anchor", "period"], "left")
    return _misc(_rows(full, {2: F.coalesce("r2", F.lit(0)), 3: F.col("r3")}))


def new_accounts(confirmed_profiles: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 6: distinct confirmed accounts registered in each window."""
    counts = windowed_distinct_counts(confirmed_profiles, windows, "registerDate",
                                      ["uidNumber"]).select("anchor", "period", F.col("n").alias("r6"))
    full = windows.select("anchor", "period").join(counts, ["anchor", "period"], "left")
    return _misc(_rows(full, {6: F.coalesce("r6", F.lit(0))}))


def period_hits(daily_hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 8: kept hits per window, start day included."""
    sums = windowed_sums(daily_hits.withColumn("_ts", F.col("day").cast("timestamp")), windows,
                         "_ts", {"r8": F.sum("hits")}, open_start=False)
    full = windows.select("anchor", "period").join(sums, ["anchor", "period"], "left")
    return _misc(_rows(full, {8: F.coalesce("r8", F.lit(0))}))


def peak_login_day(logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 7: the day with the most distinct logged-in users (earliest on ties), and a sentence.

    Distinct users per day do not depend on the window, so they are counted
    once per day (also leaving out logins at the day's first instant, which
    an open window start excludes) and only the day totals meet the windows.
    """
    day = F.to_date("ts")
    user_days = logins.select(day.alias("day"), "user",
                              (F.col("ts") > day.cast("timestamp")).alias("_after")).groupBy(
        "day", "user").agg(F.max("_after").alias("_after"))
    daily = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("_all"),
                                         F.count_if("_after").alias("_later"))
    wm = F.broadcast(window_months(windows).select("anchor", "period", "start", "month"))
    tagged = daily.join(wm, F.trunc("day", "month") == wm["month"], "inner").where(
        F.col("day") >= F.col("start"))
    per_day = tagged.select("anchor", "period", "day", F.when(
        F.col("day") == F.col("start"), F.col("_later")).otherwise(F.col("_all")).alias("n")
    ).where(F.col("n") > 0)
    best = per_day.groupBy("anchor", "period").agg(
        F.min_by(F.struct("n", "day"), F.struct((-F.col("n")).alias("k"), F.col("day"))).alias("b"))
    full = windows.select("anchor", "period").join(best, ["anchor", "period"], "left")
    return full.select(
        "anchor", "period", F.lit(7).alias("rowid"),
        F.coalesce(F.col("b.n"), F.lit(0)).cast("long").alias("value"),
        F.when(F.col("b.n").isNull(), F.lit("")).otherwise(
            F.format_string("%d users on %s", F.col("b.n"),
                            F.date_format(F.col("b.day"), "yyyy-MM-dd"))).alias("value_text"))


def daily_hit_counts(hits: DataFrame) -> DataFrame:
    """Kept requests per calendar day of ts."""
    return hits.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("hits"))


def metric_series(cells: DataFrame, rowid: int, period: int) -> DataFrame:
    """One report row as a monthly series for one period code."""
    return (cells.where((F.col("rowid") == rowid) & (F.col("period") == period))
            .select("anchor", "value"))
