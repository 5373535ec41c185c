"""Tool catalog, launches and tool usage reports.

Tools are catalog resources of type 7 with an alias; each tool runs as
version instances (``tool_version`` list).  Launch records are repaired from
job records by pairing them one to one on (time, user, address), and tool
reports aggregate sessions and jobs per tool and reporting window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.reports import is_test_account, round_half_up, windowed_sums
from sitetally.operators.windows import for_every_window, windowed_distinct_counts

TOOL_TYPE = 7
WAITING = "[waiting]"


def expand_tool_aliases(resources: DataFrame, versions: DataFrame) -> DataFrame:
    """(tool, name): each tool alias with itself and its non-development instances."""
    tools = (resources.where((F.col("type") == TOOL_TYPE) & (F.coalesce(F.col("alias"), F.lit("")) != ""))
             .select(F.lower("alias").alias("tool")).distinct())
    inst = (versions.where(~F.col("instance").endswith("_dev"))
            .select(F.lower("toolname").alias("tool"), F.col("instance").alias("name")))
    return (tools.select("tool", F.col("tool").alias("name"))
            .unionByName(inst.join(tools, "tool", "left_semi")).distinct())


# -- launches from jobs ----------------------------------------------------------------

def session_jobs(jobs: DataFrame, tool_sessions: DataFrame, keep_waiting: bool) -> DataFrame:
    """Job rows joined to their tool session, without test accounts."""
    sess = tool_sessions.select("sessnum", "username", "remoteip")
    j = jobs.join(sess, "sessnum", "inner").where(~is_test_account(F.col("username")))
    if not keep_waiting:
        j = j.where(F.col("event") != WAITING)
    return j


def _pair(launches: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give launches and jobs an ordinal within their (time, user, ip) key."""
    lk = launches.withColumn("_ord", F.row_number().over(
        Window.partitionBy("datetime", "user", "ip").orderBy("id")))
    jk = (jobs.select(F.col("start").alias("datetime"), F.col("username").alias("user"),
                      F.col("remoteip").alias("ip"), "job",
                      F.col("walltime").alias("_jwall"), F.col("cputime").alias("_jcpu"))
          .withColumn("_ord", F.row_number().over(
              Window.partitionBy("datetime", "user", "ip").orderBy("job", "_jwall", "_jcpu"))))
    return lk, jk


def merge_job_launches(launches: DataFrame, jobs: DataFrame, tool_sessions: DataFrame) -> DataFrame:
    """Every launch (wall time repaired from its paired job) plus one new launch per unpaired job."""
    lk, jk = _pair(launches, session_jobs(jobs, tool_sessions, keep_waiting=False))
    key = ["datetime", "user", "ip", "_ord"]
    paired = lk.join(jk.select(*key, "_jwall", "_jcpu"), key, "left")
    new_wall = F.floor(F.col("_jwall") + 0.5).cast("double")
    updated = paired.withColumn(
        "walltime", F.when((F.col("walltime") < 0) & (new_wall > 0), new_wall)
        .otherwise(F.col("walltime")))
    new_cpu = F.floor(F.col("_jcpu") + 0.5).cast("double")
    unpaired = jk.join(lk.select(*key), key, "left_anti")
    # New ids only need to be unique and above the existing ones.
    max_id = launches.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).scalar()
    inserted = unpaired.withColumn("id", max_id + 1 + F.monotonically_increasing_id())
    inserted = inserted.select(
        "id", "datetime", F.lit(1).alias("success"), "user", "ip",
        F.lit("").alias("host"), F.lit(None).cast("string").alias("tool"),
        F.lit(None).cast("string").alias("execunit"),
        F.floor(F.col("_jwall") + 0.5).cast("double").alias("walltime"),
        F.when(new_cpu > 0, new_cpu).otherwise(F.lit(0.0)).alias("cputime"),
        F.lit("").alias("countryresident"), F.lit("").alias("countrycitizen"),
        F.lit("").alias("orgtype"), F.lit(None).cast("long").alias("sessionid"))
    return updated.select(*launches.columns).unionByName(inserted.select(*launches.columns))


def fill_launch_cpu(launches: DataFrame, jobs: DataFrame, tool_sessions: DataFrame) -> DataFrame:
    """Launch CPU time from the paired job (waiting jobs kept) where stored <= 0 and new > 0."""
    lk, jk = _pair(launches, session_jobs(jobs, tool_sessions, keep_waiting=True))
    key = ["datetime", "user", "ip", "_ord"]
    paired = lk.join(jk.select(*key, "_jcpu"), key, "left")
    new_cpu = F.floor(F.col("_jcpu") + 0.5).cast("double")
    return paired.withColumn(
        "cputime", F.when((F.col("cputime") <= 0) & (new_cpu > 0), new_cpu)
        .otherwise(F.col("cputime"))).select(*launches.columns)


# -- tool statistics ---------------------------------------------------------------------

STAT_COLUMNS = ["tool", "anchor", "period", "users", "sessions", "simulations", "jobs",
                "tot_wall", "tot_cpu", "tot_view", "tot_wait", "tot_cpus", "avg_wall",
                "avg_cpu", "avg_view", "avg_wait", "avg_cpus"]


def tool_sessions_of(tool_sessions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Tool sessions tagged with the tool whose name matches the appname (ignoring case)."""
    names = aliases.select("tool", F.lower("name").alias("_app")).distinct()
    return (tool_sessions.withColumn("_app", F.lower("appname"))
            .join(names, "_app", "inner").drop("_app"))


def tool_stats(tool_sessions: DataFrame, jobs: DataFrame, aliases: DataFrame,
               windows: DataFrame) -> DataFrame:
    """Fourteen measures per tool and window; tools without sessions get zeros.

    Jobs are aggregated per session first, so the join to sessions is one
    row per session; sums are then rolled up per month and window, and
    distinct users are counted from per-(tool, user, month) rows.
    """
    per_job = jobs.groupBy("sessnum").agg(
        F.count_if((F.col("job") > 0) & (F.col("event") != WAITING)).alias("jobs"),
        F.sum(F.when((F.col("job") > 0) & (F.col("event") != WAITING), F.col("cputime"))
              .otherwise(0.0)).alias("cpu"),
        F.sum(F.when((F.col("job") > 0) & (F.col("event") == WAITING), F.col("walltime"))
              .otherwise(0.0)).alias("wait"),
        F.count_if((F.col("superjob") == 0) & (F.col("event") != "application")).alias("sims"),
        F.sum("ncpus").alias("cpus"))
    sess = tool_sessions_of(tool_sessions, aliases).join(per_job, "sessnum", "left")
    sums = windowed_sums(sess, windows, "start", {
        "sessions": F.count(F.lit(1)), "tot_wall": F.sum("walltime"),
        "tot_view": F.sum("viewtime"), "jobs": F.sum(F.coalesce("jobs", F.lit(0))),
        "tot_cpu": F.sum(F.coalesce("cpu", F.lit(0.0))),
        "tot_wait": F.sum(F.coalesce("wait", F.lit(0.0))),
        "simulations": F.sum(F.coalesce("sims", F.lit(0))),
        "tot_cpus": F.sum(F.coalesce("cpus", F.lit(0)))}, ["tool"])
    users = windowed_distinct_counts(sess, windows, "start", ["username"], keys=["tool"]).select(
        "anchor", "period", "tool", F.col("n").alias("users"))
    grid = for_every_window(aliases.select("tool").distinct(), windows)
    full = (grid.join(sums, ["tool", "anchor", "period"], "left")
            .join(users, ["tool", "anchor", "period"], "left"))
    zero = {"users": 0, "sessions": 0, "simulations": 0, "jobs": 0, "tot_wall": 0.0,
            "tot_cpu": 0.0, "tot_view": 0.0, "tot_wait": 0.0, "tot_cpus": 0}
    full = full.fillna(zero)
    sims = F.col("simulations")

    def avg(c):
        return F.when(sims > 0, F.col(c) / sims).otherwise(F.lit(0.0))

    return full.select(
        "tool", "anchor", "period",
        F.col("users").cast("long"), F.col("sessions").cast("long"),
        sims.cast("long").alias("simulations"), F.col("jobs").cast("long"),
        F.col("tot_wall").cast("double"), F.col("tot_cpu").cast("double"),
        F.col("tot_view").cast("double"), F.col("tot_wait").cast("double"),
        F.col("tot_cpus").cast("long"),
        avg("tot_wall").alias("avg_wall"), avg("tot_cpu").alias("avg_cpu"),
        avg("tot_view").alias("avg_view"), avg("tot_wait").alias("avg_wait"),
        F.when(sims > 0, round_half_up(F.col("tot_cpus") / sims)).otherwise(F.lit(0))
        .cast("long").alias("avg_cpus"))


# -- ranked lists ------------------------------------------------------------------------

TOP_N = 10
# Rank-zero row labels of the leaderboards, by measure code.
LEADERBOARD_MEASURES = {
    2: ("users", "Total Simulation Users"),
    5: ("jobs", "Total Simulation Runs"),
    6: ("tot_wall", "Total Simulation Wall Time"),
    7: ("tot_cpu", "Total Simulation CPU Time"),
    8: ("tot_view", "Total Simulation Interaction Time"),
}


def standalone_tools(resources: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aliases (tool, name) of tools whose catalog resource is standalone."""
    standalone = (resources.where((F.col("type") == TOOL_TYPE) & (F.col("standalone") == 1))
                  .select(F.lower("alias").alias("tool")).distinct())
    return aliases.join(standalone, "tool", "left_semi")


def ranked_values(sessions: DataFrame, windows: DataFrame, value_col: str, limit: int | None,
                  unknown_when_empty: bool, totals: DataFrame) -> DataFrame:
    """Rank a session attribute by distinct users per (tool, window), after a 'Total' row.

    ``sessions`` has tool, username, start and ``value_col``.  Ties rank by
    the value ascending.  Blank labels read 'Unknown' after ranking.
    """
    users = windowed_distinct_counts(sessions, windows, "start", ["username"],
                                     keys=["tool", value_col]).select(
        "tool", "anchor", "period", value_col, F.col("n").alias("users"))
    w = Window.partitionBy("tool", "anchor", "period").orderBy(
        F.col("users").desc(), F.col(value_col).asc())
    ranked = users.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    label = F.when(F.coalesce(F.trim(F.col("label")), F.lit("")) == "", F.lit("Unknown")) \
        .otherwise(F.col("label"))
    body = ranked.select("tool", "anchor", "period", "rank",
                         F.col(value_col).alias("label"), "users").withColumn("label", label)
    head = totals.select("tool", "anchor", "period", F.lit(0).alias("rank"),
                         F.lit("Total").alias("label"), "users")
    out = head.unionByName(body)
    if unknown_when_empty:
        empty = totals.join(body.select("tool", "anchor", "period").distinct(),
                            ["tool", "anchor", "period"], "left_anti")
        out = out.unionByName(empty.select("tool", "anchor", "period", F.lit(1).alias("rank"),
                                           F.lit("Unknown").alias("label"), "users"))
    return out.select("tool", "anchor", "period", F.col("rank").cast("int"), "label",
                      F.col("users").cast("long"))


def tool_top_countries(synced: DataFrame, countries: DataFrame, tools: DataFrame,
                       windows: DataFrame, totals: DataFrame) -> DataFrame:
    """Top ten residence countries (by IP) per tool and window, shown by name."""
    sess = tool_sessions_of(synced.withColumnRenamed("user", "username"), tools)
    ranked = ranked_values(sess.withColumn("_code", F.upper(F.trim("ipcountry"))), windows,
                           "_code", TOP_N, True, totals)
    names = (countries.select(F.col("code").alias("_cc"), "name")
                        .dropDuplicates(["_cc"]))
    named = ranked.join(names, ranked["label"] == F.col("_cc"), "left")
    label = F.when(F.col("rank") == 0, F.col("label")).otherwise(
        F.when(F.coalesce(F.trim("name"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("name")))
    return named.select("tool", "anchor", "period", "rank", label.alias("label"), "users")


def tool_top_domains(synced: DataFrame, tools: DataFrame, windows: DataFrame,
                     totals: DataFrame) -> DataFrame:
    """Top ten domains per tool and window."""
    sess = tool_sessions_of(synced.withColumnRenamed("user", "username"), tools)
    return ranked_values(sess, windows, "domain", TOP_N, False, totals)


def tool_top_orgtypes(synced: DataFrame, profiles: DataFrame, tools: DataFrame,
                      windows: DataFrame, totals: DataFrame) -> DataFrame:
    """All org types of users with a profile, ranked per tool and window."""
    sess = tool_sessions_of(synced.withColumnRenamed("user", "username"), tools).join(
        profiles.select("username", "orgtype"), "username", "inner")
    return ranked_values(sess, windows, "orgtype", None, True, totals)


def tool_leaderboards(stats: DataFrame, resources: DataFrame, tool_sessions: DataFrame,
                      windows: DataFrame) -> DataFrame:
    """Published tools ranked per window and measure, after a site-wide rank-zero row."""
    published = resources.where((F.col("type") == TOOL_TYPE) & (F.col("published") == 1)).select(
        "id", "title", F.lower("alias").alias("tool"))
    measures = F.array(*[F.struct(F.lit(code).alias("code"), F.col(col).cast("double").alias("value"))
                         for code, (col, _) in LEADERBOARD_MEASURES.items()])
    long = stats.select("tool", "anchor", "period", F.explode(measures).alias("_m")).select(
        "tool", "anchor", "period", "_m.code", "_m.value")
    totals = long.groupBy("anchor", "period", "code").agg(F.sum("value").alias("value"))
    site_users = windowed_distinct_counts(tool_sessions, windows, "start", ["username"]).select(
        "anchor", "period", F.col("n").alias("_u"))
    totals = (totals.join(site_users, ["anchor", "period"], "left")
              .withColumn("value", F.when(F.col("code") == 2, F.coalesce("_u", F.lit(0)))
                          .otherwise(F.col("value"))).drop("_u"))
    labels = F.create_map(*[x for code, (_, text) in LEADERBOARD_MEASURES.items()
                            for x in (F.lit(code), F.lit(text))])
    head = totals.select("anchor", "period", "code", F.lit(0).alias("rank"),
                         labels[F.col("code")].alias("label"), "value")
    body = long.join(published, "tool", "inner")
    w = Window.partitionBy("anchor", "period", "code").orderBy(F.col("value").desc(), F.col("id"))
    body = body.select("anchor", "period", "code", F.row_number().over(w).alias("rank"),
                       F.concat_ws(" ~ ", F.col("id").cast("string"), F.col("title")).alias("label"),
                       "value")
    return head.unionByName(body).select(
        "anchor", "period", F.col("code").cast("int"), F.col("rank").cast("int"), "label",
        round_half_up(F.col("value")).alias("value"))


# -- copies from the application database --------------------------------------------------

def sync_tool_sessions(existing: DataFrame, source: DataFrame, enrich_fn) -> DataFrame:
    """Append source tool sessions whose sessnum is not stored yet; stored rows stay.

    ``enrich_fn`` adds host, domain and ipcountry to rows with an ``ip``.
    """
    new = source.join(existing.select("sessnum"), "sessnum", "left_anti")
    copied = enrich_fn(new.select("sessnum", F.col("username").alias("user"),
                                  F.col("remoteip").alias("ip"), "start", "appname"))
    cols = ["sessnum", "user", "ip", "start", "appname", "host", "domain", "ipcountry"]
    return existing.select(*cols).unionByName(copied.select(*cols))


def snapshot_confirmed_profiles(profiles: DataFrame) -> DataFrame:
    """Accounts whose e-mail is confirmed (emailConfirmed > 0)."""
    return profiles.where(F.col("emailConfirmed") > 0)
