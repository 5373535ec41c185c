"""Catalog resources: root closures, URL patterns and per-resource visitors.

A root resource (published, standalone, not a tool) is credited with hits
on its own and all its descendants' URLs.  Descendants are found with a
frontier loop of joins that stops when no new (root, member) pair appears,
so cycles and diamonds terminate and add nothing twice.  Each round's
result is checkpointed to cut the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.operators.common import list_column
from sitetally.operators.windows import for_every_window, windowed_distinct_counts

TOOL_TYPE = 7


def resource_closure(resources: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """(root_id, member_id): each root with itself and every reachable descendant."""
    roots = (resources.where((F.col("published") == 1) & (F.col("standalone") == 1)
                             & (F.col("type") != TOOL_TYPE))
             .select(F.col("id").alias("root_id"), F.col("id").alias("member_id")))
    links = edges.select(F.col("parent_id").alias("member_id"),
                         F.col("child_id").alias("child")).distinct()
    reached = roots.distinct()
    frontier = reached
    while True:
        step = (frontier.join(links, "member_id", "inner")
                .select("root_id", F.col("child").alias("member_id")).distinct()
                .join(reached, ["root_id", "member_id"], "left_anti"))
        if checkpoint:
            step = step.checkpoint(eager=True)
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step)
        if checkpoint:
            reached = reached.checkpoint(eager=True)
        frontier = step
    return reached


def _pct20(c):
    return F.regexp_replace(c, " ", "%20")


def resource_url_patterns(closure: DataFrame, resources: DataFrame) -> DataFrame:
    """(root_id, kind, pattern): exact and prefix URL patterns of every member's path."""
    paths = closure.join(resources.select(F.col("id").alias("member_id"), "path"), "member_id", "inner")
    p = _pct20(F.col("path"))
    usable = (F.coalesce(F.col("path"), F.lit("")) != "") & ~F.col("path").startswith("http")
    directory = F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
    file = F.regexp_extract(p, r"([^/]*)$", 1)
    last_dir = F.regexp_extract(directory, r"([^/]*)$", 1)
    last_dir_num = F.regexp_replace(last_dir, r"^0+(?=.)", "")
    digit = p.rlike(r"^\d")
    lm = F.regexp_extract(p, r"^(lm/[^/]+/)[^/]+\.[^/]+$", 1)
    pat = F.struct
    patterns = (
        F.when(digit & (file == "viewer.swf"),
               F.array(pat(F.lit("prefix").alias("kind"),
                           F.concat(F.lit("/site/resources/"), directory, F.lit("/")).alias("pattern"))))
        .when(digit, F.array(
            pat(F.lit("exact").alias("kind"), F.concat(F.lit("/site/resources/"), p).alias("pattern")),
            pat(F.lit("exact").alias("kind"),
                F.concat(F.lit("/resources/"), last_dir_num, F.lit("/download/"), file).alias("pattern"))))
        .when(p.startswith("/resources/") | p.startswith("/site/") | p.startswith("/local/"),
              F.array(pat(F.lit("exact").alias("kind"), p.alias("pattern"))))
        .when(p.startswith("/topics/"), F.array(pat(F.lit("prefix").alias("kind"), p.alias("pattern"))))
        .when(lm != "", F.array(pat(F.lit("prefix").alias("kind"), lm.alias("pattern"))))
        .otherwise(F.array(pat(F.lit("exact").alias("kind"),
                               F.concat(F.lit("/site/resources/"), p).alias("pattern")))))
    return (paths.where(usable).select("root_id", F.explode(patterns).alias("_p"))
            .select("root_id", "_p.kind", "_p.pattern").distinct())


def matching_urls(urls: DataFrame, patterns: DataFrame) -> DataFrame:
    """(url, root_id) for each of the distinct ``urls`` that matches a root's pattern.

    Exact patterns are an equi-join on the URL.  For prefix patterns each URL
    is cut at every distinct pattern length and the cuts are equi-joined, so
    no pair of URL and pattern is enumerated.
    """
    exact = patterns.where(F.col("kind") == "exact").select("root_id", F.col("pattern").alias("url"))
    prefix = patterns.where(F.col("kind") == "prefix").select(
        "root_id", F.col("pattern").alias("_prefix"))
    lengths = list_column(prefix.select(F.length("_prefix").alias("n")).distinct(),
                          F.col("n"))
    cuts = (urls.withColumn("_n", F.explode(lengths))
            .where(F.col("_n") <= F.length("url"))
            .select("url", F.substring("url", 1, F.col("_n")).alias("_prefix")))
    return (urls.join(exact, "url").select("url", "root_id")
            .unionByName(cuts.join(prefix, "_prefix").select("url", "root_id")).distinct())


def match_resource_hits(hits: DataFrame, patterns: DataFrame) -> DataFrame:
    """(root_id, ts, ip, host) for each hit whose URL matches a root's pattern."""
    return hits.join(matching_urls(hits.select("url").distinct(), patterns), "url").select(
        "root_id", "ts", "ip", "host")


def resource_users(matches: DataFrame, patterns: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct (ip, host) per root and window (start day included); 0 when no hit."""
    counts = windowed_distinct_counts(matches.where(F.col("host").isNotNull()), windows, "ts",
                                      ["ip", "host"], open_start=False, keys=["root_id"]).select(
        "root_id", "anchor", "period", F.col("n").alias("users"))
    grid = for_every_window(patterns.select("root_id").distinct(), windows)
    return (grid.join(counts, ["root_id", "anchor", "period"], "left")
            .select("root_id", "anchor", "period",
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


TOOL_MEASURES = ["jobs", "avg_wall", "tot_wall", "avg_cpu", "tot_cpu"]


def resource_stat_measures(resources: DataFrame, tool_stats: DataFrame, visitors: DataFrame) -> DataFrame:
    """Statistics of all catalog resources in one table of whole numbers.

    A tool takes the measures of ``tool_stats`` under its alias.  Any other
    resource has its visitors and no tool measures.
    """
    kinds = resources.select(F.col("id").alias("resid"), F.col("type").alias("restype"), "alias")
    tools = kinds.where((F.col("restype") == TOOL_TYPE) & (F.col("alias") != "")).withColumn(
        "tool", F.lower("alias"))
    of_tools = tools.join(tool_stats, "tool").select(
        "resid", "restype", "anchor", "period", "users",
        *[F.round(F.col(m).cast("double")).cast("long").alias(m) for m in TOOL_MEASURES])
    others = visitors.withColumnRenamed("root_id", "resid").join(kinds, "resid").select(
        "resid", "restype", "anchor", "period", "users",
        *[F.lit(None).cast("long").alias(m) for m in TOOL_MEASURES])
    return of_tools.unionByName(others)
