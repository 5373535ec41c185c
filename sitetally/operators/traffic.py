"""Import-time request filters, bot detection and download flags.

Each filter keeps the row unless its drop rule is definitely true, so a
NULL field never discards a row by accident.  ``import_drop_reasons``
charges every row to the first filter that would drop it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.operators.common import list_column

# -- no referrer -----------------------------------------------------------------

def no_referrer(referrer: Column) -> Column:
    """NULL, '' and '-' all mean the request carried no referrer."""
    return F.coalesce(referrer.isin("", "-"), F.lit(True))


def _definitely(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


# -- status, method and size ------------------------------------------------------

def unsuccessful(requests_status: Column, bytes_: Column, method: Column) -> Column:
    ok = (requests_status == 200) & (bytes_ > 0) & method.isin("GET", "POST")
    return ~_definitely(ok)


def filter_successful(requests: DataFrame) -> DataFrame:
    """Keep status 200 with a body, for GET and POST only (method case as written)."""
    return requests.where(~unsuccessful(F.col("status"), F.col("bytes"), F.col("method")))


# -- exclusion rules ----------------------------------------------------------------

def exclusion_list(rules: DataFrame) -> Column:
    """The ip, useragent and url rules, lower-cased, as one array value."""
    picked = (rules.where(F.col("kind").isin("ip", "useragent", "url")
                          & (F.coalesce(F.col("rule"), F.lit("")) != ""))
              .select(F.lower("rule").alias("rule"), "kind").distinct())
    return list_column(picked, F.struct("kind", "rule"))


def excluded(ip: Column, agent: Column, url: Column, rule_list: Column) -> Column:
    """True when any rule of the field's type is a substring of it, ignoring case."""
    # lower-cased once per row, not once per rule
    row = F.array(F.struct(F.lower(ip).alias("ip"), F.lower(agent).alias("useragent"), F.lower(url).alias("url")))
    return _definitely(F.exists(row, lambda x: F.exists(rule_list, lambda r: (
        ((r["kind"] == "ip") & x["ip"].contains(r["rule"]))
        | ((r["kind"] == "useragent") & x["useragent"].contains(r["rule"]))
        | ((r["kind"] == "url") & x["url"].contains(r["rule"]))))))


def filter_excluded(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows whose ip, agent or url contains a rule of that type, ignoring case."""
    return (requests.withColumn("_rules", exclusion_list(rules))
            .where(~excluded(F.col("ip"), F.col("agent"), F.col("url"), F.col("_rules")))
            .drop("_rules"))


# -- bots -------------------------------------------------------------------------

# User-agent words that mark crawlers, search robots and scripted HTTP clients.
BOT_AGENT_TOKENS = [
    "owler", "serpstatbot", "turnitin", "facebookexternalhit", "googleother",
    "feedfetcher", "msnbot", "gsa-crawler", "googlebot", "yandex", "spider", "bot",
    "search", "crawl", "archive", "harvest", "slurp", "feed", "nutch", "robot",
    "fetch", "findlinks", "python-requests", "python-urllib", "curl", "wget",
    "go-http-client", "node-fetch", "libwww",
]
# Agents containing these are real tools, not bots, even when listed.
NOT_BOT_AGENT_TOKENS = ["searchtool", " feed/"]



def _has_any(text: Column, words: list[str]) -> Column:
    """True when the text, lower-cased once, holds any of the words."""
    # a word that holds another one of the list adds nothing to it
    least = [w for w in words if not any(o != w and o in w for o in words)]
    return _definitely(F.exists(F.array(F.lower(text)), lambda x: reduce(or_, [x.contains(w) for w in least])))


def looks_like_bot(agent: Column) -> Column:
    return _has_any(agent, BOT_AGENT_TOKENS)


def never_bot(agent: Column) -> Column:
    return _has_any(agent, NOT_BOT_AGENT_TOKENS) | F.coalesce(agent.isin("", "-"), F.lit(True))


def identify_bot_agents(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct agents that are known bots or carry a crawler/HTTP-client word."""
    seen = (requests.select(F.col("agent").alias("useragent")).distinct()
            .where(looks_like_bot(F.col("useragent"))))
    listed = known.select("useragent")
    return (seen.unionByName(listed).distinct()
            .where(~never_bot(F.col("useragent"))))


def drop_known_bot_agents(requests: DataFrame, bot_agents: DataFrame) -> DataFrame:
    """Drop rows whose agent equals a listed bot agent exactly.

    Empty, '-' and NULL agents never match.  The list is joined by equality;
    adaptive execution broadcasts it when small and splits skewed agents.
    """
    bots = bot_agents.select(F.col("useragent").alias("agent")).where(
        ~F.col("agent").isin("", "-")).distinct()
    return requests.join(bots, "agent", "left_anti").select(*requests.columns)


def bot_by_name(agent: Column) -> Column:
    """True when the agent's own text marks it as a bot, whether or not it is listed."""
    return looks_like_bot(agent) & ~never_bot(agent)


def drop_bots(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Drop rows whose agent is a listed bot or reads like one.

    Same rows as dropping all of ``identify_bot_agents``, but the agent's text
    is tested in place, so the requests are read once and only the short list
    of known bots is joined.
    """
    named = requests.where(~bot_by_name(F.col("agent")))
    return drop_known_bot_agents(named, known.where(~never_bot(F.col("useragent"))))


# -- non-content paths ---------------------------------------------------------------

# Style, script, image and font suffixes, optionally with a name=value query.
ASSET_SUFFIXES = ["css", "js", "gif", "jpeg", "jpg", "png", "ps", "ico", "svg", "otf",
                  "ttf", "woff", "eot"]
_ASSET_RE = r"(?i)\.(" + "|".join(ASSET_SUFFIXES) + r")(\?.*=.*)?$"
# Template, admin, WebDAV, API and cron paths, SVN browsing, robots and mail archives.
_NON_CONTENT_PATH_RE = (r"(?i)^((/app)?/templates/|/administrator/|/webdav/|/api/|/cron/tick/"
                        r"|/cron/tick$|/robots\.txt([?#].*)?$|/pipermail/)")
_SVN_RE = r"(?i)/projects/[^/]+/svn/!svn/"
_RESOURCES_RE = r"(?i)^/resources/"


def non_content(url: Column) -> Column:
    drop = url.rlike(_ASSET_RE) | url.rlike(_NON_CONTENT_PATH_RE) | url.rlike(_SVN_RE)
    return _definitely(drop) & ~_definitely(url.rlike(_RESOURCES_RE))


def filter_non_content(requests: DataFrame) -> DataFrame:
    """Drop asset, template, admin, WebDAV, API, cron, SVN, robots and mail-archive URLs."""
    return requests.where(~non_content(F.col("url")))


# -- referrer spam ------------------------------------------------------------------

_SPAM_RE = (r"(?i)^(/login\?return=.*"
            r"|/resources/browse/?\?.*"
            r"|/(citations|members)/browse/?(\?.*)?"
            r"|/register/?(\?.*)?)$")


def referrer_spam(url: Column, referrer: Column) -> Column:
    return no_referrer(referrer) & _definitely(url.rlike(_SPAM_RE))


def filter_referrer_spam(requests: DataFrame) -> DataFrame:
    """Drop referrer-less hits on login-return, browse listings and register pages."""
    return requests.where(~referrer_spam(F.col("url"), F.col("referrer")))


# -- event archive crawl -------------------------------------------------------------

def archive_crawl(url: Column, referrer: Column, ts: Column, years: int = 3) -> Column:
    year = F.regexp_extract(url, r"^/events/(\d{4})(?:[/?#]|$)", 1).try_cast("int")
    return no_referrer(referrer) & _definitely(url.startswith("/events/") & (year <= F.year(ts) - years))


def filter_archive_crawl(requests: DataFrame, years: int = 3) -> DataFrame:
    """Drop referrer-less hits on event archives at least ``years`` older than the hit."""
    return requests.where(~archive_crawl(F.col("url"), F.col("referrer"), F.col("ts"), years))


# -- obsolete browsers ----------------------------------------------------------------

OBSOLETE_SINCE = "2022-01-01"
_OLD_IE_RE = r"(?i)(msie (7|8|9|10|11)\.|trident/[4-7]\.)"


def obsolete_browser(agent: Column, ts: Column, since: str = OBSOLETE_SINCE) -> Column:
    return _definitely((ts >= F.to_timestamp(F.lit(since))) & _has_any(agent, ["msie ", "trident/"])
                       & agent.rlike(_OLD_IE_RE))


def filter_obsolete_browsers(requests: DataFrame, since: str = OBSOLETE_SINCE) -> DataFrame:
    """Drop Internet Explorer 7-11 traffic dated on or after ``since``."""
    return requests.where(~obsolete_browser(F.col("agent"), F.col("ts"), since))


# -- download flags -------------------------------------------------------------------

# File extensions that make a /resources/ URL a download.
DOWNLOAD_EXTENSIONS = ["txt", "png", "pdf", "ppt", "pptx", "swf", "docx", "jpg", "doc", "zip",
                       "mp3", "mbtiles", "xml", "xlsx", "webm", "mp4", "xls", "r", "csv", "nc4",
                       "template", "tgz", "mov", "ipynb", "py", "rar", "grd", "tif", "nc", "har"]
_DOWNLOAD_RE = (r"(?i)^/resources/(.*/download/|[^?#]*\.(" + "|".join(DOWNLOAD_EXTENSIONS)
                + r")([?#]|$))")


def is_download(url: Column) -> Column:
    return _definitely(url.rlike(_DOWNLOAD_RE))


def flag_downloads(hits: DataFrame, only_null: bool = False) -> DataFrame:
    """Set ``dnload``; in backfill mode only rows whose flag is NULL are filled."""
    flag = is_download(F.col("url"))
    if only_null and "dnload" in hits.columns:
        flag = F.coalesce(F.col("dnload"), flag)
    return hits.withColumn("dnload", flag)


def catalog_extensions(resources: DataFrame) -> DataFrame:
    """Distinct lower-case extensions of local, non-page catalog paths."""
    path = F.col("path")
    ext = F.lower(F.regexp_extract(path, r"\.([^.]*)$", 1))
    return (resources.where((F.coalesce(path, F.lit("")) != "")
                            & ~F.lower(path).startswith("http")
                            & path.contains("."))
            .select(ext.alias("ext"))
            .where(~F.col("ext").isin("php", "html", "htm"))
            .distinct())


def flag_catalog_downloads(hits: DataFrame, resources: DataFrame) -> DataFrame:
    """Older rule: a /resources/ or /site/resources/ URL holding '.<catalog extension>'.

    An extension has no dot, so it can only stand at the start of what follows
    a dot in the URL.  Those starts, no longer than the longest extension, are
    listed for each distinct URL and joined with the catalog's extensions.
    """
    exts = catalog_extensions(resources)
    longest = exts.agg(F.max(F.length("ext"))).scalar()
    lowered = F.lower(F.col("url"))
    under = lowered.startswith("/resources/") | lowered.startswith("/site/resources/")
    after_dots = hits.where(under).select("url").distinct().select(
        "url", F.explode(F.slice(F.split(lowered, r"\."), 2, 1 << 30)).alias("_part"))
    starts = after_dots.withColumn("_longest", longest).select("url", F.explode(F.transform(
        F.sequence(F.lit(0), F.least(F.length("_part"), F.col("_longest"))),
        lambda n: F.substring(F.col("_part"), F.lit(1), n))).alias("ext"))
    found = starts.join(exts, "ext").select("url").distinct().withColumn("_found", F.lit(True))
    return (hits.join(found, "url", "left").withColumn("dnload", _definitely(F.col("_found")))
            .select(*[c for c in hits.columns if c != "dnload"], "dnload"))


# -- drop reasons -----------------------------------------------------------------------

def import_drop_reasons(requests: DataFrame, rules: DataFrame, bot_agents: DataFrame) -> DataFrame:
    """Rows per first dropping filter, in import order, plus 'kept'."""
    bots = (bot_agents.where(~never_bot(F.col("useragent")))
            .select(F.col("useragent").alias("agent")).distinct()
            .withColumn("_bot", F.lit(True)))
    flagged = (requests.withColumn("_rules", exclusion_list(rules))
               .join(bots, "agent", "left"))
    reason = (F.when(unsuccessful(F.col("status"), F.col("bytes"), F.col("method")), "unsuccessful")
              .when(excluded(F.col("ip"), F.col("agent"), F.col("url"), F.col("_rules")), "excluded")
              .when(_definitely(F.col("_bot")) | bot_by_name(F.col("agent")), "bot_agent")
              .when(non_content(F.col("url")), "non_content")
              .when(referrer_spam(F.col("url"), F.col("referrer")), "referrer_spam")
              .when(archive_crawl(F.col("url"), F.col("referrer"), F.col("ts")), "archive_crawl")
              .when(obsolete_browser(F.col("agent"), F.col("ts")), "obsolete_browser")
              .otherwise("kept"))
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
