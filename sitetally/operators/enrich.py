"""Visitor enrichment from cached lookups: host, domain, country and profiles.

Reverse-DNS and geolocation answers come from a lookup table instead of
network calls.  Enrichment joins requests to the answers by address; the
work list of addresses still lacking answers is ``unresolved_ips``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.config import stored
from sitetally.functions.hosts import org_domain
from sitetally.functions.parsing import ipv4_to_long
from sitetally.operators.common import definitely

GEO_AS_OF = "2025-07-01"
GEO_TTL_DAYS = 90


def _answers(lookups: DataFrame, as_of: str, ttl_days: int) -> DataFrame:
    """Usable host and its domain ('?' when none) and fresh country ('' when none) of each address."""
    fresh = F.datediff(F.to_date(F.lit(as_of)), F.to_date("lookup_datetime")) <= ttl_days
    usable_country = ~F.coalesce(F.col("country_short").isin("", "-"), F.lit(True))
    host = F.when(F.coalesce(F.col("host") != "", F.lit(False)), F.col("host"))
    return lookups.select(
        F.col("ip").alias("_ip"), host.alias("_host"), org_domain(host).alias("_domain"),
        F.when(definitely(fresh) & usable_country & ipv4_to_long(F.col("ip")).isNotNull(),
               F.upper("country_short")).alias("_country"))


def enrich_hosts_geo(requests: DataFrame, lookups: DataFrame, as_of: str = GEO_AS_OF,
                     ttl_days: int = GEO_TTL_DAYS, with_domain: bool = True) -> DataFrame:
    """Add ``host``, ``domain`` and ``ipcountry`` to requests with an ``ip`` column.

    One left join by address; the domain is worked out per address, not per
    request.  A hot address is one join key; adaptive
    execution splits skewed partitions of the request side, and the lookup
    side is broadcast by the planner when small.
    """
    joined = requests.join(_answers(lookups, as_of, ttl_days),
                           requests["ip"] == F.col("_ip"), "left")
    out = joined.withColumn("host", F.coalesce(F.col("_host"), F.lit("?")))
    if with_domain:
        out = out.withColumn("domain", F.coalesce(F.col("_domain"), F.lit("?")))
    out = out.withColumn("ipcountry", F.coalesce(F.col("_country"), F.lit("")))
    return out.drop("_ip", "_host", "_domain", "_country")


def fill_hosts(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Host of each request's address from cached answers; '?' when there is none."""
    return enrich_hosts_geo(requests, lookups, with_domain=False).drop("ipcountry")


def fill_geo_country(requests: DataFrame, lookups: DataFrame, as_of: str = GEO_AS_OF,
                     ttl_days: int = GEO_TTL_DAYS) -> DataFrame:
    """Country of each request from answers at most ``ttl_days`` old, else ''."""
    return enrich_hosts_geo(requests, lookups, as_of, ttl_days, with_domain=False).drop("host")


def merge_geo_cache(cache: DataFrame, answers: DataFrame) -> DataFrame:
    """Upsert new geolocation answers by address, newest wins, ties to the new answer.

    Answers with country '-' are ignored.  One row per address.
    """
    cols = cache.columns
    old = cache.withColumn("_new", F.lit(1))
    new = (answers.where(~F.coalesce(F.col("country_short") == "-", F.lit(False)))
           .select(*cols).withColumn("_new", F.lit(2)))
    both = old.unionByName(new)
    w = Window.partitionBy("ip").orderBy(F.col("lookup_datetime").desc_nulls_last(),
                                         F.col("_new").desc())
    return (both.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*cols))


def unresolved_ips(enriched: DataFrame) -> DataFrame:
    """Addresses lacking a host ('?') or a country (''), busiest first, per kind."""
    lacking = enriched.groupBy("ip").agg(F.count_if(F.col("host") == "?").alias("host"),
                                         F.count_if(F.col("ipcountry") == "").alias("country"))
    # written, as the ranks below read it several times
    counts = stored(lacking.select("ip", F.explode(F.array(*[
        F.struct(F.lit(what).alias("what"), F.col(what).alias("hits")) for what in ("host", "country")])).alias("_x"))
        .select("_x.what", "ip", "_x.hits").where("hits > 0"), "unresolved")
    # Rank within (what, hits) and add the addresses with more hits, so that no
    # single task has to order all addresses.
    ties = counts.groupBy("what", "hits").agg(F.count(F.lit(1)).alias("n"))
    busier = Window.partitionBy("what").orderBy(F.col("hits").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ahead = ties.select("what", "hits", F.coalesce(F.sum("n").over(busier), F.lit(0)).alias("_ahead"))
    among = Window.partitionBy("what", "hits", "_block").orderBy("ip")
    blocks = counts.withColumn("_block", F.substring("ip", 1, 4))
    sizes = blocks.groupBy("what", "hits", "_block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("what", "hits").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("what", "hits", "_block", F.coalesce(
        F.sum("n").over(before), F.lit(0)).alias("_before"))
    return (blocks.withColumn("_rank", F.row_number().over(among))
            .join(offsets, ["what", "hits", "_block"]).join(ahead, ["what", "hits"])
            .select("what", "ip", "hits", (F.col("_ahead") + F.col("_before") + F.col("_rank"))
                    .cast("int").alias("rank")))


# -- profile details ------------------------------------------------------------------

PROFILE_KEYS = {"countryresident": "countryresident", "countryorigin": "countrycitizen",
                "orgtype": "orgtype"}


def first_profile_values(profiles: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per username: the first (smallest id) non-empty value of each profile key.

    Values are upper-cased.  One row per username with columns
    countryresident, countrycitizen and orgtype (NULL where none).
    """
    keys = list(PROFILE_KEYS)
    named = (attrs.where(F.col("profile_key").isin(*keys)
                         & (F.coalesce(F.trim("profile_value"), F.lit("")) != ""))
             .join(profiles.select(F.col("uidNumber").alias("user_id"), "username"),
                   "user_id", "inner"))
    firsts = named.groupBy("username", "profile_key").agg(
        F.min_by(F.upper("profile_value"), "id").alias("value"))
    pivoted = firsts.groupBy("username").pivot("profile_key", keys).agg(F.first("value"))
    return pivoted.select("username", *[F.col(k).alias(v) for k, v in PROFILE_KEYS.items()])


def fill_user_info(df: DataFrame, profiles: DataFrame, attrs: DataFrame,
                   user_col: str = "user") -> DataFrame:
    """Fill empty residence, citizenship and org type from the user's profile values."""
    firsts = first_profile_values(profiles, attrs).withColumnRenamed("username", "_username")
    p = {c: f"_p_{c}" for c in PROFILE_KEYS.values()}
    firsts = firsts.select("_username", *[F.col(c).alias(p[c]) for c in p])
    joined = df.join(firsts, df[user_col] == F.col("_username"), "left")
    for c, pc in p.items():
        kept = F.coalesce(F.col(c) != "", F.lit(False))
        joined = joined.withColumn(c, F.when(kept, F.col(c)).otherwise(
            F.coalesce(F.col(pc), F.lit(""))))
    return joined.drop("_username", *p.values())

