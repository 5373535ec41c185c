"""Who is online: active live sessions, their domains, counts and map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.hosts import org_domain, presence_domain
from sitetally.operators.common import definitely, list_column

PRESENCE_AS_OF = "2025-07-01 00:00:00"
IDLE_SECONDS = 3600
LOCATION = ["city", "country_short", "latitude", "longitude"]


def active_presence(live: DataFrame, as_of: str = PRESENCE_AS_OF,
                    idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Sessions idle under ``idle_seconds`` at ``as_of``, the latest per (ip, username)."""
    as_of_t = F.unix_seconds(F.to_timestamp(F.lit(as_of)))
    t = F.when(F.col("time").rlike(r"^-?\d+$"), F.col("time").try_cast("long"))
    rows = live.withColumn("_t", t).where(F.col("_t").isNotNull() & (as_of_t - F.col("_t") < idle_seconds))
    w = Window.partitionBy("ip", "username").orderBy(F.col("_t").desc(), F.col("session_id").asc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("ip", "username", "session_id", "guest", "userid",
                    F.timestamp_seconds("_t").alias("seen")))


def locate(active: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add location and host of each visitor's address.

    Both sides are shuffled: the answers for all addresses ever seen would
    otherwise pass through the driver each time the few visitors online are placed.
    """
    loc = lookups.select(F.col("ip").alias("_ip"), "host", "region", *LOCATION).hint("shuffle_merge")
    return active.join(loc, active["ip"] == F.col("_ip"), "left").drop("_ip")


def visitor_domain(host_col: str = "host"):
    h = F.col(host_col)
    return F.when(F.coalesce(h.isin("", "?"), F.lit(True)), F.lit("(unknown)")).otherwise(org_domain(h))


def presence_domains(active: DataFrame, lookups: DataFrame) -> DataFrame:
    """Live visitors with the map's domain (override suffixes kept whole)."""
    located = locate(active, lookups)
    return located.select("ip", "username", "host",
                          presence_domain(F.col("host"), F.col("ip")).alias("domain"))


def _bot_domains(rules: DataFrame):
    dom = rules.where(F.col("kind") == "domain").select(F.lower("rule").alias("r")).distinct()
    return list_column(dom, F.col("r"))


def presence_counts(active: DataFrame, lookups: DataFrame, rules: DataFrame) -> DataFrame:
    """Per location and domain: signed-in users, guest addresses and bot guest addresses."""
    located = locate(active, lookups).withColumn("domain", visitor_domain())
    located = located.withColumn("_rules", _bot_domains(rules)).withColumn(
        "_bot", definitely(F.exists("_rules", lambda r: F.lower(F.col("domain")) == r)))
    guest = F.col("guest") == 1
    return located.groupBy(*LOCATION, "domain").agg(
        F.count_distinct(F.when(F.col("guest") == 0, F.col("username"))).alias("users"),
        F.count_distinct(F.when(guest, F.col("ip"))).alias("guests"),
        F.count_distinct(F.when(guest & F.col("_bot"), F.col("ip"))).alias("bots"))


def presence_markers(active: DataFrame, lookups: DataFrame, rules: DataFrame) -> DataFrame:
    """One marker per coordinate pair: place name, per-domain visitor lines, bot flag.

    A line reads '<domain>: <users> users, <guests> guests, <bots> bots'; lines
    are sorted by domain and joined with '; '.  The place is that of one lookup
    answer, the last in order where answers for the coordinates differ.
    """
    located = locate(active, lookups).where(F.col("latitude").isNotNull())
    located = located.withColumn("domain", visitor_domain()).withColumn(
        "_rules", _bot_domains(rules)).withColumn(
        "_bot", definitely(F.exists("_rules", lambda r: F.lower(F.col("domain")) == r)))
    per_domain = located.groupBy("latitude", "longitude", "domain").agg(
        F.count_distinct(F.when(F.col("guest") == 0, F.col("username"))).alias("users"),
        F.count_distinct(F.when(F.col("guest") == 1, F.col("ip"))).alias("guests"),
        F.count_distinct(F.when((F.col("guest") == 1) & F.col("_bot"), F.col("ip"))).alias("bots"),
        F.max(F.col("_bot").cast("int")).alias("bot"),
        F.max(F.struct("city", "region", "country_short")).alias("place"))
    line = F.format_string("%s: %d users, %d guests, %d bots", "domain", "users", "guests", "bots")
    return per_domain.groupBy("latitude", "longitude").agg(
        F.max("place").alias("_p"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("domain", line.alias("l")))),
                                 lambda s: s["l"]), "; ").alias("info"),
        F.max("bot").alias("bot")).select(
        "latitude", "longitude", F.concat_ws(", ", "_p.city", "_p.region", "_p.country_short")
        .alias("place"), "info", "bot")


def export_markers_xml(markers: DataFrame, path: str) -> None:
    """Write markers as <markers><marker lat lng info bot/>...</markers>."""
    (markers.select(F.col("latitude").cast("string").alias("_lat"),
                    F.col("longitude").cast("string").alias("_lng"),
                    F.concat_ws(" | ", "place", "info").alias("_info"),
                    F.col("bot").cast("string").alias("_bot"))
     .coalesce(1).write.mode("overwrite").format("xml")
     .option("rootTag", "markers").option("rowTag", "marker").save(path))
