"""Reading the service's raw tables from a folder of Parquet files.

Each table is one Parquet dataset named after it.  Readers select only the
columns the jobs use, so scans prune the rest, and the small reference lists
come back as tidy, typed DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.config import prepare_session


class SourceTables:
    """Typed access to the raw tables stored under ``data_dir``.

    ``log_lines`` takes the place of the two log tables: lines with their kind,
    as ``read_log_files`` gives them.  ``given`` holds tables, by name, that take the
    place of those in the folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str, log_lines: DataFrame | None = None,
                 given: dict[str, DataFrame] | None = None):
        self.given = given or {}
        self.log_lines = log_lines
        self.spark = prepare_session(spark)
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    # -- raw logs -----------------------------------------------------------
    def _log(self, kind: str) -> DataFrame:
        if self.log_lines is None:
            return self.table(f"{kind}_log")
        return self.log_lines.where(F.col("kind") == kind)

    def access_log(self) -> DataFrame:
        return self._log("access").select("source_file", "line_no", "line")

    def auth_log(self) -> DataFrame:
        return self._log("auth").select("source_file", "line_no", "line")

    # -- application tables ---------------------------------------------------
    def tool_sessions(self) -> DataFrame:
        return self.table("tool_sessions").select(
            "sessnum", "username", "remoteip", "exechost", "start", "appname",
            "walltime", "viewtime", "cputime")

    def job_events(self) -> DataFrame:
        return self.table("job_events").select(
            "sessnum", "job", "superjob", "event", "start", "walltime",
            "cputime", "ncpus", "venue")

    def launches(self) -> DataFrame:
        return self.table("launches").select(
            "id", "datetime", "success", "user", "ip", "host", "tool",
            "execunit", "walltime", "cputime", "countryresident",
            "countrycitizen", "orgtype", "sessionid")

    def profiles(self) -> DataFrame:
        return self.table("profiles").select(
            "uidNumber", "username", "registerDate", "orgtype",
            "countryresident", "countryorigin", "emailConfirmed")

    def profile_attrs(self) -> DataFrame:
        return self.table("profile_attrs").select(
            "id", "user_id", "profile_key", "profile_value")

    def resources(self) -> DataFrame:
        return self.table("resources").select(
            "id", "title", "type", "alias", "path", "published", "standalone")

    def resource_edges(self) -> DataFrame:
        return self.table("resource_edges").select("parent_id", "child_id")

    def ip_lookups(self) -> DataFrame:
        return self.table("ip_lookups").select(
            "ip", "ip_num", "host", "country_short", "country_long", "region",
            "city", "latitude", "longitude", "lookup_datetime")

    def live_sessions(self) -> DataFrame:
        return self.table("live_sessions").select(
            "session_id", "time", "ip", "username", "guest", "userid")

    # -- small reference lists ------------------------------------------------
    @cached_property
    def _ref_codes(self) -> DataFrame:
        return self.table("ref_codes").select("list", "code", "value")

    def _ref(self, name: str) -> DataFrame:
        return self._ref_codes.where(F.col("list") == name)

    def exclude_rules(self, kind: str | None = None) -> DataFrame:
        """Exclusion rules as (rule, kind); kind is ip, url, useragent, domain or host."""
        rules = self._ref("exclude_rule").select(
            F.col("code").alias("rule"), F.lower(F.trim("value")).alias("kind"))
        if kind is not None:
            rules = rules.where(F.col("kind") == kind)
        return rules

    def bot_agents(self) -> DataFrame:
        """Known bot user agents, compared exactly."""
        return self._ref("bot_agent").select(F.col("code").alias("useragent"))

    def continents(self) -> DataFrame:
        return self._ref("continent").select(
            F.upper(F.trim("code")).alias("country"),
            F.upper(F.trim("value")).alias("continent"))

    def countries(self) -> DataFrame:
        return self._ref("country").select(
            F.upper(F.trim("code")).alias("code"), F.col("value").alias("name"))

    def domain_classes(self) -> DataFrame:
        return self._ref("domain_class").select(
            F.lower(F.trim("code")).alias("domain"),
            F.col("value").try_cast("int").alias("class"))

    def tool_versions(self) -> DataFrame:
        """Tool version instances as (instance, toolname)."""
        return self._ref("tool_version").select(
            F.col("code").alias("instance"), F.col("value").alias("toolname"))
