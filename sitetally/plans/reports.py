"""The monthly summary: user, simulation and misc reports for every window.

All anchors and periods are computed in one plan per report.  Shared inputs
(windows, logins, sessions, enriched hits, launches) are built once per
``ReportInputs`` and reused by every report; the summary job checkpoints them
so each is computed once per run.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.config import fresh_store, shared_dir, side_by_side, stored
from sitetally.operators import audience as A
from sitetally.operators import enrich, reports as R, retention, tools as T
from sitetally.operators.windows import anchors_between, reporting_windows
from sitetally.plans import imports, usage
from sitetally.sources.store import Store
from sitetally.sources.tables import SourceTables

JOB_METERED_TOOLS = ["workspace"]
#: Report rows that are computed together, as (report, row numbers).
ROW_GROUPS = {"visitors": ("user", (1, 6, 7, 8)), "launching users": ("user", (2,)), "linked users": ("user", (3, 4)),
              "simulation": ("simulation", tuple(range(1, 11))), "visits": ("misc", (1, 2, 3, 4, 5)),
              "new accounts": ("misc", (6,)), "peak day": ("misc", (7,)), "hits": ("misc", (8,))}
#: The reports that each group is put together from.
REPORTS_OF = {
    "visitors": ("registered_users", "guest_interactive_users", "guest_download_users"),
    "launching users": ("simulation_users",),
    "linked users": ("guest_interactive_users", "guest_download_users", "linked_interactive_users", "linked_download_users"),
    "simulation": ("simulation_counts", "simulation_cpu", "simulation_time", "heavy_users", "user_tenure"),
    "visits": ("visit_counts", "engaged_sessions"), "new accounts": ("new_accounts",), "peak day": ("peak_login_day",),
    "hits": ("period_hits",)}


class ReportInputs:
    """Lazily built, shared inputs of the reports over one set of raw tables."""

    def __init__(self, t: SourceTables, persist: bool = True,
                 hits: DataFrame | None = None, windows: DataFrame | None = None):
        self.t = t
        self.persist = persist
        self.reports: dict[str, DataFrame] = {}
        shared_dir(t.spark)
        # Restatement passes its own hits, a stored table, or a subset of windows.
        if hits is not None:
            self.__dict__["hits"] = hits
        if windows is not None:
            self.__dict__["windows"] = self._keep(windows)

    def for_windows(self, windows: DataFrame) -> ReportInputs:
        """The same inputs, reported for ``windows`` only."""
        subset = copy.copy(self)
        subset.reports = {}
        subset.__dict__["windows"] = self._keep(windows)
        return subset

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a shared input once per run.

        The table is written as Parquet under the shared folder, so each report
        scans only the columns it needs, plans stay small for the optimizer and
        a lost executor does not send the whole chain back to the raw logs.
        """
        return stored(df, "report-input") if self.persist else df

    @cached_property
    def hits(self) -> DataFrame:
        return self._keep(imports.kept_requests(self.t))

    @cached_property
    def windows(self) -> DataFrame:
        return self._keep(reporting_windows(anchors_between(self.daily_hits, "day")))

    @cached_property
    def logins(self) -> DataFrame:
        return self._keep(imports.logins(self.t))

    @cached_property
    def usage(self) -> usage.UsageResult:
        return usage.usage_sessions(self.t, self.hits, materialize=self.persist)

    @property
    def sessions(self) -> DataFrame:
        return self.usage.sessions

    @property
    def web_hits(self) -> DataFrame:
        return self.usage.hits

    @cached_property
    def profiles(self) -> DataFrame:
        return T.snapshot_confirmed_profiles(self.t.profiles())

    @cached_property
    def launches(self) -> DataFrame:
        """Launches with profile details filled in."""
        return self._keep(enrich.fill_user_info(self.t.launches(), self.t.profiles(),
                                                self.t.profile_attrs()))

    @cached_property
    def address_sessions(self) -> DataFrame:
        """Sessions with address buckets."""
        return self._keep(A.address_sessions(self.sessions, self.t.continents(), self.t.domain_classes()))

    @cached_property
    def aliases(self) -> DataFrame:
        return self._keep(T.expand_tool_aliases(self.t.resources(), self.t.tool_versions()))

    @property
    def metered_names(self) -> DataFrame:
        """Names of the tools whose CPU time is that of their jobs."""
        return self.aliases.where(F.col("tool").isin(*JOB_METERED_TOOLS)).select("name")

    @cached_property
    def daily_hits(self) -> DataFrame:
        """Hits per day; taken from the log directly while no report needs the requests."""
        hits = self.__dict__.get("hits")
        return self._keep(R.daily_hit_counts(imports.kept_requests(self.t) if hits is None else hits))

    # -- reports ---------------------------------------------------------------------------
    def _counted(self, name: str, count: Callable[[], DataFrame]) -> DataFrame:
        """The report ``name`` as ``write_reports`` left it, else counted now."""
        return self.reports[name] if name in self.reports else count()

    def registered_users(self) -> DataFrame:
        return self._counted("registered_users", lambda: A.registered_users(
            self.logins, self.profiles, self.t.continents(), self.windows))

    def simulation_users(self) -> DataFrame:
        return self._counted("simulation_users", lambda: A.simulation_users(
            self.launches, self.t.continents(), self.windows))

    def _visitors(self, name: str) -> DataFrame:
        return self._counted(name, lambda: getattr(A, name)(self.address_sessions, self.logins, self.windows))

    def guest_interactive_users(self) -> DataFrame:
        return self._visitors("guest_interactive_users")

    def guest_download_users(self) -> DataFrame:
        return self._visitors("guest_download_users")

    def linked_interactive_users(self) -> DataFrame:
        return self._visitors("linked_interactive_users")

    def linked_download_users(self) -> DataFrame:
        return self._visitors("linked_download_users")

    def interactive_users(self) -> DataFrame:
        return A.add_linked_interactive(self.guest_interactive_users(), self.linked_interactive_users())

    def download_users(self) -> DataFrame:
        return A.add_cells(self.guest_download_users(), self.linked_download_users())

    def total_users(self) -> DataFrame:
        _ = self.hits  # written before the windows need it, so that the log is parsed once
        return A.total_users(self.registered_users(), self.guest_interactive_users(),
                             self.guest_download_users())

    def simulation_counts(self) -> DataFrame:
        return self._counted("simulation_counts", lambda: R.simulation_counts(self.launches, self.windows))

    def simulation_cpu(self) -> DataFrame:
        return self._counted("simulation_cpu", lambda: R.simulation_cpu(self.t.tool_sessions(), self.t.job_events(), self.metered_names,
            self.launches, self.windows))

    def simulation_time(self) -> DataFrame:
        return self._counted("simulation_time", lambda: R.simulation_time(self.t.tool_sessions(), self.launches, self.windows))

    def heavy_users(self) -> DataFrame:
        return self._counted("heavy_users", lambda: R.heavy_users(self.t.tool_sessions(), self.launches, self.windows))

    def user_tenure(self) -> DataFrame:
        return self._counted("user_tenure", lambda: R.user_tenure(self.launches, self.windows))

    def visit_counts(self) -> DataFrame:
        return self._counted("visit_counts", lambda: R.visit_counts(self.sessions, self.windows))

    def engaged_sessions(self) -> DataFrame:
        return self._counted("engaged_sessions", lambda: R.engaged_sessions(self.sessions, self.windows))

    def new_accounts(self) -> DataFrame:
        return self._counted("new_accounts", lambda: R.new_accounts(self.profiles, self.windows))

    def period_hits(self) -> DataFrame:
        return self._counted("period_hits", lambda: R.period_hits(self.daily_hits, self.windows))

    def peak_login_day(self) -> DataFrame:
        return self._counted("peak_login_day", lambda: R.peak_login_day(self.logins, self.windows))

    def row_group(self, name: str) -> DataFrame:
        """The report rows of one of ``ROW_GROUPS``, in the columns of ``summary_cells``."""
        def users_row(df, rowid):
            fmt = F.when(F.col("colid").isin(1, 2, 7), F.lit(1)).otherwise(F.lit(2))
            return df.select(F.lit("user").alias("report"), F.lit(rowid).alias("rowid"), "colid",
                             "anchor", "period", "value",
                             F.lit(None).cast("string").alias("value_text"), fmt.alias("valfmt"))

        def sim_rows(df):
            fmt = (F.when(F.col("rowid").isin(1, 6, 9, 10), F.lit(3))
                   .when(F.col("rowid").isin(2, 7), F.lit(4)).otherwise(F.lit(5)))
            return df.select(F.lit("simulation").alias("report"), "rowid", F.lit(1).alias("colid"),
                             "anchor", "period", "value",
                             F.lit(None).cast("string").alias("value_text"), fmt.alias("valfmt"))

        def misc_rows(df):
            fmt = (F.when(F.col("rowid") == 7, F.lit(6)).when(F.col("rowid") == 3, F.lit(5))
                   .otherwise(F.lit(1)))
            return df.select(F.lit("misc").alias("report"), "rowid", F.lit(1).alias("colid"),
                             "anchor", "period", "value", "value_text", fmt.alias("valfmt"))

        parts = {
            "visitors": lambda: [users_row(self.total_users(), 1), users_row(self.registered_users(), 6),
                                 users_row(self.guest_interactive_users(), 7), users_row(self.guest_download_users(), 8)],
            "launching users": lambda: [users_row(self.simulation_users(), 2)],
            "linked users": lambda: [users_row(self.interactive_users(), 3), users_row(self.download_users(), 4)],
            "simulation": lambda: [sim_rows(rows) for rows in (
                self.simulation_counts(), self.simulation_cpu(), self.simulation_time(), self.heavy_users(),
                self.user_tenure())],
            "visits": lambda: [misc_rows(self.visit_counts()), misc_rows(self.engaged_sessions())],
            "new accounts": lambda: [misc_rows(self.new_accounts())],
            "peak day": lambda: [misc_rows(self.peak_login_day())],
            "hits": lambda: [misc_rows(self.period_hits())]}
        return reduce(DataFrame.unionByName, parts[name]())

    def summary_cells(self) -> DataFrame:
        """All report values stacked as (report, rowid, colid, anchor, period, value, value_text, valfmt).

        Formats: 1 count, 2 share numerator, 3 users, 4 jobs, 5 seconds, 6 text.
        """
        return self.row_groups(list(ROW_GROUPS))

    def prepare(self) -> None:
        """Build what the reports share, before several of them ask for it at the same time."""
        def visits() -> None:
            _ = self.hits  # needed below: written first, so that the log is parsed once
            _ = self.windows, self.address_sessions

        side_by_side(self.t.spark, visits, lambda: self.logins, lambda: self.launches, lambda: self.aliases)

    def row_groups(self, names: list[str]) -> DataFrame:
        """The rows of several groups, with every report that they share counted once.

        Each report is written by a job of its own.  In one plan they would have hundreds
        of small stages, and the whole plan is optimized anew after each of them.
        """
        if self.persist:
            self.prepare()
            todo = sorted({report for name in names for report in REPORTS_OF[name]} - set(self.reports))
            self.reports |= zip(todo, side_by_side(self.t.spark, *[
                lambda report=report: stored(getattr(self, report)(), "report") for report in todo]))
        return reduce(DataFrame.unionByName, map(self.row_group, names))


def _inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs(SourceTables(spark, data_dir))


def _misc_cols(df: DataFrame) -> DataFrame:
    return df.select("anchor", "period", "rowid", "value", "value_text")


def _sim_cols(df: DataFrame) -> DataFrame:
    return df.select("anchor", "period", "rowid", "value")


# -- query functions -------------------------------------------------------------------------

def reporting_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).windows


# Reference SQL (DuckDB) for the account-based breakdown columns of every profile.
CLASSIFY_AUDIENCE_SQL = """
WITH cont AS (
  SELECT upper(trim(code)) AS country, min(upper(trim(value))) AS continent
  FROM ref_codes WHERE list = 'continent' GROUP BY 1
), f AS (
  SELECT p.uidNumber, upper(trim(coalesce(p.countryresident, ''))) AS c,
         lower(trim(coalesce(p.orgtype, ''))) AS o, cont.continent
  FROM profiles p LEFT JOIN cont ON upper(trim(coalesce(p.countryresident, ''))) = cont.country
), edu(o) AS (
  VALUES ('university'), ('universityundergraduate'), ('universitygraduate'),
         ('universityfaculty'), ('universitystaff'), ('precollege'), ('precollegestudent'),
         ('precollegefacultystaff'), ('educational')
)
SELECT uidNumber, 1 AS colid FROM f
UNION ALL SELECT uidNumber, 2 FROM f WHERE c <> ''
UNION ALL SELECT uidNumber, 3 FROM f WHERE c = 'US'
UNION ALL SELECT uidNumber, 4 FROM f WHERE c <> '' AND continent = 'AS'
UNION ALL SELECT uidNumber, 5 FROM f WHERE c <> '' AND continent = 'EU'
UNION ALL SELECT uidNumber, 6 FROM f
  WHERE c <> '' AND continent IS NOT NULL AND c <> 'US' AND continent NOT IN ('AS', 'EU')
UNION ALL SELECT uidNumber, 7 FROM f WHERE o <> ''
UNION ALL SELECT uidNumber, 8 FROM f WHERE o IN (SELECT o FROM edu)
UNION ALL SELECT uidNumber, 9 FROM f WHERE o = 'industry'
UNION ALL SELECT uidNumber, 10 FROM f WHERE o = 'government'
UNION ALL SELECT uidNumber, 11 FROM f
  WHERE o <> '' AND o NOT IN (SELECT o FROM edu) AND o NOT IN ('industry', 'government')
"""


def classify_audience_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return A.classify_accounts(t.profiles(), t.continents())


def registered_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).registered_users()


def simulation_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).simulation_users()


def guest_interactive_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).guest_interactive_users()


def interactive_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).interactive_users()


def guest_download_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).guest_download_users()


def download_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).download_users()


def total_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).total_users()


def audience_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audience_shares(_inputs(spark, data_dir).registered_users())


def simulation_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sim_cols(_inputs(spark, data_dir).simulation_counts())


def simulation_cpu_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sim_cols(_inputs(spark, data_dir).simulation_cpu())


def simulation_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sim_cols(_inputs(spark, data_dir).simulation_time())


def heavy_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sim_cols(_inputs(spark, data_dir).heavy_users())


def user_tenure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sim_cols(_inputs(spark, data_dir).user_tenure())


def visit_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _misc_cols(_inputs(spark, data_dir).visit_counts())


def engaged_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _misc_cols(_inputs(spark, data_dir).engaged_sessions())


def new_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _misc_cols(_inputs(spark, data_dir).new_accounts())


def period_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _misc_cols(_inputs(spark, data_dir).period_hits())


def peak_login_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _misc_cols(_inputs(spark, data_dir).peak_login_day())


def daily_hit_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily kept hits, written as the daily hits table of a fresh store and read back."""
    inputs = _inputs(spark, data_dir)
    store = Store(spark, fresh_store(spark, "daily-hits"))
    return store.replace("daily_hits", inputs.daily_hits)


def summary_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).summary_cells()


def metric_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits (misc row 5) per anchor for the month period."""
    visits = _inputs(spark, data_dir).visit_counts()
    return R.metric_series(visits, 5, 1).orderBy("anchor")


def monthly_usage_summary(t: SourceTables, store: Store) -> DataFrame:
    """Compute every report for all anchors and periods and publish the slices."""
    inputs = ReportInputs(t, persist=True)
    cells = inputs.summary_cells()
    return store.publish_slices("summary_cells", cells)


def monthly_usage_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return monthly_usage_summary(t, Store(spark, fresh_store(spark, "summary")))


REPORT_NAMES = {"user": "user", "simulation": "simusage", "misc": "misc"}


def long_report_cells(cells: DataFrame) -> DataFrame:
    """All report values in one table, the user report with its percentage shares.

    Columns 3-6 are a share of column 2, columns 8-11 of column 7; the share is
    NULL for other cells and when dividing by zero.
    """
    user = cells.where(F.col("report") == "user")
    base = user.groupBy("rowid", "anchor", "period").agg(
        F.max(F.when(F.col("colid") == 2, F.col("value"))).alias("_residence"),
        F.max(F.when(F.col("colid") == 7, F.col("value"))).alias("_organisation")).withColumn(
        "report", F.lit("user"))
    whole = (F.when(F.col("colid").between(3, 6), F.col("_residence"))
             .when(F.col("colid").between(8, 11), F.col("_organisation")))
    name = F.coalesce(*[F.when(F.col("report") == k, F.lit(v)) for k, v in REPORT_NAMES.items()])
    return cells.join(base, ["report", "rowid", "anchor", "period"], "left").select(
        name.alias("report"), F.col("rowid").cast("int").alias("rowid"),
        F.col("colid").cast("int").alias("colid"), "anchor", F.col("period").cast("int").alias("period"),
        F.col("value").cast("long").alias("value"), "value_text",
        F.when(whole > 0, 100.0 * F.col("value") / whole).alias("share"))


def visit_report_cells_long_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the long report table to a fresh store, slice by slice, and read it back."""
    inputs = _inputs(spark, data_dir)
    store = Store(spark, fresh_store(spark, "long-report"))
    cells = long_report_cells(inputs.summary_cells())
    columns = cells.columns
    return store.publish_slices("report_cells", cells, slices=inputs.windows).select(*columns)


def account_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return retention.account_retention(T.snapshot_confirmed_profiles(t.profiles()),
                                       stored(imports.logins(t), "logins"), t.launches())
