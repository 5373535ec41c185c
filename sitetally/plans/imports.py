"""Loading the logs: access requests into hits, auth events into logins.

Lines come from the preferred delivery of each day, are parsed with fixed
layouts and run through the import filters.  A load writes kept rows and
rejected lines per file and records each file in the ledger last, so a
rerun or a restart after a crash loads every file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.config import fresh_store, stored
from sitetally.operators import logs, traffic
from sitetally.sources.log_files import list_log_files, read_log_files
from sitetally.sources.store import READ, Store
from sitetally.sources.tables import SourceTables

HIT_COLUMNS = ["source_file", "line_no", "ts", "ip", "user", "uid", "url", "referrer",
               "agent", "dnload"]
LOGIN_COLUMNS = ["ts", "uid", "user", "ip", "action"]
#: Table that each kind of log is loaded into.
TABLE_OF = {"access": "hits", "auth": "logins"}
SERVICE_ACCOUNTS = ["hubstatus", "hubadmin"]
LOGIN_ACTIONS = ["login", "simulation"]


# -- building blocks over the raw tables ---------------------------------------------

def chosen_lines(t: SourceTables, kind: str) -> DataFrame:
    """Lines of the preferred delivery of each day for one log kind."""
    raw = t.access_log() if kind == "access" else t.auth_log()
    return logs.dedupe_log_deliveries(raw).where(F.col("kind") == kind)


def all_requests(t: SourceTables) -> DataFrame:
    """Parsed requests of every delivered access line (no delivery dedupe)."""
    return logs.parse_access_lines(t.access_log())


def chosen_requests(t: SourceTables) -> DataFrame:
    """Parsed requests of the preferred deliveries, with their file day."""
    lines = chosen_lines(t, "access")
    return logs.parse_access_lines(lines.select("source_file", "line_no", "line"))


def keep_requests(requests: DataFrame, t: SourceTables) -> DataFrame:
    """Run the import filter chain and flag downloads."""
    kept = traffic.filter_successful(requests)
    kept = traffic.filter_excluded(kept, t.exclude_rules())
    kept = traffic.drop_bots(kept, t.bot_agents())
    kept = traffic.filter_non_content(kept)
    kept = traffic.filter_referrer_spam(kept)
    kept = traffic.filter_archive_crawl(kept)
    kept = traffic.filter_obsolete_browsers(kept)
    return traffic.flag_downloads(kept)


def kept_requests(t: SourceTables) -> DataFrame:
    """Requests the access import keeps, with the download flag."""
    return keep_requests(chosen_requests(t), t).select(*HIT_COLUMNS)


def login_candidates(parsed: DataFrame, t: SourceTables) -> DataFrame:
    """Parsed auth events after dropping service accounts, excluded IPs and other actions."""
    rules = traffic.exclusion_list(t.exclude_rules().where(F.col("kind") == "ip"))
    return (parsed.where(~F.col("user").isin(*SERVICE_ACCOUNTS)
                         & F.col("action").isin(*LOGIN_ACTIONS))
            .withColumn("_rules", rules)
            .where(~traffic.excluded(F.col("ip"), F.lit(None), F.lit(None), F.col("_rules")))
            .drop("_rules"))


def dedupe_logins(candidates: DataFrame) -> DataFrame:
    """One row per (ts, user, ip, action) with the smallest uid."""
    return (candidates.groupBy("ts", "user", "ip", "action").agg(F.min("uid").alias("uid"))
            .select(*LOGIN_COLUMNS))


def logins(t: SourceTables) -> DataFrame:
    """Real login and simulation events of the preferred auth deliveries."""
    lines = chosen_lines(t, "auth").select("source_file", "line_no", "line")
    return dedupe_logins(login_candidates(logs.parse_auth_lines(lines), t))


# -- loads with a ledger ---------------------------------------------------------------

def _load(t: SourceTables, store: Store, kind: str, files: DataFrame, lines: DataFrame,
          superseded: DataFrame | None = None) -> None:
    """Load the lines of new files into their table, and those that fit no layout into its rejects."""
    table = TABLE_OF[kind]
    todo = stored(store.new_files(files.select("source_file", "file_day"), table), "new-files")
    if todo.isEmpty():
        return
    lines = lines.select("source_file", "line_no", "line").join(todo, "source_file")
    parsed, rejects = logs.parsed_and_rejected(lines, kind)
    kept = (keep_requests(parsed, t).select(*HIT_COLUMNS, "file_day") if kind == "access" else login_candidates(parsed, t))
    store.ingest(table, table, todo, kept, extra={f"{kind}_rejects": rejects}, superseded=superseded)


def load_access_logs(t: SourceTables, store: Store) -> DataFrame:
    """Load new access files into ``hits`` (and rejects), ledger last; return stored hits."""
    files = stored(logs.chosen_files(t.access_log()).where(F.col("kind") == "access"), "chosen-files")
    _load(t, store, "access", files, t.access_log())
    return stored_hits(store)


def load_new_log_files(t: SourceTables, store: Store, root: str) -> DataFrame:
    """Load the log files below ``root`` that no earlier load has read, and return what became of every file.

    Only new files are opened.  Where a new file is the preferred copy of a day that
    is loaded from another, its rows take the place of that one's; a copy that is not
    preferred is read and counted, and adds nothing.  Files are entered as read when
    all their rows are stored, so a load that broke off is made up for by the next.
    Columns: source_file, load (number of the load that read it), lines, kept.
    """
    present = stored(list_log_files(t.spark, root), "log-files")
    paths = [r.path for r in store.new_files(present, READ).orderBy("source_file").collect()]  # one per new daily file
    if paths:
        lines = read_log_files(t.spark, root, paths)
        chosen = stored(logs.chosen_files(present), "chosen-files")
        for kind, table in TABLE_OF.items():
            files = chosen.where(F.col("kind") == kind)
            old = store.ledger().where(F.col("target") == table).join(files, "source_file", "left_anti").join(
                present, "source_file", "left_semi").select("source_file")
            _load(t, store, kind, files, lines.where(F.col("kind") == kind), stored(old, "superseded-files"))
        counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        store.note_read(present.where(F.col("path").isin(paths)).select("source_file").join(
            counts, "source_file", "left").fillna(0, ["row_count"]))
    ledger = store.ledger()
    kept = ledger.where(F.col("target") != READ).groupBy("source_file").agg(F.sum("row_count").alias("kept"))
    read = ledger.where(F.col("target") == READ)
    loads = read.select("loaded_at").distinct().withColumn("load", F.row_number().over(Window.orderBy("loaded_at")))
    return read.join(loads, "loaded_at").join(kept, "source_file", "left").select(
        "source_file", F.col("load").cast("int").alias("load"), F.col("row_count").alias("lines"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"))


def stored_hits(store: Store) -> DataFrame:
    return store.live_rows("hits", "hits").select(*HIT_COLUMNS)


def load_auth_logs(t: SourceTables, store: Store) -> DataFrame:
    """Load new auth files into ``logins`` (and rejects), ledger last; return logins."""
    files = stored(logs.chosen_files(t.auth_log()).where(F.col("kind") == "auth"), "chosen-files")
    _load(t, store, "auth", files, t.auth_log())
    return stored_logins(store)


def stored_logins(store: Store) -> DataFrame:
    return dedupe_logins(store.live_rows("logins", "logins"))


# -- query functions: (spark, data_dir) -> DataFrame ------------------------------------

def parse_access_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line that fits a layout, as a typed request."""
    return all_requests(SourceTables(spark, data_dir))


def parse_auth_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every auth line that fits a layout, as a typed login event."""
    return logs.parse_auth_lines(SourceTables(spark, data_dir).auth_log())


def dedupe_log_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the preferred delivery of each (kind, server, day)."""
    t = SourceTables(spark, data_dir)
    return logs.dedupe_log_deliveries(t.access_log().unionByName(t.auth_log()))


def quarantine_bad_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access and auth lines of every delivery that fit no layout."""
    t = SourceTables(spark, data_dir)
    return logs.quarantine_lines(t.access_log(), t.auth_log())


def filter_successful_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.filter_successful(all_requests(SourceTables(spark, data_dir)))


def filter_excluded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return traffic.filter_excluded(all_requests(t), t.exclude_rules())


def identify_bot_agents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return traffic.identify_bot_agents(all_requests(t), t.bot_agents())


def drop_known_bot_agents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    requests = all_requests(t)
    return traffic.drop_known_bot_agents(
        requests, traffic.identify_bot_agents(requests, t.bot_agents()))


def filter_non_content_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.filter_non_content(all_requests(SourceTables(spark, data_dir)))


def filter_referrer_spam_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.filter_referrer_spam(all_requests(SourceTables(spark, data_dir)))


def filter_archive_crawl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.filter_archive_crawl(all_requests(SourceTables(spark, data_dir)))


def filter_obsolete_browsers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.filter_obsolete_browsers(all_requests(SourceTables(spark, data_dir)))


def flag_downloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.flag_downloads(all_requests(SourceTables(spark, data_dir))).select(*HIT_COLUMNS)


def flag_catalog_downloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return traffic.flag_catalog_downloads(all_requests(t), t.resources()).select(*HIT_COLUMNS)


def import_drop_reasons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return traffic.import_drop_reasons(chosen_requests(t), t.exclude_rules(), t.bot_agents())


def filter_logins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins(SourceTables(spark, data_dir))


def import_access_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all access files into a fresh store twice (the rerun adds nothing) and read back."""
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "access-import"))
    load_access_logs(t, store)
    return load_access_logs(t, store)


def import_auth_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "auth-import"))
    load_auth_logs(t, store)
    return load_auth_logs(t, store)


def ingest_once_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger after loading access and auth files, with a repeated run."""
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "ingest"))
    for _ in range(2):
        load_access_logs(t, store)
        load_auth_logs(t, store)
    return store.ledger()


def retract_source(t: SourceTables, store: Store, source_file: str) -> DataFrame:
    """Retract one access file from the hits table; return the remaining hits."""
    file = logs.chosen_files(t.access_log().where(F.col("source_file") == source_file))
    store.retract(file, "hits", "hits", extra=("access_rejects",))
    return stored_hits(store)


def retract_source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load access files, then retract the first loaded file."""
    t = SourceTables(spark, data_dir)
    store = Store(spark, fresh_store(spark, "retract"))
    load_access_logs(t, store)
    first = (store.ledger().where(F.col("target") == "hits")
             .orderBy("source_file").select("source_file").first())
    if first is None:
        return stored_hits(store)
    return retract_source(t, store, first["source_file"])
