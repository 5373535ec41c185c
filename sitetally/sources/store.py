"""The write side: loaded tables, the load ledger and report slices.

A store is a folder on shared storage holding Parquet tables:

* data tables (hits, logins, rejects) partitioned by ``file_day``;
* ``ledger``: an append-only log of load and retract events per
  (source_file, target).  The current ledger is the latest event per key;
  readers trust only rows of files whose latest event is a load.

Loads write data first and the ledger row last, so a crash between the two
leaves a file unrecorded and the next run reloads it, replacing (not
appending to) its day partitions.  Rewrites of a partition first cut the
lineage with a reliable checkpoint, so a table is never read and
overwritten by the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitetally.config import shared_dir, stored

LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])


#: Ledger target of files that were opened, whatever became of their lines.
READ = "read"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _write_slices(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the ``keys`` partitions present in ``df`` under ``path``.

    Rows are rebalanced on the partition keys first, so each partition is
    written by few tasks (few files per folder) while adaptive execution
    still splits an oversized partition across tasks.
    """
    (df.hint("rebalance", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


class Store:
    """Tables and ledger under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        shared_dir(spark)  # makes sure a checkpoint folder is configured

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if self.has(name):  # a table that never received a row has no file to tell its columns
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    # -- ledger -------------------------------------------------------------------
    def ledger_events(self) -> DataFrame:
        return self.read("ledger", LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Current ledger: files whose latest event is a load, with their row count."""
        ev = self.ledger_events()
        latest = ev.groupBy("source_file", "target").agg(
            F.max_by(F.struct("state", "row_count", "loaded_at"), "loaded_at").alias("e"))
        return (latest.where(F.col("e.state") == "loaded")
                .select("source_file", "target", F.col("e.row_count").alias("row_count"),
                        F.col("e.loaded_at").alias("loaded_at")))

    def _append_ledger(self, rows: DataFrame, state: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (rows.select("source_file", "target", F.col("row_count").cast("long"),
                     F.lit(now).cast("timestamp").alias("loaded_at"),
                     F.lit(state).alias("state"))
         .coalesce(1).write.mode("append").parquet(self.path("ledger")))

    # -- data tables ----------------------------------------------------------------
    def live_rows(self, name: str, target: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of ``name`` whose file is currently loaded for ``target``."""
        rows = self.read(name, schema)
        live = self.ledger().where(F.col("target") == target).select("source_file")
        return rows.join(live, "source_file", "left_semi")

    def _replace_days(self, name: str, target: str, days: DataFrame, new_rows: DataFrame,
                      drop_files: DataFrame | None = None) -> None:
        """Rewrite the ``file_day`` partitions in ``days`` with live rows plus ``new_rows``."""
        cols = new_rows.columns
        if self.has(name):
            kept = (self.live_rows(name, target, new_rows.schema).join(days, "file_day", "left_semi")
                    .join(new_rows.select("source_file").distinct(), "source_file", "left_anti"))
            if drop_files is not None:
                kept = kept.join(drop_files, "source_file", "left_anti")
            # The plan reads the table it overwrites, so its rows are first
            # materialized under the checkpoint folder.
            combined = stored(kept.select(*cols).unionByName(new_rows), "replaced-days")
        else:
            combined = new_rows
        self._write(name, combined, ["file_day"], days)

    def _write(self, name: str, rows: DataFrame, keys: list[str], slices: DataFrame) -> None:
        """Replace the partitions in ``slices`` with ``rows``; those without a row become empty."""
        before = None
        if self.has(name):  # listed now: the write below removes files that a later read would want
            before = stored(self.read(name, rows.schema).select(*keys).distinct(), "slices")
        _write_slices(rows, self.path(name), keys)
        if before is None:
            return
        emptied = slices.select(*keys).distinct().join(before, keys, "left_semi").join(
            rows.select(*keys).distinct(), keys, "left_anti")
        nothing = self.spark.createDataFrame([], T.StructType(
            [f for f in rows.schema if f.name not in keys]))
        for r in emptied.toLocalIterator():  # one entry per emptied day or report window
            folder = "/".join(f"{k}={r[k]}" for k in keys)
            nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def new_files(self, files: DataFrame, target: str) -> DataFrame:
        """Those of ``files`` that are not loaded for ``target``."""
        done = self.ledger().where(F.col("target") == target).select("source_file")
        return files.join(done, "source_file", "left_anti")

    def ingest(self, target: str, table: str, files: DataFrame, rows: DataFrame,
               extra: dict[str, DataFrame] | None = None, superseded: DataFrame | None = None) -> int:
        """Load the rows of files not yet in the ledger for ``target``.

        ``files`` has (source_file, file_day); ``rows`` has source_file and
        file_day plus the table's columns.  The ledger records how many of them
        were written.  ``extra`` names further tables (such as rejects) replaced
        for the same files.  Rows of ``superseded`` files (source_file) of the same
        days are removed with the same write, and so is their ledger entry.
        Returns the number of files loaded.
        """
        todo = self.new_files(files.select("source_file", "file_day").distinct(), target)
        todo = stored(todo, "new-files")
        n_files = todo.count()
        if n_files == 0:
            return 0
        days = todo.select("file_day").distinct()
        todo_names = todo.select("source_file")
        self._replace_days(table, target, days, rows.join(todo_names, "source_file", "left_semi"), superseded)
        for name, extra_rows in (extra or {}).items():
            self._replace_days(name, target, days,
                               extra_rows.join(todo_names, "source_file", "left_semi"), superseded)
        counts = self.read(table, rows.schema).join(days, "file_day", "left_semi").join(
            todo_names, "source_file", "left_semi").groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        ledger_rows = (todo_names.join(counts, "source_file", "left")
                       .select("source_file", F.lit(target).alias("target"),
                               F.coalesce("row_count", F.lit(0)).alias("row_count")))
        if superseded is not None:
            self._append_ledger(self.ledger().where(F.col("target") == target).join(
                superseded, "source_file", "left_semi"), "retracted")
        self._append_ledger(ledger_rows, "loaded")
        return n_files

    def note_read(self, lines_per_file: DataFrame) -> None:
        """Enter files (source_file, row_count) that a load has read to their end."""
        self._append_ledger(lines_per_file.withColumn("target", F.lit(READ)), "loaded")

    def retract(self, files: DataFrame, target: str, table: str,
                extra: tuple[str, ...] = ()) -> None:
        """Remove the rows of ``files`` (source_file, file_day), then their ledger entries.

        Only the partitions of those days are rewritten.  Files that are not
        loaded are left out.
        """
        loaded = stored(self.ledger().where(F.col("target") == target).join(
            files.select("source_file", "file_day").distinct(), "source_file"), "retracted-files")
        if loaded.isEmpty():
            return
        days = loaded.select("file_day").distinct()
        for name in (table, *extra):
            if self.has(name):
                remaining = (self.live_rows(name, target).join(days, "file_day", "left_semi")
                             .join(loaded, "source_file", "left_anti"))
                self._write(name, stored(remaining, "retracted-days"), ["file_day"], days)
        self._append_ledger(loaded, "retracted")

    # -- whole-table replacement ---------------------------------------------------------
    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it read back.

        Each version goes to its own folder.  Readers take the newest one that
        was written to its end, so they switch at once, and a write that fails
        or is cut short leaves the previous version current.
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target = self.path(f"{name}/v={version}")
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def current(self, name: str) -> DataFrame:
        complete = self._complete_versions(name)
        if not complete:
            raise FileNotFoundError(self.path(name))
        return self.spark.read.parquet(complete[-1])

    def has_current(self, name: str) -> bool:
        return bool(self._complete_versions(name))

    def _complete_versions(self, name: str) -> list[str]:
        """Folders of the versions that carry the writer's mark of completion, oldest first."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(f"{name}/v=*/_SUCCESS"))
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(str(f.getPath().getParent()) for f in fs.globStatus(pattern) or [])

    # -- report slices ---------------------------------------------------------------------
    def publish_slices(self, name: str, report: DataFrame,
                       keys: tuple[str, ...] = ("anchor", "period"),
                       slices: DataFrame | None = None) -> DataFrame:
        """Replace only the (anchor, period) slices that were recomputed.

        ``slices`` lists them; those for which ``report`` has no row any more
        are cleared.  Without it they are the slices present in ``report``.
        All other slices of the store stay as they are.
        """
        if slices is None:
            _write_slices(report, self.path(name), list(keys))
        else:
            self._write(name, stored(report, "report-slices"), list(keys), slices)
        # Read with the report's own schema (slice keys last, as Parquet partitions
        # come back), so a store that has never received a row reads as empty.
        schema = T.StructType([f for f in report.schema if f.name not in keys]
                              + [report.schema[k] for k in keys])
        return self.spark.read.schema(schema).parquet(self.path(name))
