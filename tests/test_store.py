"""Loading through the ledger: a rerun adds nothing, a retracted file can be loaded again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitetally.plans import imports
from sitetally.sources.store import Store
from sitetally.sources.tables import SourceTables


def test_load_retract_and_reload(spark, small_dir, scratch_dir):
    t = SourceTables(spark, small_dir)
    store = Store(spark, f"{scratch_dir}/store")
    want = imports.kept_requests(t).count()

    first = imports.load_access_logs(t, store).count()
    ledger = store.ledger().where(F.col("target") == "hits")
    files = ledger.count()
    again = imports.load_access_logs(t, store).count()
    assert first == again == want
    assert store.ledger().where(F.col("target") == "hits").count() == files
    assert ledger.agg(F.sum("row_count")).first()[0] == want

    victim = ledger.orderBy(F.col("row_count").desc(), "source_file").first()
    remaining = imports.retract_source(t, store, victim.source_file).count()
    assert remaining == want - victim.row_count
    assert store.ledger().where(F.col("source_file") == victim.source_file).count() == 0

    assert imports.load_access_logs(t, store).count() == want


def _file(spark, name, day, n):
    return spark.createDataFrame([(name, i, dt.date.fromisoformat(day)) for i in range(n)],
                                 "source_file string, line_no long, file_day date")


def test_a_reload_without_rows_leaves_none_behind(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    rows = _file(spark, "a", "2024-01-01", 2).union(_file(spark, "b", "2024-01-02", 3))
    files = rows.select("source_file", "file_day").distinct()
    assert store.ingest("hits", "hits", files, rows) == 2
    store.retract(files.where("source_file = 'a'"), "hits", "hits")
    assert store.read("hits").where("source_file = 'a'").count() == 0  # gone from disk as well
    assert store.ingest("hits", "hits", files, rows.where("source_file = 'b'")) == 1
    assert store.live_rows("hits", "hits").count() == 3


def test_slices_left_without_rows_are_cleared(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    cells = spark.createDataFrame([(dt.date(2024, m, 1), 1, m) for m in (1, 2, 3)],
                                  "anchor date, period int, value int")
    store.publish_slices("cells", cells)
    again = cells.where("anchor = DATE'2024-01-01'").withColumn("value", F.lit(9))
    out = store.publish_slices("cells", again, slices=cells.where("anchor < DATE'2024-03-01'"))
    assert sorted((r.anchor.month, r.value) for r in out.collect()) == [(1, 9), (3, 3)]


def test_a_version_cut_short_is_not_read(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    assert not store.has_current("cache")
    store.replace("cache", spark.range(3))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        store.path("cache/v=99990101T000000000000"))
    assert store.current("cache").count() == 3
