"""Reading daily log files, plain or gzip-compressed, from a folder tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.config import stored
from sitetally.operators.logs import file_attributes


def _unescaped(path: Column) -> Column:
    """A file's location, as its metadata gives it, without percent escapes."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _below(spark: SparkSession, root: str, path: Column) -> Column:
    """The part of a file's location that lies below ``root``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    top = str(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder))

    def plain(text: Column) -> Column:
        return F.regexp_replace(text, r"^([a-z][a-z0-9+.-]*):/+", "$1:/")

    return F.substring(plain(path), F.length(plain(F.lit(top))) + 1, F.lit(1 << 30))


def list_log_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, source_file) of every file below ``root``, without opening any."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return found.select("path", _below(spark, root, F.col("path")).alias("source_file"))


def read_log_files(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Lines of the files below ``root`` as (source_file, line_no, kind, file_day, line).

    ``paths`` names the files to open; without it all are read.  ``source_file`` is
    the path below ``root``.  Lines end at line feeds and keep everything else as it
    is.  Large plain files are read by several tasks: each line's number is its place
    in its part plus the lines of the parts before, so no file is sorted or held whole.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths or root)
    located = raw.select(
        _unescaped(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = stored(located, "log-lines")  # keeps the numbers given above
    parts = lines.groupBy("path", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one task reads a part from end to end, and its ids rise by one from line to line
    offsets = stored(parts.select("path", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1)
                                  .alias("shift")), "log-parts")
    named = lines.join(offsets, ["path", "part"]).select(
        _below(spark, root, F.col("path")).alias("source_file"), (F.col("at") + F.col("shift")).alias("line_no"), "line")
    files = file_attributes(offsets.select(_below(spark, root, F.col("path")).alias("source_file")).distinct())
    return named.join(files, "source_file").select("source_file", "line_no", "kind", "file_day", "line")
