"""Log deliveries, line parsing and rejected lines.

Daily log files can be delivered twice: into the per-server yearly folder
and into a holding folder.  Only the preferred copy of each
(kind, server, day) is loaded.  Lines are parsed with fixed layouts; lines
fitting none are reported, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.config import stored
from sitetally.functions.parsing import (access_fields, auth_fields,
                                         collapse_slashes, wall_clock)

REQUEST_COLUMNS = ["source_file", "line_no", "ts", "ip", "user", "uid", "method",
                   "url", "protocol", "status", "bytes", "referrer", "agent"]
LOGIN_COLUMNS = ["source_file", "line_no", "ts", "uid", "user", "ip", "action"]
_WHOLE_NUMBER = r"^\p{Cntrl}*[+-]?[0-9]+\p{Cntrl}*$"


def file_attributes(files: DataFrame) -> DataFrame:
    """Kind, server, day and delivery priority of each ``source_file``.

    The day is the YYYYMMDD in the file name.  Copies under a holding folder
    rank after the regular per-server folder (priority 2 versus 1).
    """
    name = F.regexp_extract("source_file", r"([^/]+)$", 1)
    return files.select(
        "source_file",
        F.when(name.startswith("access"), F.lit("access"))
         .when(name.startswith("auth"), F.lit("auth")).alias("kind"),
        F.regexp_extract("source_file", r"/(?:logs|holding)/([^/]+)/", 1).alias("server"),
        F.try_to_date(F.regexp_extract(name, r"(\d{8})", 1), "yyyyMMdd").alias("file_day"),
        F.when(F.col("source_file").contains("/holding/"), F.lit(2)).otherwise(F.lit(1))
         .alias("priority"))


def chosen_files(lines: DataFrame) -> DataFrame:
    """The preferred delivered file of each (kind, server, day).

    Works on the distinct file names only (one per file, not per line), so
    the window below sees a few rows per day.
    """
    files = file_attributes(lines.select("source_file").distinct())
    best = F.min("priority").over(Window.partitionBy("kind", "server", "file_day"))
    return (files.withColumn("_best", best)
            .where(F.col("priority") == F.col("_best"))
            .select("source_file", "kind", "file_day"))


def dedupe_log_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the preferred copy of each delivered day, tagged with kind and day.

    The file list (one row per daily file) is written first.  Its size is then known
    when the join back is planned, so a small list is broadcast and no raw line is
    shuffled; a list too large for that is joined by ``source_file``.
    """
    files = stored(chosen_files(lines), "chosen-files")
    return (lines.join(files, "source_file", "inner")
            .select("kind", "source_file", "line_no", "file_day", "line"))


def _typed(df: DataFrame, keep: list[str], fields: list) -> DataFrame:
    """Typed fields built once per line behind a generator.

    Later filters then test plain columns instead of having the field
    expressions copied into each pushed-down predicate.
    """
    row = F.struct(F.col("_f").isNotNull().alias("_fits"), *fields)
    return (df.select(*keep, F.explode(F.array(row)).alias("_r"))
            .select(*keep, "_r.*"))


def _parse_access(lines: DataFrame) -> DataFrame:
    f, request = F.col("_f"), F.col("_q")
    # behind a generator, so that the request is split once and not for every field taken from it
    with_fields = access_fields(lines).select(*lines.columns, "_f", F.explode(F.array(F.split(f[4], " +"))).alias("_q"))
    tok1 = F.try_element_at(request, F.lit(1))
    tok2 = F.try_element_at(request, F.lit(2))
    tok3 = F.try_element_at(request, F.lit(3))
    lone = F.coalesce(tok2 == "", F.lit(True))
    uid_text = f[10]
    return _typed(with_fields, lines.columns, [
        wall_clock(f[0], f[1], f[2]).alias("ts"),
        f[7].alias("ip"),
        f[3].alias("user"),
        # most values are no number, and a cast that fails costs more than all the rest of the line
        F.coalesce(F.when(uid_text.rlike(_WHOLE_NUMBER), uid_text.try_cast("long")), F.lit(0).cast("long")).alias("uid"),
        F.when(lone, F.lit("GET")).otherwise(tok1).alias("method"),
        collapse_slashes(F.when(lone, tok1).otherwise(tok2)).alias("url"),
        F.when(lone | F.coalesce(tok3 == "", F.lit(True)), F.lit("HTTP/1.1"))
         .otherwise(tok3).alias("protocol"),
        f[5].try_cast("int").alias("status"),
        f[6].try_cast("long").alias("bytes"),
        f[8].alias("referrer"),
        f[9].alias("agent"),
    ])


def _access_ok():
    return F.col("_fits") & F.col("ts").isNotNull()


def parsed_and_rejected(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one log kind and the lines that fit no layout, from a single pass over ``lines``.

    The outcome of that pass is written, with the columns of ``lines``.
    """
    parse, ok = (_parse_access, _access_ok()) if kind == "access" else (_parse_auth, _auth_ok())
    parsed = parse(lines).withColumn("_ok", F.coalesce(ok, F.lit(False)))
    parsed = stored(parsed.withColumn("line", F.when(~F.col("_ok"), F.col("line"))), "parsed-lines")
    return (parsed.where("_ok").drop("_ok", "_fits", "line"),
            parsed.where("NOT _ok").select(F.lit(kind).alias("kind"), "source_file", "line_no", "line", "file_day"))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Typed requests from access-log lines; lines fitting no layout give no row."""
    return _parse_access(lines).where(_access_ok()).select(*REQUEST_COLUMNS)


def _parse_auth(lines: DataFrame) -> DataFrame:
    with_fields = auth_fields(lines)
    f = F.col("_f")
    user = F.regexp_replace(F.regexp_replace(F.trim(f[3]), r"^\[+", ""), r"\]+$", "")
    return _typed(with_fields, lines.columns, [
        F.try_to_timestamp(F.concat_ws(" ", f[0], f[1]), F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.coalesce(f[2].try_cast("long"), F.lit(0).cast("long")).alias("uid"),
        F.when(user == "", F.lit("-")).otherwise(user).alias("user"),
        F.trim(f[4]).alias("ip"),
        F.trim(f[5]).alias("action"),
    ])


def _auth_ok():
    return (F.col("_fits") & F.col("ts").isNotNull()
            & F.col("ip").rlike(r"^\d{1,3}(\.\d{1,3}){3}$"))


def parse_auth_lines(lines: DataFrame) -> DataFrame:
    """Typed login events from auth-log lines; other lines give no row."""
    return _parse_auth(lines).where(_auth_ok()).select(*LOGIN_COLUMNS)


def quarantine_lines(access_lines: DataFrame, auth_lines: DataFrame) -> DataFrame:
    """Lines of either log that fit no layout, as (kind, source_file, line_no, line)."""
    bad_access = (_parse_access(access_lines).where(~_access_ok())
                  .select(F.lit("access").alias("kind"), "source_file", "line_no", "line"))
    bad_auth = (_parse_auth(auth_lines).where(~_auth_ok())
                .select(F.lit("auth").alias("kind"), "source_file", "line_no", "line"))
    return bad_access.unionByName(bad_auth)
