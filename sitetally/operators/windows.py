"""Reporting windows and tagging facts with every window that holds them.

Every anchor month has six windows, all ending at the start of the month
after the anchor: month (1), quarter to date (3), year to date (0), fiscal
year to date from 1 October (13), rolling twelve months (12) and all time
from 1995-01-01 (14).

Overlapping windows make distinct counts impossible to add up from months,
so identities are counted by the first month in which a window's group sees
them, and only rolling windows repeat facts.  Windows are joined by month; their
table grows with the calendar, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.operators.common import list_column

PERIODS = (1, 3, 0, 13, 12, 14)
ALL_TIME_START = "1995-01-01"


def window_start(anchor: Column, period: int) -> Column:
    if period == 1:
        return anchor
    if period == 3:
        return F.trunc(anchor, "quarter")
    if period == 0:
        return F.trunc(anchor, "year")
    if period == 13:
        october = F.make_date(F.year(anchor), F.lit(10), F.lit(1))
        return F.when(F.month(anchor) >= 10, october).otherwise(F.add_months(october, -12))
    if period == 12:
        return F.add_months(anchor, -11)
    if period == 14:
        return F.to_date(F.lit(ALL_TIME_START))
    raise ValueError(f"unknown period code {period}")


def reporting_windows(anchors: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """(anchor, period, start, stop) for each anchor month and period code."""
    for p in periods:
        if p not in PERIODS:
            raise ValueError(f"unknown period code {p}")
    per_period = [anchors.select(F.col("anchor"), F.lit(p).alias("period"),
                                 window_start(F.col("anchor"), p).alias("start"),
                                 F.add_months(F.col("anchor"), 1).alias("stop"))
                  for p in periods]
    out = per_period[0]
    for df in per_period[1:]:
        out = out.unionByName(df)
    return out


def anchors_between(ts_values: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Every first-of-month from the earliest to the latest value's month."""
    bounds = ts_values.agg(F.trunc(F.min(ts_col), "month").alias("lo"),
                           F.trunc(F.max(ts_col), "month").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("anchor")).where(F.col("anchor").isNotNull())


def window_months(windows: DataFrame, first_month: Column | None = None) -> DataFrame:
    """(anchor, period, start, stop, month) for every month each window covers."""
    month_start = F.col("start") if first_month is None else F.greatest(F.col("start"), first_month)
    return windows.select(
        "anchor", "period", "start", "stop",
        F.explode(F.sequence(F.trunc(month_start, "month"), F.add_months(F.col("stop"), -1),
                             F.expr("interval 1 month"))).alias("month"))


def for_every_window(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` once per (anchor, period) window.

    The window list has one entry per calendar month and period; it is
    computed once as a list value and exploded per row.
    """
    wl = list_column(windows.select("anchor", "period"), F.struct("anchor", "period"))
    return (df.withColumn("_w", wl).select(*df.columns, F.explode("_w").alias("_w"))
            .select(*df.columns, "_w.anchor", "_w.period"))


def with_keys(df: DataFrame, name: str, values: list[int]) -> DataFrame:
    """Repeat each row once per value of a small literal key list (e.g. colid 1-11)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def windowed_distinct(facts: DataFrame, windows: DataFrame, ts_col: str, ids: list[str],
                      flags: list[str] = (), open_start: bool = True) -> DataFrame:
    """Distinct (anchor, period, *ids) of facts inside each window, flags OR-ed.

    Facts are first reduced to distinct (ids, flags, month, at-month-start),
    which is what the window bounds depend on, so the window fan-out runs on
    a small table.  ``open_start`` leaves out events exactly at a window's
    start instant.
    """
    month = F.trunc(F.col(ts_col), "month")
    reduced = facts.select(
        *ids, *flags, month.alias("_month"),
        (F.col(ts_col).cast("timestamp") == month.cast("timestamp")).alias("_at_start")
    ).distinct()
    wm = F.broadcast(window_months(windows).select("anchor", "period", "start", "month"))
    tagged = reduced.join(wm, reduced["_month"] == wm["month"], "inner")
    if open_start:
        tagged = tagged.where(~(F.col("_at_start") & (F.col("month") == F.col("start"))))
    aggs = [F.max(F.col(f).cast("int")).alias(f) for f in flags]
    if aggs:
        return tagged.groupBy("anchor", "period", *ids).agg(*aggs)
    return tagged.select("anchor", "period", *ids).distinct()


# Windows whose start depends only on the group a month falls in (the month
# itself, its quarter, year, fiscal year, or all time).  Rolling windows are
# the only ones whose start moves with every anchor.
FIXED_START_PERIODS = (1, 3, 0, 13, 14)
ROLLING_PERIODS = (12,)


def in_fixed_groups(df: DataFrame, month: str, at_start: str, open_start: bool = True) -> DataFrame:
    """Each row once per fixed-start period, with the start ``_gs`` of the windows that can hold it."""
    groups = F.array(*[F.struct(F.lit(p).alias("period"), window_start(F.col(month), p).alias("_gs"))
                       for p in FIXED_START_PERIODS])
    rows = df.withColumn("_g", F.explode(groups)).select(*df.columns, "_g.period", "_g._gs").where(
        F.col(month) >= F.col("_gs"))
    if open_start:
        rows = rows.where(~(F.col(at_start) & (F.col(month) == F.col("_gs"))))
    return rows


def windows_from(changes: DataFrame, windows: DataFrame) -> DataFrame:
    """Changes (period, _gs, _m, ...) with the anchor of every fixed-start window that ends in or after month ``_m``."""
    fixed = windows.where(F.col("period").isin(*FIXED_START_PERIODS)).select(
        "anchor", F.col("period").alias("_wp"), "start")
    return changes.join(fixed, (F.col("period") == F.col("_wp")) & (F.col("_gs") == F.col("start"))
                        & (F.col("_m") <= F.col("anchor")), "inner").drop("_wp", "start")


def once_a_month(facts: DataFrame, ts_col: str, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of each month, and apart from them those of its first instant.

    ``ts_col`` becomes the month's first instant or a second later, which is all that
    windows ask of it.
    """
    month = F.trunc(F.col(ts_col), "month").cast("timestamp")
    stamp = F.when(F.col(ts_col).cast("timestamp") == month, month).otherwise(month + F.expr("INTERVAL 1 SECOND"))
    return facts.select(*[c for c in columns if c != ts_col], stamp.alias(ts_col)).distinct()


def windowed_distinct_counts(facts: DataFrame, windows: DataFrame, ts_col: str, ids: list[str],
                             flags: list[str] = (), static: DataFrame | None = None,
                             open_start: bool = True, keys: list[str] = (), ready: str | None = None,
                             ended: DataFrame | None = None) -> DataFrame:
    """Per (anchor, period): distinct ``ids`` inside the window, and per flag the
    distinct ``ids`` with that flag set on any of their facts inside it.

    Fixed-start windows are counted without repeating facts per window: for
    every identity and window group (month, quarter, year, fiscal year, all
    time) the first month it appears in (and first month each flag is set)
    is found, and a window ending at anchor A counts the identities whose
    first month in A's group is at most A.  Only rolling windows repeat the
    reduced facts, once per month they cover.  ``static`` optionally adds
    per-identity flags (keyed by ``ids``) after the facts are reduced.
    ``keys`` are grouping columns counted separately (such as the tool).

    A fact counts from the month ``ready`` on, where that names a column.
    ``ended`` holds events (``ts`` and some of ``ids``): an identity counts in no
    window that holds one of its events.  As windows of a group grow with their anchor,
    it joins the count in its first month and leaves it in that of its first event.
    Returns anchor, period, the keys, n and one count per flag (NULL when 0).
    """
    keys, flags = list(keys), list(flags)
    month = F.trunc(F.col(ts_col), "month")
    at_start = F.col(ts_col).cast("timestamp") == month.cast("timestamp")
    from_month = month if ready is None else F.greatest(month, F.trunc(F.col(ready), "month"))
    of_facts = [f for f in flags if static is None or f not in static.columns]
    reduced = facts.select(*keys, *ids, *[F.coalesce(F.col(f).cast("boolean"), F.lit(False)).alias(f) for f in of_facts],
                           month.alias("_month"), at_start.alias("_at_start"), from_month.alias("_from"))
    one_a_month = [*keys, *ids, "_month", "_at_start", "_from"]
    reduced = reduced.groupBy(*one_a_month).agg(*[F.bool_or(f).alias(f) for f in of_facts]) if of_facts else reduced.distinct()
    # An identity's months are brought together once; repeating them per window then moves no row.
    reduced = reduced.repartition(*keys, *ids)
    if static is not None:
        extra = [f for f in flags if f in static.columns]
        reduced = reduced.join(static.select(*ids, *extra), list(ids), "left")
        for f in extra:
            reduced = reduced.withColumn(f, F.coalesce(F.col(f).cast("boolean"), F.lit(False)))
    measures = ["n", *flags]

    firsts = in_fixed_groups(reduced, "_month", "_at_start", open_start).groupBy(
        "period", "_gs", *keys, *ids).agg(
        F.min("_from").alias("n"), *[F.min(F.when(F.col(f), F.col("_from"))).alias(f) for f in flags])
    end = F.lit(None).cast("date")
    if ended is not None:
        by = [c for c in ended.columns if c != "ts"]
        events = once_a_month(ended, "ts", ended.columns).withColumn("_month", F.trunc("ts", "month")).withColumn(
            "_at_start", F.col("ts") == F.col("_month").cast("timestamp"))
        ends = in_fixed_groups(events, "_month", "_at_start", open_start).groupBy("period", "_gs", *by).agg(
            F.min("_month").alias("_end"))
        firsts, end = firsts.join(ends, ["period", "_gs", *by], "left"), F.col("_end")
    changes = firsts.select("period", "_gs", *keys, end.alias("_end"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("_m")) for m in measures])).alias("_x")).select(
        "period", "_gs", *keys, "_end", "_x.*").where(
        F.col("_m").isNotNull() & (F.col("_end").isNull() | (F.col("_m") < F.col("_end"))))
    changes = changes.select("period", "_gs", *keys, "measure", F.explode(F.array(
        F.struct("_m", F.lit(1).alias("k")), F.struct(F.col("_end").alias("_m"), F.lit(-1).alias("k")))).alias("_x"))
    per_month = changes.select("period", "_gs", *keys, "measure", "_x.*").where("_m IS NOT NULL").groupBy(
        "period", "_gs", *keys, "_m", "measure").agg(F.sum("k").alias("k"))
    fixed = windows_from(per_month, windows).groupBy("anchor", "period", *keys).pivot("measure", measures).agg(
        F.sum("k"))

    rolling_windows = windows.where(F.col("period").isin(*ROLLING_PERIODS))
    stamp = F.col("_month").cast("timestamp")
    rolling_rows = windowed_distinct(
        reduced.withColumn("_ts", F.when(F.col("_at_start"), stamp).otherwise(stamp + F.expr("INTERVAL 1 SECOND"))),
        rolling_windows, "_ts", keys + list(ids) + ([] if ready is None else ["_from"]), flags, open_start)
    if ready is not None:
        rolling_rows = rolling_rows.where(F.col("_from") <= F.col("anchor")).groupBy(
            "anchor", "period", *keys, *ids).agg(F.count(F.lit(1)).alias("_facts"), *[F.max(f).alias(f) for f in flags])
    if ended is not None:
        rolling_rows = rolling_rows.join(windowed_distinct(ended, rolling_windows, "ts", by, open_start=open_start),
                                         ["anchor", "period", *by], "left_anti")
    rolling = rolling_rows.groupBy("anchor", "period", *keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f).cast("long")).alias(f) for f in flags])
    cols = ["anchor", "period", *keys, *[F.col(m).cast("long").alias(m) for m in measures]]
    return fixed.select(*cols).unionByName(rolling.select(*cols))
