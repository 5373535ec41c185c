"""Audience breakdowns and the user report (rows 1-4, 6-8).

Every user-report cell is a distinct count per (anchor, period) and one of
eleven breakdown columns:

  1 total, 2 residence known, 3 US, 4 Asia, 5 Europe, 6 other residence,
  7 organisation known, 8 education, 9 industry, 10 government, 11 other.

Account rows classify a profile's residence and org type; address rows
classify a session's country and the domain class of its domain.  Counts
are computed from per-identity bucket flags (OR-ed within a window and
summed), so one pass handles all eleven columns without an eleven-way
expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.operators.windows import windowed_distinct_counts, with_keys

COLIDS = list(range(1, 12))
# Org types counted as education (column 8).
EDUCATION_ORGTYPES = ["university", "universityundergraduate", "universitygraduate",
                      "universityfaculty", "universitystaff", "precollege",
                      "precollegestudent", "precollegefacultystaff", "educational"]
# Domain classes: 1 education, 2 industry, 3 government, 6 other; 0 and 4 are
# not organisations and 5 (search engines) counts only as organisation known.
CLASS_COLUMNS = {1: 8, 2: 9, 3: 10, 6: 11}
NOT_ORG_CLASSES = [0, 4]
LOOPBACK = "127.0.0.1"

RESIDENCE_FLAGS = ["c2", "c3", "c4", "c5", "c6"]
ORG_FLAGS = ["c7", "c8", "c9", "c10", "c11"]
FLAGS = RESIDENCE_FLAGS + ORG_FLAGS
ADDRESS_FLAGS = [f for f in FLAGS if f != "c7"]  # column 7 of address rows is a sum over classes


def _residence_flags(country: Column, continent: Column, known: Column) -> list[Column]:
    return [known.alias("c2"),
            (known & (country == "US")).alias("c3"),
            (known & (continent == "AS")).alias("c4"),
            (known & (continent == "EU")).alias("c5"),
            (known & continent.isNotNull() & (country != "US")
             & ~continent.isin("AS", "EU")).alias("c6")]


def _coalesce_flags(df: DataFrame) -> DataFrame:
    for f in FLAGS:
        df = df.withColumn(f, F.coalesce(F.col(f), F.lit(False)))
    return df


def account_flags(df: DataFrame, continents: DataFrame, country_col: str = "countryresident",
                  org_col: str = "orgtype") -> DataFrame:
    """Add bucket flags c2-c11 from a residence country and an org type."""
    cont = continents.groupBy(F.col("country").alias("_cc")).agg(F.min("continent").alias("continent"))
    country = F.upper(F.trim(F.col(country_col)))
    org = F.lower(F.trim(F.col(org_col)))
    with_cont = df.withColumn("_country", country).join(
        cont, F.col("_country") == F.col("_cc"), "left")
    c = F.col("_country")
    known = F.coalesce(c != "", F.lit(False))
    o = F.col("_org")
    org_known = F.coalesce(o != "", F.lit(False))
    out = with_cont.withColumn("_org", org).select(
        *df.columns,
        *_residence_flags(c, F.col("continent"), known),
        org_known.alias("c7"),
        (org_known & o.isin(*EDUCATION_ORGTYPES)).alias("c8"),
        (org_known & (o == "industry")).alias("c9"),
        (org_known & (o == "government")).alias("c10"),
        (org_known & ~o.isin(*EDUCATION_ORGTYPES, "industry", "government")).alias("c11"))
    return _coalesce_flags(out)


def address_flags(df: DataFrame, continents: DataFrame, classes: DataFrame,
                  country_col: str = "ipcountry", domain_col: str = "domain") -> DataFrame:
    """Add c2-c6 from an IP country and ``_class`` (domain class) plus c8-c11 from it.

    Column 7 of address rows is a sum over classes, so it is derived from
    ``_class`` at count time rather than flagged here.
    """
    cont = continents.groupBy(F.col("country").alias("_cc")).agg(F.min("continent").alias("continent"))
    cls = classes.select(F.col("domain").alias("_dom"), F.col("class").alias("_class")).where(
        F.col("_class").isNotNull()).distinct()
    country = F.upper(F.trim(F.col(country_col)))
    joined = (df.withColumn("_country", country)
              .join(cont, F.col("_country") == F.col("_cc"), "left")
              .withColumn("_d", F.lower(F.col(domain_col)))
              .join(cls, F.col("_d") == F.col("_dom"), "left"))
    c = F.col("_country")
    known = F.coalesce(~c.isin("", "-"), F.lit(False))
    k = F.col("_class")
    out = joined.select(
        *df.columns, "_class",
        *_residence_flags(c, F.col("continent"), known),
        F.lit(False).alias("c7"),
        *[(k == cls_id).alias(f"c{col}") for cls_id, col in CLASS_COLUMNS.items()])
    return _coalesce_flags(out)


def classify_accounts(profiles: DataFrame, continents: DataFrame) -> DataFrame:
    """(uidNumber, colid) for every breakdown column an account falls in."""
    flagged = account_flags(profiles.select("uidNumber", "countryresident", "orgtype"), continents)
    cols = [F.when(F.lit(True), F.lit(1))] + [F.when(F.col(f), F.lit(int(f[1:]))) for f in FLAGS]
    return (flagged.select("uidNumber", F.explode(F.array(*cols)).alias("colid"))
            .where(F.col("colid").isNotNull()))


# -- counting -------------------------------------------------------------------------

def _cells(counts: DataFrame, grid: DataFrame, value_cols: dict[int, Column]) -> DataFrame:
    """Unpivot per-(anchor, period) aggregates into (colid, value) over the full grid."""
    long = counts.select("anchor", "period", F.explode(F.array(*[
        F.struct(F.lit(k).alias("colid"), v.cast("long").alias("value"))
        for k, v in value_cols.items()])).alias("_c")).select("anchor", "period", "_c.*")
    full = with_keys(grid.select("anchor", "period"), "colid", COLIDS)
    return (full.join(long, ["anchor", "period", "colid"], "left")
            .withColumn("value", F.coalesce(F.col("value"), F.lit(0).cast("long")))
            .select("anchor", "period", "colid", "value"))


def account_cells_from_counts(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Cells from per-window counts (n and c2-c11) of ``windowed_distinct_counts``."""
    return _cells(counts, windows, {1: F.col("n"), **{int(f[1:]): F.col(f) for f in FLAGS}})


def address_cells(facts: DataFrame, windows: DataFrame, ids: list[str], ready: str | None = None,
                  ended: DataFrame | None = None) -> DataFrame:
    """Cells from session facts with c1-c6, c8-c11 and ``_class``, counting distinct ``ids`` per window.

    Column 7 sums the distinct identities of each class over classes other than
    0 and 4.  Columns 7-11 count a fact from the month of ``ready`` on, where given.
    All columns come from one count: a fact stands for its identity as such and for
    its identity within the class, told apart by ``_scope``.
    """
    columns = [f"c{k}" for k in COLIDS]

    def scope(name: Column, month: Column, wanted: list[str], always: bool = False) -> Column:
        return F.struct(name.alias("_scope"), month.alias("_ready"), *[
            (F.lit(always) if c == "c7" else F.col(c) if c in wanted else F.lit(False)).alias(c) for c in columns])

    start = F.trunc("start", "month")
    later = start if ready is None else F.trunc(ready, "month")
    in_class = F.when(~F.col("_class").isin(*NOT_ORG_CLASSES), scope(F.col("_class"), later, [], True))
    if ready is None:
        scopes = F.array(scope(F.lit(-1), start, columns), in_class)
    else:
        scopes = F.array(scope(F.lit(-1), start, columns[:6]), scope(F.lit(-2), later, columns[7:]), in_class)
    scoped = facts.select(*ids, "start", F.explode(F.filter(scopes, lambda x: x.isNotNull())).alias("_s")).select(
        *ids, "start", "_s.*")
    counts = windowed_distinct_counts(scoped, windows, "start", ["_scope", *ids], columns,
                                      ready=None if ready is None else "_ready", ended=ended)
    return _cells(counts, windows, {int(c[1:]): F.col(c) for c in columns})


def add_cells(*parts: DataFrame) -> DataFrame:
    """Cell-wise sum of several reports over the same grid."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("anchor", "period", "colid").agg(F.sum("value").cast("long").alias("value"))


# -- report rows --------------------------------------------------------------------------

def registered_users(logins: DataFrame, profiles: DataFrame, continents: DataFrame,
                     windows: DataFrame) -> DataFrame:
    """Row 6: distinct logged-in users per window, split by profile buckets."""
    prof = account_flags(profiles.select(F.col("username").alias("user"), "countryresident",
                                         "orgtype"), continents).groupBy("user").agg(
        *[F.bool_or(f).alias(f) for f in FLAGS])
    counts = windowed_distinct_counts(logins.select("user", "ts"), windows, "ts", ["user"],
                                      FLAGS, static=prof.select("user", *FLAGS))
    return account_cells_from_counts(counts, windows)


def simulation_users(launches: DataFrame, continents: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 2: distinct users with a successful launch, split by the launch's own details."""
    ok = launches.where((F.col("success") == 1) & (F.coalesce(F.col("user"), F.lit("")) != ""))
    flagged = account_flags(ok.select("user", "datetime", "countryresident", "orgtype"), continents)
    counts = windowed_distinct_counts(flagged, windows, "datetime", ["user"], FLAGS)
    return account_cells_from_counts(counts, windows)


def address_sessions(sessions: DataFrame, continents: DataFrame, classes: DataFrame) -> DataFrame:
    """Sessions with their address buckets.

    Their ``first_download`` is NULL for sessions without a download request.
    Since every request of a session comes at or after its start, a session
    counted in a window has a download inside that window exactly when its
    first download falls before the window's stop.
    """
    return address_flags(sessions, continents, classes)


def _not_loopback(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("ip") != LOOPBACK)


def _long_job_free(sessions: DataFrame) -> DataFrame:
    return sessions.where((F.col("duration") >= 900) & (F.col("jobs") == 0))


def _short_job_free_downloads(sessions: DataFrame) -> DataFrame:
    return sessions.where((F.col("duration") >= 0) & (F.col("duration") <= 899)
                          & (F.col("jobs") == 0) & F.col("first_download").isNotNull())


def _guest_cells(sessions: DataFrame, logins: DataFrame, windows: DataFrame, ready: str | None = None) -> DataFrame:
    """Distinct (ip, host) of the sessions, in windows without a login from that address."""
    return address_cells(_not_loopback(sessions).withColumn("c1", F.lit(True)), windows, ["ip", "host"], ready,
                         ended=logins.select("ip", "ts"))


def guest_interactive_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 7: distinct (ip, host) of guest sessions of 900 s or more with no jobs."""
    return _guest_cells(_long_job_free(sessions), logins, windows)


def guest_download_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 8: distinct (ip, host) of short job-free guest sessions with a download.

    Columns 1-6 need the session to hold a download; columns 7-11 need the
    download itself inside the window.
    """
    return _guest_cells(_short_job_free_downloads(sessions), logins, windows, ready="first_download")


def months_of_users(sessions: DataFrame, user_ips: DataFrame, ready: str | None) -> DataFrame:
    """Months in which each user's addresses have sessions: one row per user, month and domain class.

    A busy address has sessions in every month and many users.  So its months are
    paired with the users as the bits of one number per year, two for each month: its
    first instant, which windows can leave out, and the rest of it.  ``start`` becomes
    the first instant or a second later, ``ready`` the first day of its month.
    """
    month = F.trunc("start", "month")
    bit = 2 * F.month("start") - 2 + (F.col("start").cast("timestamp") > month.cast("timestamp")).cast("int")
    # months from a session's start until it is ready, nearly always none
    wait = [] if ready is None else [F.months_between(F.trunc(ready, "month"), month).cast("int").alias("_wait")]
    kinds = ["_year", "_class", *(["_wait"] if wait else [])]
    per_ip = sessions.select("ip", F.year("start").alias("_year"), "_class", *wait, *ADDRESS_FLAGS,
                             F.pow(F.lit(2), bit).cast("int").alias("_months")).groupBy(
        "ip", *kinds, *ADDRESS_FLAGS).agg(F.bit_or("_months").alias("_months"))
    per_user = per_ip.join(user_ips, "ip").groupBy("user", "_local", *kinds).agg(
        F.bit_or("_months").alias("_months"),
        *[F.bit_or(F.when(F.col(f), F.col("_months")).otherwise(0)).alias(f) for f in ADDRESS_FLAGS])
    n, zero = F.col("_bit"), F.lit(0)
    rows = per_user.withColumn("_bit", F.explode(F.sequence(zero, F.lit(23)))).where(F.getbit("_months", n) == 1)
    start = F.make_timestamp(F.col("_year"), F.floor(n / 2).cast("int") + 1, F.lit(1), zero, zero, n % 2)
    return rows.select("user", "_local", "_class", start.alias("start"), *[
        (F.getbit(f, n) == 1).alias(f) for f in ADDRESS_FLAGS], *([] if ready is None else [
            F.add_months(F.trunc(start, "month"), F.col("_wait")).alias(ready)]))


def _linked_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame, ready: str | None = None) -> DataFrame:
    """Registered users whose login addresses (at any time) match the sessions' addresses.

    Columns 1-6 follow the sessions' country buckets; 7-11 their domain class.
    Users who logged in from the server itself are registered users whose own
    address is unknown; they count in each of columns 1-6 of every window.  They
    are counted once and added, not paired with the windows.
    """
    local = logins.where(F.col("ip") == LOOPBACK).select("user").distinct()
    user_ips = logins.select("ip", "user").distinct().join(
        local.withColumn("_local", F.lit(True)), "user", "left")
    linked = months_of_users(sessions, user_ips, ready)
    away = F.col("_local").isNull()
    linked = linked.withColumns({"c1": away} | {f: away & F.col(f) for f in RESIDENCE_FLAGS})
    cells = address_cells(linked, windows, ["user"], ready)
    return cells.withColumn("value", F.col("value") + F.when(
        F.col("colid") <= 6, local.agg(F.count(F.lit(1))).scalar()).otherwise(0))


def linked_interactive_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Registered users who logged in from a long job-free session's address."""
    return _linked_users(_long_job_free(sessions), logins, windows)


def linked_download_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Registered users linked through job-free download sessions of any length."""
    free = sessions.where((F.col("jobs") == 0) & F.col("first_download").isNotNull())
    return _linked_users(free, logins, windows, ready="first_download")


def add_linked_interactive(guests: DataFrame, linked: DataFrame) -> DataFrame:
    """Row 3 from row 7 and the linked users: columns 7-11 count only the latter."""
    return add_cells(guests.where(F.col("colid") <= 6), linked.where(F.col("colid") <= 6)).unionByName(
        linked.where(F.col("colid") >= 7))


def interactive_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 3: row 7 plus registered users who logged in from a long job-free session's address.

    Columns 1-6 add those users to the interactive guests; columns 7-11 count
    only the users matched through such sessions, by domain class.
    """
    return add_linked_interactive(guest_interactive_users(sessions, logins, windows),
                                  linked_interactive_users(sessions, logins, windows))


def download_users(sessions: DataFrame, logins: DataFrame, windows: DataFrame) -> DataFrame:
    """Row 4: row 8 plus registered users linked through job-free download sessions of any length.

    Columns 7-11 need the download inside the window.
    """
    return add_cells(guest_download_users(sessions, logins, windows), linked_download_users(sessions, logins, windows))


def total_users(registered: DataFrame, guest_interactive: DataFrame,
                guest_download: DataFrame) -> DataFrame:
    """Row 1: cell-wise sum of rows 6, 7 and 8."""
    return add_cells(registered, guest_interactive, guest_download)


def audience_shares(cells: DataFrame) -> DataFrame:
    """Columns 3-6 as a percentage of column 2 and 8-11 of column 7; NULL when dividing by 0."""
    base = cells.groupBy("anchor", "period").agg(
        F.max(F.when(F.col("colid") == 2, F.col("value"))).alias("_res"),
        F.max(F.when(F.col("colid") == 7, F.col("value"))).alias("_org"))
    parts = cells.where(F.col("colid").isin(3, 4, 5, 6, 8, 9, 10, 11)).join(
        base, ["anchor", "period"], "left")
    divisor = F.when(F.col("colid") <= 6, F.col("_res")).otherwise(F.col("_org"))
    share = F.when(divisor > 0, F.lit(100.0) * F.col("value") / divisor)
    return parts.select("anchor", "period", "colid", share.cast("double").alias("share"))
