"""Column expressions that turn raw log lines into typed fields.

Each layout is matched by one anchored regular expression.  A matching line
is rewritten in a single regex pass into its captured fields joined by a
separator character and then split, so the regex runs once per line and
layout rather than once per extracted field.  Field patterns are bounded
(``\\S+``, quoted runs without quotes) so a long or truncated line cannot
cause heavy backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator placed between captured fields and a marker for a matched line.
_SEP = "\u0001"
_HIT = "\u0002"

_DATE = r"(\d{4}-\d{2}-\d{2})"
_HOUR_MIN_SEC = r"(\d{1,2}):(\d{2}:\d{2})"
_IPV4 = r"(\d{1,3}(?:\.\d{1,3}){3})"
_QUOTED = r'"([^"]*)"'
_REQUEST = r'"([^"]+)"'
_F = r"\S+"
_S = r"\s+"

# Access log, 23 fields: date time zone pid user "request" status bytes ip
# "referrer" "agent" tls timing timing uid + eight CMS fields.
ACCESS_23 = ("^" + _DATE + _S + _HOUR_MIN_SEC + _S + _F + _S + _F + _S + r"(\S+)"
             + _S + _REQUEST + _S + r"(\d+)" + _S + r"(\d+)" + _S + _IPV4 + _S
             + _QUOTED + _S + _QUOTED + _S + _F + _S + _F + _S + _F + _S
             + r"(\S+)" + r"(?:\s+\S+){8}" + r"\s*$")

# Access log, 14 fields: date time zone user "request" status bytes ip
# "referrer" "agent" tls timing timing cookie.
ACCESS_14 = ("^" + _DATE + _S + _HOUR_MIN_SEC + _S + _F + _S + r"(\S+)" + _S
             + _REQUEST + _S + r"(\d+)" + _S + r"(\d+)" + _S + _IPV4 + _S
             + _QUOTED + _S + _QUOTED + _S + _F + _S + _F + _S + _F + _S + _F
             + r"\s*$")

_ACCESS_23_OUT = _SEP.join([_HIT, *[f"${i}" for i in range(1, 13)]])
# The 14-field layout has no uid; "-" stands in and later reads as 0.
_ACCESS_14_OUT = _SEP.join([_HIT, *[f"${i}" for i in range(1, 12)], "-"])

# Auth log: "date time uid [user] ip action" and "date time user ip action".
AUTH_WITH_UID = (r"^(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2})\s+(\d+)\s+(\[.+\])\s+"
                 r"([.\d]+)\s+(\w+)$")
AUTH_NO_UID = r"^(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2})\s+(.+)\s+([.\d]+)\s+(\w+)$"
_AUTH_WITH_UID_OUT = _SEP.join([_HIT, *[f"${i}" for i in range(1, 7)]])
_AUTH_NO_UID_OUT = _SEP.join([_HIT, "$1", "$2", "0", "$3", "$4", "$5"])

_DOTTED_IPV4 = r"^\d{1,3}(\.\d{1,3}){3}$"


def _rewrite(line: Column, pattern: str, replacement: str) -> Column:
    return F.split(F.regexp_replace(line, F.lit(pattern), F.lit(replacement)), _SEP)


def _matched(parts: Column) -> Column:
    return F.coalesce(F.try_element_at(parts, F.lit(1)) == _HIT, F.lit(False))


def _strip_marker(parts: Column) -> Column:
    return F.slice(parts, 2, 1 << 30)


def with_fields(df: DataFrame, line_col: str, layouts: list[tuple[str, str]],
                out: str = "_f") -> DataFrame:
    """Add ``out``: the captured fields of the first matching layout, else NULL.

    Each regex pass sits behind a one-element ``explode``.  Filters on the
    parsed fields cannot be pushed below a generator, so the optimizer never
    copies the regex into pushed-down predicates: every line is matched once
    per layout tried, and the second layout only runs for lines the first
    rejects.
    """
    cols = [c for c in df.columns]
    (p1, r1), (p2, r2) = layouts
    first = df.select(*cols, F.explode(F.array(_rewrite(F.col(line_col), p1, r1))).alias("_a"))
    second = F.when(_matched(F.col("_a")), F.col("_a")).otherwise(
        _rewrite(F.col(line_col), p2, r2))
    both = first.select(*cols, F.explode(F.array(second)).alias("_b"))
    return both.select(*cols, F.when(_matched(F.col("_b")), _strip_marker(F.col("_b")))
                       .alias(out))


def access_fields(df: DataFrame, line_col: str = "line", out: str = "_f") -> DataFrame:
    """Add the captured access-log fields, trying the 23-field layout first.

    Elements: date, hour, min:sec, user, request, status, bytes, ip,
    referrer, agent, uid (or "-").
    """
    return with_fields(df, line_col, [(ACCESS_23, _ACCESS_23_OUT), (ACCESS_14, _ACCESS_14_OUT)], out)


def auth_fields(df: DataFrame, line_col: str = "line", out: str = "_f") -> DataFrame:
    """Add the captured auth-log fields: date, time, uid, user, ip, action."""
    return with_fields(df, line_col, [(AUTH_WITH_UID, _AUTH_WITH_UID_OUT),
                                      (AUTH_NO_UID, _AUTH_NO_UID_OUT)], out)


def wall_clock(date: Column, hour: Column, min_sec: Column) -> Column:
    """Timestamp from a date, a one- or two-digit hour and mm:ss; NULL if invalid."""
    # A cast reads this layout several times faster than a pattern.  It also takes a year 0, which no calendar has.
    text = F.concat(date, F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":"), min_sec)
    return F.when(~date.startswith("0000"), text.try_cast("timestamp"))


def collapse_slashes(url: Column) -> Column:
    """Collapse runs of '/' to one, query string included."""
    return F.when(url.contains("//"), F.regexp_replace(url, "/{2,}", "/")).otherwise(url)


def is_dotted_ipv4(ip: Column) -> Column:
    return F.coalesce(ip.rlike(_DOTTED_IPV4), F.lit(False))


def ipv4_to_long(ip: Column) -> Column:
    """IPv4 text to its 32-bit number; NULL when not dotted IPv4 or out of range."""
    parts = F.split(ip, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("long") for i in range(1, 5)]
    valid = is_dotted_ipv4(ip)
    for o in octets:
        valid = valid & (o <= 255)
    number = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
              + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(valid, number)
