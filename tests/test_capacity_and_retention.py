"""Processor demand and account retention against plain counts over random rows."""

from __future__ import annotations

import datetime as dt
import random

from sitetally.operators.capacity import peak_processor_use
from sitetally.operators.retention import account_retention

JOBS = ("sessnum long, job long, superjob long, event string, start timestamp, walltime double, cputime double, "
        "ncpus int, venue string")


def test_processor_peaks_equal_a_look_at_every_start(spark):
    rng = random.Random(3)
    first = dt.datetime(2024, 1, 30, 12)
    rows = [(i, rng.choice([0, 1, 1, 2]), 0, rng.choice(["[waiting]", "run", "application"]),
             first + dt.timedelta(seconds=60 * rng.randrange(4000)), rng.choice([0.0, 60.0, 90.5, 7200.0, 3e6]), 0.0,
             rng.choice([0, 1, 4]), rng.choice([None, "", "east", "East"])) for i in range(400)]
    want = {}
    spans = [(r[8] or "", r[3] == "[waiting]", r[4], r[4] + dt.timedelta(seconds=r[5]), r[7])
             for r in rows if r[1] > 0 and r[5] > 0 and r[7] > 0]
    for month in (dt.datetime(2024, m, 1) for m in range(1, 6)):
        after = (month + dt.timedelta(days=31)).replace(day=1)
        for venue in {"", "east", "East"}:
            held = [s for s in spans if s[0] == venue and s[2] < after and s[3] > month]
            if not held:
                continue
            looks = {}
            for at in sorted({max(s[2], month) for s in held}):
                now = [s for s in held if s[2] <= at < s[3]]
                looks[at] = (sum(s[4] for s in now if not s[1]), sum(s[1] for s in now))
            cpus = max(c for c, _ in looks.values())
            want[venue, month.date()] = (cpus, min(a for a, v in looks.items() if v[0] == cpus) if cpus else None,
                                         max(w for _, w in looks.values()))
    got = peak_processor_use(spark.createDataFrame(rows + rows[:50], JOBS))  # repeated rows are one event
    assert {(r.venue, r.month): (r.peak_cpus, r.peak_at, r.peak_waiting) for r in got.collect()} == want


def test_jobs_in_a_row_do_not_add_up_and_waiting_jobs_use_nothing(spark):
    at = dt.datetime(2024, 5, 1, 10)
    rows = [(1, 1, 0, "run", at, 60.0, 0.0, 8, "a"), (2, 1, 0, "run", at + dt.timedelta(seconds=60), 60.0, 0.0, 8, "a"),
            (3, 1, 0, "[waiting]", at, 60.0, 0.0, 8, "b")]
    got = peak_processor_use(spark.createDataFrame(rows, JOBS)).orderBy("venue").collect()
    may = dt.date(2024, 5, 1)
    assert [tuple(r) for r in got] == [("a", may, 8, at, 0), ("b", may, 0, None, 1)]
    assert peak_processor_use(spark.createDataFrame([], JOBS)).count() == 0


def test_accounts_stay_leave_and_return(spark):
    day = lambda y, m, d=5: dt.datetime(y, m, d)
    accounts = spark.createDataFrame([("ann", day(2024, 1)), ("bob", day(2024, 1, 31)), ("cat", day(2024, 3)),
                                      ("eve", day(2023, 1)), ("new", day(2025, 1))], "username string, registerDate timestamp")
    logins = spark.createDataFrame([("ann", day(2024, 1)), ("ann", day(2024, 1, 9)), ("cat", day(2024, 2)),
                                    ("stranger", day(2024, 4))], "user string, ts timestamp")
    launches = spark.createDataFrame([("ann", day(2024, 3), 1), ("bob", day(2024, 3), 1), ("bob", day(2024, 4), 0),
                                      ("bob", day(2024, 8), 0)], "user string, datetime timestamp, success int")
    got = account_retention(accounts, logins, launches).orderBy("cohort", "months_after").collect()
    jan23, jan, mar = dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert [tuple(r) for r in got] == [
        *((jan23, n, 1, 0, 0.0) for n in (12, 13, 14, 15)),
        (jan, 0, 2, 1, 0.5), (jan, 1, 2, 0, 0.0), (jan, 2, 2, 2, 1.0), (jan, 3, 2, 0, 0.0),
        (mar, 0, 1, 0, 0.0), (mar, 1, 1, 0, 0.0)]
    assert account_retention(accounts, logins.limit(0), launches.limit(0)).count() == 0
