"""Report rows that depend on what else a window holds, against a plain count window by window."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sitetally.operators import audience, reports
from sitetally.operators.windows import reporting_windows

FIRST = dt.datetime(2023, 8, 1)


def moment(rng, months=16):
    """A time in one of the months, often a month's first instant, which opens no window."""
    month = rng.randrange(months)
    start = dt.datetime(2023 + (7 + month) // 12, (7 + month) % 12 + 1, 1)
    return start if rng.random() < 0.2 else start + dt.timedelta(seconds=rng.randrange(1, 27 * 86400))


@pytest.fixture(scope="module")
def windows(spark):
    anchors = [(dt.date(2023 + (7 + m) // 12, (7 + m) % 12 + 1, 1),) for m in range(16)]
    return reporting_windows(spark.createDataFrame(anchors, "anchor date")).cache()


def spans(windows):
    return {(r.anchor, r.period): (dt.datetime.combine(r.start, dt.time()), dt.datetime.combine(r.stop, dt.time()))
            for r in windows.collect()}


def inside(t, span):
    return span[0] < t < span[1]


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up visits and logins of a few addresses, so that most are guests in some windows only."""
    rng = random.Random(11)
    rows = []
    for _ in range(500):
        start = moment(rng)
        flags = {f: rng.random() < 0.3 for f in audience.ADDRESS_FLAGS}
        download = start + dt.timedelta(days=rng.choice([0, 0, 40])) if rng.random() < 0.6 else None
        rows.append(dict(ip=rng.choice(["127.0.0.1", *(f"192.0.2.{i}" for i in range(25))]), host=rng.choice("ab"),
                         start=start, duration=rng.choice([10, 899, 900, 5000]), jobs=rng.choice([0, 0, 0, 2]),
                         _class=rng.choice([None, 0, 1, 2, 5]), first_download=download) | flags)
    logins = [(rng.choice(["127.0.0.1", *(f"192.0.2.{i}" for i in range(40))]), f"u{rng.randrange(12)}", moment(rng))
              for _ in range(40)]
    schema = ("ip string, host string, start timestamp, duration long, jobs long, _class int, first_download timestamp, "
              + ", ".join(f"{f} boolean" for f in audience.ADDRESS_FLAGS))
    return (rows, spark.createDataFrame([tuple(r.values()) for r in rows], schema).cache(),
            logins, spark.createDataFrame(logins, "ip string, user string, ts timestamp").cache())


def plain_cells(rows, ids, span, later):
    """The eleven columns for (visit, identity) pairs; 7-11 count a download inside the window only."""
    held = [r for r in rows if inside(r["start"], span)]
    late = [r for r in held if not later or r["first_download"] < span[1]]
    cells = {1: {i for r in held for i in ids(r)}, 7: {(r["_class"], i) for r in late for i in ids(r)
                                                       if r["_class"] not in (None, 0, 4)}}
    for f in audience.ADDRESS_FLAGS:
        k = int(f[1:])
        cells[k] = {i for r in (held if k <= 6 else late) if r[f] for i in ids(r)}
    return {k: len(v) for k, v in cells.items()}


def plain_guests(rows, logins, span, later):
    known = {ip for ip, _, t in logins if inside(t, span)} | {"127.0.0.1"}
    return plain_cells([r for r in rows if r["ip"] not in known], lambda r: [(r["ip"], r["host"])], span, later)


def plain_linked(rows, logins, span, later):
    local = {u for ip, u, _ in logins if ip == "127.0.0.1"}
    users = {}
    for ip, user, _ in logins:
        users.setdefault(ip, set()).add(user)
    away = plain_cells(rows, lambda r: users.get(r["ip"], set()) - local, span, later)
    every = plain_cells(rows, lambda r: users.get(r["ip"], set()), span, later)
    return {k: away[k] + len(local) if k <= 6 else every[k] for k in away}


def cells_of(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.anchor, r.period), {})[r.colid] = r.value
    return out


def test_guests_are_counted_window_by_window(visits, windows):
    rows, sessions, logins, login_rows = visits
    long = [r for r in rows if r["duration"] >= 900 and not r["jobs"]]
    short = [r for r in rows if r["duration"] < 900 and not r["jobs"] and r["first_download"]]
    assert cells_of(audience.guest_interactive_users(sessions, login_rows, windows)) == {
        w: plain_guests(long, logins, span, False) for w, span in spans(windows).items()}
    assert cells_of(audience.guest_download_users(sessions, login_rows, windows)) == {
        w: plain_guests(short, logins, span, True) for w, span in spans(windows).items()}


def test_registered_users_join_the_guests_through_their_addresses(visits, windows):
    rows, sessions, logins, login_rows = visits
    long = [r for r in rows if r["duration"] >= 900 and not r["jobs"]]
    free = [r for r in rows if not r["jobs"] and r["first_download"]]
    short = [r for r in free if r["duration"] < 900]
    interactive, download = {}, {}
    for w, span in spans(windows).items():
        guests, linked = plain_guests(long, logins, span, False), plain_linked(long, logins, span, False)
        interactive[w] = {k: linked[k] + (guests[k] if k <= 6 else 0) for k in linked}
        guests, linked = plain_guests(short, logins, span, True), plain_linked(free, logins, span, True)
        download[w] = {k: linked[k] + guests[k] for k in linked}
    assert cells_of(audience.interactive_users(sessions, login_rows, windows)) == interactive
    assert cells_of(audience.download_users(sessions, login_rows, windows)) == download


@pytest.fixture(scope="module")
def work(spark):
    """Made-up launches and tool sessions; some CPU times are unknown and negative, so totals can fall again."""
    rng = random.Random(12)
    launches = [(f"u{rng.randrange(9)}", moment(rng), rng.choice([1, 1, 1, 0])) for _ in range(300)] + [
        ("", moment(rng), 1), (None, moment(rng), 1)]
    sessions = [(rng.choice(["gridstat", "hctest1", *(f"u{i}" for i in range(9))]), moment(rng),
                 rng.choice([-1.0, -400.0, 0.0, 90.0, 250.0, 599.0])) for _ in range(300)]
    return (launches, spark.createDataFrame(launches, "user string, datetime timestamp, success int").cache(),
            sessions, spark.createDataFrame(sessions, "username string, start timestamp, cputime double").cache())


def rows_of(df):
    return {(r.anchor, r.period, r.rowid): r.value for r in df.collect()}


def test_heavy_users_and_tenure(work, windows):
    launches, launch_rows, sessions, session_rows = work
    first = {}
    for user, t, ok in launches:
        if ok and user:
            first[user] = min(first.get(user, t), t)
    heavy, tenure = {}, {}
    for w, span in spans(windows).items():
        made, cpu = {}, {}
        for user, t, ok in launches:
            if ok and inside(t, span):
                made.setdefault(user, []).append(t)
        for user, t, seconds in sessions:
            if inside(t, span) and not user.startswith(("gridstat", "hctest")):
                cpu[user] = cpu.get(user, 0) + seconds
        named = {u: ts for u, ts in made.items() if u}
        if not named:
            continue
        heavy[*w, 6] = sum(v >= 600 for v in cpu.values())
        heavy[*w, 9] = sum(len(ts) >= 10 for ts in made.values())
        days = {u: (max(ts).date() - first[u].date()).days for u, ts in named.items()}
        total = sum(days[u] for u, ts in named.items() if len(ts) > 1)
        tenure[*w, 8] = int(total * 86400 / len(named) + 0.5)
        tenure[*w, 10] = sum(d >= 90 for d in days.values())
    assert rows_of(reports.heavy_users(session_rows, launch_rows, windows)) == heavy
    assert rows_of(reports.user_tenure(launch_rows, windows)) == tenure
