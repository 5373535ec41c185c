"""Loading log files as they arrive: only new ones are opened, and each counts once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sitetally.plans import imports
from sitetally.sources.store import READ, Store
from sitetally.sources.tables import SourceTables

# Log lines made up for the test.
REQUEST = '2024-05-0{} 10:00:{:02d} UTC - "GET /a HTTP/1.1" 200 5 192.0.2.8 "" "Mozilla/5.0 (X11) Firefox/99" - 1 1 cookie'
LOGIN = "2024-05-01 09:02:{:02d} 17 ann 192.0.2.7 login"


def write(root, name, lines):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_each_file_is_opened_once(spark, small_dir, scratch_dir):
    root, t = f"{scratch_dir}/logs", SourceTables(spark, small_dir)
    store = Store(spark, f"{scratch_dir}/store")
    held, yearly = "data/holding/web1/access_20240501.log", "data/logs/web1/2024/access_20240501.log"
    second, auth = "data/logs/web1/2024/access_20240502.log", "data/logs/web1/2024/auth_20240501.log"

    def load():
        found = {r.source_file.lstrip("/"): (r.load, r.lines, r.kept) for r in
                 imports.load_new_log_files(t, store, root).collect()}
        assert imports.stored_hits(store).count() == sum(k for name, (*_, k) in found.items() if "access" in name)
        return found

    write(root, held, [REQUEST.format(1, s) for s in range(3)])
    assert load() == {held: (1, 3, 3)}
    write(root, yearly, [REQUEST.format(1, s) for s in range(5)] + ["no request", ""])
    write(root, auth, [LOGIN.format(s) for s in range(2)])
    want = {held: (1, 3, 0), yearly: (2, 7, 5), auth: (2, 2, 2)}
    assert load() == want and load() == want

    # A load that broke off after its rows were written, but before its files were entered as read.
    write(root, second, [REQUEST.format(2, s) for s in range(4)])
    note_read, Store.note_read = Store.note_read, lambda *_: 1 / 0
    try:
        imports.load_new_log_files(t, store, root)
    except ZeroDivisionError:
        pass
    finally:
        Store.note_read = note_read
    assert load() == want | {second: (3, 4, 4)}

    # What was read before is not opened again: it could not be.
    for name in (held, yearly, auth, second):
        write(root, name, ["changed"])
    assert load() == want | {second: (3, 4, 4)}
    assert store.ledger().where(F.col("target") == READ).count() == 4
    assert store.read("access_rejects").count() == 2
