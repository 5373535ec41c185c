"""Upserting lookup answers into the stored IP cache."""

from __future__ import annotations

import datetime as dt

from sitetally.plans.usage import update_geo_cache
from sitetally.sources.store import Store

SCHEMA = ("ip string, ip_num long, host string, country_short string, country_long string, "
          "region string, city string, latitude double, longitude double, "
          "lookup_datetime timestamp")


def _row(ip, country, day):
    return (ip, 0, "h", country, country, "r", "c", 0.0, 0.0, dt.datetime(2025, 1, day))


def test_newest_answer_wins_and_no_country_answers_are_ignored(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    store.replace("ip_cache", spark.createDataFrame(
        [_row("10.0.0.1", "US", 1), _row("10.0.0.2", "DE", 5), _row("10.0.0.3", "JP", 9)], SCHEMA))
    answers = spark.createDataFrame([
        _row("10.0.0.1", "FR", 2),   # newer: replaces
        _row("10.0.0.2", "NL", 5),   # same time: the new answer wins
        _row("10.0.0.3", "-", 20),   # no country: ignored
        _row("10.0.0.4", "-", 3),    # no country: not added
        _row("10.0.0.5", "CA", 4),   # new address: added
    ], SCHEMA)
    got = {r.ip: r.country_short for r in update_geo_cache(store, answers).collect()}
    assert got == {"10.0.0.1": "FR", "10.0.0.2": "NL", "10.0.0.3": "JP", "10.0.0.5": "CA"}
    current = {r.ip: r.country_short for r in store.current("ip_cache").collect()}
    assert current == got
