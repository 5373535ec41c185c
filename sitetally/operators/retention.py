"""How long accounts stay active after they are registered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_retention(accounts: DataFrame, logins: DataFrame, launches: DataFrame) -> DataFrame:
    """Per month of registration and later month: accounts, those active in that month, and their share.

    A login or a successful launch makes a user name active for the month.  Months
    reach from the first to the last one with any activity; those without any
    in between are listed with zero.
    """
    active = logins.select("user", F.trunc("ts", "month").alias("month")).unionByName(
        launches.where(F.col("success") == 1).select("user", F.trunc("datetime", "month").alias("month"))).where(
        F.col("month").isNotNull()).distinct()
    cohorts = accounts.select("username", F.trunc("registerDate", "month").alias("cohort"))
    seen = cohorts.join(active, (F.col("username") == F.col("user")) & (F.col("month") >= F.col("cohort"))).groupBy(
        "cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    first, last = (active.agg(f("month")).scalar() for f in (F.min, F.max))
    months = F.when(F.col("cohort") <= F.col("_last"), F.sequence(
        F.greatest("cohort", "_first"), F.col("_last"), F.expr("interval 1 month")))
    grid = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts")).withColumns(
        {"_first": first, "_last": last}).select("cohort", "accounts", F.explode(months).alias("month"))
    return grid.join(seen, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"), "accounts",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("accounts")).alias("share"))
