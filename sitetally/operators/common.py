"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def list_column(df: DataFrame, value: Column) -> Column:
    """A reference list as one array value, computed once as a scalar subquery.

    For lists that people keep by hand (exclusion rules) or that the calendar
    bounds (reporting windows), whose size does not follow the data.  The value
    is shipped with the tasks, so per-row tests against the list stay inside
    generated code without a join.
    """
    return df.agg(F.collect_list(value).alias("_list")).scalar()


def definitely(cond: Column) -> Column:
    """Treat NULL as false."""
    return F.coalesce(cond, F.lit(False))
