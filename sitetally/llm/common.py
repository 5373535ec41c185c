"""Helpers the corpus operators share: written intermediate tables and row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.config import stored

__all__ = ["free_name", "read_table", "row_key", "stored"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(df: DataFrame) -> Column:
    """64-bit hash over every column; equal for rows that are equal in full."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
