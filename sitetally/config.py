"""Session settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Activity timestamps are wall-clock times in UTC.
SESSION_TIME_ZONE = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    Log times carry no usable zone and are read as wall-clock times, so the
    session zone must be UTC for parsed and stored timestamps to compare.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a session on one machine
    may do without: it gets a folder under the warehouse folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            return sc_dir.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        conf_dir = warehouse.rstrip("/") + "/_sitetally_checkpoints"
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *jobs: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run functions that start Spark jobs at the same time; their results in the order given.

    Small stages leave most of a cluster idle, and so does planning.  Jobs that do
    not need each other fill those gaps.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [run.result() for run in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage of a table that is read more than once: a lost executor
    then costs a reread, and each reader scans only the columns it needs.
    """
    path = fresh_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
