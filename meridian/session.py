"""Session settings and working folders.

All calendar boundaries in this library (days, hours, weeks, months) are UTC, so the
session time zone is pinned to UTC whenever a table is read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session should carry for these jobs: adaptive execution re-plans
# joins and partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "meridian",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


def ensure_settings(spark: SparkSession) -> None:
    """Pin what results depend on: dates and hours are computed in UTC, and a JSON object that repeats a
    key is an object, with the key's last value."""
    for key, value in {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. When it is unset on a local session, a fresh
    folder is made and registered; a cluster session without it is an error, because
    executors cannot share a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="meridian-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` under the shared folder. Spark makes
    the folder when it first writes there, on whatever file system the path names."""
    return f"{shared_dir(spark)}/meridian/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back. What follows then starts from
    files that every executor can read, is not computed again, and has a known size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
