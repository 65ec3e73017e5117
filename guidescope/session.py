"""Spark session helpers shared by the jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and the session time zone is pinned.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session with the library's defaults, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("guidescope")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "16g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate result.

    The rows are written once as Parquet to the shared checkpoint folder (see
    ``workspace``) and read back: a lost executor then costs a re-read of the
    written files, not a rerun of the upstream plan, and adaptive execution
    plans the next stages from the real sizes.
    """
    path = workspace(df.sparkSession, "guidescope")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder named after ``name`` under the cluster's shared checkpoint folder.

    Jobs that write intermediate tables or stream state put them here, so
    every executor and a restarted driver see the same files.  A local session
    without a checkpoint folder gets one in the machine's temporary folder; a
    cluster session without one is an error, since a machine-local folder is
    not shared.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="guidescope-"))
        folder = checkpoint_dir(spark)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
