"""Session settings the jobs rely on.

Jobs that cut lineage or stage output write under the shared folder the cluster names
in ``spark.checkpoint.dir``; it is read from the session and never replaced by a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; ``RuntimeError`` when none is configured."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``spark.checkpoint.dir`` the context's checkpoint folder and returns it."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/mobiflow-runs/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written under the checkpoint folder and read back, for use in loops.

    Their size is then that of their files. A checkpoint would keep the planner's estimate, which every
    join multiplies, so in a loop it becomes a number long enough to fill the driver's memory.
    """
    place = run_dir(df.sparkSession, "settled")
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
