"""A store of network slices that is only ever appended to.

Every write adds a new *version*: ``<store>/version=<id>/date=<d>/`` holding the rows of
the dates it carries plus one marker row per date (all network columns NULL), so a
recomputed date whose network became empty is still recorded. A version becomes
visible only once Spark has committed it (its ``_SUCCESS`` file exists). Readers take,
for every date, the rows of the newest visible version that carries the date; older
versions are never read again and nothing is deleted, so readers never see a
half-written slice and a date is always replaced whole.

A resumable job appends the dates it has finished to a small log beside the data; a
restart skips logged dates and redoes the rest, and since rewriting a date supersedes
it whole, a date written before a stop but not logged is never duplicated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "__marker"
VERSION = "version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _new_version(spark: SparkSession, store: str) -> str:
    """One more than the store's highest version number, then a random suffix."""
    fs, root = _fs(spark, store)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    numbers = [int(n.removeprefix(f"{VERSION}=").split("-")[0]) for n in names if n.startswith(f"{VERSION}=")]
    return f"{max(numbers, default=0) + 1:015d}-{uuid.uuid4().hex[:8]}"


def write_dates(flows: DataFrame, dates: Sequence[dt.date], store: str, tasks: int | None = None) -> str | None:
    """Records ``flows`` as the new content of ``dates`` in the store; returns the version.

    ``tasks`` is for few dates with many rows: so many tasks share the rows of every date.
    """
    if not dates:
        return None
    spark = flows.sparkSession
    data_cols = [c for c in flows.columns if c != "date"]
    markers = spark.createDataFrame([(d,) for d in sorted(set(dates))], "date date")
    for c in data_cols:
        markers = markers.withColumn(c, F.lit(None).cast(dict(flows.dtypes)[c]))
    rows = (flows.where(F.col("date").isin(list(dates))).withColumn(MARKER, F.lit(False))
            .unionByName(markers.withColumn(MARKER, F.lit(True))))
    version = _new_version(spark, store)
    # Gathers the rows of a date in few files, yet splits a date that is too large for one task.
    dealt = rows.repartition(tasks, *data_cols) if tasks else rows.hint("rebalance", "date")
    dealt.write.mode("errorifexists").partitionBy("date").parquet(
        f"{store.rstrip('/')}/{VERSION}={version}")
    return version


def committed_versions(spark: SparkSession, store: str) -> list[str]:
    """Paths of the store's committed versions, oldest first."""
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION}="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(status.getPath().toString())
    return sorted(out)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """For every date, the rows of its newest committed version, markers removed."""
    versions = committed_versions(spark, store)
    if not versions:
        raise ValueError(f"{store}: the store holds no committed version")
    rows = spark.read.option("basePath", store.rstrip("/")).parquet(*versions)
    # One row per date: bounded by the number of days the store covers.
    newest = (rows.where(F.col(MARKER)).groupBy("date")
              .agg(F.max(VERSION).alias("__newest")))
    return (rows.join(F.broadcast(newest), "date")
            .where((F.col(VERSION) == F.col("__newest")) & ~F.col(MARKER))
            .drop(MARKER, VERSION, "__newest"))


def mark_done(spark: SparkSession, log_dir: str, dates: Sequence[dt.date]) -> None:
    """Appends ``dates`` to the store's log of finished dates."""
    spark.createDataFrame([(d,) for d in sorted(set(dates))], "date date") \
        .coalesce(1).write.mode("append").parquet(log_dir)


def done_dates(spark: SparkSession, log_dir: str) -> set[dt.date]:
    """Dates a previous run finished (one row per day of the run at most)."""
    fs, path = _fs(spark, log_dir)
    if not fs.exists(path):
        return set()
    return {r["date"] for r in spark.read.parquet(log_dir).distinct().collect()}
