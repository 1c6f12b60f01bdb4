"""The ping feed.

The feed is Parquet filed by arrival day: either a directory tree
``<root>/year=YYYY/month=MM/day=DD/`` (partition discovery adds the three columns) or
files that carry ``year``, ``month`` and ``day`` as ordinary columns. Either way every
scan adds ``date``, the partition date, and keeps only the columns the jobs use.

Day filters are written on ``year``, ``month`` and ``day`` themselves, so on a
partitioned tree they prune directories and on flat files they are pushed into the
Parquet reader as row-group filters. A day that has no partition contributes no rows;
it is reported by :func:`missing_days` rather than failing the scan.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.clock import date_range, parse_date, partition_date

log = logging.getLogger(__name__)

# Columns the jobs read, as stored, plus the partition date.
PING_COLUMNS = ("caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo")


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows of the feed, every column, plus ``date``."""
    df = spark.read.parquet(path)
    return df.withColumn("date", partition_date())


def typed(df: DataFrame, columns: Sequence[str] = PING_COLUMNS) -> DataFrame:
    """The job columns with their job types; codes stored as digit strings become integers."""
    casts = {
        "caid": "string",
        "utc_timestamp": "bigint",
        "cve_ent": "int",
        "cve_mun": "int",
        "cvegeo": "string",
    }
    out = [F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c) for c in columns]
    return df.select(*out, "date")


def _lex_bound(day: dt.date, upper: bool) -> Column:
    """``(year, month, day) >= day`` (or ``<=``) as a conjunction Parquet can evaluate."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    if upper:
        return (y < day.year) | ((y == day.year) & ((m < day.month) | ((m == day.month) & (d <= day.day))))
    return (y > day.year) | ((y == day.year) & ((m > day.month) | ((m == day.month) & (d >= day.day))))


def partition_filter(start: dt.date, end: dt.date) -> Column:
    """Rows of the partitions from ``start`` to ``end`` inclusive."""
    if start == end:
        return (F.col("year") == start.year) & (F.col("month") == start.month) & (F.col("day") == start.day)
    return _lex_bound(start, upper=False) & _lex_bound(end, upper=True)


def scan_pings_range(spark: SparkSession, path: str, start: str | dt.date,
                     end: str | dt.date | None = None,
                     columns: Sequence[str] = PING_COLUMNS, on_missing: str = "skip") -> DataFrame:
    """Rows of every existing partition from ``start`` to ``end`` inclusive, days kept apart.

    ``end`` defaults to ``start``; a reversed range gives no rows. A day without a
    partition adds no rows; with ``on_missing="error"`` it raises ``ValueError`` instead.
    """
    if on_missing not in ("skip", "error"):
        raise ValueError(f"on_missing must be 'skip' or 'error', got {on_missing!r}")
    s = parse_date(start, "start")
    e = parse_date(end, "end") if end is not None else s
    raw = spark.read.parquet(path)
    if e < s:
        return typed(raw.withColumn("date", partition_date()).where(F.lit(False)), columns)
    scan = typed(raw.where(partition_filter(s, e)).withColumn("date", partition_date()), columns)
    if on_missing == "error":
        missing = report_missing(spark, scan, s, e)
        if missing:
            raise ValueError(f"no partition for {', '.join(d.isoformat() for d in missing)}")
    return scan


def scan_pings_day(spark: SparkSession, path: str, day: str | dt.date,
                   columns: Sequence[str] = PING_COLUMNS, on_missing: str = "skip") -> DataFrame:
    """Rows of one day partition only, whatever day their observation time falls on."""
    return scan_pings_range(spark, path, day, day, columns, on_missing)


def scan_pings_all(spark: SparkSession, path: str, columns: Sequence[str] = PING_COLUMNS) -> DataFrame:
    """Rows of every partition of the feed."""
    return typed(read_pings(spark, path), columns)


def day_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, generated by Spark."""
    n = max((end - start).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def present_days(pings: DataFrame) -> DataFrame:
    """Partition dates that hold at least one row, with their row counts."""
    return pings.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def day_folders(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """Folder of every day of a feed filed as ``year=/month=/day=``, by date; empty for flat files.

    Only folder names are listed, so a day whose files can't be read is found as well.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/year=*/month=*/day=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        parts = [p.getName().partition("=")[2] for p in (folder.getParent().getParent(), folder.getParent(), folder)]
        if status.isDirectory() and all(part.isdigit() for part in parts):
            folders[dt.date(*map(int, parts))] = folder.toString()
    return dict(sorted(folders.items()))


def missing_days(spark: SparkSession, pings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dates of the range whose partition holds no row."""
    return day_calendar(spark, start, end).join(pings.select("date").distinct(), "date", "left_anti")


def report_missing(spark: SparkSession, pings: DataFrame, start: dt.date, end: dt.date) -> list[dt.date]:
    """Log and return the missing dates of a range (one row per day of the range at most)."""
    missing = sorted(r["date"] for r in missing_days(spark, pings, start, end).collect())
    for d in missing:
        log.warning("no partition for %s; the day is skipped", d.isoformat())
    return missing


def span(pings: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last partition date of the feed, from the partition columns only."""
    row = pings.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


__all__ = [
    "PING_COLUMNS",
    "date_range",
    "day_calendar",
    "day_folders",
    "missing_days",
    "partition_filter",
    "present_days",
    "read_pings",
    "report_missing",
    "scan_pings_all",
    "scan_pings_day",
    "scan_pings_range",
    "span",
    "typed",
]


def days_filter(days: Sequence[dt.date]) -> Column:
    """Rows of the listed partitions only, as equalities on the partition columns."""
    cond = F.lit(False)
    for d in sorted(set(days)):
        cond = cond | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return cond
