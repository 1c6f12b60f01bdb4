"""CSV files of networks: one file per slice, with fixed names.

Spark writes a slice per partition directory; the files are then moved to their flat
names. Every run stages into a fresh folder inside the output folder, so readers never
see a half-written slice: each final file appears by one rename, replacing the file of
an earlier run of the same slice. Slices that are expected but hold no rows (a band
without moves) get a header-only file. The staging folder, made by this run, is
removed at the end.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions import names
from mobiflow.functions.bands import Band, usable_bands

log = logging.getLogger(__name__)

_FILE = "__file"


class _Fs:
    """Hadoop FileSystem calls of the driver (metadata only: list, mkdir, rename)."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.gw = spark.sparkContext._gateway
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = self.jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root.getFileSystem(self.conf)

    def path(self, text: str):
        return self.jvm.org.apache.hadoop.fs.Path(text)

    def mkdirs(self, p) -> None:
        self.fs.mkdirs(p)

    def list_dirs(self, p) -> list:
        return [s.getPath() for s in self.fs.listStatus(p) if s.isDirectory()]

    def list_files(self, p) -> list:
        return [s.getPath() for s in self.fs.listStatus(p) if s.isFile()]

    def write_text(self, p, text: str) -> None:
        stream = self.fs.create(p, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def replace(self, src, dst) -> None:
        fc = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), self.conf)
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        opts = self.gw.new_array(rename, 1)
        opts[0] = rename.OVERWRITE
        fc.rename(src, dst, opts)

    def remove_own(self, p) -> None:
        self.fs.delete(p, True)


def write_slices(df: DataFrame, file_name: Column, columns: Sequence[str], out: str,
                 expected: Sequence[str]) -> list[str]:
    """Writes one CSV per distinct ``file_name`` into ``out``; returns the names written.

    ``expected`` lists every file the run must produce; those without rows become
    header-only files. Rows are routed by file name so each slice is written by one task.
    """
    spark = df.sparkSession
    fs = _Fs(spark, out)
    fs.mkdirs(fs.root)
    staging = f"{out.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (df.select(*columns, file_name.alias(_FILE))
       .repartition(_FILE)
       .write.mode("errorifexists").partitionBy(_FILE)
       .option("header", True).csv(staging))
    stage = fs.path(staging)
    produced: dict[str, object] = {}
    for d in fs.list_dirs(stage):
        key, _, value = d.getName().partition("=")
        if key != _FILE:
            continue
        parts = [f for f in fs.list_files(d) if f.getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"slice {unquote(value)!r} was written as {len(parts)} files")
        produced[unquote(value)] = parts[0]
    header = ",".join(columns) + "\n"
    for name in expected:
        if name not in produced:
            p = fs.path(f"{staging}/{name}")
            fs.write_text(p, header)
            produced[name] = p
    for name, src in produced.items():
        fs.replace(src, fs.path(f"{out.rstrip('/')}/{name}"))
    fs.remove_own(stage)
    log.info("wrote %d network files to %s", len(produced), out)
    return sorted(produced)


def _dates_with_devices(totals: DataFrame) -> list[dt.date]:
    """Dates with at least one device (one row per day of the run)."""
    return sorted(r["date"] for r in totals.where(F.col("devices") > 0).select("date").collect())


def write_band_flow_files(flows: DataFrame, totals: DataFrame, bands: Sequence[Band], out: str,
                          base: str, prefix: str | None = None) -> list[str]:
    """One ``[prefix_]<base>_<YYYY_MM_DD>_<Band>.csv`` per date with devices and band."""
    usable = usable_bands(bands)
    expected = [names.band_flow_file(base, d, b.name, prefix)
                for d in _dates_with_devices(totals) for b in usable]
    name = names.band_flow_file_col(base, F.col("date"), F.col("band"), F.lit(prefix).cast("string"))
    return write_slices(flows, name, ["source", "target", "w"], out, expected)


def write_window_flow_files(flows: DataFrame, totals: DataFrame, window: str, out: str,
                            prefix: str | None = None) -> list[str]:
    """One ``[prefix_]od_cvegeo_<YYYY_MM_DD>_<HH_MM_HH_MM>.csv`` per date with devices."""
    expected = [names.window_flow_file(d, window, prefix) for d in _dates_with_devices(totals)]
    name = names.window_flow_file_col(F.col("date"), F.lit(window), F.lit(prefix).cast("string"))
    return write_slices(flows, name, ["source", "target", "w"], out, expected)


def write_endpoint_files(network: DataFrame, dates: Sequence[dt.date], bands: Sequence[Band],
                         out: str) -> list[str]:
    """One ``red_municipal_<band>_<YYYY_MM_DD>.csv`` per processed date and band."""
    expected = [names.endpoint_file(b.name, d) for d in dates for b in usable_bands(bands)]
    name = names.endpoint_file_col(F.col("band"), F.col("date"))
    return write_slices(network, name, ["source", "target", "peso"], out, expected)


RUN_REPORT = "_run_report.csv"


def write_run_report(report: DataFrame, out: str) -> str:
    """Writes a job's run report as ``_run_report.csv`` beside its network files.

    The leading underscore keeps the report out of readers of the network files.
    """
    write_slices(report, F.lit(RUN_REPORT), report.columns, out, [])
    return RUN_REPORT


def read_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every CSV file of a network folder, read by Spark."""
    raw = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*.csv")
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def describe_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, data_rows, header)`` of the files of a network folder."""
    files = read_network_files(spark, folder)
    first = F.min_by(F.col("line"), F.col("__pos"))
    return (files.withColumn("__pos", F.monotonically_increasing_id())
            .groupBy("file_name")
            .agg((F.count(F.lit(1)) - 1).alias("data_rows"), first.alias("header")))
