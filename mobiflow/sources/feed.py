"""A folder of feed tables: ``pings``, ``band_sets``, ``zone_lists``, ``run_requests``.

Each table is Parquet at ``<root>/<name>.parquet`` (a file or a partitioned directory)
or ``<root>/<name>``. :class:`Feed` is the single place jobs get their inputs from, so
a job can be pointed at another folder, or at a prepared DataFrame, without change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.bands import Band
from mobiflow.functions.clock import parse_date, partition_date
from mobiflow.sources import pings as _pings
from mobiflow.sources.params import read_band_set, require_codes, zone_list_codes, zone_list_table


# Parameter tables are tiny and change rarely: what was read from one version of their
# files is kept for the life of the process.
_BAND_SETS: dict[tuple, tuple[Band, ...]] = {}
_USABLE_LISTS: set[tuple] = set()


class Feed:
    def __init__(self, spark: SparkSession, root: str, pings: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pings = pings

    def path(self, name: str) -> str:
        candidate = f"{self.root}/{name}.parquet"
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(candidate)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return candidate if fs.exists(path) else f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # pings -------------------------------------------------------------------------
    def raw_pings(self) -> DataFrame:
        """Every stored row and column of the feed, plus ``date``."""
        if self._pings is not None:
            return self._pings
        return _pings.read_pings(self.spark, self.path("pings"))

    def pings(self, columns: Sequence[str] = _pings.PING_COLUMNS) -> DataFrame:
        """Job columns of every partition, plus ``date``."""
        return _pings.typed(self.raw_pings(), columns)

    def pings_range(self, start: str | dt.date, end: str | dt.date | None = None,
                    columns: Sequence[str] = _pings.PING_COLUMNS) -> DataFrame:
        if self._pings is not None:
            s = parse_date(start, "start")
            e = parse_date(end, "end") if end is not None else s
            return _pings.typed(self._pings.where(F.col("date").between(s, e)), columns)
        return _pings.scan_pings_range(self.spark, self.path("pings"), start, end, columns)

    def pings_day(self, day: str | dt.date, columns: Sequence[str] = _pings.PING_COLUMNS) -> DataFrame:
        return self.pings_range(day, day, columns)

    def days(self) -> list[dt.date]:
        """Dates that have a partition, from folder names where the feed is filed by day."""
        if self._pings is None and (folders := _pings.day_folders(self.spark, self.path("pings"))):
            return list(folders)
        return sorted(r["date"] for r in self.raw_pings().select("date").distinct().collect() if r["date"])

    def pings_of(self, days: Sequence[dt.date], columns: Sequence[str] = _pings.PING_COLUMNS) -> DataFrame:
        """Rows of the listed partitions; in a feed filed by day, no other day's files are opened."""
        folders = {} if self._pings is not None else _pings.day_folders(self.spark, self.path("pings"))
        if folders and days:
            raw = self.spark.read.option("basePath", self.path("pings")).parquet(*[folders[d] for d in days])
            return _pings.typed(raw.withColumn("date", partition_date()), columns)
        if not days:
            return self.pings(columns).where(F.lit(False))
        return self.pings_range(min(days), max(days), columns).where(F.col("date").isin(list(days)))

    def span(self) -> tuple[dt.date, dt.date]:
        """First and last partition date present in the feed."""
        s = _pings.span(self.raw_pings().select("date"))
        if s is None:
            raise ValueError(f"{self.root}: the feed has no rows")
        return s

    # parameters --------------------------------------------------------------------
    def _version(self, name: str) -> tuple:
        """Identity of a table's current files (path, modification time, size)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        return (self.path(name), fs.getFileStatus(path).getModificationTime(), summary.getLength(),
                summary.getFileCount())

    def band_set(self, name: str) -> tuple[Band, ...]:
        """The bands of one named set; read once per version of the band-set table."""
        key = (self._version("band_sets"), name)
        if key not in _BAND_SETS:
            _BAND_SETS[key] = read_band_set(self.table("band_sets"), name)
        return _BAND_SETS[key]

    def zone_lists(self) -> DataFrame:
        return zone_list_table(self.table("zone_lists"))

    def zone_codes(self, name: str) -> DataFrame:
        """Codes of one named list; ``ValueError`` when the list has none."""
        codes = zone_list_codes(self.table("zone_lists"), name)
        key = (self._version("zone_lists"), name)
        if key not in _USABLE_LISTS:
            require_codes(codes, f"zone list {name!r}")
            _USABLE_LISTS.add(key)
        return codes

    def run_requests(self) -> DataFrame:
        return self.table("run_requests")

