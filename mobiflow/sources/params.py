"""Parameter tables: zone lists and band sets.

Zone lists are analyst-uploaded lists of census-area codes (``CVEGEO``). Codes are
read as text and kept exactly as typed; only NULL, empty and all-blank entries and
repeats are removed, so a code that lost its leading zero simply matches nothing.

Band sets are small named tables of ``(band, start_time, end_time)``; a job collects
the one set it uses (a handful of rows, size-checked) and compiles it into a column
expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.bands import Band, parse_band_rows
from mobiflow.functions.zones import strip_blank


def zone_list_table(zone_lists: DataFrame) -> DataFrame:
    """``(list_name, zone)``: the distinct usable codes of every named list."""
    if "CVEGEO" not in zone_lists.columns:
        raise ValueError("a zone list needs a CVEGEO column")
    code = strip_blank(F.col("CVEGEO").cast("string"))
    return (zone_lists.select("list_name", code.alias("zone"))
            .where(F.col("zone").isNotNull())
            .distinct())


def zone_list_codes(zone_lists: DataFrame, name: str) -> DataFrame:
    """``(zone)``: the distinct usable codes of one named list."""
    return zone_list_table(zone_lists.where(F.col("list_name") == name)).select("zone")


def read_zone_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(zone)`` from a CSV file with a ``CVEGEO`` header column, read as text.

    Quoted fields of other columns may hold commas, line breaks and doubled quotes.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
    if "CVEGEO" not in raw.columns:
        raise ValueError(f"{path}: a zone list needs a CVEGEO column")
    return (raw.select(strip_blank(F.col("CVEGEO")).alias("zone"))
            .where(F.col("zone").isNotNull()).distinct())


def require_codes(codes: DataFrame, name: str = "zone list") -> DataFrame:
    """``codes`` itself, or ``ValueError`` when it holds no code."""
    if codes.limit(1).count() == 0:
        raise ValueError(f"{name} has no usable code")
    return codes


def read_band_set(band_sets: DataFrame, name: str) -> tuple[Band, ...]:
    """The bands of one named set, ordered by start (inverted bands included)."""
    rows = (band_sets.where(F.col("set_name") == name)
            .select("band", "start_time", "end_time").distinct().collect())
    if not rows:
        raise ValueError(f"band set {name!r} does not exist")
    return parse_band_rows((r["band"], r["start_time"], r["end_time"]) for r in rows)
