"""Row filters and labels applied to pings before or after sequencing.

Where a filter sits relative to the per-device sequencing changes the answer (a ping
removed before sequencing is skipped over, one removed after still ends a hop), so the
jobs in :mod:`mobiflow.plans` call these in a fixed order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.bands import Band, band_label, band_labels, overlapping
from mobiflow.functions.clock import local_date, second_of_day
from mobiflow.functions.zones import municipality_key

_WINDOW = re.compile(r"^([01]\d|2[0-3]):([0-5]\d)-([01]\d|2[0-3]):([0-5]\d)$")


def with_municipality(pings: DataFrame, out: str = "zone", pad_state: bool = True) -> DataFrame:
    """Adds the five-character municipality key of each ping."""
    return pings.withColumn(out, municipality_key("cve_ent", "cve_mun", pad_state))


def drop_unlocated(pings: DataFrame) -> DataFrame:
    """Keeps pings with both a state and a municipality code."""
    return pings.where(F.col("cve_ent").isNotNull() & F.col("cve_mun").isNotNull())


def assign_band(df: DataFrame, bands: Sequence[Band], tz: str = "UTC", ts: str = "utc_timestamp",
                date: str = "date", out: str = "band") -> DataFrame:
    """Labels each row with the band holding its time on its partition's date.

    Rows whose local date is not the partition date, NULL times and times in no band
    are dropped. Inverted bands are skipped. Overlapping bands repeat a row once per band.
    """
    same_day = local_date(ts, tz) == F.col(date)
    sod = second_of_day(ts, tz)
    if overlapping(bands):
        labelled = df.withColumn(out, F.explode(F.when(same_day, band_labels(sod, bands))))
        return labelled
    return df.withColumn(out, F.when(same_day, band_label(sod, bands))).where(F.col(out).isNotNull())


def parse_window(window: str) -> tuple[int, int]:
    """``HH:MM-HH:MM`` as seconds of day; the end is at ``HH:MM:00``.

    Both ends are included. A start after the end is rejected, so a window never
    spans midnight; equal ends are allowed.
    """
    m = _WINDOW.match(window or "")
    if not m:
        raise ValueError(f"time window must be HH:MM-HH:MM, got {window!r}")
    h1, m1, h2, m2 = (int(g) for g in m.groups())
    lo, hi = h1 * 3600 + m1 * 60, h2 * 3600 + m2 * 60
    if lo > hi:
        raise ValueError(f"time window {window!r} starts after it ends")
    return lo, hi


def filter_time_window(df: DataFrame, window: str, tz: str = "UTC", ts: str = "utc_timestamp",
                       date: str = "date") -> DataFrame:
    """Keeps rows inside one closed wall-clock window of their own partition date."""
    lo, hi = parse_window(window)
    return df.where((local_date(ts, tz) == F.col(date)) & second_of_day(ts, tz).between(lo, hi))


def filter_zones(df: DataFrame, codes: DataFrame, zone: str = "cvegeo") -> DataFrame:
    """Keeps rows whose ``zone`` equals one of ``codes.zone`` exactly.

    The code list is broadcast: it is bounded by the number of census areas, never by
    the number of pings. NULL zones never match, and repeated codes do not repeat rows.
    """
    c = codes.select(F.col("zone").alias("__code")).distinct()
    return df.join(F.broadcast(c), F.col(zone) == F.col("__code"), "left_semi")
