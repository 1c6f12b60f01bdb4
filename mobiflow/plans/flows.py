"""Transition networks: moves between zones, normalised per million devices.

A move is two consecutive pings of one device on one partition date, in different
zones and more than ``dwell`` seconds apart. The three jobs differ in what they keep
*before* sequencing and in the denominator:

=====================  ==========================  ===============================
job                    kept before sequencing      devices (per date)
=====================  ==========================  ===============================
window flows           listed areas, in window     kept pings
zone band flows        listed areas, any time      kept pings
municipality flows     everything                  every ping of the partition
=====================  ==========================  ===============================

Band jobs label a move by its departure: its band is the one holding the departure
time on the partition date; the arrival may lie in a later band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.bands import Band, band_label, band_labels, overlapping
from mobiflow.functions.clock import local_date, second_of_day
from mobiflow.operators.counts import count_moves_by_pair, per_million
from mobiflow.operators.filters import assign_band, filter_time_window, filter_zones, with_municipality
from mobiflow.operators.sequence import DEFAULT_MAX_GROUP_ROWS, attach_next, dwell_time, filter_moves, next_ping

MOVE_KEYS = ("date", "caid")


def municipality_pings(pings: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """``(keys, caid, utc_timestamp, zone)`` with the padded municipality key as zone."""
    return with_municipality(pings.select(*keys, "caid", "utc_timestamp", "cve_ent", "cve_mun")) \
        .select(*keys, "caid", "utc_timestamp", "zone")


def area_pings(pings: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """``(keys, caid, utc_timestamp, zone)`` with the census area as zone, NULL areas dropped."""
    return (pings.where(F.col("cvegeo").isNotNull())
            .select(*keys, "caid", "utc_timestamp", F.col("cvegeo").alias("zone")))


def moves_of(zoned: DataFrame, dwell: int, keys: Sequence[str] = ("date",),
             max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Moves of ``(keys, caid, utc_timestamp, zone)`` rows, sequenced per ``(keys, caid)``."""
    hops = dwell_time(next_ping(zoned, [*keys, "caid"], "zone", max_group_rows, all_copies=False))
    return filter_moves(hops, dwell)


def banded_move_counts(zoned: DataFrame, bands: Sequence[Band], dwell: int, tz: str = "UTC",
                       keys: Sequence[str] = ("date",),
                       max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """``(keys, band, source, target, n)``: moves per pair by band of departure."""
    moves = moves_of(zoned, dwell, keys, max_group_rows)
    return count_moves_by_pair(assign_band(moves, bands, tz), [*keys, "band"])


def municipality_move_counts(pings: DataFrame, bands: Sequence[Band], dwell: int, tz: str = "UTC",
                             max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """``(date, band, source, target, n)`` between municipalities, before normalisation."""
    return banded_move_counts(municipality_pings(pings), bands, dwell, tz, ("date",), max_group_rows)


def moves_and_devices(zoned: DataFrame, dwell: int | Column, bands: Sequence[Band] | None = None, tz: str = "UTC",
                      keys: Sequence[str] = ("date",), rollup: int | None = None,
                      max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """``(counts, devices)`` of ``(keys, caid, utc_timestamp, zone)`` rows, from one pass.

    ``counts`` is ``(keys[, band], source, target, n)``: moves per pair, banded by
    departure when ``bands`` are given; ``devices`` is ``(keys, devices)``: distinct
    non-NULL devices among the same rows. Both come out of one sequencing window and
    one aggregate: each row contributes its move (if it starts one) and, if it is its
    device's first row of the day, a device marker, so the pings are scanned and
    shuffled once. ``rollup`` keeps only the first characters of each end of a move.
    ``dwell`` may be an array column that is constant per key, for runs that need several
    thresholds: ``counts`` then has a column ``dwell`` and counts a move under each one that
    its gap exceeds.
    """
    hops = attach_next(zoned, [*keys, "caid"], "utc_timestamp", "zone", max_group_rows=max_group_rows,
                       first_flag="__first", all_copies=False)
    ts = F.col("utc_timestamp")
    several, gap = isinstance(dwell, Column), F.col("target_time") - ts
    is_move = (F.col("target").isNotNull() & F.col("zone").isNotNull() & (F.col("zone") != F.col("target"))
               & (gap > (F.array_min(dwell) if several else F.lit(int(dwell)))))
    src, dst = F.col("zone"), F.col("target")
    if rollup is not None:
        src, dst = F.substring(src, 1, rollup), F.substring(dst, 1, rollup)
    entry_type = "struct<band:string,source:string,target:string>"

    def entry(label):
        return F.struct(label.alias("band"), src.alias("source"), dst.alias("target"))

    if bands is None:
        moves = F.array(F.when(is_move, entry(F.lit(""))))
    elif overlapping(bands):
        same_day = local_date(ts, tz) == F.col("date")
        labels = F.when(is_move & same_day, band_labels(second_of_day(ts, tz), bands)).otherwise(
            F.array().cast("array<string>"))
        moves = F.transform(labels, lambda b: entry(b))
    else:
        same_day = local_date(ts, tz) == F.col("date")
        label = F.when(same_day, band_label(second_of_day(ts, tz), bands))
        moves = F.array(F.when(is_move & label.isNotNull(), entry(label)))
    if several:
        entry_type = "struct<band:string,source:string,target:string,dwell:bigint>"
        moves = F.flatten(F.transform(F.filter(dwell, lambda least: gap > least), lambda least: F.transform(
            F.filter(moves, lambda e: e.isNotNull()), lambda e: e.withField("dwell", least.cast("bigint")))))
    blank = [F.lit(None).cast("string").alias(name) for name in ("band", "source", "target")]
    marker = F.when(F.col("__first") & F.col("caid").isNotNull(),
                    F.struct(*blank, *([F.lit(None).cast("bigint").alias("dwell")] if several else [])))
    entries = F.filter(F.concat(moves.cast(f"array<{entry_type}>"), F.array(marker).cast(f"array<{entry_type}>")),
                       lambda e: e.isNotNull())
    counted = (hops.select(*keys, F.explode(entries).alias("__e"))
               .groupBy(*keys, F.col("__e.band").alias("band"), F.col("__e.source").alias("source"),
                        F.col("__e.target").alias("target"), *([F.col("__e.dwell").alias("dwell")] if several else []))
               .agg(F.count(F.lit(1)).alias("n"),
                    # Marker rows are told apart by an aggregate output, not by a grouping
                    # column: a filter on a grouping column would be pushed below the
                    # aggregate, and the two branches would no longer share one aggregate.
                    F.max(F.col("__e.band").isNull()).alias("__device")))
    counts = counted.where(~F.col("__device")).drop("__device")
    if bands is None:
        counts = counts.drop("band")
    devices = counted.where(F.col("__device")).select(*keys, F.col("n").alias("devices"))
    return counts, devices


def municipality_band_flows(pings: DataFrame, bands: Sequence[Band], dwell: int, tz: str = "UTC",
                            max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS,
                            keep_counts: bool = False) -> DataFrame:
    """``(date, band, source, target, w)``: moves per million devices between municipalities.

    Nothing is filtered before sequencing, so a ping with no municipality interrupts a
    trajectory (A, unknown, B gives no move). The denominator is every distinct device
    of the partition, located or not, timed or not.
    """
    counts, devices = moves_and_devices(municipality_pings(pings), dwell, bands, tz,
                                        max_group_rows=max_group_rows)
    return per_million(counts, devices, keep=keep_counts)


def zone_band_flows(pings: DataFrame, codes: DataFrame, bands: Sequence[Band], dwell: int,
                    tz: str = "UTC", max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS,
                    keep_counts: bool = False) -> DataFrame:
    """``(date, band, source, target, w)`` between listed census areas.

    Unlisted pings are removed before sequencing, so A, X, B with X unlisted becomes
    A to B over the whole gap. Devices are those with a listed ping that day.
    """
    kept = area_pings(filter_zones(pings, codes))
    counts, devices = moves_and_devices(kept, dwell, bands, tz, max_group_rows=max_group_rows)
    return per_million(counts, devices, keep=keep_counts)


def window_flows(pings: DataFrame, window: str, codes: DataFrame, dwell: int, tz: str = "UTC",
                 max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS,
                 keep_counts: bool = False) -> DataFrame:
    """``(date, source, target, w)`` between listed areas inside one wall-clock window a day."""
    kept = area_pings(filter_time_window(filter_zones(pings, codes), window, tz))
    counts, devices = moves_and_devices(kept, dwell, None, tz, max_group_rows=max_group_rows)
    return per_million(counts, devices, keep=keep_counts)


def zone_to_municipality_flows(pings: DataFrame, bands: Sequence[Band], dwell: int, tz: str = "UTC",
                               max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Census-area moves of the whole country rolled up to municipality pairs.

    Moves are sequenced between census areas (pings without one are dropped first),
    then each end is replaced by its municipality, the first five characters of the
    area code, so moves between areas of one municipality land on the diagonal.
    """
    counts, devices = moves_and_devices(area_pings(pings), dwell, bands, tz, rollup=5,
                                        max_group_rows=max_group_rows)
    return per_million(counts, devices)
