"""Stays: unbroken runs of a device's pings in one zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.operators.joins import null_safe_join
from mobiflow.operators.sequence import DEFAULT_MAX_GROUP_ROWS, hot_groups, split_hot


def _stays_within(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, stay, zone, arrived, departed)``: the stays of each group of ``keys``, numbered from 1.

    A stay begins with a row in another zone than the row before, which ended the previous stay. Both
    windows share one order, so a task sorts its rows once and holds no second copy of them.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("utc_timestamp").asc_nulls_last(), F.col("zone").asc_nulls_last())
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = (rows.withColumns({"__zone": F.lag("zone").over(order), "__time": F.lag("utc_timestamp").over(order),
                                "__end": F.max("utc_timestamp").over(group)})
              .where(F.col("__zone").isNull() | (F.col("__zone") != F.col("zone"))))
    return begins.select(*keys, F.row_number().over(order).cast("bigint").alias("stay"), "zone",
                         F.col("utc_timestamp").alias("arrived"),
                         F.coalesce(F.lead("__time").over(order), F.col("__end")).alias("departed"))


def _across_segments(stays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stays of time segments as stays of whole groups: renumbered, and joined where a segment starts in the zone the last one ended in."""
    segments = stays.groupBy(*keys, "__seg").agg(F.max("stay").alias("__n"), F.min_by("zone", "stay").alias("__first"),
                                                 F.max_by("zone", "stay").alias("__last"))
    in_time = Window.partitionBy(*keys).orderBy("__seg")
    goes_on = F.coalesce((F.lag("__last").over(in_time) == F.col("__first")).cast("bigint"), F.lit(0))
    added = F.sum(F.col("__n") - F.col("__goes_on")).over(in_time) - F.col("__n")
    offsets = segments.withColumn("__goes_on", goes_on).select(*keys, "__seg", added.alias("__before"))
    return (null_safe_join(stays, offsets, [*keys, "__seg"])
            .groupBy(*keys, (F.col("stay") + F.col("__before")).alias("stay"))
            .agg(F.min("zone").alias("zone"), F.min("arrived").alias("arrived"), F.max("departed").alias("departed")))


def device_stays(rows: DataFrame, max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """``(date, caid, stay, zone, arrived, departed, seconds)`` from ``(date, caid, utc_timestamp, zone)`` rows.

    The days of busy devices are split into time segments, so no task holds one device's whole day.
    """
    keys = ["date", "caid"]
    busy = hot_groups(rows, keys, max_group_rows)
    if busy is None:
        stays = _stays_within(rows, keys)
    else:
        rest, hot = split_hot(rows, keys, "utc_timestamp", "zone", busy)
        stays = _stays_within(rest, keys).unionByName(_across_segments(_stays_within(hot, [*keys, "__seg"]), keys))
    return stays.withColumn("seconds", F.col("departed") - F.col("arrived"))
