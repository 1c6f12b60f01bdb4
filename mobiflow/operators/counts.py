"""Counts and normalisation of move networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_count(pings: DataFrame, keys: Sequence[str] = ("date",), out: str = "devices") -> DataFrame:
    """Exact distinct non-NULL devices per key (never estimated).

    The distinct count runs as a partial aggregate on ``(keys, caid)`` first, so a device
    that pings all day is reduced to one row per map task before any shuffle.
    """
    return pings.groupBy(*keys).agg(F.count_distinct("caid").alias(out))


def count_moves_by_pair(moves: DataFrame, keys: Sequence[str] = ("date", "band")) -> DataFrame:
    """``(keys, source, target, n)``: moves per ordered pair; a device may count many times."""
    return moves.groupBy(*keys, "source", "target").agg(F.count(F.lit(1)).alias("n"))


def skip_empty_days(totals: DataFrame, devices: str = "devices") -> DataFrame:
    """The keys with at least one device; a day without devices produces no network."""
    return totals.where(F.col(devices) > 0)


def per_million(counts: DataFrame, totals: DataFrame, on: Sequence[str] = ("date",),
                devices: str = "devices", keep: bool = False) -> DataFrame:
    """``w = n * 1,000,000 / devices``, unrounded; keys with no devices are dropped.

    ``totals`` has one row per key of ``on`` (one per date of the run), so it is
    broadcast: its size is bounded by the number of days, never by the pings.
    """
    t = F.broadcast(skip_empty_days(totals, devices))
    out = counts.join(t, list(on)).withColumn(
        "w", F.col("n").cast("double") * F.lit(1e6) / F.col(devices).cast("double"))
    if keep:
        return out
    return out.drop("n", devices)
