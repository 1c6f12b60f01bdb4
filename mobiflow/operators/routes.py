"""Routes that many devices follow: frequent chains of consecutive zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import ensure_checkpoint_dir


def frequent_routes(stays: DataFrame, least_devices: int = 10, least_places: int = 3) -> DataFrame:
    """``(route, places, devices, trips)`` from ``(date, caid, stay, zone)`` rows.

    A route is any chain of at least ``least_places`` consecutive stays of one device and date,
    written as its zones joined by ``>``; it is kept if ``least_devices`` devices took it.
    ``trips`` counts every position at which it begins.

    Routes grow by one place at a time. A chain can only be frequent if both chains that it holds
    with one place less are, so each step looks only at where two frequent routes overlap. The
    work shrinks with every step and ends with the longest frequent route.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    path = Window.partitionBy("date", "caid").orderBy("stay")
    places = F.array(*[F.lead("zone", k).over(path) for k in range(least_places)])
    chains = (stays.select("date", "caid", "stay", F.array_join(places, ">").alias("route"), F.element_at(places, -1).alias("last"))
              .where(F.col("last").isNotNull()))
    found, length = [], least_places
    while True:
        # Trips of one device are added up first, so that a device on the same way every day is one row.
        taken = (chains.groupBy("route", "caid").agg(F.count(F.lit(1)).alias("trips"))
                 .groupBy("route").agg(F.count(F.lit(1)).alias("devices"), F.sum("trips").alias("trips"))
                 .where(F.col("devices") >= least_devices).select("route", F.lit(length).cast("long").alias("places"), "devices", "trips")
                 .checkpoint())
        found.append(taken)
        if taken.isEmpty():
            break
        frequent = chains.join(taken.select("route"), "route", "left_semi")
        following = F.lead(F.struct("stay", "last")).over(path)
        chains = (frequent.withColumn("next", following).where(F.col("next.stay") == F.col("stay") + 1)
                  .select("date", "caid", "stay", F.concat_ws(">", "route", "next.last").alias("route"), F.col("next.last").alias("last"))
                  .checkpoint())
        length += 1
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
