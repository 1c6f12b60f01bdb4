"""Where devices live and work, and what their residents do.

A device's *home* is the municipality it is seen in on most nights, its *workplace* the one
it is seen in on most weekday working hours. Dates and times are those of the observation in
UTC, whatever partition a row was filed under. The zeroed id stands for many devices with
tracking switched off, so it has neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.bands import parse_clock
from mobiflow.functions.clock import local_date, second_of_day
from mobiflow.functions.distance import great_circle_km
from mobiflow.operators.graph import component_labels

ZEROED_ID = "00000000-0000-0000-0000-000000000000"
NIGHT = ((parse_clock("21:00:01"), parse_clock("23:59:59")), (parse_clock("00:00:01"), parse_clock("06:00:00")))
WORKING_HOURS = (parse_clock("10:00:01"), parse_clock("17:00:00"))


def homes_and_workplaces(located: DataFrame) -> DataFrame:
    """``(caid, home, work)`` from ``(caid, utc_timestamp, zone)`` rows; either place may be NULL.

    The place seen on most dates wins, then the one with more distinct times, then the smaller
    key. Every step is a partial aggregate, so no task gathers the pings of a busy device.
    """
    second, date = second_of_day("utc_timestamp"), local_date("utc_timestamp")
    at_night = second.between(*NIGHT[0]) | second.between(*NIGHT[1])
    at_work = second.between(*WORKING_HOURS) & (F.weekday(date) < 5)
    role = F.when(at_night, F.lit("home")).when(at_work, F.lit("work"))
    seen = (located.where(F.col("caid").isNotNull() & (F.col("caid") != ZEROED_ID) & F.col("zone").isNotNull())
            .select("caid", role.alias("role"), "zone", date.alias("date"), "utc_timestamp")
            .where(F.col("role").isNotNull()))
    by_date = seen.groupBy("caid", "role", "zone", "date").agg(F.count_distinct("utc_timestamp").alias("times"))
    by_zone = by_date.groupBy("caid", "role", "zone").agg(F.count(F.lit(1)).alias("dates"), F.sum("times").alias("times"))
    best = F.struct((-F.col("dates")).alias("dates"), (-F.col("times")).alias("times"), "zone")
    return (by_zone.groupBy("caid")
            .agg(F.min(F.when(F.col("role") == "home", best)).alias("home"),
                 F.min(F.when(F.col("role") == "work", best)).alias("work"))
            .select("caid", F.col("home.zone").alias("home"), F.col("work.zone").alias("work")))


def commuting_pairs(places: DataFrame) -> DataFrame:
    """``(home, work, devices, share)`` of the devices that have both places."""
    pairs = places.where("home IS NOT NULL AND work IS NOT NULL").groupBy("home", "work").agg(
        F.count(F.lit(1)).alias("devices"))
    return pairs.withColumn("share", F.col("devices") / F.sum("devices").over(Window.partitionBy("home")))


def metropolitan_areas(pairs: DataFrame, least_share: float = 0.15) -> DataFrame:
    """``(zone, attached_to, centre, residents, workers)`` from commuters ``(home, work, devices)``.

    A zone is attached to the other zone where most of its residents work (ties: more workers, then
    the smaller key) if at least ``least_share`` of them do and that zone ranks higher, by workers,
    then by the smaller key. Others are centres. Attachments only lead up in rank, so every
    tree of them has one centre, and its zones are found as a connected component.
    """
    pairs = pairs.checkpoint()
    homes = pairs.groupBy(F.col("home").alias("zone")).agg(F.sum("devices").alias("residents"))
    works = pairs.groupBy(F.col("work").alias("zone")).agg(F.sum("devices").alias("workers"))
    sizes = homes.join(works, "zone", "full").fillna(0, ["residents", "workers"])
    there = sizes.select(F.col("zone").alias("work"), F.col("workers").alias("there"))
    main = (pairs.where("home <> work").join(there, "work").groupBy(F.col("home").alias("zone"))
            .agg(F.min(F.struct((-F.col("devices")).alias("devices"), (-F.col("there")).alias("there"), F.col("work").alias("zone")))
                 .alias("main")))
    higher = (-F.col("main.there") > F.col("workers")) | ((-F.col("main.there") == F.col("workers")) & (F.col("main.zone") < F.col("zone")))
    enough = -F.col("main.devices") >= F.lit(least_share) * F.col("residents")
    tied = (sizes.join(main, "zone", "left")
            .select("zone", F.when(higher & enough, F.col("main.zone")).alias("attached_to"), "residents", "workers").checkpoint())
    areas = component_labels(tied.select(F.col("zone").alias("source"), F.col("attached_to").alias("target"))).toDF("zone", "area")
    placed = tied.join(areas, "zone", "left").withColumn("area", F.coalesce("area", "zone"))
    centres = placed.where("attached_to IS NULL").select("area", F.col("zone").alias("centre"))
    return placed.join(centres, "area").select("zone", "attached_to", "centre", "residents", "workers")


def meetings_by_home(visits: DataFrame, places: DataFrame) -> DataFrame:
    """``(home_a, home_b, meetings, pairs, rate)`` from ``(caid, utc_timestamp, cvegeo)`` visits.

    Two devices meet when both are in one census area within one clock hour. Devices are never
    paired: an area and hour is reduced to its number of devices per home, and the products of
    these numbers add up to the meetings. Its rows are bounded by the number of municipalities.
    """
    homes = places.where(F.col("home").isNotNull()).select("caid", "home")
    hour = F.floor(F.col("utc_timestamp") / 3600).alias("hour")
    present = (visits.where("caid IS NOT NULL AND utc_timestamp IS NOT NULL AND cvegeo IS NOT NULL")
               .select("caid", "cvegeo", hour).distinct())
    counts = present.join(homes, "caid").groupBy("cvegeo", "hour", "home").agg(F.count(F.lit(1)).alias("n"))
    a = counts.select("cvegeo", "hour", F.col("home").alias("home_a"), F.col("n").alias("n_a"))
    b = counts.select("cvegeo", "hour", F.col("home").alias("home_b"), F.col("n").alias("n_b"))

    def pairs_of(n_a: str, n_b: str):
        within = F.expr(f"{n_a} * ({n_a} - 1) div 2")
        return F.when(F.col("home_a") == F.col("home_b"), within).otherwise(F.col(n_a) * F.col(n_b))

    met = (a.join(b, ["cvegeo", "hour"]).where(F.col("home_a") <= F.col("home_b"))
           .groupBy("home_a", "home_b").agg(F.sum(pairs_of("n_a", "n_b")).alias("meetings"))
           .where(F.col("meetings") > 0))
    residents = homes.groupBy("home").agg(F.count(F.lit(1)).alias("n"))
    return (met.join(residents.select(F.col("home").alias("home_a"), F.col("n").alias("all_a")), "home_a")
            .join(residents.select(F.col("home").alias("home_b"), F.col("n").alias("all_b")), "home_b")
            .select("home_a", "home_b", "meetings", pairs_of("all_a", "all_b").alias("pairs"))
            .withColumn("rate", F.col("meetings") / F.col("pairs")))


def weekly_ranges(located: DataFrame, places: DataFrame) -> DataFrame:
    """``(week_start, home, devices, median_km)`` from ``(caid, utc_timestamp, latitude, longitude, zone)`` rows.

    A device's range is the root mean square distance of its distinct observations of a week
    from their centre. Ranges are rounded to 10 cm before the median is taken, so the state of a
    large municipality holds distinct distances with their counts instead of all its devices.
    """
    week = F.date_trunc("week", local_date("utc_timestamp")).cast("date").alias("week_start")
    seen = (located.where("caid IS NOT NULL AND utc_timestamp IS NOT NULL AND zone IS NOT NULL")
            .where(~F.isnan("latitude") & ~F.isnan("longitude"))
            .select("caid", week, "utc_timestamp", "latitude", "longitude").distinct()
            .join(places.where(F.col("home").isNotNull()).select("caid", "home"), "caid"))
    centres = seen.groupBy("caid", "week_start").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    ranges = (seen.join(centres, ["caid", "week_start"]).groupBy("week_start", "home", "caid")
              .agg(F.round(F.sqrt(F.avg(km * km)), 4).alias("km")))
    return ranges.groupBy("week_start", "home").agg(F.count(F.lit(1)).alias("devices"),
                                                    F.percentile("km", F.lit(0.5)).alias("median_km"))
