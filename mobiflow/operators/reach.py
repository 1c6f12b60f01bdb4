"""How soon something that travellers carry can reach each zone from every other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import settle

#: A move is found by its day, by its hour within the day, and by its second within the hour.
_UNITS = (86_400, 3_600, 1)


def _timetable(moves: DataFrame) -> DataFrame:
    """``(source, target, level, block, after, unit, arrived)``: the earliest arrival of moves that leave from ``unit`` on.

    Of each level, a block holds the units of the level above it, all days being in one block. A row
    answers for departures later than ``after`` and up to ``unit``, so each block has one answer for
    any time. The table is bounded by pairs of zones and units, however many moves there are.
    """
    levels = []
    for level, unit in enumerate(_UNITS):
        block = F.floor(F.col("departed") / _UNITS[level - 1]) if level else F.lit(0)
        levels.append(F.struct(F.lit(level).alias("level"), block.cast("long").alias("block"),
                               F.floor(F.col("departed") / unit).cast("long").alias("unit")))
    units = (moves.select("source", "target", "arrived", F.explode(F.array(*levels)).alias("at"))
             .groupBy("source", "target", "at.level", "at.block", "at.unit").agg(F.min("arrived").alias("arrived")))
    block = Window.partitionBy("source", "target", "level", "block").orderBy("unit")
    from_here = block.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return units.select("source", "target", "level", "block", F.lag("unit", 1, -2**62).over(block).alias("after"), "unit",
                        F.min("arrived").over(from_here).alias("arrived"))


def earliest_arrivals(moves: DataFrame) -> DataFrame:
    """``(origin, zone, arrived)`` from moves ``(source, target, departed, arrived)``.

    What spreads is in its origin from the start, stays in every zone it reaches, and goes on with
    any move that leaves when it got there or later. Every step extends the arrivals that
    the last one brought forward by one move each, and the search ends when none improves.
    Each arrival asks the timetable three times: for later seconds of its hour, later hours of
    its day, and later days.
    """
    timetable = settle(_timetable(moves))
    reached = settle(timetable.where("level = 0").groupBy(F.col("source").alias("origin"), F.col("target").alias("zone"))
                     .agg(F.min("arrived").alias("arrived")).where("origin <> zone"))
    fresh = reached
    day, hour, second = (F.floor(F.col("arrived") / unit).cast("long") for unit in _UNITS)
    asked = F.array(*[F.struct(F.lit(level).alias("level"), block.cast("long").alias("block"), least.alias("least"))
                      for level, (block, least) in enumerate(((F.lit(0), day + 1), (day, hour + 1), (hour, second)))])
    while not fresh.isEmpty():
        asks = fresh.select("origin", F.col("zone").alias("source"), F.explode(asked).alias("ask")).select("origin", "source", "ask.*")
        further = (asks.join(timetable, ["source", "level", "block"]).where("after < least AND least <= unit AND origin <> target")
                   .groupBy("origin", F.col("target").alias("zone")).agg(F.min("arrived").alias("sooner")))
        now = settle(reached.join(further, ["origin", "zone"], "full").select(
            "origin", "zone", F.least("arrived", "sooner").alias("arrived"),
            (F.col("arrived").isNull() | (F.col("sooner") < F.col("arrived"))).alias("improved")))
        reached, fresh = now.drop("improved"), now.where("improved").drop("improved")
    return reached
