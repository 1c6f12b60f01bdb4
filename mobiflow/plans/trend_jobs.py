"""Launchable jobs that read the municipality moves as a series, a publication or a model."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.functions.distance import great_circle_km
from mobiflow.operators.counts import device_count, per_million, skip_empty_days
from mobiflow.operators.endpoints import observed_zones, zero_fill, zone_pairs
from mobiflow.operators.filters import assign_band, with_municipality
from mobiflow.operators.gravity import expected_moves, fit_gravity_model
from mobiflow.operators.levels import level_periods
from mobiflow.operators.reach import earliest_arrivals
from mobiflow.operators.residents import ZEROED_ID
from mobiflow.plans import flows, standard
from mobiflow.plans.flow_jobs import COUNT_MOVES_SQL_BODY, FILTER_MOVES_SQL
from mobiflow.plans.sql import in_band
from mobiflow.session import ensure_checkpoint_dir, run_dir
from mobiflow.sources.feed import Feed

log = logging.getLogger(__name__)

EVERYWHERE = "*"


def municipality_flow_matrix_by_week_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                                         tz: str = standard.TZ) -> DataFrame:
    """Zero-filled weekly municipality matrices, normalised by the devices seen in the week.

    Weeks run from Monday to Sunday by partition date. ``days`` counts the dates that hold rows.
    """
    feed = Feed(spark, root)
    pings = feed.pings()
    monday = F.date_trunc("week", "date").cast("date")
    moves = (flows.municipality_move_counts(pings, feed.band_set(standard.FLOW_BAND_SET), dwell, tz)
             .groupBy(monday.alias("week_start"), "source", "target").agg(F.sum("n").alias("moves")))
    weekly = pings.withColumn("week_start", monday)
    totals = device_count(weekly, ["week_start"]).join(
        weekly.select("week_start", "date").distinct().groupBy("week_start").agg(F.count(F.lit(1)).alias("days")),
        "week_start")
    keys = ["week_start"]
    matrix = zero_fill(zone_pairs(observed_zones(with_municipality(weekly), keys), keys), moves, keys, "moves")
    # One row per week of the feed.
    return (matrix.join(F.broadcast(skip_empty_days(totals)), "week_start")
            .select("week_start", "source", "target", "days", "devices", "moves",
                    (F.col("moves") * F.lit(1e6) / F.col("devices")).alias("w")))


def od_flow_anomalies_job(spark: SparkSession, root: str, dwell: int = standard.DWELL, tz: str = standard.TZ,
                          limit: float = 2.0) -> DataFrame:
    """Flows more than ``limit`` standard deviations away from earlier dates of the same weekday.

    A flow is a municipality pair in a band, or the whole band, written with ``*`` at both ends.
    A date without moves counts as 0. Two earlier dates that differ are needed for a score.
    """
    feed = Feed(spark, root)
    counts, devices = flows.moves_and_devices(flows.municipality_pings(feed.pings()), dwell,
                                              feed.band_set(standard.FLOW_BAND_SET), tz)
    everywhere = F.lit(EVERYWHERE)
    whole = counts.groupBy("date", "band", everywhere.alias("source"), everywhere.alias("target")).agg(F.sum("n").alias("n"))
    flow = ["band", "source", "target", "weekday"]
    seen = per_million(counts.unionByName(whole), devices).withColumn("weekday", F.weekday("date"))
    # One row per date of the feed.
    dates = F.broadcast(skip_empty_days(devices).select("date", F.weekday("date").alias("weekday")))
    series = (seen.select(*flow).distinct().join(dates, "weekday").join(seen, [*flow, "date"], "left")
              .withColumn("w", F.coalesce("w", F.lit(0.0))))
    earlier = Window.partitionBy(*flow).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (series.withColumn("w_mean", F.avg("w").over(earlier)).withColumn("w_sd", F.stddev_samp("w").over(earlier))
            .withColumn("differ", F.min("w").over(earlier) < F.max("w").over(earlier)).where("differ")
            .withColumn("score", (F.col("w") - F.col("w_mean")) / F.col("w_sd"))
            .where(F.abs("score") > limit)
            .select("date", "band", "source", "target", "w", "w_mean", "w_sd", "score"))


def publishable_band_flows_job(spark: SparkSession, root: str, dwell: int = standard.DWELL, tz: str = standard.TZ,
                               least: int = 10) -> DataFrame:
    """Municipality band flows in which every figure stands for at least ``least`` devices.

    Moves of smaller pairs are pooled by pair of states, and what is still small by band; a
    remainder below the limit is withheld. Moves are first reduced to one row per device and
    pair, which is written to the checkpoint folder once, as each level of pooling reads it.
    """
    ensure_checkpoint_dir(spark)
    feed = Feed(spark, root)
    pings, pair = feed.pings(), ["date", "band", "source", "target"]
    moves = assign_band(flows.moves_of(flows.municipality_pings(pings), dwell), feed.band_set(standard.FLOW_BAND_SET), tz)
    rest = moves.groupBy(*pair, "caid").agg(F.count(F.lit(1)).alias("n"))
    levels = [lambda zone: zone, lambda zone: F.substring(zone, 1, 2), lambda zone: F.lit(EVERYWHERE)]
    published = []
    for coarser in levels:
        rest = (rest.withColumn("source", coarser(F.col("source"))).withColumn("target", coarser(F.col("target")))
                .groupBy(*pair, "caid").agg(F.sum("n").alias("n")).checkpoint())
        sizes = rest.groupBy(*pair).agg(F.count("caid").alias("devices"), F.sum("n").alias("n"))
        published.append(sizes.where(F.col("devices") >= least))
        rest = rest.join(sizes.where(F.col("devices") < least).select(*pair), pair, "left_semi")
    pairs, states, bands = published
    rows = pairs.unionByName(states).unionByName(bands)
    return per_million(rows, device_count(pings, out="day_devices"), devices="day_devices", keep=True).select(
        *pair, "devices", "w")


def gravity_model_flows_job(spark: SparkSession, root: str, dwell: int = standard.DWELL, tz: str = standard.TZ,
                            out: str | None = None) -> DataFrame:
    """Moves of each municipality pair over the span beside those that size and distance explain.

    The fitted parameters go to the log and to ``parameters`` in the folder ``out``, or in a
    new run folder under the checkpoint folder. Without any move there are no pairs.
    """
    feed = Feed(spark, root)
    place = out or run_dir(spark, "gravity")
    moves = (flows.municipality_move_counts(feed.pings(), feed.band_set(standard.FLOW_BAND_SET), dwell, tz)
             .groupBy("source", "target").agg(F.sum("n").alias("moves")))
    moves.write.parquet(f"{place}/moves")
    moves = spark.read.parquet(f"{place}/moves")
    centres = (with_municipality(feed.pings(("cve_ent", "cve_mun", "latitude", "longitude")))
               .where(F.col("zone").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude"))
               .groupBy("zone").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")))

    def ends(side: str, size: str) -> DataFrame:
        return (moves.groupBy(F.col(side).alias("zone")).agg(F.sum("moves").alias(size)).join(centres, "zone")
                .select(F.col("zone").alias(side), size, F.col("lat").alias(f"{side}_lat"), F.col("lon").alias(f"{side}_lon")))

    km = great_circle_km(*[F.col(c) for c in ("source_lat", "source_lon", "target_lat", "target_lon")])
    (zero_fill(zone_pairs(centres, []), moves, [], "moves").where("source <> target")
     .join(ends("source", "out"), "source").join(ends("target", "in"), "target")
     .select("source", "target", km.alias("km"), "moves", "out", "in").where("km > 0")
     .write.parquet(f"{place}/pairs"))
    pairs = spark.read.parquet(f"{place}/pairs")
    beta = fit_gravity_model(pairs)
    if beta is None:
        return pairs.select("source", "target", "km", "moves", F.lit(0.0).alias("expected"))
    log.info("gravity model: a=%g b=%g c=%g d=%g", *beta)
    spark.createDataFrame([tuple(map(float, beta))], "a double, b double, c double, d double").write.parquet(f"{place}/parameters")
    return pairs.select("source", "target", "km", "moves", expected_moves(beta).alias("expected"))


def mobility_level_periods_job(spark: SparkSession, root: str, dwell: int = standard.DWELL, tz: str = standard.TZ) -> DataFrame:
    """When each municipality's outgoing moves per million devices changed to a new lasting level.

    A date without moves counts as 0, one without devices is left out. A municipality's series has one
    value per date of the feed, so one task divides it however many pings there are.
    """
    feed = Feed(spark, root)
    counts, devices = flows.moves_and_devices(flows.municipality_pings(feed.pings()), dwell, feed.band_set(standard.FLOW_BAND_SET), tz)
    # One row per date of the feed.
    dates = sorted(row.date for row in skip_empty_days(devices).select("date").collect())
    leaving = per_million(counts.groupBy("date", "source").agg(F.sum("n").alias("n")), devices)

    def divide(series: pd.DataFrame) -> pd.DataFrame:
        values = series.set_index("date").w.reindex(dates, fill_value=0.0).to_numpy()
        begins = np.append(level_periods(values), len(values))
        return pd.DataFrame([(series.source.iloc[0], k + 1, dates[a], dates[b - 1], b - a, values[a:b].mean())
                             for k, (a, b) in enumerate(zip(begins, begins[1:]))],
                            columns=["zone", "period", "date_from", "date_to", "dates", "w_mean"])

    return leaving.select("date", "source", "w").groupBy("source").applyInPandas(
        divide, "zone string, period bigint, date_from date, date_to date, dates bigint, w_mean double")


def spread_arrival_times_job(spark: SparkSession, root: str, dwell: int = standard.DWELL) -> DataFrame:
    """When something that travellers carry, such as an infection, could first get from each municipality to every other.

    It needs a chain of moves, each leaving no earlier than the last one arrived, by any devices.
    """
    pings = Feed(spark, root).pings().where(F.col("caid") != ZEROED_ID)
    moves = flows.moves_of(flows.municipality_pings(pings), dwell)
    return earliest_arrivals(moves.select("source", "target", F.col("utc_timestamp").alias("departed"),
                                          F.col("target_time").alias("arrived")))


SPREAD_ARRIVAL_TIMES_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED (
  SELECT DISTINCT source, target, utc_timestamp AS departed, target_time AS arrived FROM ({FILTER_MOVES_SQL})
  WHERE caid <> '00000000-0000-0000-0000-000000000000'
),
chains AS (
  SELECT source AS origin, target AS zone, min(arrived) AS arrived FROM moves GROUP BY source, target
  UNION
  SELECT origin, m.target, min(m.arrived) FROM chains c JOIN moves m ON m.source = c.zone AND m.departed >= c.arrived
  GROUP BY origin, m.target
)
SELECT origin, zone, min(arrived) AS arrived FROM chains WHERE origin <> zone GROUP BY origin, zone"""

MUNICIPALITY_FLOW_MATRIX_BY_WEEK_SQL = f"""WITH {COUNT_MOVES_SQL_BODY},
t AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT date) AS days, count(DISTINCT caid) AS devices
  FROM p GROUP BY 1
),
z AS (SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week_start, mun FROM p WHERE mun IS NOT NULL),
wm AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, source, target, CAST(sum(n) AS BIGINT) AS moves
  FROM n GROUP BY ALL
)
SELECT t.week_start, a.mun AS source, b.mun AS target, days, devices, coalesce(moves, 0) AS moves,
       coalesce(moves, 0) * 1e6 / devices AS w
FROM t JOIN z a USING (week_start) JOIN z b USING (week_start)
LEFT JOIN wm ON wm.week_start = t.week_start AND wm.source = a.mun AND wm.target = b.mun
WHERE devices > 0"""

OD_FLOW_ANOMALIES_SQL = f"""WITH {COUNT_MOVES_SQL_BODY},
c AS (
  SELECT date, band, source, target, n FROM n
  UNION ALL SELECT date, band, '*', '*', sum(n) FROM n GROUP BY ALL
),
f AS (
  SELECT k.*, x.date, coalesce(c.n, 0) * 1e6 / x.devices AS w
  FROM (SELECT DISTINCT band, source, target, dayofweek(date) AS weekday FROM c) k
  JOIN d x ON dayofweek(x.date) = k.weekday AND x.devices > 0
  LEFT JOIN c ON c.date = x.date AND c.band = k.band AND c.source = k.source AND c.target = k.target
),
past AS (
  SELECT a.date, a.band, a.source, a.target, any_value(a.w) AS w, avg(b.w) AS w_mean, stddev_samp(b.w) AS w_sd
  FROM f a JOIN f b ON a.band = b.band AND a.source = b.source AND a.target = b.target
    AND a.weekday = b.weekday AND b.date < a.date
  GROUP BY ALL HAVING min(b.w) < max(b.w)
)
SELECT date, band, source, target, w, w_mean, w_sd, (w - w_mean) / w_sd AS score
FROM past WHERE abs((w - w_mean) / w_sd) > 2"""

_DEVICES_OF_FLOW = "count(DISTINCT caid) OVER (PARTITION BY date, band, source, target)"

PUBLISHABLE_BAND_FLOWS_SQL = f"""WITH {COUNT_MOVES_SQL_BODY},
v AS (
  SELECT m.date, bd.band, m.source, m.target, m.caid FROM m JOIN bands bd ON {in_band('m.utc_timestamp', 'm.date')}
),
a AS (SELECT *, {_DEVICES_OF_FLOW} >= 10 AS enough FROM v),
s AS (
  SELECT date, band, caid, CASE WHEN enough THEN source ELSE substr(source, 1, 2) END AS source,
         CASE WHEN enough THEN target ELSE substr(target, 1, 2) END AS target FROM a
),
b AS (SELECT *, {_DEVICES_OF_FLOW} >= 10 AS enough FROM s),
e AS (
  SELECT date, band, caid, CASE WHEN enough THEN source ELSE '*' END AS source,
         CASE WHEN enough THEN target ELSE '*' END AS target FROM b
)
SELECT e.date, band, source, target, count(DISTINCT caid) AS devices, count(*) * 1e6 / d.devices AS w
FROM e JOIN d ON d.date = e.date
GROUP BY e.date, band, source, target, d.devices HAVING count(DISTINCT caid) >= 10"""
