"""Reports and models built on the municipality move network.

All of them start from the per-date, per-band municipality flows (or their move
counts) and aggregate further; none goes back to the pings.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.operators.counts import device_count
from mobiflow.operators.filters import assign_band
from mobiflow.operators.graph import connected_components, modularity_communities, weighted_pagerank
from mobiflow.plans import flows, standard
from mobiflow.plans.flow_jobs import COUNT_MOVES_SQL_BODY
from mobiflow.plans.sql import PINGS_CTE, bands_cte, in_band
from mobiflow.sources.feed import Feed


def _flows_with_counts(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                       tz: str = standard.TZ) -> tuple[DataFrame, DataFrame]:
    """``(flows with n and devices, per-date device totals)`` of the standard launch."""
    feed = Feed(spark, root)
    pings = feed.pings()
    totals = device_count(pings)
    f = flows.municipality_band_flows(pings, feed.band_set(standard.FLOW_BAND_SET), dwell, tz,
                                      keep_counts=True)
    return f, totals


def _move_counts(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                 tz: str = standard.TZ) -> DataFrame:
    feed = Feed(spark, root)
    return flows.municipality_move_counts(feed.pings(), feed.band_set(standard.FLOW_BAND_SET), dwell, tz)


def zone_strength_job(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing and incoming weight and edge counts of each municipality per date and band."""
    f, _ = _flows_with_counts(spark, root)
    out_side = f.select("date", "band", F.col("source").alias("zone"), F.col("w").alias("out_w"),
                        F.lit(0.0).alias("in_w"), F.lit(1).alias("out_edges"), F.lit(0).alias("in_edges"))
    in_side = f.select("date", "band", F.col("target").alias("zone"), F.lit(0.0).alias("out_w"),
                       F.col("w").alias("in_w"), F.lit(0).alias("out_edges"), F.lit(1).alias("in_edges"))
    return (out_side.unionByName(in_side).groupBy("date", "band", "zone")
            .agg(F.sum("out_w").alias("out_w"), F.sum("in_w").alias("in_w"),
                 F.sum("out_edges").cast("bigint").alias("out_edges"),
                 F.sum("in_edges").cast("bigint").alias("in_edges")))


def net_flow_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Moves out of and into each municipality over the whole span, and their balance."""
    c = _move_counts(spark, root)
    sides = c.select(F.col("source").alias("zone"), F.col("n").alias("outflow"), F.lit(0).alias("inflow")) \
        .unionByName(c.select(F.col("target").alias("zone"), F.lit(0).alias("outflow"), F.col("n").alias("inflow")))
    return (sides.groupBy("zone").agg(F.sum("outflow").cast("bigint").alias("outflow"),
                                      F.sum("inflow").cast("bigint").alias("inflow"))
            .withColumn("net", F.col("inflow") - F.col("outflow")))


def top_corridors_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest municipality corridors of each date and band.

    Ranked by weight, then source and target in code-point order; a slice holds at most
    the squared number of municipalities, which bounds each ranking task.
    """
    f, _ = _flows_with_counts(spark, root)
    order = Window.partitionBy("date", "band").orderBy(F.col("w").desc(), "source", "target")
    return (f.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("date", "band", F.col("rank").cast("int"), "source", "target", "w"))


def range_moves_by_pair_job(spark: SparkSession, root: str) -> DataFrame:
    """One network for the whole span per band: total moves, active days, mean daily weight."""
    f, totals = _flows_with_counts(spark, root)
    days = totals.where(F.col("devices") > 0).agg(F.count(F.lit(1))).scalar()
    return (f.groupBy("band", "source", "target")
            .agg(F.sum("n").cast("bigint").alias("moves"), F.count(F.lit(1)).alias("days"),
                 (F.sum("w") / days).alias("w_mean")))


def day_type_mean_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily municipality band flows of weekdays and of weekends (absent days count 0)."""
    f, totals = _flows_with_counts(spark, root)
    day_type = F.when(F.dayofweek("date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    days = (totals.where(F.col("devices") > 0).groupBy(day_type.alias("day_type"))
            .agg(F.count(F.lit(1)).alias("days")))
    return (f.withColumn("day_type", day_type)
            .groupBy("day_type", "band", "source", "target")
            .agg(F.count(F.lit(1)).alias("active_days"), F.sum("w").alias("__sum"))
            .join(F.broadcast(days), "day_type")
            .select("day_type", "band", "source", "target", "days", "active_days",
                    (F.col("__sum") / F.col("days")).alias("w_mean")))


def zone_presence_by_band_job(spark: SparkSession, root: str, tz: str = standard.TZ) -> DataFrame:
    """Devices and pings present in each census area per date and band."""
    feed = Feed(spark, root)
    banded = assign_band(feed.pings().select("caid", "utc_timestamp", "cvegeo", "date"),
                         feed.band_set(standard.FLOW_BAND_SET), tz)
    return (banded.where(F.col("cvegeo").isNotNull()).groupBy("date", "band", "cvegeo")
            .agg(F.count_distinct("caid").alias("devices"), F.count(F.lit(1)).alias("pings")))


def approx_top_corridors_job(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Municipality corridors carrying at least ``support`` of all banded moves of the span.

    The pair counts are a partial aggregate: each task keeps one counter per pair it has
    seen, which is bounded by the squared number of municipalities whatever the number
    of pings, so the pass runs in bounded memory and the counts it reports are exact.
    """
    pairs = (_move_counts(spark, root).groupBy("source", "target")
             .agg(F.sum("n").cast("bigint").alias("moves_est")))
    total = pairs.agg(F.sum("moves_est")).scalar()
    return pairs.where(F.col("moves_est") >= F.lit(support) * total)


def _span_edges(spark: SparkSession, root: str) -> DataFrame:
    return (_move_counts(spark, root).groupBy("source", "target")
            .agg(F.sum("n").alias("weight")))


def zone_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank (damping 0.85) of each municipality in the span's move network."""
    return weighted_pagerank(_span_edges(spark, root))


def flow_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the span's move network, labelled by their smallest zone."""
    return connected_components(_span_edges(spark, root))


def zone_communities_job(spark: SparkSession, root: str) -> DataFrame:
    """Communities of municipalities that exchange more moves among themselves than chance would give."""
    return modularity_communities(_span_edges(spark, root))


def band_flow_forecast_job(spark: SparkSession, root: str, history: int = 4) -> DataFrame:
    """Next-day municipality band flows forecast from the same weekday's recent history.

    The forecast date is the day after the last processed date. For every band and pair,
    the forecast weight is the mean weight over the last ``history`` processed dates with
    the same day of the week, a date without the pair counting 0 (a seasonal mean, which
    keeps weekly rhythm: weekday commutes and weekend trips differ).
    """
    f, totals = _flows_with_counts(spark, root)
    processed = totals.where(F.col("devices") > 0).select("date")
    last = processed.agg(F.max("date")).scalar()
    target = F.date_add(last, 1)
    same_day = processed.where(F.dayofweek("date") == F.dayofweek(target))
    recent = (same_day.withColumn("__r", F.row_number().over(Window.orderBy(F.col("date").desc())))
              .where(F.col("__r") <= history).select("date"))
    used = recent.agg(F.count(F.lit(1))).scalar()
    return (f.join(F.broadcast(recent), "date")
            .groupBy("band", "source", "target")
            .agg((F.sum("w") / used).alias("w_forecast"), F.count(F.lit(1)).alias("days_seen"))
            .select(target.alias("forecast_date"), "band", "source", "target", "w_forecast",
                    F.lit(used).cast("bigint").alias("history_days"), "days_seen"))


_FLOWS = f"""WITH {COUNT_MOVES_SQL_BODY},
f AS (
  SELECT n.date, n.band, n.source, n.target, n.n, CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
  FROM n JOIN d USING (date) WHERE d.devices > 0
)"""

ZONE_STRENGTH_SQL = f"""{_FLOWS},
s AS (
  SELECT date, band, source AS zone, w AS out_w, 0.0 AS in_w, 1 AS out_edges, 0 AS in_edges FROM f
  UNION ALL
  SELECT date, band, target AS zone, 0.0, w, 0, 1 FROM f
)
SELECT date, band, zone, sum(out_w) AS out_w, sum(in_w) AS in_w,
       CAST(sum(out_edges) AS BIGINT) AS out_edges, CAST(sum(in_edges) AS BIGINT) AS in_edges
FROM s GROUP BY ALL"""

NET_FLOW_BALANCE_SQL = f"""{_FLOWS},
s AS (
  SELECT source AS zone, n AS o, 0 AS i FROM n UNION ALL SELECT target, 0, n FROM n
)
SELECT zone, CAST(sum(o) AS BIGINT) AS outflow, CAST(sum(i) AS BIGINT) AS inflow,
       CAST(sum(i) - sum(o) AS BIGINT) AS net
FROM s GROUP BY zone"""

TOP_CORRIDORS_SQL = f"""{_FLOWS}
SELECT date, band, rank, source, target, w FROM (
  SELECT *, row_number() OVER (PARTITION BY date, band ORDER BY w DESC, source, target) AS rank FROM f
) WHERE rank <= 10"""

RANGE_MOVES_BY_PAIR_SQL = f"""{_FLOWS}
SELECT band, source, target, CAST(sum(n) AS BIGINT) AS moves, count(*) AS days,
       sum(w) / (SELECT count(*) FROM d WHERE devices > 0) AS w_mean
FROM f GROUP BY ALL"""

DAY_TYPE_MEAN_FLOWS_SQL = f"""{_FLOWS},
t AS (
  SELECT CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS days
  FROM d WHERE devices > 0 GROUP BY 1
)
SELECT x.day_type, band, source, target, t.days, count(*) AS active_days, sum(w) / t.days AS w_mean
FROM (SELECT *, CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type FROM f) x
JOIN t USING (day_type)
GROUP BY x.day_type, band, source, target, t.days"""

ZONE_PRESENCE_BY_BAND_SQL = f"""
WITH {PINGS_CTE},
{bands_cte(standard.FLOW_BAND_SET)}
SELECT p.date, bd.band, p.cvegeo, count(DISTINCT p.caid) AS devices, count(*) AS pings
FROM p JOIN bands bd ON {in_band('p.utc_timestamp', 'p.date')}
WHERE p.cvegeo IS NOT NULL
GROUP BY ALL"""

APPROX_TOP_CORRIDORS_SQL = f"""{_FLOWS},
s AS (SELECT source, target, CAST(sum(n) AS BIGINT) AS moves_est FROM n GROUP BY ALL)
SELECT * FROM s WHERE moves_est >= 0.01 * (SELECT sum(moves_est) FROM s)"""
