"""Launchable transition-network jobs over a folder of feed tables.

Every function takes the Spark session and the folder holding the tables and returns
one lazy DataFrame; optional ``out`` arguments also write the job's CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.bands import FLOW_BANDS, Band, usable_bands
from mobiflow.operators.counts import count_moves_by_pair, device_count, per_million
from mobiflow.operators.endpoints import observed_zones, zone_pairs
from mobiflow.operators.filters import assign_band, filter_zones
from mobiflow.operators.sequence import dwell_time, filter_moves, next_ping
from mobiflow.plans import flows, standard
from mobiflow.plans.sql import PINGS_CTE, bands_cte, codes_cte, in_band
from mobiflow.sources.feed import Feed
from mobiflow.sources.params import read_zone_list_csv, require_codes
from mobiflow.sources.pings import day_calendar, read_pings

# -- sequencing steps at municipality level ---------------------------------------------


def next_ping_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with its device's next municipality and time of the same partition date."""
    return next_ping(flows.municipality_pings(Feed(spark, root).pings()))


def dwell_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with the gap in seconds to its device's next ping of the day."""
    hops = dwell_time(next_ping(flows.municipality_pings(Feed(spark, root).pings())))
    return hops.select("date", "caid", "source", "target", "utc_timestamp", "target_time", "dwell_time")


def filter_moves_job(spark: SparkSession, root: str, dwell: int = standard.DWELL) -> DataFrame:
    """The hops that count as moves with the standard minimum gap."""
    hops = dwell_time(next_ping(flows.municipality_pings(Feed(spark, root).pings())))
    return filter_moves(hops, dwell).select(
        "date", "caid", "source", "target", "utc_timestamp", "target_time", "dwell_time")


NEXT_PING_SQL = f"""
WITH {PINGS_CTE}
SELECT date, caid, mun AS source, utc_timestamp,
       lead(mun) OVER w AS target, lead(utc_timestamp) OVER w AS target_time
FROM p
WINDOW w AS (PARTITION BY date, caid ORDER BY utc_timestamp ASC NULLS LAST, mun ASC NULLS LAST)
"""

DWELL_TIME_SQL = f"""
WITH {PINGS_CTE},
h AS (
  SELECT date, caid, mun AS source, utc_timestamp,
         lead(mun) OVER w AS target, lead(utc_timestamp) OVER w AS target_time
  FROM p
  WINDOW w AS (PARTITION BY date, caid ORDER BY utc_timestamp ASC NULLS LAST, mun ASC NULLS LAST)
)
SELECT date, caid, source, target, utc_timestamp, target_time, target_time - utc_timestamp AS dwell_time
FROM h
"""

FILTER_MOVES_SQL = f"""
SELECT * FROM ({DWELL_TIME_SQL}) AS d
WHERE target IS NOT NULL AND source IS NOT NULL AND source <> target AND dwell_time > {standard.DWELL}
"""

# -- municipality band flows ------------------------------------------------------------


def count_moves_by_pair_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                            tz: str = standard.TZ) -> DataFrame:
    """Moves per ordered municipality pair, by date and band of departure."""
    feed = Feed(spark, root)
    return flows.municipality_move_counts(feed.pings(), feed.band_set(standard.FLOW_BAND_SET), dwell, tz)


def per_million_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                    tz: str = standard.TZ) -> DataFrame:
    """Move counts with their date's device total and the weight per million devices."""
    feed = Feed(spark, root)
    counts, devices = flows.moves_and_devices(flows.municipality_pings(feed.pings()), dwell,
                                              feed.band_set(standard.FLOW_BAND_SET), tz)
    return per_million(counts, devices, keep=True).select(
        "date", "band", "source", "target", "n", "devices", "w")


def _scan(feed: Feed, start, end):
    """Every partition, or those from ``start`` to ``end`` (``end`` defaults to ``start``)."""
    return feed.pings() if start is None else feed.pings_range(start, end)


def _codes(feed: Feed, zone_list: str, zone_file: str | None) -> DataFrame:
    """Area codes of a CSV file if one is given, else of a list of the feed's table."""
    if zone_file is None:
        return feed.zone_codes(zone_list)
    return require_codes(read_zone_list_csv(feed.spark, zone_file), zone_file)


def municipality_band_flows_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                                tz: str = standard.TZ, band_set: str = standard.FLOW_BAND_SET,
                                out: str | None = None, prefix: str | None = None,
                                start=None, end=None, bands: tuple[Band, ...] | None = None) -> DataFrame:
    """Moves per million devices between all municipalities, by date and band of departure.

    With ``out``, one CSV per processed date and band is written there as well
    (header-only for a band without moves), and a run report unless the run is for a single
    day. ``start``/``end`` limit the run to a range.
    ``bands`` replace the band set of the feed's table.
    """
    feed = Feed(spark, root)
    bands = bands or feed.band_set(band_set)
    pings = _scan(feed, start, end)
    result = flows.municipality_band_flows(pings, bands, dwell, tz)
    if out is not None:
        from mobiflow.sources.network_csv import write_band_flow_files, write_run_report
        write_band_flow_files(result, device_count(pings), bands, out, "od_municipio_all", prefix)
        if start is None or str(end or start) != str(start):
            write_run_report(band_flows_summary_job(spark, root, dwell, tz, start, end or start, bands), out)
    return result


def custom_band_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """Municipality band flows over the peak-hour band set, whose inverted band is skipped."""
    return municipality_band_flows_job(spark, root, band_set=standard.PEAK_BAND_SET)


COUNT_MOVES_SQL_BODY = f"""
{PINGS_CTE},
{bands_cte(standard.FLOW_BAND_SET)},
h AS (
  SELECT date, caid, mun AS source, utc_timestamp,
         lead(mun) OVER w AS target, lead(utc_timestamp) OVER w AS target_time
  FROM p
  WINDOW w AS (PARTITION BY date, caid ORDER BY utc_timestamp ASC NULLS LAST, mun ASC NULLS LAST)
),
m AS (
  SELECT * FROM h
  WHERE target IS NOT NULL AND source IS NOT NULL AND source <> target
    AND target_time - utc_timestamp > {standard.DWELL}
),
n AS (
  SELECT m.date, bd.band, m.source, m.target, count(*) AS n
  FROM m JOIN bands bd ON {in_band('m.utc_timestamp', 'm.date')}
  GROUP BY ALL
),
d AS (SELECT date, count(DISTINCT caid) AS devices FROM p GROUP BY date)"""

COUNT_MOVES_BY_PAIR_SQL = f"WITH {COUNT_MOVES_SQL_BODY}\nSELECT date, band, source, target, n FROM n"

PER_MILLION_SQL = f"""WITH {COUNT_MOVES_SQL_BODY}
SELECT n.date, n.band, n.source, n.target, n.n, d.devices,
       CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
FROM n JOIN d USING (date) WHERE d.devices > 0"""

MUNICIPALITY_BAND_FLOWS_SQL = f"""WITH {COUNT_MOVES_SQL_BODY}
SELECT n.date, n.band, n.source, n.target, CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
FROM n JOIN d USING (date) WHERE d.devices > 0"""

CUSTOM_BAND_FLOWS_SQL = MUNICIPALITY_BAND_FLOWS_SQL.replace(
    f"set_name = '{standard.FLOW_BAND_SET}'", f"set_name = '{standard.PEAK_BAND_SET}'")

# -- census-area flows ------------------------------------------------------------------


def zone_band_flows_job(spark: SparkSession, root: str, zone_list: str = standard.ZONE_LIST,
                        dwell: int = standard.DWELL, tz: str = standard.TZ,
                        out: str | None = None, prefix: str | None = None,
                        start=None, end=None, zone_file: str | None = None,
                        bands: tuple[Band, ...] | None = None) -> DataFrame:
    """Moves per million devices between the listed census areas, by date and band.

    ``zone_file``, a CSV file with a ``CVEGEO`` column, and ``bands`` replace the feed's tables.
    """
    feed = Feed(spark, root)
    bands = bands or feed.band_set(standard.FLOW_BAND_SET)
    codes = _codes(feed, zone_list, zone_file)
    return _zone_band_flows(_scan(feed, start, end), codes, bands, dwell, tz, out, prefix)


def zone_band_flows_from_files(spark: SparkSession, folder: str, zone_file: str, dwell: int = standard.DWELL,
                               out: str | None = None, prefix: str | None = None) -> DataFrame:
    """Moves between listed census areas in the standard bands, from a ping folder and a CSV file alone.

    ``folder`` holds the pings in day folders, ``zone_file`` has a ``CVEGEO`` column. With
    ``out``, one CSV per date with devices and band is written there as well.
    """
    feed = Feed(spark, folder, pings=read_pings(spark, folder))
    return _zone_band_flows(feed.pings(), _codes(feed, "", zone_file), FLOW_BANDS, dwell, standard.TZ, out, prefix)


def _zone_band_flows(pings: DataFrame, codes: DataFrame, bands: tuple[Band, ...], dwell: int, tz: str,
                     out: str | None, prefix: str | None) -> DataFrame:
    result = flows.zone_band_flows(pings, codes, bands, dwell, tz)
    if out is not None:
        from mobiflow.sources.network_csv import write_band_flow_files
        kept_devices = device_count(filter_zones(pings, codes))
        write_band_flow_files(result, kept_devices, bands, out, "od_cvegeo", prefix)
    return result


def window_flows_job(spark: SparkSession, root: str, window: str = standard.WINDOW,
                     zone_list: str = standard.ZONE_LIST, dwell: int = standard.DWELL,
                     tz: str = standard.TZ, out: str | None = None,
                     prefix: str | None = None, day=None, zone_file: str | None = None) -> DataFrame:
    """Moves per million devices between listed areas inside one wall-clock window, per date.

    ``day`` limits the run to one partition date. ``zone_file``, a CSV file with a ``CVEGEO``
    column, replaces the feed's zone list.
    """
    from mobiflow.operators.filters import parse_window
    parse_window(window)
    feed = Feed(spark, root)
    codes = _codes(feed, zone_list, zone_file)
    pings = _scan(feed, day, day)
    result = flows.window_flows(pings, window, codes, dwell, tz)
    if out is not None:
        from mobiflow.operators.filters import filter_time_window
        from mobiflow.sources.network_csv import write_window_flow_files
        kept = filter_time_window(filter_zones(pings, codes), window, tz)
        write_window_flow_files(result, device_count(kept), window, out, prefix)
    return result


def zone_to_municipality_flows_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                                   tz: str = standard.TZ) -> DataFrame:
    """Census-area moves of the whole country rolled up to municipality pairs."""
    feed = Feed(spark, root)
    return flows.zone_to_municipality_flows(feed.pings(), feed.band_set(standard.FLOW_BAND_SET), dwell, tz)


_AREA_FLOWS_BODY = """
h AS (
  SELECT date, caid, cvegeo AS source, utc_timestamp,
         lead(cvegeo) OVER w AS target, lead(utc_timestamp) OVER w AS target_time
  FROM k
  WINDOW w AS (PARTITION BY date, caid ORDER BY utc_timestamp ASC NULLS LAST, cvegeo ASC NULLS LAST)
),
m AS (
  SELECT * FROM h WHERE target IS NOT NULL AND source <> target AND target_time - utc_timestamp > {dwell}
),
d AS (SELECT date, count(DISTINCT caid) AS devices FROM k GROUP BY date)"""

ZONE_BAND_FLOWS_SQL = f"""
WITH {PINGS_CTE},
{bands_cte(standard.FLOW_BAND_SET)},
{codes_cte(standard.ZONE_LIST)},
k AS (SELECT * FROM p WHERE cvegeo IN (SELECT zone FROM codes)),
{_AREA_FLOWS_BODY.format(dwell=standard.DWELL)},
n AS (
  SELECT m.date, bd.band, m.source, m.target, count(*) AS n
  FROM m JOIN bands bd ON {in_band('m.utc_timestamp', 'm.date')}
  GROUP BY ALL
)
SELECT n.date, n.band, n.source, n.target, CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
FROM n JOIN d USING (date) WHERE d.devices > 0
"""

WINDOW_FLOWS_SQL = f"""
WITH {PINGS_CTE},
{codes_cte(standard.ZONE_LIST)},
k AS (
  SELECT * FROM p
  WHERE cvegeo IN (SELECT zone FROM codes)
    AND DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) = date
    AND (utc_timestamp % 86400) BETWEEN 6 * 3600 AND 10 * 3600
),
{_AREA_FLOWS_BODY.format(dwell=standard.DWELL)},
n AS (SELECT date, source, target, count(*) AS n FROM m GROUP BY ALL)
SELECT n.date, n.source, n.target, CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
FROM n JOIN d USING (date) WHERE d.devices > 0
"""

ZONE_TO_MUNICIPALITY_FLOWS_SQL = f"""
WITH {PINGS_CTE},
{bands_cte(standard.FLOW_BAND_SET)},
k AS (SELECT * FROM p WHERE cvegeo IS NOT NULL),
{_AREA_FLOWS_BODY.format(dwell=standard.DWELL)},
n AS (
  SELECT m.date, bd.band, substr(m.source, 1, 5) AS source, substr(m.target, 1, 5) AS target, count(*) AS n
  FROM m JOIN bands bd ON {in_band('m.utc_timestamp', 'm.date')}
  GROUP BY ALL
)
SELECT n.date, n.band, n.source, n.target, CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
FROM n JOIN d USING (date) WHERE d.devices > 0
"""

# -- derived reports --------------------------------------------------------------------


def dense_band_flows_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                         tz: str = standard.TZ) -> DataFrame:
    """Zero-filled municipality band flows over every pair of the date's municipalities.

    The frame of a date is the square of the municipalities seen in its partition,
    repeated for every band; it is bounded by the squared number of municipalities.
    """
    feed = Feed(spark, root)
    bands = usable_bands(feed.band_set(standard.FLOW_BAND_SET))
    pings = feed.pings()
    result = flows.municipality_band_flows(pings, bands, dwell, tz)
    totals = device_count(pings).where(F.col("devices") > 0).select("date")
    zones = observed_zones(flows.municipality_pings(pings), ["date"]).join(F.broadcast(totals), "date")
    labels = F.explode(F.array(*[F.lit(b.name) for b in bands])).alias("band")
    frame = zone_pairs(zones, ["date"]).select("date", labels, "source", "target")
    return (frame.join(result, ["date", "band", "source", "target"], "left")
            .select("date", "band", "source", "target", F.coalesce("w", F.lit(0.0)).alias("w")))


DENSE_BAND_FLOWS_SQL = f"""WITH {COUNT_MOVES_SQL_BODY},
f AS (
  SELECT n.date, n.band, n.source, n.target, CAST(n.n AS DOUBLE) * 1e6 / d.devices AS w
  FROM n JOIN d USING (date) WHERE d.devices > 0
),
z AS (SELECT DISTINCT date, mun AS zone FROM p WHERE mun IS NOT NULL AND date IN (SELECT date FROM d WHERE devices > 0))
SELECT s.date, bd.band, s.zone AS source, t.zone AS target, coalesce(f.w, 0.0) AS w
FROM z s JOIN z t ON s.date = t.date CROSS JOIN (SELECT band FROM bands WHERE lo <= hi) bd
LEFT JOIN f ON f.date = s.date AND f.band = bd.band AND f.source = s.zone AND f.target = t.zone
"""


def dwell_sensitivity_job(spark: SparkSession, root: str, steps: tuple[int, ...] = standard.DWELL_STEPS,
                          tz: str = standard.TZ) -> DataFrame:
    """Edges and moves of every date and band for several minimum gaps, in one pass.

    The pings are sequenced once; each move is then counted for every threshold its
    gap exceeds, so larger thresholds can never add edges or moves.
    """
    feed = Feed(spark, root)
    bands = usable_bands(feed.band_set(standard.FLOW_BAND_SET))
    pings = feed.pings()
    lowest = min(steps)
    moves = assign_band(flows.moves_of(flows.municipality_pings(pings), lowest), bands, tz)
    per_step = (moves.withColumn("dwell", F.explode(F.array(*[F.lit(int(s)) for s in steps])))
                .where(F.col("dwell_time") > F.col("dwell")))
    pairs = count_moves_by_pair(per_step, ["dwell", "date", "band"])
    slices = pairs.groupBy("dwell", "date", "band").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("n").alias("moves"))
    dates = device_count(pings).where(F.col("devices") > 0).select("date")
    frame = dates.select(
        F.explode(F.array(*[F.lit(int(s)) for s in steps])).alias("dwell"), "date",
    ).select("dwell", "date", F.explode(F.array(*[F.lit(b.name) for b in bands])).alias("band"))
    return (frame.join(slices, ["dwell", "date", "band"], "left")
            .select(F.col("dwell").cast("int").alias("dwell"), "date", "band",
                    F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
                    F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves")))


def band_flows_summary_job(spark: SparkSession, root: str, dwell: int = standard.DWELL,
                           tz: str = standard.TZ, start: str | None = None,
                           end: str | None = None, bands: tuple[Band, ...] | None = None) -> DataFrame:
    """Run record of the municipality band flows: status, devices, edges, moves per slice.

    Every date of the span appears with every band: ``missing`` without a partition,
    ``empty`` when the partition has no device, ``ok`` otherwise.
    """
    from mobiflow.functions.clock import parse_date
    feed = Feed(spark, root)
    bands = usable_bands(bands or feed.band_set(standard.FLOW_BAND_SET))
    lo, hi = (None, None) if start and end else feed.span()
    lo = parse_date(start) if start else lo
    hi = parse_date(end) if end else hi
    pings = feed.pings_range(lo, hi)
    counts = flows.municipality_move_counts(pings, bands, dwell, tz)
    per_day = pings.groupBy("date").agg(F.count_distinct("caid").alias("devices"))
    slices = counts.groupBy("date", "band").agg(F.count(F.lit(1)).alias("edges"), F.sum("n").alias("moves"))
    cal = day_calendar(spark, lo, hi).select(
        "date", F.explode(F.array(*[F.lit(b.name) for b in bands])).alias("band"))
    status = (F.when(F.col("devices").isNull(), F.lit("missing"))
              .when(F.col("devices") == 0, F.lit("empty")).otherwise(F.lit("ok")))
    ok = status == "ok"
    joined = cal.join(F.broadcast(per_day), "date", "left").join(slices, ["date", "band"], "left")
    return joined.select(
        "date", "band", status.alias("status"),
        F.when(ok, F.col("devices")).cast("bigint").alias("devices"),
        F.when(ok, F.coalesce("edges", F.lit(0))).cast("bigint").alias("edges"),
        F.when(ok, F.coalesce("moves", F.lit(0))).cast("bigint").alias("moves"))


def device_count_day_job(spark: SparkSession, root: str, zone_list: str = standard.ZONE_LIST,
                         window: str = standard.WINDOW, tz: str = standard.TZ) -> DataFrame:
    """Distinct devices per partition date under each job's denominator, in one pass."""
    from mobiflow.functions.clock import local_date, second_of_day
    from mobiflow.operators.filters import parse_window
    feed = Feed(spark, root)
    codes = feed.zone_codes(zone_list).select(F.col("zone").alias("__code"), F.lit(True).alias("__listed"))
    lo, hi = parse_window(window)
    tagged = feed.pings().join(F.broadcast(codes), F.col("cvegeo") == F.col("__code"), "left")
    listed = F.col("__listed").isNotNull()
    in_window = listed & (local_date("utc_timestamp", tz) == F.col("date")) & \
        second_of_day("utc_timestamp", tz).between(lo, hi)
    return tagged.groupBy("date").agg(
        F.count_distinct("caid").alias("devices_all"),
        F.count_distinct(F.when(listed, F.col("caid"))).alias("devices_listed"),
        F.count_distinct(F.when(in_window, F.col("caid"))).alias("devices_window"))


DEVICE_COUNT_DAY_SQL = f"""
WITH {PINGS_CTE},
{codes_cte(standard.ZONE_LIST)}
SELECT date,
       count(DISTINCT caid) AS devices_all,
       count(DISTINCT CASE WHEN cvegeo IN (SELECT zone FROM codes) THEN caid END) AS devices_listed,
       count(DISTINCT CASE WHEN cvegeo IN (SELECT zone FROM codes)
                            AND DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) = date
                            AND (utc_timestamp % 86400) BETWEEN 6 * 3600 AND 10 * 3600 THEN caid END)
         AS devices_window
FROM p GROUP BY date
"""


_STEPS = ", ".join(str(s) for s in standard.DWELL_STEPS)

DWELL_SENSITIVITY_SQL = f"""
WITH {PINGS_CTE},
{bands_cte(standard.FLOW_BAND_SET)},
h AS (
  SELECT date, caid, mun AS source, utc_timestamp,
         lead(mun) OVER w AS target, lead(utc_timestamp) OVER w AS target_time
  FROM p
  WINDOW w AS (PARTITION BY date, caid ORDER BY utc_timestamp ASC NULLS LAST, mun ASC NULLS LAST)
),
m AS (SELECT * FROM h WHERE target IS NOT NULL AND source IS NOT NULL AND source <> target),
steps AS (SELECT unnest([{_STEPS}]) AS dwell),
n AS (
  SELECT s.dwell, m.date, bd.band, m.source, m.target, count(*) AS n
  FROM m JOIN steps s ON m.target_time - m.utc_timestamp > s.dwell
  JOIN bands bd ON {in_band('m.utc_timestamp', 'm.date')}
  GROUP BY ALL
),
sl AS (SELECT dwell, date, band, count(*) AS edges, sum(n) AS moves FROM n GROUP BY ALL),
d AS (SELECT date FROM p GROUP BY date HAVING count(DISTINCT caid) > 0),
frame AS (SELECT s.dwell, d.date, bd.band FROM steps s CROSS JOIN d CROSS JOIN bands bd WHERE bd.lo <= bd.hi)
SELECT frame.dwell, frame.date, frame.band, coalesce(sl.edges, 0) AS edges, coalesce(sl.moves, 0) AS moves
FROM frame LEFT JOIN sl USING (dwell, date, band)
"""

BAND_FLOWS_SUMMARY_SQL = f"""WITH {COUNT_MOVES_SQL_BODY},
cal AS (
  SELECT CAST(g AS DATE) AS date, bd.band
  FROM generate_series((SELECT min(date) FROM p), (SELECT max(date) FROM p), INTERVAL 1 DAY) AS s(g)
  CROSS JOIN (SELECT band FROM bands WHERE lo <= hi) bd
),
sl AS (SELECT date, band, count(*) AS edges, sum(n) AS moves FROM n GROUP BY ALL)
SELECT cal.date, cal.band,
       CASE WHEN d.date IS NULL THEN 'missing' WHEN d.devices = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN d.devices > 0 THEN d.devices END AS devices,
       CASE WHEN d.devices > 0 THEN coalesce(sl.edges, 0) END AS edges,
       CASE WHEN d.devices > 0 THEN coalesce(sl.moves, 0) END AS moves
FROM cal LEFT JOIN d USING (date)
LEFT JOIN sl ON sl.date = cal.date AND sl.band = cal.band
"""
