"""Feed inspection and preparation jobs: scans, keys, clocks, quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from mobiflow.functions.clock import local_date, local_timestamp, parse_date, second_of_day
from mobiflow.functions.zones import municipality_key
from mobiflow.operators import quality
from mobiflow.operators.filters import assign_band, drop_unlocated, filter_time_window, filter_zones
from mobiflow.operators.sequence import dwell_time, next_ping
from mobiflow.plans import flows, standard
from mobiflow.plans.sql import PINGS_CTE, bands_cte, codes_cte, in_band
from mobiflow.session import run_dir
from mobiflow.sources.feed import Feed
from mobiflow.sources.pings import day_calendar, report_missing

# -- scans and per-row steps ------------------------------------------------------------


def scan_pings_day_job(spark: SparkSession, root: str, day: str = standard.EXAMPLE_DAY) -> DataFrame:
    """The job columns of one day partition, typed, with the partition date."""
    feed = Feed(spark, root)
    d = parse_date(day, "day")
    pings = feed.pings_day(d)
    report_missing(spark, pings, d, d)
    return pings


def scan_pings_range_job(spark: SparkSession, root: str, start: str = standard.EXAMPLE_RANGE[0],
                         end: str | None = standard.EXAMPLE_RANGE[1]) -> DataFrame:
    """The job columns of every existing partition of an inclusive range, days kept apart."""
    feed = Feed(spark, root)
    s = parse_date(start, "start")
    e = parse_date(end, "end") if end is not None else s
    pings = feed.pings_range(s, e)
    if e >= s:
        report_missing(spark, pings, s, e)
    return pings


def municipality_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with its padded and unpadded municipality keys."""
    p = Feed(spark, root).pings()
    return p.select("caid", "utc_timestamp", "cve_ent", "cve_mun",
                    municipality_key("cve_ent", "cve_mun").alias("zone"),
                    municipality_key("cve_ent", "cve_mun", pad_state=False).alias("zone_unpadded"))


def drop_unlocated_job(spark: SparkSession, root: str) -> DataFrame:
    """The pings located in a municipality."""
    return drop_unlocated(Feed(spark, root).pings()).select(
        "caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo", "date")


def local_time_job(spark: SparkSession, root: str, tz: str = "America/Mexico_City") -> DataFrame:
    """Every timed ping's wall-clock time, local date and second of day in ``tz``."""
    p = Feed(spark, root).pings().where(F.col("utc_timestamp").isNotNull())
    return p.select("caid", "utc_timestamp", "date",
                    local_timestamp("utc_timestamp", tz).alias("local_ts"),
                    local_date("utc_timestamp", tz).alias("local_date"),
                    second_of_day("utc_timestamp", tz).alias("second_of_day"),
                    (local_date("utc_timestamp", tz) == F.col("date")).alias("same_day"))


def assign_band_job(spark: SparkSession, root: str, tz: str = standard.TZ) -> DataFrame:
    """Every ping labelled with the flow band holding it on its partition date."""
    feed = Feed(spark, root)
    p = feed.pings().select("caid", "utc_timestamp", "cvegeo", "date")
    return assign_band(p, feed.band_set(standard.FLOW_BAND_SET), tz)


def filter_time_window_job(spark: SparkSession, root: str, window: str = standard.WINDOW,
                           tz: str = standard.TZ) -> DataFrame:
    """The pings inside the standard wall-clock window of their own day."""
    p = Feed(spark, root).pings().select("caid", "utc_timestamp", "cvegeo", "date")
    return filter_time_window(p, window, tz)


def filter_zones_job(spark: SparkSession, root: str, zone_list: str = standard.ZONE_LIST) -> DataFrame:
    """The pings whose census area is in the standard zone list."""
    feed = Feed(spark, root)
    p = feed.pings().select("caid", "utc_timestamp", "cvegeo", "date")
    return filter_zones(p, feed.zone_codes(zone_list))


def read_zone_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Every named zone list as ``(list_name, zone)`` text codes, blanks and repeats removed."""
    return Feed(spark, root).zone_lists()


SCAN_PINGS_DAY_SQL = f"""
SELECT caid, utc_timestamp, cve_ent, cve_mun, cvegeo, make_date(year, month, day) AS date
FROM pings WHERE make_date(year, month, day) = DATE '{standard.EXAMPLE_DAY}'
"""
SCAN_PINGS_RANGE_SQL = f"""
SELECT caid, utc_timestamp, cve_ent, cve_mun, cvegeo, make_date(year, month, day) AS date
FROM pings
WHERE make_date(year, month, day) BETWEEN DATE '{standard.EXAMPLE_RANGE[0]}' AND DATE '{standard.EXAMPLE_RANGE[1]}'
"""
MUNICIPALITY_KEY_SQL = """
SELECT caid, utc_timestamp, cve_ent, cve_mun,
       CASE WHEN cve_ent IS NULL OR cve_mun IS NULL THEN NULL
            ELSE lpad(CAST(cve_ent AS VARCHAR), 2, '0') || lpad(CAST(cve_mun AS VARCHAR), 3, '0') END AS zone,
       CASE WHEN cve_ent IS NULL OR cve_mun IS NULL THEN NULL
            ELSE CAST(cve_ent AS VARCHAR) || lpad(CAST(cve_mun AS VARCHAR), 3, '0') END AS zone_unpadded
FROM pings
"""
DROP_UNLOCATED_SQL = """
SELECT caid, utc_timestamp, cve_ent, cve_mun, cvegeo, make_date(year, month, day) AS date
FROM pings WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL
"""
ASSIGN_BAND_SQL = f"""
WITH {PINGS_CTE},
{bands_cte(standard.FLOW_BAND_SET)}
SELECT p.caid, p.utc_timestamp, p.cvegeo, p.date, bd.band
FROM p JOIN bands bd ON {in_band('p.utc_timestamp', 'p.date')}
"""
FILTER_TIME_WINDOW_SQL = """
SELECT caid, utc_timestamp, cvegeo, make_date(year, month, day) AS date
FROM pings
WHERE DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) = make_date(year, month, day)
  AND (utc_timestamp % 86400) BETWEEN 6 * 3600 AND 10 * 3600
"""
FILTER_ZONES_SQL = f"""
WITH {codes_cte(standard.ZONE_LIST)}
SELECT caid, utc_timestamp, cvegeo, make_date(year, month, day) AS date
FROM pings WHERE cvegeo IN (SELECT zone FROM codes)
"""
READ_ZONE_LIST_SQL = """
SELECT DISTINCT list_name, CVEGEO AS zone FROM zone_lists
WHERE CVEGEO IS NOT NULL AND length(regexp_replace(CVEGEO, '\\s', '', 'g')) > 0
"""

# -- quality reports --------------------------------------------------------------------


def ping_quality_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily counters of missing ids, times and geography, misfiled and repeated rows."""
    raw = Feed(spark, root).raw_pings()
    counters = raw.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("caid").isNull(), 1)).alias("null_caid"),
        F.count(F.when(F.col("caid") == quality.ZEROED_ID, 1)).alias("zeroed_id"),
        F.count(F.when(F.col("utc_timestamp").isNull(), 1)).alias("null_time"),
        F.count(F.when(F.col("cve_ent").isNull() | F.col("cve_mun").isNull(), 1)).alias("unlocated"),
        F.count(F.when(F.col("cvegeo").isNull(), 1)).alias("no_area"),
        F.count(F.when(quality.misfiled(), 1)).alias("misfiled"),
        F.count(F.when(quality.code_mismatch(), 1)).alias("code_mismatch"))
    stored = [c for c in raw.columns if c != "date"]
    repeats = (quality.copies(raw, stored).withColumn("date", F.make_date("year", "month", "day"))
               .groupBy("date").agg(F.sum(F.col("copies") - 1).alias("repeated")))
    return counters.join(repeats, "date", "left").select(
        "date", "n_rows", "null_caid", "zeroed_id", "null_time", "unlocated", "no_area", "misfiled",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"), "code_mismatch")


def misfiled_pings_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored under a partition other than their UTC observation date."""
    p = Feed(spark, root).pings()
    return p.where(quality.misfiled()).select(
        "caid", "utc_timestamp", "cvegeo", "date",
        quality.observed_date().alias("observed_date"),
        F.datediff("date", quality.observed_date()).alias("days_late"))


def repeated_pings_job(spark: SparkSession, root: str) -> DataFrame:
    """Full rows the feed delivered more than once, with their number of copies."""
    raw = Feed(spark, root).raw_pings()
    stored = [c for c in raw.columns if c != "date"]
    return (quality.copies(raw, stored).where(F.col("copies") > 1)
            .select("caid", "utc_timestamp", "cvegeo", "received_at",
                    F.make_date("year", "month", "day").alias("date"), "copies"))


def timestamp_ties_job(spark: SparkSession, root: str) -> DataFrame:
    """Device-seconds observed in two or more census areas, with the first and last area."""
    p = Feed(spark, root).pings().where(F.col("caid").isNotNull() & F.col("utc_timestamp").isNotNull())
    return (p.groupBy("date", "caid", "utc_timestamp")
            .agg(F.count_distinct("cvegeo").alias("zones"),
                 F.min("cvegeo").alias("first_zone"), F.max("cvegeo").alias("last_zone"))
            .where(F.col("zones") >= 2))


def device_day_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device and date: pings, timed pings, time span, areas and municipalities seen."""
    p = Feed(spark, root).pings().where(F.col("caid").isNotNull())
    return p.groupBy("date", "caid").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count("utc_timestamp").alias("timed"),
        F.min("utc_timestamp").alias("first_ts"),
        F.max("utc_timestamp").alias("last_ts"),
        F.count_distinct("cvegeo").alias("areas"),
        F.count_distinct(municipality_key("cve_ent", "cve_mun")).alias("municipalities"))


def arrival_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition by delivery delay bucket."""
    raw = Feed(spark, root).raw_pings()
    return (raw.withColumn("bucket", quality.delay_bucket())
            .groupBy("date", "bucket").agg(F.count(F.lit(1)).alias("n_rows")))


def missing_days_report_job(spark: SparkSession, root: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Per day of the span: partition present, rows stored, and late rows observed that day."""
    feed = Feed(spark, root)
    lo, hi = feed.span()
    lo = parse_date(start) if start else lo
    hi = parse_date(end) if end else hi
    p = feed.pings(("utc_timestamp",))
    stored = p.groupBy("date").agg(F.count(F.lit(1)).alias("__rows"))
    late = (p.where(F.col("utc_timestamp").isNotNull())
            .withColumn("__obs", quality.observed_date())
            .where(F.col("__obs") < F.col("date"))
            .groupBy(F.col("__obs").alias("date")).agg(F.count(F.lit(1)).alias("__late")))
    cal = day_calendar(spark, lo, hi)
    return (cal.join(stored, "date", "left").join(late, "date", "left")
            .select("date", F.coalesce(F.col("__rows") > 0, F.lit(False)).alias("present"),
                    F.coalesce("__rows", F.lit(0)).cast("bigint").alias("pings"),
                    F.coalesce("__late", F.lit(0)).cast("bigint").alias("late_in")))


def quarantine_bad_pings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sets aside rows that can never place a device in time; writes clean and quarantined tables.

    A row without a device id is ``no_device``; else a row without a time is
    ``no_time``. The clean rows are written partitioned by date, the quarantined rows
    with their reason; the quarantined table is returned as read back.
    """
    feed = Feed(spark, root)
    raw = feed.raw_pings()
    reason = (F.when(F.col("caid").isNull(), F.lit("no_device"))
              .when(F.col("utc_timestamp").isNull(), F.lit("no_time")))
    tagged = raw.withColumn("reason", reason)
    folder = out or run_dir(spark, "quarantine")
    (tagged.where(F.col("reason").isNull()).drop("reason").hint("rebalance", "date")
     .write.mode("errorifexists").partitionBy("date").parquet(f"{folder}/clean"))
    (tagged.where(F.col("reason").isNotNull())
     .select("caid", "utc_timestamp", "cvegeo", "date", "reason")
     .write.mode("errorifexists").parquet(f"{folder}/quarantined"))
    return spark.read.parquet(f"{folder}/quarantined")


def distinct_pings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The feed without exact repeats, written partitioned by year, month and day."""
    raw = Feed(spark, root).raw_pings()
    stored = [c for c in raw.columns if c != "date"]
    folder = out or run_dir(spark, "distinct-pings")
    days = ["year", "month", "day"]
    (raw.select(*stored).distinct().hint("rebalance", *days)
     .write.mode("errorifexists").partitionBy(*days).parquet(folder))
    back = spark.read.parquet(folder)
    return back.select(*stored)


PING_QUALITY_BY_DAY_SQL = """
WITH r AS (SELECT * FROM pings),
dup AS (
  SELECT make_date(year, month, day) AS date, sum(c - 1) AS repeated
  FROM (SELECT caid, id_type, utc_timestamp, latitude, longitude, horizontal_accuracy, cve_ent, cve_mun, cvegeo, received_at, year, month, day, count(*) AS c FROM r GROUP BY ALL) GROUP BY ALL
)
SELECT make_date(year, month, day) AS date, count(*) AS n_rows,
       count(*) FILTER (WHERE caid IS NULL) AS null_caid,
       count(*) FILTER (WHERE caid = '00000000-0000-0000-0000-000000000000') AS zeroed_id,
       count(*) FILTER (WHERE utc_timestamp IS NULL) AS null_time,
       count(*) FILTER (WHERE cve_ent IS NULL OR cve_mun IS NULL) AS unlocated,
       count(*) FILTER (WHERE cvegeo IS NULL) AS no_area,
       count(*) FILTER (WHERE utc_timestamp IS NOT NULL
                        AND DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) <> make_date(year, month, day))
         AS misfiled,
       CAST(any_value(dup.repeated) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL AND cvegeo IS NOT NULL
                        AND NOT starts_with(cvegeo, lpad(CAST(cve_ent AS VARCHAR), 2, '0')
                                                    || lpad(CAST(cve_mun AS VARCHAR), 3, '0'))) AS code_mismatch
FROM r JOIN dup ON dup.date = make_date(year, month, day)
GROUP BY make_date(year, month, day)
"""
MISFILED_PINGS_SQL = """
SELECT caid, utc_timestamp, cvegeo, make_date(year, month, day) AS date,
       DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) AS observed_date,
       CAST(make_date(year, month, day) - (DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER)) AS INTEGER)
         AS days_late
FROM pings
WHERE utc_timestamp IS NOT NULL
  AND DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) <> make_date(year, month, day)
"""
REPEATED_PINGS_SQL = """
SELECT caid, utc_timestamp, cvegeo, received_at, make_date(year, month, day) AS date, copies
FROM (SELECT caid, id_type, utc_timestamp, latitude, longitude, horizontal_accuracy, cve_ent, cve_mun, cvegeo, received_at, year, month, day, count(*) AS copies FROM pings GROUP BY ALL)
WHERE copies > 1
"""
TIMESTAMP_TIES_SQL = """
SELECT make_date(year, month, day) AS date, caid, utc_timestamp, count(DISTINCT cvegeo) AS zones,
       min(cvegeo) AS first_zone, max(cvegeo) AS last_zone
FROM pings WHERE caid IS NOT NULL AND utc_timestamp IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT cvegeo) >= 2
"""
DEVICE_DAY_ACTIVITY_SQL = f"""
WITH {PINGS_CTE}
SELECT date, caid, count(*) AS pings, count(utc_timestamp) AS timed, min(utc_timestamp) AS first_ts,
       max(utc_timestamp) AS last_ts, count(DISTINCT cvegeo) AS areas, count(DISTINCT mun) AS municipalities
FROM p WHERE caid IS NOT NULL GROUP BY date, caid
"""
ARRIVAL_LATENESS_SQL = """
WITH d AS (
  SELECT make_date(year, month, day) AS date, utc_timestamp,
         epoch_us(received_at) - utc_timestamp * 1000000 AS delay FROM pings
)
SELECT date,
       CASE WHEN utc_timestamp IS NULL THEN 'no_time' WHEN delay < 0 THEN 'negative'
            WHEN delay < 60000000 THEN 'under_1m' WHEN delay < 3600000000 THEN '1m_1h'
            WHEN delay < 86400000000 THEN '1h_1d' ELSE 'over_1d' END AS bucket,
       count(*) AS n_rows
FROM d GROUP BY ALL
"""
MISSING_DAYS_REPORT_SQL = f"""
WITH {PINGS_CTE},
cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series((SELECT min(date) FROM p), (SELECT max(date) FROM p), INTERVAL 1 DAY) AS g(d)
),
s AS (SELECT date, count(*) AS n FROM p GROUP BY date),
l AS (
  SELECT DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) AS date, count(*) AS n
  FROM p WHERE utc_timestamp IS NOT NULL AND DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) < date
  GROUP BY 1
)
SELECT cal.date, coalesce(s.n, 0) > 0 AS present, coalesce(s.n, 0) AS pings, coalesce(l.n, 0) AS late_in
FROM cal LEFT JOIN s USING (date) LEFT JOIN l USING (date)
"""
QUARANTINE_BAD_PINGS_SQL = """
SELECT caid, utc_timestamp, cvegeo, make_date(year, month, day) AS date,
       CASE WHEN caid IS NULL THEN 'no_device' ELSE 'no_time' END AS reason
FROM pings WHERE caid IS NULL OR utc_timestamp IS NULL
"""
DISTINCT_PINGS_SQL = "SELECT DISTINCT * FROM pings"

# -- validation of parameter tables -----------------------------------------------------


def validate_band_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Each band's seconds, whether jobs can use it, and overlaps within its set.

    Overlaps are found with running extremes over the set's bands sorted by start,
    so no pairs of bands are formed.
    """
    raw = Feed(spark, root).table("band_sets")

    def seconds(c: str):
        parts = F.split(F.col(c), ":")
        return (parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int"))

    b = raw.select("set_name", "band", seconds("start_time").alias("start_s"),
                   seconds("end_time").alias("end_s"))
    b = b.withColumn("usable", F.col("start_s") <= F.col("end_s"))
    order = Window.partitionBy("set_name").orderBy("start_s", "end_s", "band")
    usable_end = F.when(F.col("usable"), F.col("end_s"))
    usable_start = F.when(F.col("usable"), F.col("start_s"))
    prev_end = F.max(usable_end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(usable_start).over(order.rowsBetween(1, Window.unboundedFollowing))
    overlaps = F.col("usable") & (F.coalesce(prev_end >= F.col("start_s"), F.lit(False))
                                  | F.coalesce(next_start <= F.col("end_s"), F.lit(False)))
    return b.select("set_name", "band", "start_s", "end_s", "usable", overlaps.alias("overlaps"))


VALIDATE_BAND_SETS_SQL = """
WITH b AS (
  SELECT set_name, band,
         CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
           + CAST(split_part(start_time, ':', 3) AS INT) AS start_s,
         CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
           + CAST(split_part(end_time, ':', 3) AS INT) AS end_s
  FROM band_sets
)
SELECT a.set_name, a.band, a.start_s, a.end_s, a.start_s <= a.end_s AS usable,
       a.start_s <= a.end_s AND EXISTS (
         SELECT 1 FROM b o WHERE o.set_name = a.set_name AND o.band <> a.band AND o.start_s <= o.end_s
           AND o.start_s <= a.end_s AND a.start_s <= o.end_s) AS overlaps
FROM b a
"""


def validate_zone_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Per zone list: entries, usable codes, blanks, repeats, malformed and unseen codes."""
    feed = Feed(spark, root)
    raw = feed.table("zone_lists")
    codes = feed.zone_lists()
    seen = feed.pings(("cvegeo",)).where(F.col("cvegeo").isNotNull()).select(
        F.col("cvegeo").alias("zone")).distinct().withColumn("__seen", F.lit(True))
    blank = F.length(F.regexp_replace(F.coalesce(F.col("CVEGEO"), F.lit("")), r"\s", "")) == 0
    entries = raw.groupBy("list_name").agg(F.count(F.lit(1)).alias("entries"),
                                           F.count(F.when(blank, 1)).alias("blank"))
    per_code = (codes.join(seen, "zone", "left")
                .groupBy("list_name").agg(
                    F.count(F.lit(1)).alias("codes"),
                    F.count(F.when(~F.col("zone").rlike(r"^[0-9]{12}[0-9A]$"), 1)).alias("malformed"),
                    F.count(F.when(F.col("__seen").isNull(), 1)).alias("unseen")))
    out = entries.join(per_code, "list_name", "left").fillna(0, ["codes", "malformed", "unseen"])
    return out.select(
        "list_name", "entries", F.col("codes").cast("bigint").alias("codes"), "blank",
        (F.col("entries") - F.col("blank") - F.col("codes")).cast("bigint").alias("repeats"),
        F.col("malformed").cast("bigint").alias("malformed"),
        F.col("unseen").cast("bigint").alias("unseen"),
        (F.col("codes") > 0).alias("usable"))


VALIDATE_ZONE_LISTS_SQL = """
WITH c AS (
  SELECT DISTINCT list_name, CVEGEO AS zone FROM zone_lists
  WHERE CVEGEO IS NOT NULL AND length(regexp_replace(CVEGEO, '\\s', '', 'g')) > 0
),
e AS (
  SELECT list_name, count(*) AS entries,
         count(*) FILTER (WHERE length(regexp_replace(coalesce(CVEGEO, ''), '\\s', '', 'g')) = 0) AS blank
  FROM zone_lists GROUP BY list_name
),
k AS (
  SELECT list_name, count(*) AS codes,
         count(*) FILTER (WHERE NOT regexp_full_match(zone, '[0-9]{12}[0-9A]')) AS malformed,
         count(*) FILTER (WHERE zone NOT IN (SELECT cvegeo FROM pings WHERE cvegeo IS NOT NULL)) AS unseen
  FROM c GROUP BY list_name
)
SELECT e.list_name, e.entries, coalesce(k.codes, 0) AS codes, e.blank,
       e.entries - e.blank - coalesce(k.codes, 0) AS repeats, coalesce(k.malformed, 0) AS malformed,
       coalesce(k.unseen, 0) AS unseen, coalesce(k.codes, 0) > 0 AS usable
FROM e LEFT JOIN k USING (list_name)
"""

# -- estimates --------------------------------------------------------------------------


def approx_device_count_day_job(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per partition date (HyperLogLog++, relative error ``rsd``)."""
    p = Feed(spark, root).pings(("caid",))
    return p.groupBy("date").agg(F.approx_count_distinct("caid", rsd).cast("double").alias("devices_est"))


def approx_dwell_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the gap between consecutive pings per day."""
    hops = dwell_time(next_ping(flows.municipality_pings(Feed(spark, root).pings())))
    gaps = hops.where(F.col("dwell_time").isNotNull())
    q = F.percentile_approx("dwell_time", [0.5, 0.9, 0.99], accuracy)
    return (gaps.groupBy("date").agg(F.count(F.lit(1)).alias("gaps"), q.alias("__q"))
            .select("date", "gaps", F.col("__q")[0].cast("bigint").alias("p50"),
                    F.col("__q")[1].cast("bigint").alias("p90"), F.col("__q")[2].cast("bigint").alias("p99")))


LOCAL_TIME_SQL = """
WITH t AS (
  SELECT caid, utc_timestamp, make_date(year, month, day) AS date,
         timezone('America/Mexico_City', to_timestamp(utc_timestamp)) AS local_ts
  FROM pings WHERE utc_timestamp IS NOT NULL
)
SELECT caid, utc_timestamp, date, local_ts, CAST(local_ts AS DATE) AS local_date,
       hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts) AS second_of_day,
       CAST(local_ts AS DATE) = date AS same_day
FROM t
"""
