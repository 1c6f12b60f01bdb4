"""Launchable jobs about devices over many days: stays, homes, commuting, meetings and range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.clock import local_date
from mobiflow.operators.filters import with_municipality
from mobiflow.operators.residents import (
    ZEROED_ID,
    commuting_pairs,
    homes_and_workplaces,
    meetings_by_home,
    metropolitan_areas,
    weekly_ranges,
)
from mobiflow.operators.routes import frequent_routes
from mobiflow.operators.stays import device_stays
from mobiflow.plans.sql import PINGS_CTE
from mobiflow.sources.feed import Feed


def _observed(spark: SparkSession, root: str) -> DataFrame:
    """``(date, caid, utc_timestamp, zone)`` of located pings, by the date of the observation."""
    return (with_municipality(Feed(spark, root).pings().where("caid IS NOT NULL AND utc_timestamp IS NOT NULL"))
            .where(F.col("zone").isNotNull())
            .select(local_date("utc_timestamp").alias("date"), "caid", "utc_timestamp", "zone"))


def device_stays_job(spark: SparkSession, root: str) -> DataFrame:
    """Each device's day split into stays in one municipality, with arrival, departure and length.

    A row filed late joins the day it was observed. Pings without a place don't end a stay.
    """
    return device_stays(_observed(spark, root))


def frequent_routes_job(spark: SparkSession, root: str, least_devices: int = 10) -> DataFrame:
    """Routes through three or more municipalities that at least ``least_devices`` devices follow.

    Networks of single moves can't show whether those who go from A to B go on to C.
    """
    return frequent_routes(device_stays(_observed(spark, root).where(F.col("caid") != ZEROED_ID)), least_devices)


def commuting_network_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices per pair of home and weekday workplace municipality, and their share of the home's devices."""
    return commuting_pairs(homes_and_workplaces(with_municipality(Feed(spark, root).pings())))


def metropolitan_areas_job(spark: SparkSession, root: str, least_share: float = 0.15) -> DataFrame:
    """Which municipalities form one metropolitan area, and its centre, by where residents work."""
    places = homes_and_workplaces(with_municipality(Feed(spark, root).pings()))
    return metropolitan_areas(commuting_pairs(places).select("home", "work", "devices"), least_share)


def colocation_network_job(spark: SparkSession, root: str) -> DataFrame:
    """How often residents of two municipalities are in one census area within one hour."""
    pings = Feed(spark, root).pings()
    return meetings_by_home(pings, homes_and_workplaces(with_municipality(pings)))


def mobility_range_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    """Median distance that residents of each municipality keep from their week's centre."""
    pings = with_municipality(Feed(spark, root).pings(
        ("caid", "utc_timestamp", "cve_ent", "cve_mun", "latitude", "longitude")))
    return weekly_ranges(pings, homes_and_workplaces(pings))


_OBSERVED = f"""{PINGS_CTE},
o AS (
  SELECT DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) AS day, utc_timestamp % 86400 AS second,
         caid, utc_timestamp, mun, cvegeo
  FROM p WHERE caid IS NOT NULL AND utc_timestamp IS NOT NULL
)"""

DEVICE_STAYS_SQL = f"""
WITH {_OBSERVED},
s AS (
  SELECT *, lag(mun) OVER w IS DISTINCT FROM mun AS begins FROM o WHERE mun IS NOT NULL
  WINDOW w AS (PARTITION BY day, caid ORDER BY utc_timestamp, mun)
),
r AS (
  SELECT *, sum(CAST(begins AS BIGINT)) OVER (PARTITION BY day, caid ORDER BY utc_timestamp, mun ROWS UNBOUNDED PRECEDING)
    AS stay FROM s
)
SELECT day AS date, caid, CAST(stay AS BIGINT) AS stay, min(mun) AS zone, min(utc_timestamp) AS arrived,
       max(utc_timestamp) AS departed, max(utc_timestamp) - min(utc_timestamp) AS seconds
FROM r GROUP BY day, caid, stay"""

FREQUENT_ROUTES_SQL = f"""
WITH stays AS ({DEVICE_STAYS_SQL}),
path AS (
  SELECT caid, date, list(zone ORDER BY stay) AS zones FROM stays
  WHERE caid <> '00000000-0000-0000-0000-000000000000' GROUP BY caid, date
),
starts AS (SELECT caid, zones, unnest(range(1, len(zones) - 1)) AS a FROM path),
routes AS (SELECT caid, zones, a, unnest(range(a + 2, len(zones) + 1)) AS b FROM starts)
SELECT array_to_string(zones[a:b], '>') AS route, any_value(b - a + 1) AS places, count(DISTINCT caid) AS devices,
       count(*) AS trips
FROM routes GROUP BY route HAVING count(DISTINCT caid) >= 10"""

_HOMES = f"""{_OBSERVED},
place AS (
  SELECT caid, CASE WHEN second >= 75601 OR second BETWEEN 1 AND 21600 THEN 'home'
                    WHEN second BETWEEN 36001 AND 61200 AND isodow(day) <= 5 THEN 'work' END AS role,
         mun, count(DISTINCT day) AS dates, count(DISTINCT utc_timestamp) AS times
  FROM o WHERE mun IS NOT NULL AND caid <> '00000000-0000-0000-0000-000000000000' GROUP BY ALL
),
best AS (
  SELECT * FROM place WHERE role IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY caid, role ORDER BY dates DESC, times DESC, mun) = 1
),
home AS (SELECT caid, mun AS home FROM best WHERE role = 'home'),
work AS (SELECT caid, mun AS work FROM best WHERE role = 'work')"""

COMMUTING_NETWORK_SQL = f"""
WITH {_HOMES}
SELECT home, work, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY home) AS share
FROM home JOIN work USING (caid) GROUP BY home, work"""

METROPOLITAN_AREAS_SQL = f"""
WITH RECURSIVE commuting AS ({COMMUTING_NETWORK_SQL}),
zones AS (SELECT home AS zone FROM commuting UNION SELECT work FROM commuting),
sizes AS (
  SELECT zone, CAST(coalesce((SELECT sum(devices) FROM commuting WHERE home = zone), 0) AS BIGINT) AS residents,
         CAST(coalesce((SELECT sum(devices) FROM commuting WHERE work = zone), 0) AS BIGINT) AS workers
  FROM zones
),
main AS (
  SELECT home AS zone, work AS goal, devices, s.workers AS there FROM commuting JOIN sizes s ON s.zone = work WHERE home <> work
  QUALIFY row_number() OVER (PARTITION BY home ORDER BY devices DESC, s.workers DESC, work) = 1
),
tied AS (
  SELECT s.*, CASE WHEN devices * 100 >= 15 * residents AND (there > workers OR there = workers AND goal < zone) THEN goal END
    AS attached_to
  FROM sizes s LEFT JOIN main USING (zone)
),
up AS (
  SELECT zone, zone AS centre FROM tied WHERE attached_to IS NULL
  UNION ALL SELECT t.zone, up.centre FROM tied t JOIN up ON t.attached_to = up.zone
)
SELECT zone, attached_to, centre, residents, workers FROM tied JOIN up USING (zone)"""

COLOCATION_NETWORK_SQL = f"""
WITH {_HOMES},
v AS (
  SELECT DISTINCT caid, home, cvegeo, utc_timestamp // 3600 AS hour
  FROM o JOIN home USING (caid) WHERE cvegeo IS NOT NULL
),
m AS (
  SELECT least(a.home, b.home) AS home_a, greatest(a.home, b.home) AS home_b, count(*) AS meetings
  FROM v a JOIN v b ON a.cvegeo = b.cvegeo AND a.hour = b.hour AND a.caid < b.caid GROUP BY ALL
),
n AS (SELECT home, count(*) AS n FROM home GROUP BY home)
SELECT home_a, home_b, meetings, CASE WHEN home_a = home_b THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END AS pairs,
       meetings / CASE WHEN home_a = home_b THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END AS rate
FROM m JOIN n a ON a.home = home_a JOIN n b ON b.home = home_b"""
