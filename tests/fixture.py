"""Hand-made pings of one day on which the four network jobs all give different answers.

All rows are invented for the tests. The day is 2021-01-15 (midnight is epoch
1610668800), with six places:

====  ======  ======  ===============  ============
name  state   mun.    census area      municipality
====  ======  ======  ===============  ============
A     9       2       0900200010010    09002
A2    9       2       0900200010025    09002
B     9       3       090030001002A    09003
C     15      33      1503300010030    15033
X     2       4       0200400010040    02004
N     NULL    NULL    NULL             NULL
====  ======  ======  ===============  ============

The zone list holds A (twice), A2, B and C.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.sources.pings import typed

DAY = dt.date(2021, 1, 15)
MIDNIGHT = 1610668800

PLACES = {
    "A": (9, 2, "0900200010010"),
    "A2": (9, 2, "0900200010025"),
    "B": (9, 3, "090030001002A"),
    "C": (15, 33, "1503300010030"),
    "X": (2, 4, "0200400010040"),
    "N": (None, None, None),
}

# (device, HH:MM:SS, place)
PINGS = [
    ("a", "07:00:00", "A"), ("a", "07:10:00", "B"), ("a", "07:20:00", "A"),
    ("b", "08:00:00", "A"), ("b", "08:05:00", "B"), ("b", "08:10:01", "C"),
    ("c", "09:50:00", "A"), ("c", "10:20:00", "C"),
    ("d", "07:00:00", "A"), ("d", "07:10:00", "X"), ("d", "07:20:00", "B"),
    ("e", "07:00:00", "A"), ("e", "07:10:00", "N"), ("e", "07:20:00", "C"),
    ("f", "00:00:00", "A"), ("f", "06:00:00", "B"), ("f", "06:30:00", "C"),
    ("g", "15:00:00", "A"), ("g", "15:10:00", "A2"),
    ("h", "12:00:00", "N"),
    (None, "22:00:00", "B"), (None, "22:10:00", "C"),
]

ZONE_LIST = ["0900200010010", "0900200010010", "0900200010025", "090030001002A", "1503300010030"]

SCHEMA = ("caid string, utc_timestamp bigint, cve_ent int, cve_mun int, cvegeo string, "
          "year int, month int, day int")


def clock(text: str) -> int:
    h, m, s = (int(x) for x in text.split(":"))
    return MIDNIGHT + h * 3600 + m * 60 + s


def ping_rows(rows, day: dt.date = DAY):
    out = []
    for device, at, place in rows:
        ent, mun, area = PLACES[place]
        ts = clock(at) if isinstance(at, str) else at
        out.append((device, ts, ent, mun, area, day.year, day.month, day.day))
    return out


def pings_df(spark: SparkSession, rows=None, day: dt.date = DAY) -> DataFrame:
    raw = spark.createDataFrame(ping_rows(PINGS if rows is None else rows, day), SCHEMA)
    return typed(raw.withColumn("date", F.make_date("year", "month", "day")))


def codes_df(spark: SparkSession, codes=None) -> DataFrame:
    return spark.createDataFrame([(c,) for c in (ZONE_LIST if codes is None else codes)], "zone string")
