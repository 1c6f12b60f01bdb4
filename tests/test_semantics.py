"""Edge cases of time bands, zone keys, dwell thresholds, ordering and NULLs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobiflow.functions.bands import FLOW_BANDS, Band, parse_clock
from mobiflow.functions.clock import local_date, local_timestamp, second_of_day
from mobiflow.functions.names import band_flow_file, endpoint_file, window_flow_file
from mobiflow.functions.zones import municipality_key
from mobiflow.operators.filters import assign_band, parse_window
from mobiflow.plans import flows
from tests.fixture import MIDNIGHT, codes_df, pings_df


def test_municipality_key_pads_and_keeps_nulls(spark):
    df = spark.createDataFrame([(2, 4), (9, 2), (15, 33), (None, 4), (2, None)], "e int, m int")
    rows = df.select(municipality_key("e", "m").alias("k"),
                     municipality_key("e", "m", pad_state=False).alias("u")).collect()
    assert [(r.k, r.u) for r in rows] == [("02004", "2004"), ("09002", "9002"), ("15033", "15033"),
                                          (None, None), (None, None)]


def test_municipality_key_accepts_digit_strings(spark):
    df = spark.createDataFrame([("09", "002"), ("2", "4")], "e string, m string")
    assert [r.k for r in df.select(municipality_key("e", "m").alias("k")).collect()] == ["09002", "02004"]


def test_band_edges(spark):
    times = [0, 1, 21600, 21601, 86399]
    df = spark.createDataFrame([(MIDNIGHT + t,) for t in times], "utc_timestamp bigint") \
        .withColumn("date", F.lit(dt.date(2021, 1, 15)))
    got = {r.utc_timestamp - MIDNIGHT: r.band for r in assign_band(df, FLOW_BANDS).collect()}
    assert got == {1: "Madrugada", 21600: "Madrugada", 21601: "Mañana", 86399: "MediaNoche"}


def test_band_needs_the_partition_date(spark):
    df = spark.createDataFrame([(MIDNIGHT - 3600,)], "utc_timestamp bigint") \
        .withColumn("date", F.lit(dt.date(2021, 1, 15)))
    assert assign_band(df, FLOW_BANDS).count() == 0


def test_inverted_band_is_skipped_with_a_warning(spark):
    bands = (Band.from_clock("pico", "06:30:00", "09:30:00"), Band.from_clock("nocturna", "22:00:00", "05:00:00"))
    df = spark.createDataFrame([(MIDNIGHT + 23 * 3600,), (MIDNIGHT + 7 * 3600,)], "utc_timestamp bigint") \
        .withColumn("date", F.lit(dt.date(2021, 1, 15)))
    with pytest.warns(UserWarning, match="nocturna"):
        rows = assign_band(df, bands).collect()
    assert [r.band for r in rows] == ["pico"]


def test_overlapping_bands_repeat_the_row(spark):
    bands = (Band.from_clock("x", "06:00:00", "08:00:00"), Band.from_clock("y", "07:00:00", "09:00:00"))
    df = spark.createDataFrame([(MIDNIGHT + 7 * 3600 + 30,)], "utc_timestamp bigint") \
        .withColumn("date", F.lit(dt.date(2021, 1, 15)))
    assert sorted(r.band for r in assign_band(df, bands).collect()) == ["x", "y"]


def test_clock_parsing():
    assert parse_clock("06:00:01") == 21601
    assert parse_window("06:00-10:00") == (21600, 36000)
    assert parse_window("12:00-12:00") == (43200, 43200)
    for bad in ["10:00-06:00", "25:00-26:00", "6:00-10:00", None]:
        with pytest.raises(ValueError):
            parse_window(bad)


def test_local_time_is_independent_of_session_zone(spark):
    ts = MIDNIGHT + 3 * 3600
    df = spark.createDataFrame([(ts,)], "t bigint")
    for zone in ["UTC", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = df.select(local_timestamp("t", "America/Mexico_City").alias("lt"),
                      local_date("t", "America/Mexico_City").alias("ld"),
                      second_of_day("t", "America/Mexico_City").alias("s"),
                      local_date("t").alias("ud"), second_of_day("t").alias("us")).first()
        assert r.lt == dt.datetime(2021, 1, 14, 21, 0, 0)
        assert r.ld == dt.date(2021, 1, 14) and r.s == 21 * 3600
        assert r.ud == dt.date(2021, 1, 15) and r.us == 3 * 3600
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")


def test_late_utc_partition_gets_no_band_in_local_zone(spark):
    pings = pings_df(spark, [("z", "03:00:00", "A"), ("z", "04:00:00", "B")])
    assert flows.municipality_band_flows(pings, FLOW_BANDS, 300, tz="America/Mexico_City").count() == 0


def test_dwell_threshold_is_strict(spark):
    rows = [("z", "08:00:00", "A"), ("z", "08:05:00", "B"), ("z", "08:10:01", "C")]
    got = flows.municipality_band_flows(pings_df(spark, rows), FLOW_BANDS, 300).collect()
    assert [(r.source, r.target) for r in got] == [("09003", "15033")]


def test_no_move_across_partitions(spark):
    late = pings_df(spark, [("z", "23:50:00", "A")])
    next_day = pings_df(spark, [("z", MIDNIGHT + 86400 + 600, "B")], day=dt.date(2021, 1, 16))
    assert flows.municipality_band_flows(late.unionByName(next_day), FLOW_BANDS, 300).count() == 0


def test_null_time_counts_as_device_but_never_moves(spark):
    p = pings_df(spark, [("z", None, "A"), ("y", "07:00:00", "A"), ("y", "07:30:00", "C")])
    rows = flows.zone_band_flows(p, codes_df(spark), FLOW_BANDS, 300, keep_counts=True).collect()
    assert [(r.n, r.devices) for r in rows] == [(1, 2)]
    w = flows.window_flows(p, "06:00-10:00", codes_df(spark), 300, keep_counts=True).collect()
    assert [r.devices for r in w] == [1]


def test_raising_dwell_never_adds_weight(spark):
    p = pings_df(spark)
    low = {(r.band, r.source, r.target): r.w for r in flows.municipality_band_flows(p, FLOW_BANDS, 0).collect()}
    high = {(r.band, r.source, r.target): r.w for r in flows.municipality_band_flows(p, FLOW_BANDS, 600).collect()}
    assert set(high) <= set(low) and all(high[k] <= low[k] for k in high)


def test_file_names():
    d = dt.date(2025, 2, 5)
    assert endpoint_file("mañana", d) == "red_municipal_mañana_2025_02_05.csv"
    assert band_flow_file("od_cvegeo", d, "Mañana", "  a-b ") == "a-b_od_cvegeo_2025_02_05_Mañana.csv"
    assert band_flow_file("od_municipio_all", d, "Tarde", "") == "od_municipio_all_2025_02_05_Tarde.csv"
    assert window_flow_file(d, "06:00-10:00", "a-b") == "a_b_od_cvegeo_2025_02_05_06_00_10_00.csv"
