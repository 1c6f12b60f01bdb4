"""The four network jobs on the hand-made day, with results worked out by hand."""

from mobiflow.functions.bands import FLOW_BANDS
from mobiflow.plans import flows
from tests.fixture import codes_df, pings_df

A, A2, B, C = "0900200010010", "0900200010025", "090030001002A", "1503300010030"


def test_municipality_band_flows(spark):
    rows = flows.municipality_band_flows(pings_df(spark), FLOW_BANDS, 300).collect()
    assert {r["w"] for r in rows} == {125000.0}
    assert sorted((r["band"], r["source"], r["target"]) for r in rows) == sorted([
        ("Madrugada", "09003", "15033"),
        ("Mañana", "02004", "09003"), ("Mañana", "09002", "02004"), ("Mañana", "09002", "09003"),
        ("Mañana", "09002", "15033"), ("Mañana", "09003", "09002"), ("Mañana", "09003", "15033"),
        ("MediaNoche", "09003", "15033"),
    ])


def test_zone_band_flows(spark):
    rows = flows.zone_band_flows(pings_df(spark), codes_df(spark), FLOW_BANDS, 300, keep_counts=True).collect()
    assert {r["devices"] for r in rows} == {7}
    got = {(r["band"], r["source"], r["target"]): r["n"] for r in rows}
    assert got == {
        ("Madrugada", B, C): 1,
        ("Mañana", A, B): 2, ("Mañana", A, C): 2, ("Mañana", B, A): 1, ("Mañana", B, C): 1,
        ("Tarde", A, A2): 1,
        ("MediaNoche", B, C): 1,
    }


def test_window_flows(spark):
    rows = flows.window_flows(pings_df(spark), "06:00-10:00", codes_df(spark), 300, keep_counts=True).collect()
    assert {r["devices"] for r in rows} == {6}
    assert {(r["source"], r["target"]): r["n"] for r in rows} == {(A, B): 2, (A, C): 1, (B, A): 1, (B, C): 2}
    assert {r["w"] for r in rows} == {2 * 1e6 / 6, 1e6 / 6}


def test_zone_to_municipality_keeps_moves_inside_a_municipality(spark):
    rows = flows.zone_to_municipality_flows(pings_df(spark), FLOW_BANDS, 300).collect()
    assert ("Tarde", "09002", "09002") in {(r["band"], r["source"], r["target"]) for r in rows}
