"""Stays, weekly ranges, the gravity model and file launches, against brute force on small rows."""

import math
import os
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from mobiflow.operators.levels import level_periods
from mobiflow.operators.reach import earliest_arrivals
from mobiflow.operators.residents import metropolitan_areas
from mobiflow.operators.routes import frequent_routes
from mobiflow.operators.stays import device_stays
from mobiflow.plans import flow_jobs, resident_jobs, trend_jobs
from mobiflow.sources.params import read_zone_list_csv
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("limit", [None, 8])
def test_stays_of_busy_devices(spark, limit):
    """Splitting a device's day into time segments changes no stay."""
    rows = [("2025-02-03", who, (i * 7919) % 86400, f"{(i * i) % 3:05d}") for who in ("a", "b") for i in range(120)]
    rows += rows[:30] + [("2025-02-03", "c", 5, "00001")]
    got = device_stays(spark.createDataFrame(rows, "date string, caid string, utc_timestamp bigint, zone string")
                       .selectExpr("cast(date as date) date", "caid", "utc_timestamp", "zone"), limit).collect()
    want = set()
    for who in ("a", "b", "c"):
        runs = groupby(sorted({(t, z) for _, c, t, z in rows if c == who}), key=lambda r: r[1])
        for k, (zone, run) in enumerate(runs, 1):
            times = [t for t, _ in run]
            want.add((who, k, zone, times[0], times[-1], times[-1] - times[0]))
    assert len(got) == len(want) and {tuple(r)[1:] for r in got} == want


def test_stays_sort_the_pings_once(spark):
    """Every further sort in the same task would hold all its pings in memory again."""
    pings = spark.createDataFrame([("a", 5, "00001")], "caid string, utc_timestamp bigint, zone string").selectExpr("date'2025-02-03' date", "*")
    assert device_stays(pings, None)._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_weekly_ranges_match_brute_force(spark):
    root = data_dir("sf0.001")
    homes = dict(duck(root).sql(f"WITH {resident_jobs._HOMES} SELECT caid, home FROM home").fetchall())
    seen = defaultdict(set)
    for caid, t, lat, lon in duck(root).sql(
            "SELECT caid, utc_timestamp, latitude, longitude FROM pings WHERE utc_timestamp IS NOT NULL "
            "AND cve_ent IS NOT NULL AND cve_mun IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)").fetchall():
        if caid in homes:
            seen[(t // 86400 + 3) // 7, caid].add((t, lat, lon))
    ranges = defaultdict(list)
    for (week, caid), points in seen.items():
        x = np.radians([[lat, lon] for _, lat, lon in points])
        c = x.mean(axis=0)
        cosine = np.sin(c[0]) * np.sin(x[:, 0]) + np.cos(c[0]) * np.cos(x[:, 0]) * np.cos(x[:, 1] - c[1])
        ranges[week, homes[caid]].append(math.sqrt(np.mean((6371 * np.arccos(np.clip(cosine, -1, 1))) ** 2)))
    got = {((r.week_start.toordinal() - 719163 + 3) // 7, r.home): r
           for r in resident_jobs.mobility_range_by_week_job(spark, root).collect()}
    assert got.keys() == ranges.keys()
    for key, values in ranges.items():
        assert got[key].devices == len(values) and got[key].median_km == pytest.approx(np.median(values), abs=1e-3)


def test_gravity_model_is_at_its_optimum(spark, scratch):
    rows = trend_jobs.gravity_model_flows_job(spark, data_dir("sf0.001"), out=f"{scratch}/fit").collect()
    moves, expected = np.array([r.moves for r in rows]), np.array([r.expected for r in rows])
    assert moves.sum() > 0 and expected.sum() == pytest.approx(moves.sum(), rel=1e-8)
    log_km = np.log([r.km for r in rows])
    assert (expected * log_km).sum() == pytest.approx((moves * log_km).sum(), rel=1e-8)
    fit = spark.read.parquet(f"{scratch}/fit/parameters").first()
    assert fit.d < 0 < fit.b


def test_anomalies_and_publication_on_more_rows(spark):
    root = data_dir("sf0.01")
    assert_same(trend_jobs.publishable_band_flows_job(spark, root), duck(root), trend_jobs.PUBLISHABLE_BAND_FLOWS_SQL)
    got = trend_jobs.publishable_band_flows_job(spark, root).where("devices < 10 OR source = '*' AND target <> '*'")
    assert got.count() == 0


def test_flows_from_files_alone(spark, scratch):
    """A ping folder and a CSV are enough. Codes stay text, and notes may hold anything."""
    rows = [("a", t, 9, 2, zone, 2025, 2, 3) for t, zone in ((1738562400, "0900200010010"), (1738566000, "090020001001A"))]
    columns = "caid string, utc_timestamp bigint, cve_ent int, cve_mun int, cvegeo string, year int, month int, day int"
    spark.createDataFrame(rows, columns).write.partitionBy("year", "month", "day").parquet(f"{scratch}/pings")
    # Made up for the test: a note with commas, doubled quotes and a line break.
    with open(f"{scratch}/areas.csv", "w", encoding="utf-8") as f:
        f.write('nota,CVEGEO\n"uno, ""dos""\ntres,x",0900200010010\n,090020001001A\n,\n')
    assert {r.zone for r in read_zone_list_csv(spark, f"{scratch}/areas.csv").collect()} == {r[4] for r in rows}
    got = flow_jobs.zone_band_flows_from_files(spark, f"{scratch}/pings", f"{scratch}/areas.csv", 300, f"{scratch}/out")
    assert [tuple(r)[1:] for r in got.collect()] == [("Madrugada", "0900200010010", "090020001001A", 1e6)]
    assert len([n for n in os.listdir(f"{scratch}/out") if n.endswith(".csv")]) == 6
    for text in ("codigo\n1\n", "CVEGEO,nota\n ,x\n"):
        with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as f:
            f.write(text)
        with pytest.raises(ValueError):
            flow_jobs.zone_band_flows_from_files(spark, f"{scratch}/pings", f"{scratch}/bad.csv")


def test_frequent_routes_of_any_length_equal_counting_all_chains(spark):
    rng, rows = random.Random(8), []
    lines = ["abcdefg", "abcabcabc", "gfedcba", "aba"]
    for k in range(60):
        line = rng.choice(lines)
        start = rng.randrange(len(line))
        rows += [(f"2025-02-0{k % 3 + 3}", f"d{k % 25}", 20 * (k // 75) + i, zone) for i, zone in enumerate(line[start:] + rng.choice(["", "x"]), 1)]
    rows = list({row[:3]: row for row in rows}.values())
    paths, taken = defaultdict(dict), defaultdict(list)
    for date, caid, stay, zone in rows:
        paths[date, caid][stay] = zone
    for (_, caid), zones in paths.items():
        path = [zones[stay] for stay in sorted(zones)]
        for a in range(len(path)):
            for b in range(a + 3, len(path) + 1):
                taken[">".join(path[a:b])].append(caid)
    want = {(route, route.count(">") + 1, len(set(who)), len(who)) for route, who in taken.items() if len(set(who)) >= 4}
    got = frequent_routes(spark.createDataFrame(rows, "date string, caid string, stay long, zone string"), 4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and max(r.places for r in got) >= 6


def test_metropolitan_areas_follow_attachments_to_their_end(spark):
    pairs = [("a", "a", 50), ("b", "a", 20), ("b", "b", 30), ("c", "b", 10), ("c", "c", 5), ("d", "a", 1), ("d", "d", 99),
             ("e", "f", 3), ("f", "e", 3), ("g", "a", 2), ("g", "b", 2)]
    got = metropolitan_areas(spark.createDataFrame(pairs, "home string, work string, devices long")).collect()
    assert {r.zone: (r.attached_to, r.centre) for r in got} == {
        "a": (None, "a"), "b": ("a", "a"), "c": ("b", "a"), "d": (None, "d"), "e": (None, "e"), "f": ("e", "e"), "g": ("a", "a")}
    assert {r.zone: (r.residents, r.workers) for r in got if r.zone in "cg"} == {"c": (15, 5), "g": (4, 0)}


def test_earliest_arrivals_equal_a_walk_through_the_moves_in_time_order(spark):
    rng, moves = random.Random(12), []
    for _ in range(400):
        a, b = rng.sample("abcdefghij", 2)
        departed = rng.choice([rng.randrange(-90_000, 400_000), 3600 * rng.randrange(100), 86_400 * rng.randrange(4)])
        moves.append((a, b, departed, departed + rng.choice([301, 3600, 7000, 90_000])))
    moves += [("y", "z", 5, 400), ("x", "y", 0, 5), ("z", "x", 399, 900)]
    want = {}
    for origin in {move[0] for move in moves}:
        reached = {origin: -math.inf}
        for a, b, departed, arrived in sorted(moves, key=lambda move: move[2]):
            if reached.get(a, math.inf) <= departed:
                reached[b] = min(reached.get(b, math.inf), arrived)
        want |= {(origin, zone): at for zone, at in reached.items() if zone != origin}
    got = earliest_arrivals(spark.createDataFrame(moves, "source string, target string, departed long, arrived long")).collect()
    assert len(got) == len(want) and {(r.origin, r.zone): r.arrived for r in got} == want
    assert want["x", "z"] == 400 and ("z", "y") not in want


def _cheapest_division(values, least=7):
    """Tries every division; ties as documented."""
    n, v = len(values), np.var(values, ddof=1) if len(values) > 1 else 0.0

    def divisions(start):
        yield [start]
        for cut in range(start + least, n - least + 1):
            for rest in divisions(cut):
                yield [start, *rest]

    costs = [(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 2 * v * math.log(n) for a, b in zip(d, [*d[1:], n])), d)
             for d in divisions(0)] if n >= 2 * least else [(0.0, [0])]
    low = min(cost for cost, _ in costs)
    return min((len(d), d) for cost, d in costs if cost <= low + 1e-9 * abs(low))[1]


def test_level_periods_are_the_cheapest_division():
    rng = np.random.default_rng(4)
    for k in range(60):
        n = int(rng.integers(1, 34))
        values = rng.normal(0, 1, n) + np.repeat(rng.normal(0, 4, 5), 7)[:n] * (k % 3 > 0)
        assert level_periods(values) == _cheapest_division(values)
    assert level_periods(np.ones(30)) == [0]
    assert level_periods(np.repeat([0.0, 5.0, 0.0], 10)) == [0, 10, 20]


def test_mobility_levels_hold_every_date_once(spark):
    root = data_dir("odd")
    rows = trend_jobs.mobility_level_periods_job(spark, root).collect()
    means = duck(root).sql(f"""SELECT source, sum(w) FROM ({flow_jobs.MUNICIPALITY_BAND_FLOWS_SQL}) GROUP BY source""").fetchall()
    dates = duck(root).sql("SELECT count(DISTINCT (year, month, day)) FROM pings WHERE caid IS NOT NULL").fetchall()[0][0]
    totals, held = defaultdict(float), defaultdict(int)
    for row in rows:
        totals[row.zone] += row.w_mean * row.dates
        held[row.zone] += row.dates
    assert dict(totals) == pytest.approx(dict(means)) and set(held.values()) == {dates}
