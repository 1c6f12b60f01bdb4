"""Graph models, spectra, estimates and launches, each against a brute-force version."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from mobiflow.functions.bands import FLOW_BANDS
from mobiflow.operators.graph import connected_components, weighted_pagerank
from mobiflow.plans import feed_jobs, flow_jobs, flows
from mobiflow.sources.feed import Feed
from tests.compare import normalise
from tests.conftest import data_dir

EDGES = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 5.0),
         ("e", "f", 1.0)]


def _edges(spark):
    return spark.createDataFrame(EDGES, "source string, target string, weight double")


def test_pagerank_matches_dense_solution(spark):
    got = {r.zone: r.rank for r in weighted_pagerank(_edges(spark)).collect()}
    nodes = sorted({u for u, _, _ in EDGES} | {v for _, v, _ in EDGES})
    n, idx = len(nodes), {z: i for i, z in enumerate(nodes)}
    out = defaultdict(float)
    for u, _, w in EDGES:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in EDGES:
        m[idx[v], idx[u]] += w / out[u]
    for u in nodes:
        if out[u] == 0:
            m[:, idx[u]] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    r /= r.sum()
    for z in nodes:
        assert math.isclose(got[z], r[idx[z]], rel_tol=1e-6)


def test_components_are_labelled_by_smallest_zone(spark):
    got = {r.zone: (r.component, r.size) for r in connected_components(_edges(spark)).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 2), "f": ("e", 2)}


def test_device_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r.date: r.devices_est for r in feed_jobs.approx_device_count_day_job(spark, root).collect()}
    exact = {r.date: r.devices_all for r in flow_jobs.device_count_day_job(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_dwell_quantiles_rank_error(spark):
    root = data_dir("sf0.001")
    q = {r.date: r for r in feed_jobs.approx_dwell_quantiles_job(spark, root).collect()}
    gaps = defaultdict(list)
    for r in flow_jobs.dwell_time_job(spark, root).where("dwell_time IS NOT NULL").collect():
        gaps[r.date].append(r.dwell_time)
    for d, values in gaps.items():
        v = np.array(values)
        assert q[d].gaps == len(v)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = q[d][name]
            assert (v <= x).mean() >= p - 0.01 and (v < x).mean() <= p + 0.01


def test_one_sequencing_counts_moves_for_several_dwells(spark):
    pings, bands = Feed(spark, data_dir("sf0.001")).pings(), FLOW_BANDS
    dwells = F.array(F.lit(0), F.lit(300), F.lit(3600))
    rows = flows.municipality_pings(pings.withColumn("dwells", dwells), ["dwells", "date"])
    counts, devices = flows.moves_and_devices(rows, F.col("dwells"), bands, keys=["dwells", "date"])
    together = counts.drop("dwells").collect()
    for dwell in (0, 300, 3600):
        alone, same_devices = flows.moves_and_devices(flows.municipality_pings(pings), dwell, bands)
        mine = [tuple(r[c] for c in alone.columns) for r in together if r.dwell == dwell]
        assert mine and sorted(mine) == sorted(map(tuple, alone.collect()))
    assert normalise(devices.drop("dwells").collect()) == normalise(same_devices.collect())


def test_communities_partition_the_nodes(spark):
    from mobiflow.operators.graph import modularity_communities
    # Two dense groups joined by one weak edge.
    edges = [("a", "b", 9.0), ("b", "c", 9.0), ("c", "a", 9.0), ("x", "y", 9.0), ("y", "z", 9.0),
             ("z", "x", 9.0), ("c", "x", 1.0)]
    df = spark.createDataFrame(edges, "source string, target string, weight double")
    got = {r.zone: (r.community, r.size) for r in modularity_communities(df).collect()}
    assert set(got) == {"a", "b", "c", "x", "y", "z"}
    assert got["a"][0] == got["b"][0] == got["c"][0] and got["x"][0] == got["y"][0] == got["z"][0]
    assert got["a"][0] != got["x"][0] and got["a"][1] == 3


def test_rounds_of_merging_do_not_multiply_the_estimated_size(spark):
    from mobiflow.operators.graph import modularity_communities
    ring = spark.range(40).selectExpr("cast(id as string) source", "cast((id + 1) % 40 as string) target", "1.0D weight")
    plan = modularity_communities(ring)._jdf.queryExecution().optimizedPlan()
    assert int(str(plan.stats().sizeInBytes())) < 10**12


def test_communities_of_the_feed_hold_more_moves_than_chance(spark):
    from mobiflow.plans import network_jobs
    root = data_dir("sf0.01")
    found = {r.zone: r.community for r in network_jobs.zone_communities_job(spark, root).collect()}
    moves = network_jobs.range_moves_by_pair_job(spark, root).collect()
    total = inside = 0
    volume = {}
    for r in moves:
        a, b = found[r.source], found[r.target]
        total += r.moves
        inside += r.moves * (a == b)
        for c in (a, b):
            volume[c] = volume.get(c, 0) + r.moves
    expected = sum((v / (2 * total)) ** 2 for v in volume.values())
    assert inside / total > expected + 0.2
    sizes = sorted((list(found.values()).count(c) for c in set(found.values())), reverse=True)
    assert sizes[0] < len(found) / 2 and len([n for n in sizes if n >= 10]) >= 3


def test_forecast_is_the_same_weekday_mean(spark):
    from mobiflow.plans import network_jobs
    root = data_dir("sf0.001")
    fc = network_jobs.band_flow_forecast_job(spark, root).collect()
    flows_rows = flow_jobs.municipality_band_flows_job(spark, root).collect()
    target = fc[0].forecast_date
    dates = sorted({r.date for r in flows_rows})
    processed = sorted(r.date for r in flow_jobs.device_count_day_job(spark, root).collect())
    assert target == processed[-1] + dt.timedelta(days=1)
    same = [d for d in processed if d.weekday() == target.weekday()][-4:]
    want = defaultdict(float)
    for r in flows_rows:
        if r.date in same:
            want[(r.band, r.source, r.target)] += r.w / len(same)
    got = {(r.band, r.source, r.target): r.w_forecast for r in fc}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in got)
    assert dates


def test_long_chain_is_one_component(spark):
    chain = spark.range(1500).selectExpr("id as source", "id + 1 as target")
    assert {(r.component, r.size) for r in connected_components(chain).collect()} == {(0, 1501)}
