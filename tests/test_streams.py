"""Stream jobs over arrival files equal the batch jobs, also across a restart."""

import datetime as dt
import os
import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from mobiflow.functions.bands import FLOW_BANDS
from mobiflow.plans import feed_jobs, flows
from mobiflow.sources.pings import typed
from mobiflow.streaming import jobs, live_moves
from mobiflow.streaming.feed import read_feed_stream, start_date_recompute
from tests.compare import assert_same, normalise
from tests.conftest import data_dir

DAYS = [(2025, 2, d) for d in (3, 4, 5, 6, 7)]


def _arrive(spark, source, days, table="sf0.001"):
    raw = spark.read.parquet(os.path.join(data_dir(table), "pings.parquet"))
    for y, m, d in days:
        (raw.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
         .orderBy("received_at").coalesce(1).write.mode("append").parquet(source))


def _batch(spark, days):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pings.parquet"))
    keep = F.lit(False)
    for y, m, d in days:
        keep = keep | ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    return typed(raw.where(keep).withColumn("date", F.make_date("year", "month", "day")))


def test_stream_flows_equal_batch_after_restart(spark, scratch):
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _arrive(spark, source, DAYS[:2])
    jobs.stream_municipality_band_flows(spark, source, state, FLOW_BANDS)
    _arrive(spark, source, DAYS[2:])
    got = jobs.stream_municipality_band_flows(spark, source, state, FLOW_BANDS)
    want = flows.municipality_band_flows(_batch(spark, DAYS), FLOW_BANDS, 300)
    assert normalise(got.collect()) == normalise(want.select(got.columns).collect())


def test_streams_keep_only_what_their_networks_need(spark, scratch):
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _arrive(spark, source, DAYS[:1])
    jobs.stream_municipality_band_flows(spark, source, state, FLOW_BANDS)
    assert set(spark.read.parquet(f"{state}/raw").columns) == {"caid", "utc_timestamp", "cve_ent", "cve_mun", "date", "batch_id"}


def test_a_trigger_sequences_its_pings_once(spark, scratch):
    source = os.path.join(scratch, "in")
    _arrive(spark, source, DAYS[:2])
    plans = []

    def compute(rows):
        found = flows.municipality_band_flows(typed(rows), FLOW_BANDS, 300)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    pruning = spark.conf.get("spark.sql.optimizer.dynamicPartitionPruning.enabled")
    start_date_recompute(read_feed_stream(spark, source, 2), compute, f"{scratch}/raw", f"{scratch}/result",
                         f"{scratch}/checkpoint").awaitTermination()
    assert plans and not any("dynamicpruning" in plan for plan in plans)
    assert spark.conf.get("spark.sql.optimizer.dynamicPartitionPruning.enabled") == pruning


def test_stream_lateness_equals_sql_after_restart(spark, scratch):
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _arrive(spark, source, DAYS[:2], "odd")
    jobs.stream_arrival_lateness(spark, source, state)
    _arrive(spark, source, DAYS[2:], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pings AS SELECT * FROM '{data_dir('odd')}/pings.parquet' WHERE month = 2 AND day BETWEEN 3 AND 7")
    assert_same(jobs.stream_arrival_lateness(spark, source, state), con, feed_jobs.ARRIVAL_LATENESS_SQL)


def test_live_moves_are_announced_once_across_a_restart(spark, scratch):
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _arrive(spark, source, DAYS[:2], "odd")
    first = normalise(live_moves.stream_live_moves(spark, source, state).collect())
    _arrive(spark, source, DAYS[2:], "odd")
    got = live_moves.stream_live_moves(spark, source, state, files_per_trigger=2)
    assert first and not first - normalise(got.collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pings AS SELECT * FROM '{data_dir('odd')}/pings.parquet' WHERE month = 2 AND day BETWEEN 3 AND 7")
    assert_same(got, con, live_moves.LIVE_MOVES_SQL)


def test_latest_steps_equal_a_walk_in_order_of_arrival():
    rng = random.Random(6)
    for _ in range(60):
        rows = [(dt.datetime(2025, 2, 3, 0, 0, rng.randrange(30)), rng.randrange(12), rng.choice(["a", "b", None])) for _ in range(40)]
        held, got = None, []
        parts = sorted(rows, key=lambda r: r[0])
        cut = next((k for k in range(15, 40) if parts[k][0] != parts[k - 1][0]), 40)
        for part in filter(None, (parts[:cut], parts[cut:])):
            rng.shuffle(part)
            steps = live_moves.latest_steps(pd.DataFrame(part, columns=["received_at", "utc_timestamp", "zone"]), held)
            got += [(t, z if isinstance(z, str) else None) for t, z in zip(steps.utc_timestamp, steps.zone)][1 if held else 0:]
            held = got[-1]
        want, last = [], None
        for _, time, zone in sorted(rows, key=lambda r: (r[0], r[1], r[2] is None, r[2] or "")):
            if last is None or (time, zone is None, zone or "") > last:
                last = (time, zone is None, zone or "")
                want.append((time, zone))
        assert got == want


def test_latest_steps_keep_devices_apart():
    second = [dt.datetime(2025, 2, 3, 0, 0, k) for k in range(4)]
    pings = pd.DataFrame([("b", 900, "x", second[0]), (None, 100, "x", second[1]), ("a", 500, "y", second[2]), (None, 800, "y", second[3]),
                          ("b", 700, "y", second[3])], columns=["caid", "utc_timestamp", "zone", "received_at"])
    known = pd.DataFrame([("a", 100, "x"), ("c", 100, "x")], columns=["caid", "utc_timestamp", "zone"])
    steps = live_moves.latest_steps(pings, known)
    moved = steps[steps.source.notna()]
    assert {(c if isinstance(c, str) else None, s, z, int(d), int(t)) for c, s, z, d, t in
            zip(moved.caid, moved.source, moved.zone, moved.departed, moved.utc_timestamp)} == {
        ("a", "x", "y", 100, 500), (None, "x", "y", 100, 800)}
    assert len(steps) == 6
