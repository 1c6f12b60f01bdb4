"""Sequencing with hot groups split into time segments gives the plain window's answer."""

import random

from pyspark.sql import functions as F

from mobiflow.operators.sequence import attach_next, rank_within
from tests.compare import normalise


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        device = rnd.choice(["hot"] * 6 + ["b", "c", None])
        ts = rnd.choice([None] + [rnd.randrange(0, 86400 * 2, 7) for _ in range(5)] + [3600, 3600])
        zone = rnd.choice(["01001", "01002", "09002", None])
        rows.append((device, ts, zone))
    rows += [("hot", 3600, "01001")] * 3
    return rows


def test_split_next_equals_plain_window(spark):
    for seed in range(3):
        df = spark.createDataFrame(_rows(seed), "caid string, utc_timestamp bigint, zone string") \
            .withColumn("date", F.lit("2025-02-05").cast("date"))
        plain = attach_next(df, max_group_rows=None)
        split = attach_next(df, max_group_rows=8)
        cols = ["date", "caid", "utc_timestamp", "zone", "target", "target_time"]
        assert normalise(plain.select(cols).collect()) == normalise(split.select(cols).collect())


def test_split_ranks_equal_plain_ranks(spark):
    df = spark.createDataFrame(_rows(7), "caid string, utc_timestamp bigint, zone string") \
        .withColumn("date", F.lit("2025-02-05").cast("date"))
    keys = ["date", "caid"]
    cols = ["date", "caid", "utc_timestamp", "zone", "rn_asc", "rn_desc"]
    plain = rank_within(df, keys, max_group_rows=None).select(cols).collect()
    split = rank_within(df, keys, max_group_rows=8).select(cols).collect()
    assert normalise(plain) == normalise(split)
    for r in plain:
        assert r.rn_asc >= 1 and r.rn_desc >= 1


def test_only_hot_devices_are_joined_with_offsets(spark):
    df = spark.createDataFrame(_rows(2), "caid string, utc_timestamp bigint, zone string") \
        .withColumn("date", F.lit("2025-02-05").cast("date"))
    plan = rank_within(df, ["date", "caid"], max_group_rows=8)._jdf.queryExecution().optimizedPlan().toString()
    ordinary = plan.split("\n:- ")[1].split("\n+- ")[0]
    assert "row_number" in ordinary and "__off" not in ordinary and "__off" in plan


def test_split_plan_has_no_python(spark):
    df = spark.createDataFrame(_rows(1), "caid string, utc_timestamp bigint, zone string") \
        .withColumn("date", F.lit("2025-02-05").cast("date"))
    plan = attach_next(df, max_group_rows=8)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "Python" not in plan


def test_sampled_detection_finds_the_hot_device(spark):
    from mobiflow.operators.sequence import hot_groups
    hot = spark.range(60000).select(F.lit("zeroed").alias("caid"), (F.col("id") % 86400).alias("utc_timestamp"),
                                    F.lit("09002").alias("zone"))
    cold = spark.range(3000).select((F.col("id") % 300).cast("string").alias("caid"),
                                    F.col("id").alias("utc_timestamp"), F.lit("01001").alias("zone"))
    df = hot.unionByName(cold).withColumn("date", F.lit("2025-02-05").cast("date"))
    split = hot_groups(df, ["date", "caid"], 20000)
    assert split is not None and [r.caid for r in split.collect()] == ["zeroed"]
    cols = ["date", "caid", "utc_timestamp", "zone", "target", "target_time"]
    plain = attach_next(df, max_group_rows=None).select(cols)
    cut = attach_next(df, max_group_rows=20000).select(cols)
    assert plain.exceptAll(cut).count() == 0 and cut.exceptAll(plain).count() == 0


def test_hot_devices_cost_no_second_shuffle_of_all_rows(spark):
    df = spark.createDataFrame(_rows(4), "caid string, utc_timestamp bigint, zone string") \
        .withColumn("date", F.lit("2025-02-05").cast("date"))
    plan = attach_next(df, max_group_rows=8)._jdf.queryExecution().optimizedPlan().toString()
    # The only joins are those with the few hot keys, below the window over all rows.
    top = plan[:plan.index("Window")]
    assert "Join" not in top


def test_first_flag_marks_one_row_per_group(spark):
    df = spark.createDataFrame(_rows(3), "caid string, utc_timestamp bigint, zone string") \
        .withColumn("date", F.lit("2025-02-05").cast("date"))
    for limit in (None, 8):
        flagged = attach_next(df, max_group_rows=limit, first_flag="first")
        per_group = flagged.groupBy("caid").agg(F.sum(F.col("first").cast("int")).alias("n")).collect()
        assert all(r.n == 1 for r in per_group)
        firsts = {r.caid: (r.utc_timestamp, r.zone) for r in flagged.where("first").collect()}
        ordered = sorted(_rows(3), key=lambda r: (r[1] is None, r[1] or 0, r[2] is None, r[2] or ""))
        want = {}
        for c, t, z in ordered:
            want.setdefault(c, (t, z))
        assert firsts == want


def test_flows_with_split_devices_equal_plain(spark):
    import os

    from mobiflow.functions.bands import FLOW_BANDS
    from mobiflow.plans import flows
    from mobiflow.sources.pings import typed
    from tests.conftest import data_dir
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pings.parquet"))
    pings = typed(raw.withColumn("date", F.make_date("year", "month", "day")))
    plain = flows.municipality_band_flows(pings, FLOW_BANDS, 300, max_group_rows=None, keep_counts=True)
    split = flows.municipality_band_flows(pings, FLOW_BANDS, 300, max_group_rows=40, keep_counts=True)
    assert normalise(plain.collect()) == normalise(split.select(plain.columns).collect())
