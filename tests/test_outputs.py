"""CSV files, the date-replaced store and resumable runs."""

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from mobiflow.functions.bands import FLOW_BANDS
from mobiflow.operators.counts import device_count
from mobiflow.plans import flows, store_jobs
from mobiflow.plans.flow_jobs import municipality_band_flows_job
from mobiflow.sources import store
from mobiflow.sources.network_csv import write_band_flow_files
from tests.compare import normalise
from tests.conftest import data_dir
from tests.fixture import DAY, pings_df


def _listing(folder):
    """Names of the files of a folder, without the checksum sidecars of a local file system."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def _read(folder, name):
    with open(os.path.join(folder, name), newline="", encoding="utf-8") as fh:
        return list(csv.reader(fh))


def test_band_flow_files_round_trip(spark, scratch):
    pings = pings_df(spark)
    result = flows.municipality_band_flows(pings, FLOW_BANDS, 300)
    names = write_band_flow_files(result, device_count(pings), FLOW_BANDS, scratch, "od_municipio_all", " p ")
    assert len(names) == 6 and all(n.startswith("p_od_municipio_all_2021_01_15_") for n in names)
    manana = _read(scratch, "p_od_municipio_all_2021_01_15_Mañana.csv")
    assert manana[0] == ["source", "target", "w"]
    assert {"02004", "09002"} <= {r[0] for r in manana[1:]}
    assert all(float(r[2]) == 125000.0 for r in manana[1:])
    assert _read(scratch, "p_od_municipio_all_2021_01_15_Tarde.csv") == [["source", "target", "w"]]
    assert _listing(scratch) == sorted(names)


def test_rerun_replaces_files(spark, scratch):
    pings = pings_df(spark)
    for dwell in (300, 100000):
        result = flows.municipality_band_flows(pings, FLOW_BANDS, dwell)
        write_band_flow_files(result, device_count(pings), FLOW_BANDS, scratch, "od_municipio_all")
    assert _read(scratch, "od_municipio_all_2021_01_15_Mañana.csv") == [["source", "target", "w"]]
    assert len(_listing(scratch)) == 6


def test_store_replaces_whole_dates_and_is_idempotent(spark, scratch):
    a = spark.createDataFrame([(DAY, "x", "1", "2", 1.0), (DAY, "y", "1", "2", 2.0),
                               (dt.date(2021, 1, 16), "x", "1", "2", 3.0)],
                              "date date, band string, source string, target string, w double")
    store.write_dates(a, [DAY, dt.date(2021, 1, 16)], scratch)
    empty = a.where(F.lit(False))
    for _ in range(2):
        store.write_dates(empty, [DAY], scratch)
    back = store.read_store(spark, scratch).collect()
    assert [(r.date, r.w) for r in back] == [(dt.date(2021, 1, 16), 3.0)]


def test_resumed_run_equals_one_run(spark, scratch):
    root = data_dir("sf0.001")
    full = municipality_band_flows_job(spark, root)
    resumed = store_jobs.band_flows_resume_job(spark, root, store=scratch)
    assert normalise(resumed.collect()) == normalise(full.select(resumed.columns).collect())


def test_network_csv_files_describe_every_slice(spark, scratch):
    root = data_dir("sf0.001")
    files = store_jobs.network_csv_files_job(spark, root, out=scratch).collect()
    flows_rows = municipality_band_flows_job(spark, root).groupBy("date", "band").count().collect()
    per_slice = {(r.date, r.band): r["count"] for r in flows_rows}
    assert len(files) == len(_listing(scratch))
    for f in files:
        assert f.header == "source,target,w"
        assert f.data_rows == per_slice.get((f.date, f.band), 0)


def test_jobs_run_from_pings_and_a_zone_file_alone(spark, scratch):
    from mobiflow.plans.flow_jobs import zone_band_flows_job
    source, root = data_dir("sf0.001"), f"{scratch}/feed"
    spark.read.parquet(f"{source}/pings.parquet").write.parquet(f"{root}/pings")
    codes = [r[0] for r in spark.read.parquet(f"{source}/zone_lists.parquet")
             .where("list_name = 'zm_valle_centro' and CVEGEO is not null").select("CVEGEO").distinct().collect()]
    with open(f"{scratch}/zones.csv", "w", encoding="utf-8") as fh:
        fh.write("CVEGEO\n" + "\n".join(codes) + "\n")
    got = zone_band_flows_job(spark, root, zone_file=f"{scratch}/zones.csv", bands=FLOW_BANDS).collect()
    assert got and any(r.source.startswith("0") for r in got)
    assert normalise(got) == normalise(zone_band_flows_job(spark, source).collect())


def test_the_run_report_names_the_bands_and_days_of_the_run(spark, scratch):
    source = data_dir("sf0.001")
    municipality_band_flows_job(spark, source, start="2025-02-11", end="2025-02-12", bands=FLOW_BANDS[:2], out=scratch)
    report = _read(scratch, "_run_report.csv")[1:]
    assert {(r[0], r[1]) for r in report} == {(d, b.name) for d in ("2025-02-11", "2025-02-12") for b in FLOW_BANDS[:2]}
