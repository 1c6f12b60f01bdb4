"""Scans of a day-partitioned feed tree: pruning, missing days, code types, launches."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from mobiflow.sources.feed import Feed
from mobiflow.sources.pings import report_missing, scan_pings_day, scan_pings_range
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    """The small pings table rewritten as a year=/month=/day= directory tree."""
    folder = str(tmp_path_factory.mktemp("feed") / "pings")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "pings.parquet")) \
        .write.partitionBy("year", "month", "day").parquet(folder)
    return folder


def test_day_scan_reads_one_partition(spark, tree):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = scan_pings_day(spark, tree, "2025-02-05")
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert re.search(r"day#\d+ = 5", filters) and re.search(r"month#\d+ = 2", filters)
    flat = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pings.parquet")) \
        .where("year = 2025 AND month = 2 AND day = 5")
    assert df.count() == flat.count()
    assert df.columns == ["caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo", "date"]


def test_range_scan_skips_the_missing_day(spark, tree):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = scan_pings_range(spark, tree, "2025-02-14", "2025-02-18")
    assert sorted({r.date for r in df.select("date").distinct().collect()}) == [
        dt.date(2025, 2, 14), dt.date(2025, 2, 15), dt.date(2025, 2, 17), dt.date(2025, 2, 18)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 14", plan)
    assert report_missing(spark, df, dt.date(2025, 2, 14), dt.date(2025, 2, 18)) == [dt.date(2025, 2, 16)]
    assert scan_pings_range(spark, tree, "2025-02-18", "2025-02-14").count() == 0


def test_digit_string_codes_are_read_as_integers(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pings.parquet")).limit(50) \
        .withColumn("cve_ent", F.lpad(F.col("cve_ent").cast("string"), 2, "0")) \
        .withColumn("cve_mun", F.col("cve_mun").cast("string"))
    raw.write.parquet(str(tmp_path / "pings"))
    df = Feed(spark, str(tmp_path)).pings()
    assert dict(df.dtypes)["cve_ent"] == "int" and dict(df.dtypes)["cve_mun"] == "int"


def test_bad_dates_are_rejected(spark, tree):
    for bad in ["2025/02/18", "2025-02-30"]:
        with pytest.raises(ValueError):
            scan_pings_day(spark, tree, bad)


def test_missing_day_can_be_an_error(spark, tree):
    with pytest.raises(ValueError, match="2025-02-16"):
        scan_pings_range(spark, tree, "2025-02-15", "2025-02-17", on_missing="error")
    assert scan_pings_range(spark, tree, "2025-02-15", "2025-02-15", on_missing="error").count() > 0
