"""Stream jobs over a folder of arrival files: start, run to the end of the input, read back.

Each function takes the folder the feed files arrive in, a folder for the job's state
(checkpoint, raw copy, results) and the band-set table, runs the stream over all
files available now and returns the result store as a DataFrame. Calling it again
with the same state folder after more files arrived processes only the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.bands import Band
from mobiflow.plans import endpoint, flows, standard
from mobiflow.sources import store as slice_store
from mobiflow.sources.pings import typed
from mobiflow.streaming.feed import (
    delay_counts,
    read_feed_stream,
    start_date_recompute,
    start_replacing_sink,
)


#: What the networks between municipalities need of a ping.
_NETWORK_COLUMNS = ("caid", "utc_timestamp", "cve_ent", "cve_mun")
#: Tasks that share the writing of dense matrices, which have many rows for each date.
_MATRIX_TASKS = 16


def stream_device_count_day(spark: SparkSession, source: str, state: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Exact distinct devices per partition date, whatever order the files arrive in."""

    def compute(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date").agg(F.count_distinct("caid").alias("devices"))

    feed = read_feed_stream(spark, source, files_per_trigger).select("caid", "date")
    q = start_date_recompute(feed, compute, f"{state}/raw", f"{state}/result", f"{state}/checkpoint")
    q.awaitTermination()
    return slice_store.read_store(spark, f"{state}/result").select("date", "devices")


def stream_arrival_lateness(spark: SparkSession, source: str, state: str,
                            files_per_trigger: int = 1) -> DataFrame:
    q = start_replacing_sink(delay_counts(read_feed_stream(spark, source, files_per_trigger)),
                             f"{state}/result", f"{state}/checkpoint")
    q.awaitTermination()
    return slice_store.read_store(spark, f"{state}/result").select("date", "bucket", "n_rows")


def stream_municipality_band_flows(spark: SparkSession, source: str, state: str, bands: tuple[Band, ...],
                                   dwell: int = standard.DWELL, tz: str = standard.TZ,
                                   files_per_trigger: int = 1) -> DataFrame:
    def compute(rows: DataFrame) -> DataFrame:
        pings = typed(rows, _NETWORK_COLUMNS)
        return flows.municipality_band_flows(pings, bands, dwell, tz)

    feed = read_feed_stream(spark, source, files_per_trigger).select(*_NETWORK_COLUMNS, "date")
    q = start_date_recompute(feed, compute, f"{state}/raw", f"{state}/result", f"{state}/checkpoint")
    q.awaitTermination()
    return slice_store.read_store(spark, f"{state}/result").select("date", "band", "source", "target", "w")


def stream_endpoint_network(spark: SparkSession, source: str, state: str, bands: tuple[Band, ...],
                            tz: str = standard.TZ, files_per_trigger: int = 1) -> DataFrame:
    def compute(rows: DataFrame) -> DataFrame:
        return endpoint.endpoint_network(typed(rows, _NETWORK_COLUMNS), bands, tz)

    feed = read_feed_stream(spark, source, files_per_trigger).select(*_NETWORK_COLUMNS, "date")
    q = start_date_recompute(feed, compute, f"{state}/raw", f"{state}/result", f"{state}/checkpoint", tasks=_MATRIX_TASKS)
    q.awaitTermination()
    return slice_store.read_store(spark, f"{state}/result").select("date", "band", "source", "target", "peso")


STREAM_DEVICE_COUNT_DAY_SQL = """
SELECT make_date(year, month, day) AS date, count(DISTINCT caid) AS devices FROM pings GROUP BY 1
"""

