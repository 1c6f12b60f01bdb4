"""Jobs that write their networks: CSV files, a date-replaced store, resumable runs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions import names
from mobiflow.functions.bands import usable_bands
from mobiflow.functions.clock import date_range, parse_date
from mobiflow.operators.counts import device_count
from mobiflow.plans import flows, standard
from mobiflow.plans.flow_jobs import MUNICIPALITY_BAND_FLOWS_SQL
from mobiflow.session import run_dir
from mobiflow.sources import store as slice_store
from mobiflow.sources.feed import Feed
from mobiflow.sources.network_csv import describe_network_files, write_band_flow_files

log = logging.getLogger(__name__)


def network_csv_files_job(spark: SparkSession, root: str, out: str | None = None,
                          dwell: int = standard.DWELL, tz: str = standard.TZ) -> DataFrame:
    """Writes the municipality band flow files and lists them as read back from storage.

    One row per file: its name, slice, number of data rows (0 for a header-only file)
    and header line.
    """
    feed = Feed(spark, root)
    bands = usable_bands(feed.band_set(standard.FLOW_BAND_SET))
    pings = feed.pings()
    totals = device_count(pings)
    result = flows.municipality_band_flows(pings, bands, dwell, tz)
    folder = out or run_dir(spark, "network-csv")
    write_band_flow_files(result, totals, bands, folder, names.MUNICIPALITY_BASE)
    slices = (totals.where(F.col("devices") > 0).select("date")
              .select("date", F.explode(F.array(*[F.lit(b.name) for b in bands])).alias("band"))
              .withColumn("file_name", names.band_flow_file_col(names.MUNICIPALITY_BASE, F.col("date"),
                                                                F.col("band"))))
    return (slices.join(describe_network_files(spark, folder), "file_name", "left")
            .select("file_name", "date", "band", "data_rows", "header"))


def _flows_for(feed: Feed, dates: list[dt.date], dwell: int, tz: str) -> DataFrame:
    bands = feed.band_set(standard.FLOW_BAND_SET)
    return flows.municipality_band_flows(feed.pings_range(min(dates), max(dates)), bands, dwell, tz) \
        .where(F.col("date").isin(dates))


def run_band_flows_to_store(spark: SparkSession, root: str, store: str, start: str | dt.date | None = None,
                            end: str | dt.date | None = None, dwell: int = standard.DWELL,
                            tz: str = standard.TZ, days_per_batch: int = 7,
                            stop_after: int | None = None) -> list[dt.date]:
    """Computes municipality band flows into ``store`` in batches of days, resumably.

    Finished dates are logged in ``<store>/_done``; a rerun skips them. ``stop_after``
    stops the run after that many batches (a planned interruption). Returns the dates
    written by this call.
    """
    feed = Feed(spark, root)
    lo, hi = feed.span() if start is None else (parse_date(start), parse_date(end or start))
    log_dir = f"{store.rstrip('/')}/_done"
    done = slice_store.done_dates(spark, log_dir)
    todo = [d for d in date_range(lo, hi) if d not in done]
    written: list[dt.date] = []
    for i in range(0, len(todo), days_per_batch):
        if stop_after is not None and i // days_per_batch >= stop_after:
            log.info("stopping after %d batches; %d dates left", stop_after, len(todo) - i)
            break
        batch = todo[i:i + days_per_batch]
        slice_store.write_dates(_flows_for(feed, batch, dwell, tz), batch, store)
        slice_store.mark_done(spark, log_dir, batch)
        written.extend(batch)
    return written


def band_flows_resume_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Runs the band flows into a store, stops part way, restarts, and reads the store back.

    The first attempt writes two batches and then a third batch's data without logging
    it, as a crash between write and log would; the restart redoes that batch and the
    rest. The store must equal one uninterrupted run.
    """
    folder = store or run_dir(spark, "band-flows-store")
    run_band_flows_to_store(spark, root, folder, stop_after=2)
    feed = Feed(spark, root)
    done = slice_store.done_dates(spark, f"{folder}/_done")
    lo, hi = feed.span()
    pending = [d for d in date_range(lo, hi) if d not in done][:7]
    if pending:
        slice_store.write_dates(_flows_for(feed, pending, standard.DWELL, standard.TZ), pending, folder)
    run_band_flows_to_store(spark, root, folder)
    return slice_store.read_store(spark, folder).select("date", "band", "source", "target", "w")


def upsert_band_flows(spark: SparkSession, root: str, store: str, start: str, end: str,
                      dwell: int, tz: str = standard.TZ) -> None:
    """Recomputes the dates from ``start`` to ``end`` with ``dwell`` and replaces them in ``store``."""
    feed = Feed(spark, root)
    dates = date_range(parse_date(start), parse_date(end))
    slice_store.write_dates(_flows_for(feed, dates, dwell, tz), dates, store)


def network_slice_upsert_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Builds the dwell-300 store of the span, merges a dwell-900 recompute of three dates twice."""
    folder = store or run_dir(spark, "slice-upsert")
    feed = Feed(spark, root)
    lo, hi = feed.span()
    slice_store.write_dates(_flows_for(feed, date_range(lo, hi), standard.DWELL, standard.TZ),
                            date_range(lo, hi), folder)
    for _ in range(2):
        upsert_band_flows(spark, root, folder, *standard.RECOMPUTE_RANGE, dwell=standard.RECOMPUTE_DWELL)
    return slice_store.read_store(spark, folder).select("date", "band", "source", "target", "w")


_KEEP, _NEW = standard.RECOMPUTE_RANGE
NETWORK_SLICE_UPSERT_SQL = f"""
SELECT * FROM ({MUNICIPALITY_BAND_FLOWS_SQL}) AS old
WHERE date NOT BETWEEN DATE '{_KEEP}' AND DATE '{_NEW}'
UNION ALL
SELECT * FROM ({MUNICIPALITY_BAND_FLOWS_SQL.replace(
    f"target_time - utc_timestamp > {standard.DWELL}",
    f"target_time - utc_timestamp > {standard.RECOMPUTE_DWELL}")}) AS new
WHERE date BETWEEN DATE '{_KEEP}' AND DATE '{_NEW}'
"""
