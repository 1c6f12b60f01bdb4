"""Structured Streaming over the ping feed.

The feed arrives as Parquet files filed by arrival day. A stream reads them in arrival
order, and because the partition date *is* the arrival day, partition dates never go
backwards: a watermark on the partition date is exact, and no row is ever dropped for
being late (a late observation still belongs to the day it arrived).

Two kinds of stream jobs are provided:

* aggregates that Spark maintains in its state store (delivery delay counts, or distinct
  devices per day with watermarked de-duplication when files are known to arrive in
  order);
* per-device networks, which need each device's whole day in order. Those run as
  *date recomputes*: every micro-batch is first appended, exactly once, to a durable
  raw table partitioned by date; then the networks of the dates the batch touched are
  recomputed from that table with the batch jobs (skew-safe sequencing included) and
  replace those dates in the result store. A restart resumes from the checkpoint; a
  replayed batch finds its raw copy already published and recomputes the same dates,
  so nothing is counted twice or lost.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mobiflow.functions.clock import partition_date
from mobiflow.sources import store as slice_store

FEED_SCHEMA = ("caid string, id_type string, utc_timestamp bigint, latitude double, longitude double, "
               "horizontal_accuracy float, cve_ent int, cve_mun int, cvegeo string, "
               "received_at timestamp_ntz, year int, month int, day int")


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int = 1,
                     schema: str = FEED_SCHEMA) -> DataFrame:
    """The feed files under ``source`` as a stream, oldest first, with ``date`` added."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False)
            .parquet(source)
            .withColumn("date", partition_date()))


def _publish_batch(batch: DataFrame, batch_id: int, raw: str) -> list[dt.date]:
    """Appends a micro-batch to the raw table once: staged, then renamed into place. Returns its dates."""
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{raw}/batch_id={batch_id}")
    fs = final.getFileSystem(conf)
    if not fs.exists(final):
        staging = f"{raw}/_staging-{batch_id}-{uuid.uuid4().hex}"
        batch.write.partitionBy("date").parquet(staging)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
            raise OSError(f"micro-batch {batch_id} could not be moved to {final}")
    names = [status.getPath().getName() for status in fs.listStatus(final)]
    return [dt.date.fromisoformat(n.removeprefix("date=")) for n in names if n.startswith("date=") and "__HIVE" not in n]


def start_date_recompute(stream: DataFrame, compute: Callable[[DataFrame], DataFrame], raw: str, store: str,
                         checkpoint: str, available_now: bool = True, tasks: int | None = None) -> StreamingQuery:
    """Keeps ``compute(rows of a date)`` current in ``store`` for every date the stream touches.

    ``compute`` receives all rows received so far for the touched dates (with ``date``)
    and returns a DataFrame with a ``date`` column. Only the columns of ``stream`` are kept
    in ``raw``, so it should have no others than ``compute`` needs. ``tasks`` share the
    writing of a result with many rows a date.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dates = _publish_batch(batch, batch_id, raw)
        if not dates:
            return
        spark = batch.sparkSession
        # The dates are known. Pruning them by a join's other side would compute that side, and so the whole
        # sequencing, once more. The session is the stream's own.
        spark.conf.set("spark.sql.optimizer.dynamicPartitionPruning.enabled", "false")
        rows = spark.read.parquet(raw).where(F.col("date").isin(dates)).drop("batch_id")
        slice_store.write_dates(compute(rows), dates, store, tasks)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_replacing_sink(result: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Writes a complete-mode aggregate's every update over the dates it holds."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept, as each use of the batch would read the new files and update the state again.
        batch = batch.persist()
        dates = [r["date"] for r in batch.select("date").distinct().collect()]
        slice_store.write_dates(batch, dates, store)
        batch.unpersist()

    writer = (result.writeStream.outputMode("complete").foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def device_counts(stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming distinct non-NULL devices per partition date.

    Each ``(date, device)`` is kept once by watermarked de-duplication, then counted.
    State older than the watermark is dropped, so this is exact only while files arrive
    in date order; the device-count job uses a date recompute instead, which is exact
    for any arrival order.
    """
    day = F.col("date").cast("timestamp_ntz").cast("timestamp")
    firsts = (stream.select("date", "caid", day.alias("__day"))
              .withWatermark("__day", lateness)
              .dropDuplicates(["__day", "caid"]))
    return firsts.groupBy("date").agg(F.count("caid").alias("devices"))


def delay_counts(stream: DataFrame) -> DataFrame:
    """Streaming rows per partition date and delivery delay bucket."""
    from mobiflow.operators.quality import delay_bucket
    return (stream.withColumn("bucket", delay_bucket())
            .groupBy("date", "bucket").agg(F.count(F.lit(1)).alias("n_rows")))
