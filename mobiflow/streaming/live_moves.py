"""Moves announced as their second ping arrives, with per-device state kept by Structured Streaming.

For every partition date and device the latest ping is remembered. A later one takes its place,
and the step between the two is a move if it changes the municipality after more than the
minimum gap. Late and repeated pings change nothing, and no move is taken back, so moves can be
acted upon at once. Where a device's pings arrive in time order, these are the moves
that the daily jobs count.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mobiflow.operators.filters import with_municipality
from mobiflow.plans import standard
from mobiflow.streaming.feed import read_feed_stream

MOVES = "date date, source string, target string, departed bigint, arrived bigint, noticed_at timestamp_ntz"
#: A date's devices are forgotten once the feed is this far ahead; partition dates arrive in order.
_KEPT = "2 days"
_DAY_MS = 86_400_000
#: Groups that the devices of a date are dealt into. Changing it needs a new checkpoint.
_GROUPS = 64


def latest_steps(pings: pd.DataFrame, latest: pd.DataFrame | tuple[int, str | None] | None = None) -> pd.DataFrame:
    """``(caid, utc_timestamp, zone, received_at, departed, source)``: pings later than all before them, beside the last such ping.

    Pings of a device count in order of ``received_at``, then time and zone; of equal times, the greater
    zone is later, and no zone is later than any. ``latest`` holds the devices' latest pings of earlier
    calls as ``(caid, utc_timestamp, zone)``, and these come first. A device's first row has no ``source``.
    Without ``caid``, all pings are one device's, and its latest ping may be given as a tuple.
    """
    if isinstance(latest, tuple):
        latest = pd.DataFrame([latest], columns=["utc_timestamp", "zone"])
    rows = (pings if latest is None else pd.concat([latest, pings])).reset_index(drop=True)
    if "caid" not in rows:
        rows["caid"] = None
    device, time = pd.factorize(rows.caid, use_na_sentinel=False)[0], rows.utc_timestamp.to_numpy("int64")
    codes, zones = pd.factorize(rows.zone, sort=True)
    zone = np.where(codes < 0, len(zones), codes)
    received = rows.received_at.to_numpy("datetime64[us]").astype("int64")
    received[:len(rows) - len(pings)] = np.iinfo("int64").min

    order = np.lexsort((zone, time, device))
    differs = np.any([np.diff(column[order]) != 0 for column in (device, time, zone)], axis=0)
    place = np.empty(len(rows), "int64")
    place[order] = np.append(0, np.cumsum(differs))
    # Places rise from device to device, so one running maximum serves them all.
    order = np.lexsort((place, received, device))
    reached = np.maximum.accumulate(place[order])
    order = order[np.append(True, reached[1:] > reached[:-1])]
    before = np.append(order[:1], order[:-1])
    follows = np.append(False, device[order[1:]] == device[order[:-1]])
    return rows.iloc[order].assign(departed=time[before], source=np.where(follows, rows.zone.to_numpy(object)[before], None))


def _announce(dwell: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pings = pd.concat([batch[["caid", "utc_timestamp", "zone", "received_at"]] for batch in batches])
        known = pd.read_parquet(io.BytesIO(state.get[0])) if state.exists else None
        steps = latest_steps(pings, known)
        last = steps.drop_duplicates("caid", keep="last")
        state.update((last[["caid", "utc_timestamp", "zone"]].to_parquet(index=False),))
        end = int(pd.Timestamp(key[0]).timestamp() * 1000) + _DAY_MS
        state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))
        moves = steps[steps.source.notna() & steps.zone.notna() & (steps.source != steps.zone)
                      & (steps.utc_timestamp - steps.departed > dwell)]
        if len(moves):
            yield pd.DataFrame({"date": key[0], "source": moves.source, "target": moves.zone, "departed": moves.departed,
                                "arrived": moves.utc_timestamp, "noticed_at": moves.received_at})

    return run


def announce_moves(feed: DataFrame, dwell: int = standard.DWELL) -> DataFrame:
    """The moves in a stream of feed files, one row each, as soon as they are complete.

    All pings without a device id form one device, and pings without a time are passed over. The
    devices of a date are dealt into groups that keep their latest pings together, as a call and
    a state entry for each device would cost far more than its few pings. A trigger's pings of one
    group are put in order by one task, so its number of files bounds memory.
    """
    group = F.pmod(F.xxhash64("caid"), F.lit(_GROUPS)).alias("device_group")
    pings = (with_municipality(feed.where("utc_timestamp IS NOT NULL"))
             .select("date", group, "caid", "utc_timestamp", "zone", "received_at", F.to_timestamp("date").alias("day"))
             .withWatermark("day", _KEPT))
    return pings.groupBy("date", "device_group").applyInPandasWithState(
        _announce(dwell), MOVES, "latest binary", "append", GroupStateTimeout.EventTimeTimeout)


def stream_live_moves(spark: SparkSession, source: str, state: str, dwell: int = standard.DWELL,
                      files_per_trigger: int = 1) -> DataFrame:
    """Runs over all feed files that have arrived in ``source`` and returns every move announced so far.

    Moves are appended to ``moves`` in the folder ``state``, whose checkpoint makes a restarted run
    go on where the last one ended, with no move lost or repeated. Files must arrive in order of
    partition date and ``received_at``.
    """
    query = (announce_moves(read_feed_stream(spark, source, files_per_trigger), dwell).writeStream
             .format("parquet").option("path", f"{state}/moves").option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(MOVES).parquet(f"{state}/moves")


LIVE_MOVES_SQL = """
WITH p AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp, received_at,
         lpad(CAST(cve_ent AS VARCHAR), 2, '0') || lpad(CAST(cve_mun AS VARCHAR), 3, '0') AS zone
  FROM pings WHERE utc_timestamp IS NOT NULL
),
o AS (
  SELECT *, (utc_timestamp, zone IS NULL, coalesce(zone, '')) AS ping,
         max((utc_timestamp, zone IS NULL, coalesce(zone, ''))) OVER (
           PARTITION BY date, caid ORDER BY received_at, utc_timestamp, zone NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM p
)
SELECT date, latest[3] AS source, zone AS target, latest[1] AS departed, utc_timestamp AS arrived, received_at AS noticed_at
FROM o WHERE ping > latest AND NOT latest[2] AND zone IS NOT NULL AND zone <> latest[3] AND utc_timestamp - latest[1] > 300
"""
