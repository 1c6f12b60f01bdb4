"""Quality checks of the raw feed.

The feed is dirty by nature: re-delivered batches repeat rows, late rows are filed
under later days, some rows miss the device id, the time or the geography, and codes
are not re-validated. These operators measure each problem without changing the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.clock import local_date
from mobiflow.functions.zones import municipality_key

ZEROED_ID = "00000000-0000-0000-0000-000000000000"


def observed_date(ts: str = "utc_timestamp") -> Column:
    """UTC date of an observation."""
    return local_date(ts, "UTC")


def misfiled(ts: str = "utc_timestamp", date: str = "date") -> Column:
    """True for a timed row stored under a partition other than its UTC date."""
    return F.col(ts).isNotNull() & (observed_date(ts) != F.col(date))


def code_mismatch() -> Column:
    """True for a row with all three codes whose area does not start with its municipality."""
    key = municipality_key("cve_ent", "cve_mun")
    return (F.col("cve_ent").isNotNull() & F.col("cve_mun").isNotNull() & F.col("cvegeo").isNotNull()
            & ~F.col("cvegeo").startswith(key))


def copies(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every distinct full row with its number of identical copies (NULLs compare equal)."""
    cols = list(columns or raw.columns)
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def delay_bucket(received_at: str = "received_at", ts: str = "utc_timestamp") -> Column:
    """Delivery delay class of a row: ``no_time``, ``negative``, ``under_1m`` ... ``over_1d``."""
    received_us = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {received_at})")
    delay = received_us - F.col(ts) * F.lit(1_000_000)
    return (F.when(F.col(ts).isNull(), F.lit("no_time"))
            .when(delay < 0, F.lit("negative"))
            .when(delay < 60 * 1_000_000, F.lit("under_1m"))
            .when(delay < 3600 * 1_000_000, F.lit("1m_1h"))
            .when(delay < 86400 * 1_000_000, F.lit("1h_1d"))
            .otherwise(F.lit("over_1d")))
