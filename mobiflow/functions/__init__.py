"""Column expressions shared by every job."""

from mobiflow.functions.bands import Band, band_label, parse_band_rows, parse_clock
from mobiflow.functions.clock import (
    EPOCH_DATE,
    SECONDS_PER_DAY,
    local_date,
    local_timestamp,
    partition_date,
    second_of_day,
)
from mobiflow.functions.zones import municipality_key, strip_blank

__all__ = [
    "Band",
    "EPOCH_DATE",
    "SECONDS_PER_DAY",
    "band_label",
    "local_date",
    "local_timestamp",
    "municipality_key",
    "parse_band_rows",
    "parse_clock",
    "partition_date",
    "second_of_day",
    "strip_blank",
]
