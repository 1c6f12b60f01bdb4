"""Reading the ping feed and its parameter tables; writing networks."""

from mobiflow.sources.params import (
    read_band_set,
    read_zone_list_csv,
    require_codes,
    zone_list_codes,
    zone_list_table,
)
from mobiflow.sources.pings import (
    PING_COLUMNS,
    day_calendar,
    missing_days,
    read_pings,
    scan_pings_day,
    scan_pings_range,
)

__all__ = [
    "PING_COLUMNS",
    "day_calendar",
    "missing_days",
    "read_band_set",
    "read_pings",
    "read_zone_list_csv",
    "require_codes",
    "scan_pings_day",
    "scan_pings_range",
    "zone_list_codes",
    "zone_list_table",
]
