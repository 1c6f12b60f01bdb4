"""Parameters of the standard launches of the jobs.

These are the values the jobs were run with in production: a 300 s minimum gap, UTC
partitions, the mixed-case band set for flows, the lower-case set for endpoint
networks, the metropolitan-core zone list and the morning window.
"""

DWELL = 300
TZ = "UTC"
FLOW_BAND_SET = "franjas_od"
ENDPOINT_BAND_SET = "franjas_red_municipal"
PEAK_BAND_SET = "horas_pico"
ZONE_LIST = "zm_valle_centro"
WINDOW = "06:00-10:00"
# The day and ranges of the example launches of the single-day and range jobs.
EXAMPLE_DAY = "2025-02-05"
EXAMPLE_RANGE = ("2025-02-14", "2025-02-18")
RECOMPUTE_RANGE = ("2025-02-10", "2025-02-12")
RECOMPUTE_DWELL = 900
# Minimum gaps compared by the dwell sensitivity report, in seconds.
DWELL_STEPS = (0, 60, 300, 900, 3600)
