"""Building blocks of the SQL statements that restate jobs for an embedded engine.

Each job module keeps, beside its code, a plain SQL statement of what the job returns
over the tables ``pings``, ``band_sets``, ``zone_lists`` and ``run_requests``. The
statements are written for DuckDB and are used by the test suite to check the Spark
plans against an independent engine. The fragments here are the common table
expressions those statements share.
"""

PINGS_CTE = """
p AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo,
         CASE WHEN cve_ent IS NULL OR cve_mun IS NULL THEN NULL
              ELSE lpad(CAST(cve_ent AS VARCHAR), 2, '0') || lpad(CAST(cve_mun AS VARCHAR), 3, '0')
         END AS mun
  FROM pings
)"""


def bands_cte(set_name: str, name: str = "bands") -> str:
    """``(band, lo, hi)`` seconds of day of the usable bands of one set."""
    return f"""
{name} AS (
  SELECT band,
         CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60
           + CAST(split_part(start_time, ':', 3) AS INT) AS lo,
         CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60
           + CAST(split_part(end_time, ':', 3) AS INT) AS hi
  FROM band_sets WHERE set_name = '{set_name}'
)"""


def in_band(ts: str, date: str, band: str = "bd") -> str:
    """Join condition: ``ts`` lies in ``band`` on partition date ``date`` (UTC)."""
    return (f"{band}.lo <= {band}.hi AND ({ts} % 86400) BETWEEN {band}.lo AND {band}.hi "
            f"AND DATE '1970-01-01' + CAST({ts} // 86400 AS INTEGER) = {date}")


def codes_cte(list_name: str, name: str = "codes") -> str:
    return f"""
{name} AS (
  SELECT DISTINCT CVEGEO AS zone FROM zone_lists
  WHERE list_name = '{list_name}' AND CVEGEO IS NOT NULL AND length(regexp_replace(CVEGEO, '\\s', '', 'g')) > 0
)"""
