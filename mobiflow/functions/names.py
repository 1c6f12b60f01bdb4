"""Output file names of the network jobs.

* endpoint networks: ``red_municipal_<band>_<YYYY_MM_DD>.csv``
* window flows: ``[<prefix>_]od_cvegeo_<YYYY-MM-DD>_<HH:MM-HH:MM>.csv`` with every ``-``
  and ``:`` of the whole name turned into ``_``
* zone band flows: ``[<prefix>_]od_cvegeo_<YYYY_MM_DD>_<Band>.csv``
* municipality band flows: ``[<prefix>_]od_municipio_all_<YYYY_MM_DD>_<Band>.csv``

The prefix is stripped of surrounding white space and joined with ``_`` when it is not
empty. The same rules exist as Python functions (for planning which files a launch
writes) and as column expressions (for naming files inside Spark).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ENDPOINT_BASE = "red_municipal"
ZONE_BASE = "od_cvegeo"
MUNICIPALITY_BASE = "od_municipio_all"


def _stem(prefix: str | None, base: str) -> str:
    p = (prefix or "").strip()
    return f"{p}_{base}" if p else base


def day_token(day: dt.date) -> str:
    return day.strftime("%Y_%m_%d")


def endpoint_file(band: str, day: dt.date) -> str:
    return f"{ENDPOINT_BASE}_{band}_{day_token(day)}.csv"


def band_flow_file(base: str, day: dt.date, band: str, prefix: str | None = None) -> str:
    return f"{_stem(prefix, base)}_{day_token(day)}_{band}.csv"


def window_flow_file(day: dt.date, window: str, prefix: str | None = None) -> str:
    name = f"{_stem(prefix, ZONE_BASE)}_{day.isoformat()}_{window}.csv"
    return name.replace("-", "_").replace(":", "_")


def _trimmed(prefix: Column) -> Column:
    return F.regexp_replace(F.coalesce(prefix, F.lit("")), r"^\s+|\s+$", "")


def stem_col(prefix: Column, base: str) -> Column:
    p = _trimmed(prefix)
    return F.when(F.length(p) > 0, F.concat(p, F.lit("_" + base))).otherwise(F.lit(base))


def day_token_col(date: Column) -> Column:
    return F.date_format(date, "yyyy_MM_dd")


def endpoint_file_col(band: Column, date: Column) -> Column:
    return F.concat(F.lit(ENDPOINT_BASE + "_"), band, F.lit("_"), day_token_col(date), F.lit(".csv"))


def band_flow_file_col(base: str, date: Column, band: Column, prefix: Column | None = None) -> Column:
    stem = stem_col(prefix if prefix is not None else F.lit(None).cast("string"), base)
    return F.concat(stem, F.lit("_"), day_token_col(date), F.lit("_"), band, F.lit(".csv"))


def window_flow_file_col(date: Column, window: Column, prefix: Column | None = None) -> Column:
    stem = stem_col(prefix if prefix is not None else F.lit(None).cast("string"), ZONE_BASE)
    name = F.concat(stem, F.lit("_"), F.date_format(date, "yyyy-MM-dd"), F.lit("_"), window, F.lit(".csv"))
    return F.translate(name, "-:", "__")
