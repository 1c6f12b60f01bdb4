"""Wall-clock time of epoch-second observations.

Pings carry ``utc_timestamp`` in epoch seconds. Jobs reason in wall-clock time of a
named zone: a ping belongs to a band when its local date is its partition's date and
its second of day lies in the band. For UTC the parts are computed with integer
arithmetic, which stays inside generated code and never depends on the session time
zone. Other zones go through ``convert_timezone`` on a timestamp without zone, which
is equally independent of the session setting and follows daylight-saving changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
EPOCH_DATE = dt.date(1970, 1, 1)
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+0", "Universal", "Zulu"}


def is_utc(tz: str) -> bool:
    return tz in _UTC_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_date(year: Column | str = "year", month: Column | str = "month",
                   day: Column | str = "day") -> Column:
    """The date of a ``year=/month=/day=`` partition."""
    return F.make_date(_col(year), _col(month), _col(day))


def local_timestamp(ts: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of ``ts`` epoch seconds, as a timestamp without zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    utc_wall = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(ts).cast("decimal(18,6)"))
    if is_utc(tz):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def second_of_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Seconds since local midnight, 0 to 86399, NULL for a NULL time."""
    if is_utc(tz):
        return F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)).cast("int")
    lt = local_timestamp(ts, tz)
    return (F.hour(lt) * 3600 + F.minute(lt) * 60 + F.second(lt)).cast("int")


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Local calendar date of ``ts`` epoch seconds in ``tz``."""
    if is_utc(tz):
        t = _col(ts)
        days = ((t - F.pmod(t, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).try_cast("int")
        return F.date_add(F.lit(EPOCH_DATE), days)
    return F.to_date(local_timestamp(ts, tz))


def parse_date(value: str | dt.date, what: str = "date") -> dt.date:
    """A real calendar date written ``YYYY-MM-DD``; ``ValueError`` otherwise."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or len(value) != 10 or value[4] != "-" or value[7] != "-":
        raise ValueError(f"{what} must be written YYYY-MM-DD, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{what} is not a calendar date: {value!r}") from exc


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Inclusive list of dates; empty when ``end`` is before ``start``."""
    n = (end - start).days + 1
    return [start + dt.timedelta(days=i) for i in range(max(n, 0))]
