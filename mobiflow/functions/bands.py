"""Time bands: named closed intervals of wall-clock time within one day.

A band holds the seconds of day from ``start`` to ``end``, both included, so the
standard bands below leave exactly midnight (second 0) outside every band and put
06:00:00 in the first one. A band whose start is after its end is *inverted*; jobs
skip it with a warning instead of wrapping it across midnight.
"""

from __future__ import annotations

import logging
import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_CLOCK = re.compile(r"^([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$")


def parse_clock(text: str) -> int:
    """Second of day of an ``HH:MM:SS`` string (``06:00:01`` gives 21601)."""
    m = _CLOCK.match(text or "")
    if not m:
        raise ValueError(f"time of day must be HH:MM:SS, got {text!r}")
    h, mi, s = (int(g) for g in m.groups())
    return h * 3600 + mi * 60 + s


@dataclass(frozen=True)
class Band:
    name: str
    start: int
    end: int

    @property
    def usable(self) -> bool:
        return self.start <= self.end

    @classmethod
    def from_clock(cls, name: str, start: str, end: str) -> Band:
        return cls(name, parse_clock(start), parse_clock(end))


# The six standard bands (start and end both included), with the lower-case labels of
# the endpoint networks and the mixed-case labels of the band-flow jobs.
ENDPOINT_BANDS = (
    Band.from_clock("madrugada", "00:00:01", "06:00:00"),
    Band.from_clock("mañana", "06:00:01", "10:00:00"),
    Band.from_clock("mediodia", "10:00:01", "14:00:00"),
    Band.from_clock("tarde", "14:00:01", "17:00:00"),
    Band.from_clock("noche", "17:00:01", "21:00:00"),
    Band.from_clock("medianoche", "21:00:01", "23:59:59"),
)
FLOW_BANDS = (
    Band.from_clock("Madrugada", "00:00:01", "06:00:00"),
    Band.from_clock("Mañana", "06:00:01", "10:00:00"),
    Band.from_clock("MedioDia", "10:00:01", "14:00:00"),
    Band.from_clock("Tarde", "14:00:01", "17:00:00"),
    Band.from_clock("Noche", "17:00:01", "21:00:00"),
    Band.from_clock("MediaNoche", "21:00:01", "23:59:59"),
)


def parse_band_rows(rows: Iterable[tuple[str, str, str]]) -> tuple[Band, ...]:
    """Bands from ``(label, start_time, end_time)`` rows, ordered by start."""
    bands = [Band.from_clock(name, start, end) for name, start, end in rows]
    names = [b.name for b in bands]
    if len(set(names)) != len(names):
        raise ValueError(f"band labels repeat: {sorted(names)}")
    return tuple(sorted(bands, key=lambda b: (b.start, b.end, b.name)))


def usable_bands(bands: Sequence[Band]) -> tuple[Band, ...]:
    """The bands a job can use; inverted ones are skipped with a warning."""
    kept = []
    for b in bands:
        if b.usable:
            kept.append(b)
        else:
            msg = (f"band {b.name!r} starts after it ends ({b.start}s > {b.end}s); "
                   "it is skipped, not wrapped across midnight")
            log.warning(msg)
            warnings.warn(msg, stacklevel=3)
    return tuple(kept)


def overlapping(bands: Sequence[Band]) -> bool:
    """True when two usable bands share a second."""
    ok = sorted((b for b in bands if b.usable), key=lambda b: (b.start, b.end))
    reach = -1
    for b in ok:
        if b.start <= reach:
            return True
        reach = max(reach, b.end)
    return False


def band_label(second: Column, bands: Sequence[Band]) -> Column:
    """Label of the band holding ``second`` (a second of day), NULL when none does.

    For non-overlapping bands this is one ``CASE`` expression evaluated in generated
    code. Use :func:`band_labels` when bands may overlap.
    """
    usable = usable_bands(bands)
    expr = None
    for b in usable:
        cond = second.between(b.start, b.end)
        expr = F.when(cond, F.lit(b.name)) if expr is None else expr.when(cond, F.lit(b.name))
    return expr if expr is not None else F.lit(None).cast("string")


def band_labels(second: Column, bands: Sequence[Band]) -> Column:
    """Array of the labels of every usable band holding ``second``."""
    usable = usable_bands(bands)
    if not usable:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(second.between(b.start, b.end), F.lit(b.name)) for b in usable]),
        lambda x: x.isNotNull(),
    )
