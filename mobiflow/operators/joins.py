"""Join helpers.

Device keys may be NULL (all pings without a device id form one device), so joins on
device keys compare with NULL-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; the key columns appear once."""
    renamed = {k: f"__r_{k}" for k in keys}
    r = right.select(*[F.col(k).alias(v) for k, v in renamed.items()],
                     *[c for c in right.columns if c not in renamed])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[v]) for k, v in renamed.items()])
    return left.join(r, cond, how).drop(*renamed.values())
