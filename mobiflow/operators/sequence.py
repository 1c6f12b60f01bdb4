"""Per-device sequencing: next ping, dwell time, moves and ping ranks.

A device's pings of one partition date are ordered by ``(utc_timestamp, zone)`` with
NULLs last in both; every ping pairs with the next one in that order. This is a window
over ``(date, device)``, and a window partition is sorted by one task, so a device that
holds a large share of a day (the feed's zeroed id pings from everywhere at once)
would pin one task. To keep every task bounded, groups above ``max_group_rows`` rows
are found first (a cheap partial count) and split into time segments of their own:

1. ``hot_groups`` finds the keys of groups over the limit, counted on a small sample, with
   a segment width chosen so each segment holds roughly ``max_group_rows / 4`` rows or fewer.
   Their number is at most about twice total rows / ``max_group_rows``; Spark picks the join
   with them by their measured size.
2. Of a hot group, pings equal in time and zone become one row with their number, combined
   before the shuffle. So neither a busy second nor all pings without a time gather in a task.
3. The window runs over ``(keys, segment)``; ordinary groups have one segment.
4. A hot segment also gets a copy of the first ping of the next non-empty segment, which
   stands last in it, and a mark in front when an earlier segment exists. So the window
   itself finds every successor, and the added rows go away.

Row numbers of hot groups use the same segments: a ping's number is the count of its group's
pings in earlier segments plus its number within the segment. Other groups are not joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.clock import SECONDS_PER_DAY
from mobiflow.operators.joins import null_safe_join

DEFAULT_MAX_GROUP_ROWS = 2_000_000
_LAST_SEGMENT = 2**62


_SAMPLE_AT_LIMIT = 1000


def hot_groups(df: DataFrame, keys: Sequence[str], max_group_rows: int | DataFrame | None) -> DataFrame | None:
    """Keys of the groups that may hold more than ``max_group_rows`` rows, with a segment width.

    Groups are counted on a Bernoulli sample that keeps about 1,000 rows of a group at
    the limit, so the counting shuffle is a small fraction of the data; a group is taken
    as hot from half that many sampled rows. Missing a hot group (vanishingly unlikely
    at these sample sizes) would only cost speed: splitting never changes a result.
    ``None`` means that every group fits one task. The result may be passed on as the
    ``max_group_rows`` of later steps over the same groups, which then skip the count.
    """
    if max_group_rows is None or isinstance(max_group_rows, DataFrame):
        return max_group_rows
    fraction = min(1.0, _SAMPLE_AT_LIMIT / max_group_rows)
    sampled = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=17)
    floor = max_group_rows if fraction >= 1.0 else _SAMPLE_AT_LIMIT // 2
    counts = (sampled.groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("__n"),
                                         F.count(F.lit(1)).alias("__seen"))
              .where(F.col("__seen") > floor))
    per_segment = max(max_group_rows // 4, 1)
    width = F.greatest(
        F.lit(1),
        F.floor(F.lit(float(SECONDS_PER_DAY)) / F.ceil(F.col("__n") / F.lit(per_segment))),
    ).cast("bigint")
    groups = counts.select(*keys, width.alias("__width"))
    groups = groups.persist()
    if groups.count() == 0:
        groups.unpersist()
        return None
    return groups


def split_hot(df: DataFrame, keys: Sequence[str], ts: str, zone: str, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ordinary, hot)`` rows ``(keys, ts, zone)``; hot ones are distinct, with ``__seg`` and their ``__copies``."""
    x = null_safe_join(df.select(*keys, ts, zone), groups, keys, "left")
    seg = (F.when(F.col(ts).isNull(), F.lit(_LAST_SEGMENT).cast("bigint"))
           .otherwise(F.floor(F.col(ts) / F.col("__width")).cast("bigint")))
    hot = (x.where(F.col("__width").isNotNull()).groupBy(*keys, seg.alias("__seg"), ts, zone)
           .agg(F.count(F.lit(1)).alias("__copies")))
    return x.where(F.col("__width").isNull()).drop("__width"), hot


_COPIES_AT_ONCE = 100_000


def _each_copy(rows: DataFrame) -> DataFrame:
    """One row per copy, numbered from 1 in ``__copy``; built in steps, so that no array grows with a busy second."""
    step = F.lit(_COPIES_AT_ONCE).cast("bigint")
    return (rows.withColumn("__from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"), step)))
            .withColumn("__copy", F.explode(F.sequence(F.col("__from"), F.least(F.col("__from") + step - 1, F.col("__copies")))))
            .drop("__from"))


def _order(ts: str, zone: str) -> list[Column]:
    return [F.col(ts).asc_nulls_last(), F.col(zone).asc_nulls_last()]


def _segment_edges(hot: DataFrame, keys: Sequence[str], ts: str, zone: str) -> DataFrame:
    """Rows that link the segments of hot groups: the next segment's first ping, and a mark in front.

    ``__place`` is 2 for the copied ping, which follows its segment's own rows, and 0 for the mark,
    which only segments after a group's first one get.
    """
    first = F.min(F.struct(F.col(ts).isNull().alias("tn"), F.col(ts).alias("t"),
                           F.col(zone).isNull().alias("zn"), F.col(zone).alias("z")))
    firsts = hot.groupBy(*keys, "__seg").agg(first.alias("__f"))
    by_segment = Window.partitionBy(*keys).orderBy("__seg")
    edge = F.struct(F.lit(2).alias("__place"), F.col("__f.t").alias(ts), F.col("__f.z").alias(zone))
    mark = F.struct(F.lit(0).alias("__place"), F.lit(None).cast("bigint").alias(ts), F.lit(None).cast("string").alias(zone))
    edges = F.array(F.lead(edge).over(by_segment), F.when(F.lag("__seg").over(by_segment).isNotNull(), mark))
    return (firsts.select(*keys, "__seg", edges.alias("__edges"))
            .select(*keys, "__seg", F.explode("__edges").alias("__edge")).where(F.col("__edge").isNotNull())
            .select(*keys, "__seg", "__edge.*"))


def attach_next(df: DataFrame, keys: Sequence[str] = ("date", "caid"), ts: str = "utc_timestamp",
                zone: str = "zone", out_zone: str = "target", out_ts: str = "target_time",
                max_group_rows: int | DataFrame | None = DEFAULT_MAX_GROUP_ROWS,
                first_flag: str | None = None, all_copies: bool = True) -> DataFrame:
    """``(keys, ts, zone)`` rows with the zone and time of the group's next row in ``(ts, zone)`` order.

    Both are NULL on a group's last row. Rows equal in ``(ts, zone)`` get identical
    results whatever their stored order; all but one of them are followed by themselves.
    Those may be left out with ``all_copies=False``, which is enough to count moves. ``first_flag`` names an optional boolean
    column that is true on exactly one row of each group (its first), computed in the
    same window pass.
    """
    nxt = F.struct(F.col(ts).alias("t"), F.col(zone).alias("z"))
    df = df.select(*keys, ts, zone)
    split = hot_groups(df, keys, max_group_rows)
    if split is None:
        w = Window.partitionBy(*keys).orderBy(*_order(ts, zone))
        out = df.withColumn("__nx", F.lead(nxt).over(w))
        if first_flag:
            out = out.withColumn(first_flag, F.row_number().over(w) == 1)
    else:
        rest, hot = split_hot(df, keys, ts, zone, split)
        rows = (rest.withColumns({"__seg": F.lit(0).cast("bigint"), "__copies": F.lit(1).cast("bigint")}).unionByName(hot)
                .withColumn("__place", F.lit(1))
                .unionByName(_segment_edges(hot, keys, ts, zone), allowMissingColumns=True))
        w = Window.partitionBy(*keys, "__seg").orderBy("__place", *_order(ts, zone))
        out = rows.withColumn("__nx", F.lead(nxt).over(w))
        if first_flag:
            out = out.withColumn(first_flag, F.row_number().over(w) == 1)
        out = out.where(F.col("__place") == 1)
        if all_copies:
            out = _each_copy(out).withColumn("__nx", F.when(F.col("__copy") < F.col("__copies"), nxt).otherwise(F.col("__nx")))
            if first_flag:
                out = out.withColumn(first_flag, F.col(first_flag) & (F.col("__copy") == 1))
            out = out.drop("__copy")
        out = out.drop("__place", "__seg", "__copies")
    return (out.withColumn(out_zone, F.col("__nx.z"))
            .withColumn(out_ts, F.col("__nx.t"))
            .drop("__nx"))


def rank_within(df: DataFrame, keys: Sequence[str], ts: str = "utc_timestamp", zone: str = "zone",
                max_group_rows: int | DataFrame | None = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """``(keys, ts, zone)`` rows with ``rn_asc`` and ``rn_desc``: each one's position from both ends of its group."""
    df = df.select(*keys, ts, zone)
    split = hot_groups(df, keys, max_group_rows)
    rest, hot = (df, None) if split is None else split_hot(df, keys, ts, zone, split)
    w = Window.partitionBy(*keys).orderBy(*_order(ts, zone))
    ranked = (rest.withColumn("rn_asc", F.row_number().over(w))
              .withColumn("rn_desc", (F.count(F.lit(1)).over(Window.partitionBy(*keys)) + 1 - F.col("rn_asc")).cast("int")))
    if hot is None:
        return ranked
    sizes = hot.groupBy(*keys, "__seg").agg(F.sum("__copies").alias("__c"))
    before = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__seg", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"),
                           F.sum("__c").over(Window.partitionBy(*keys)).alias("__k"))
    earlier = Window.partitionBy(*keys, "__seg").orderBy(*_order(ts, zone)).rowsBetween(Window.unboundedPreceding, -1)
    placed = null_safe_join(hot.withColumn("__rn", F.coalesce(F.sum("__copies").over(earlier), F.lit(0))), offsets, [*keys, "__seg"])
    busy = (_each_copy(placed).withColumn("rn_asc", (F.col("__off") + F.col("__rn") + F.col("__copy")).cast("int"))
            .withColumn("rn_desc", (F.col("__k") + 1 - F.col("rn_asc")).cast("int")))
    return ranked.unionByName(busy.select(ranked.columns))


def next_ping(pings: DataFrame, keys: Sequence[str] = ("date", "caid"), zone: str = "zone",
              max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS, all_copies: bool = True) -> DataFrame:
    """``(date, caid, source, utc_timestamp, target, target_time)`` for every ping.

    ``source`` is the ping's zone; ``target`` and ``target_time`` belong to the device's
    next ping of the same partition date, NULL for its last ping. Pairs never cross
    partition dates, even for rows filed late.
    """
    hops = attach_next(pings, keys, "utc_timestamp", zone, max_group_rows=max_group_rows, all_copies=all_copies)
    return hops.select(*keys, F.col(zone).alias("source"), "utc_timestamp", "target", "target_time")


def dwell_time(hops: DataFrame) -> DataFrame:
    """Adds ``dwell_time``: seconds from a ping to the device's next ping (NULL if unknown)."""
    return hops.withColumn("dwell_time", F.col("target_time") - F.col("utc_timestamp"))


def filter_moves(hops: DataFrame, dwell: int) -> DataFrame:
    """Keeps hops that change zone with a gap strictly greater than ``dwell`` seconds.

    The gap is between two adjacent pings, not the length of a stay; a gap equal to the
    threshold is not a move and there is no upper limit.
    """
    if dwell is None:
        raise ValueError("dwell is required")
    if "dwell_time" not in hops.columns:
        hops = dwell_time(hops)
    return hops.where(F.col("target").isNotNull() & F.col("source").isNotNull()
                      & (F.col("source") != F.col("target"))
                      & (F.col("dwell_time") > F.lit(int(dwell))))
