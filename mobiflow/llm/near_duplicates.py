"""Near-duplicate groups of documents: MinHash bands, odd sketches, exact confirmation.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``percent``; linked documents form groups. The steps:

1. One pass over the texts makes, per document, MinHash samples, their band keys, and an
   odd sketch: a bitmap in which each sample flips one bit. The XOR of two sketches holds
   about two set bits per differing sample, so its population count estimates high
   similarities closely in 64 bytes.
2. Documents with the same shingle set collapse to the one with the smallest id.
3. Documents that share a band key with another one are candidates. Their full shingle
   sets are built, and shingles that no other candidate has are counted. Those
   *exclusive* shingles bound the similarity to any partner from above, which rules out
   most members of a large family of edited copies without looking at pairs.
4. In each band bucket every member is compared with one hub, the member with the fewest
   exclusive shingles. Only members of one bucket that are still in different groups
   are compared with each other afterwards, if odd sketches of their whole sets, which
   bound the difference from below, leave room for a link. So a bucket of m
   copies costs about m comparisons instead of m squared, and no link between groups is
   lost.
5. Every comparison passes the sketch estimate first and is then confirmed on full sets.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import distinct, map_columns, mix, shingles, word_hashes
from mobiflow.operators.graph import component_labels
from mobiflow.session import ensure_checkpoint_dir

#: Fewest bands, and samples in each.
BANDS, ROWS = 32, 6
#: A pair at the similarity limit shares no band with at most this probability.
MISSED = 3e-7
SKETCH_BITS = 512
#: Bits of the odd sketch over a whole set; every set bit of an XOR is at least one shingle that only one side has.
SET_BITS = 2048
#: Samples in a sketch.
_SAMPLES = BANDS * ROWS


def band_count(percent: int) -> int:
    """Bands that find pairs from ``percent`` similarity on."""
    return max(BANDS, math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.99) ** ROWS)))


@lru_cache
def _functions(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Factors and offsets of the samples' hash functions, and factors of bands and sketch places."""
    rng = np.random.default_rng(20240607)
    return (rng.integers(0, 2**31, bands * ROWS, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, bands * ROWS, np.uint32),
            rng.integers(0, 2**63, (bands, ROWS), np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 2**63, _SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1))


def _samples(held: np.ndarray, bands: int) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    factors, offsets, _, _ = _functions(bands)
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    halves = (held >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(halves), 2048):
        part = halves[None, start:start + 2048] * factors[:, None]
        part += offsets[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def _odd_sketch(samples: np.ndarray, bands: int) -> np.ndarray:
    """Bitmap in which each of the first samples flips the bit that its value and number choose."""
    places = _functions(bands)[3]
    return _parity(mix(samples[:_SAMPLES].astype(np.uint64) * places + places), SKETCH_BITS)


def _parity(values: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap in which every value flips one bit."""
    flips = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _band_keys(samples: np.ndarray, bands: int) -> np.ndarray:
    wide = samples.astype(np.uint64).reshape(bands, ROWS) + np.uint64(1)
    return mix((wide * _functions(bands)[2]).sum(axis=1, dtype=np.uint64)).view(np.int64)


def document_signatures(docs: DataFrame, count: int = BANDS) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands, sketch)`` of every row of ``(doc_id, text)``, with ``count`` bands."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, keys, bands, sketches = [], [], [], []
        for text in batch.column(1):
            held = distinct(shingles(word_hashes(text.as_py())))
            sizes.append(len(held))
            if len(held):
                samples = _samples(held, count)
                keys.append(xxhash.xxh3_128_digest(held.tobytes()))
                bands.append(_band_keys(samples, count))
                sketches.append(_odd_sketch(samples, count))
            else:
                keys.append(None), bands.append(None), sketches.append(None)
        return [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``(id, shingles, parity)``: the distinct shingles of each text and their own odd sketch."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [distinct(shingles(word_hashes(text.as_py()))) for text in batch.column(1)]
        return [batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([_parity(s, SET_BITS) for s in sets], pa.list_(pa.int64()))]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "id bigint, shingles array<bigint>, parity array<bigint>")


def sketch_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two odd sketches."""
    flips = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    filled = F.least(2.0 * flips / SKETCH_BITS, F.lit(0.999))
    return 1 + F.lit(SKETCH_BITS / (4 * _SAMPLES)) * F.log(1 - filled)


def _possible(percent: int, a: str, b: str) -> Column:
    """Whether set sizes and exclusive shingles leave room for a link between rows a and b."""
    n1, n2, x1, x2 = (F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.exclusive"), F.col(f"{b}.exclusive"))
    shared = F.least(n1 - x1, n2 - x2)
    return ((100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
            & ((100 - percent) * shared >= percent * (x1 + x2)))


def _close(percent: int, a: str, b: str) -> Column:
    """Whether the sketches of the whole sets allow a link: their XOR never has more bits than the sets differ."""
    differing = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i]))
                     for i in range(SET_BITS // 64)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _confirmed(pairs: DataFrame, profiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches look similar and whose full sets are."""
    limit = percent / 100
    floor = limit - 7 * math.sqrt(limit * (1 - limit) / _SAMPLES)
    for side in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = pairs.where(sketch_similarity(F.col("sketch_a"), F.col("sketch_b")) >= floor).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id of the document's group and ``kept`` marks that
    document. Words are runs between ASCII white space with A-Z in lower case; a text
    of fewer than five words is one shingle. NULL, empty and blank texts have no
    shingles, link with nothing and are kept. Rows repeating an id count as one
    document holding the links of all its texts; a row without id is kept on its own
    (``component_id`` NULL). Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = document_signatures(docs, band_count(percent)).checkpoint()
    sized = marks.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    first = sized.groupBy("set_key").agg(F.min("doc_id").alias("id"))
    leaders = (sized.join(first, "set_key").where(F.col("doc_id") == F.col("id"))
               .select("id", F.col("n_shingles").alias("n"), "bands", "sketch"))
    rows = leaders.select("id", F.explode("bands").alias("band")).distinct()
    crowded = rows.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    seats = rows.join(crowded, "band", "left_semi").checkpoint()

    wanted = seats.select(F.col("id").alias("doc_id")).distinct()
    sets = _shingle_sets(docs.join(wanted, "doc_id", "left_semi")).checkpoint()
    alone = (sets.select("id", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("id"))
             .where("holders = 1").groupBy("id").agg(F.count(F.lit(1)).alias("exclusive")))
    profiles = (leaders.join(wanted.select(F.col("doc_id").alias("id")), "id", "left_semi")
                .select("id", "n", "sketch").join(alone, "id", "left").fillna(0, ["exclusive"]).checkpoint())

    placed = seats.join(profiles.select("id", "n", "exclusive"), "id")
    hubs = (placed.groupBy("band").agg(F.min(F.struct("exclusive", "id", "n")).alias("hub"))
            .select("band", "hub.*"))
    near = (placed.alias("m").join(hubs.alias("h"), "band")
            .where((F.col("m.id") != F.col("h.id")) & _possible(percent, "m", "h")))
    links = _confirmed(near.select(F.col("m.id").alias("a"), F.col("h.id").alias("b")).distinct(),
                       profiles, sets, percent).checkpoint()
    groups = component_labels(links.toDF("source", "target")).toDF("id", "component")

    # A member that cannot reach even the hub's few exclusive shingles can reach no one in the bucket.
    open_ = (placed.alias("m").join(hubs.select("band", F.col("exclusive").alias("least")), "band")
             .where((100 - percent) * (F.col("n") - F.col("exclusive")) >= percent * (F.col("exclusive") + F.col("least")))
             .select("band", "id", "n", "exclusive").join(groups, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    split = (open_.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    open_ = open_.join(split, "band", "left_semi").join(sets.select("id", "parity"), "id").checkpoint()
    rest = (open_.alias("m").join(open_.alias("h"), "band")
            .where((F.col("m.component") < F.col("h.component")) & _possible(percent, "m", "h")
                   & _close(percent, "m", "h"))
            .select(F.col("m.id").alias("a"), F.col("h.id").alias("b")).distinct())
    more = _confirmed(rest, profiles, sets, percent)
    joined = component_labels(more.union(groups.select("id", "component")).toDF("source", "target"))

    owners = first.join(joined.toDF("id", "component"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return (marks.join(owners, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
