"""Document fingerprints: threshold-scaled sketches of character shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its size
follows the text and sketches of very unequal texts remain comparable: the sketch of a
union is the union of the sketches. The ``FLOOR`` smallest hashes are kept besides,
which gives short texts a full-size sketch and merges just as exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import distinct, map_columns, mix

#: One hash in 128 is kept, and the 32 smallest in any case.
THRESHOLD = np.uint64(2**64 // 128)
FLOOR = 32
_FACTORS = np.array([0x9FB21C651E98DF25, 0xA24BAED4963EE407, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """The part of some hashes that a sketch retains, ascending."""
    kept = distinct(hashes)
    return kept[:max(FLOOR, int(np.searchsorted(kept, THRESHOLD)))]


def sketch(text: str | None) -> np.ndarray:
    """Sketch of the 16-byte shingles of a text, A-Z in lower case; a shorter text is one shingle."""
    raw = (text or "").encode("utf-8", "replace").lower()
    if not raw:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(raw.ljust(16, b"\0"), np.uint8).astype(np.uint64) + np.uint64(1)
    for power, factor in enumerate(_FACTORS):
        width = 1 << power
        hashes = hashes[:-width] * factor + hashes[width:]
    hashes = mix(mix(hashes))
    if len(hashes) > 8 * FLOOR:
        # Sorting the lowest hashes is enough, unless repeats leave too few of them.
        share = max(4 * FLOOR / len(hashes), 1 / 128)
        low = distinct(hashes[hashes < np.uint64(int(share * 2**64))])
        if len(low) >= FLOOR:
            return _kept(low)
    return _kept(hashes)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of the union of both shingle sets."""
    return _kept(np.concatenate([a, b]))


def _comparable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sketches cut to the hash range that both cover completely."""
    for kept in (a, b):
        if len(kept) >= FLOOR:
            limit = max(kept[-1], THRESHOLD)
            a, b = a[a <= limit], b[b <= limit]
    return a, b


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two empty texts."""
    a, b = _comparable(a, b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` holds; 1 for an empty ``a``."""
    a, b = _comparable(a, b)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def encode(kept: np.ndarray) -> str:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return kept.astype(">u8").tobytes().hex()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a NULL or empty text has the empty fingerprint."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [batch.column(0), pa.array([encode(sketch(text.as_py())) for text in batch.column(1)], pa.string())]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "doc_id bigint, fingerprint string")


def _slice_finder(bounds: np.ndarray):
    """Column function: the slice of an id, where ``bounds`` are the smallest ids of slices 1, 2, ..."""

    @F.pandas_udf("int")
    def slice_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    return slice_of


def compare_edits(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Compares each text with an edited version of itself and with the next document.

    The next document is the one with the next smaller ``doc_id``; after the smallest
    comes the largest. The edit replaces the last third of the characters by as many
    characters of the next document's beginning. Returns ``(doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``. NULL texts
    count as empty; rows without id come last; rows repeating an id follow in text order.

    Documents are dealt by id into slices (by default as many as four times the shuffle
    partitions), and the largest document of a slice is also sent to the slice above it
    as its last neighbour. So texts are shuffled once, each slice is streamed in order,
    and only the slices' bounds reach the driver.
    """
    slices = slices or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place"))
    marks = docs.approxQuantile("place", [k / slices for k in range(1, slices)], 1 / (4 * slices)) if slices > 1 else []
    slice_of = _slice_finder(np.unique(np.array(marks or [], np.float64)).astype(np.int64))
    heads = sorted((row.slice, row.place) for row in docs.groupBy(slice_of("place").alias("slice"))
                   .agg(F.max("place").alias("place")).collect())
    # The slice above a head's own slice holds its predecessor; the top head follows the lowest slice.
    above = {place: heads[(k + 1) % len(heads)][0] for k, (_, place) in enumerate(heads)}

    @F.pandas_udf("int")
    def also_in(places: pd.Series) -> pd.Series:
        return pd.Series([above.get(place, -1) for place in places], dtype=np.int32)

    dealt = (docs.withColumn("own", slice_of("place")).withColumn("other", also_in("place"))
             .withColumn("slice", F.explode(F.expr("filter(array(struct(own as id, false as guest), "
                                                   "struct(other as id, true as guest)), s -> s.id >= 0)")))
             .select("slice.id", "slice.guest", "doc_id", "text", "place"))
    ordered = dealt.repartition("id").sortWithinPartitions("id", "guest", F.desc("place"), "text")
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for part, guest, doc_id, text in zip(*(batch.column(k) for k in range(4))):
                part, guest, text = part.as_py(), guest.as_py(), text.as_py()
                own = sketch(text)
                if held and held[0] == part:
                    rows.append(_compared(*held[1:], text, own))
                held = None if guest else (part, doc_id.as_py(), text, own)
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return ordered.mapInArrow(run, schema)


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    third = len(text) // 3
    edited = text[:len(text) - third] + following[:third]
    changed = sketch(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), encode(own),
            encode(changed), similarity(own, changed), similarity(own, next_own))
