"""Words, shingles and hashing shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_FACTORS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                             0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)

SPACES = bytes([32, *range(9, 14)])
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def separators(chars: bytes) -> bytes:
    """Translation table: 0 for the bytes that part words, 1 for all others."""
    return bytes(byte not in chars for byte in range(256))


_WHITE_SPACE = separators(SPACES)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(2 * n, 1 << 16)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None, parting: bytes = _WHITE_SPACE) -> np.ndarray:
    """64-bit hash of each word in text order, with A-Z in lower case.

    Words are runs of bytes between separators, white space (space, tab to carriage
    return) by default. A word's hash is a difference of running polynomial sums, so
    the whole text is hashed by a few vector operations.
    """
    raw = (text or "").encode("utf-8", "replace").lower()
    n = len(raw)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = np.frombuffer(raw.translate(parting), np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    up, down = _Powers.upto(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.frombuffer(raw, np.uint8) * up[:n], out=sums[1:])
    starts = edges[::2]
    return mix((sums[edges[1::2]] - sums[starts]) * down[starts])


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of every run of five words, in text order; a shorter text is one shingle, an empty one has none."""
    width, n = len(_SHINGLE_FACTORS), len(words)
    if n == 0:
        return words
    if n < width:
        return mix(np.array([(words * _SHINGLE_FACTORS[:n]).sum() + np.uint64(n)], np.uint64))
    total = words[:n - width + 1] * _SHINGLE_FACTORS[0]
    for k in range(1, width):
        total += words[k:n - width + 1 + k] * _SHINGLE_FACTORS[k]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def map_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], schema: str) -> DataFrame:
    """Applies ``compute`` to Arrow batches of ``df``; it returns the columns of ``schema`` in order.

    Identifiers pass through as Arrow arrays, so NULLs never turn 64-bit ids into floats.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(compute(batch), names)

    return df.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
