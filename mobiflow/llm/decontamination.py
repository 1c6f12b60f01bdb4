"""Finds benchmark items inside documents: size-partitioned MinHash, then exact containment.

A short item inside a long document has a tiny Jaccard similarity to it, so whole
documents cannot be compared with items by MinHash. Instead the items are partitioned by
size, and for each size class the document is read in overlapping windows that are at
most three times as long as an item of that class. Every copy of an item lies within
one window, where its similarity is 0.25 or more, and one of ``SAMPLES`` hash functions
then has the same minimum on both sides with near certainty. Window minima of a class
are minima of the next smaller class's, so all classes cost one pass. Items found
this way are confirmed by counting their shingles in the whole document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import PUNCTUATION, SPACES, distinct, map_columns, separators, shingles, word_hashes

#: With 48 samples a window of similarity 0.25 is missed with probability 1e-6.
SAMPLES = 48
#: Shingles whose samples are held in memory at once.
STRETCH = 1 << 14
#: An index broadcast to the tasks holds about this many items and characters; more items take more passes.
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 20_000_000

_rng = np.random.default_rng(48)
_FACTORS = _rng.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, SAMPLES, np.uint32)
_FUNCTION = np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)
_WORDS = separators(SPACES + PUNCTUATION)


def _hashed(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32)).astype(np.uint32)[None, :] * _FACTORS[:, None] + _OFFSETS[:, None]


def _halved(minima: np.ndarray) -> np.ndarray:
    """Minima of blocks twice as long."""
    halves = minima[:, ::2].copy()
    other = minima[:, 1::2]
    np.minimum(halves[:, :other.shape[1]], other, out=halves[:, :other.shape[1]])
    return halves


class ItemIndex:
    """Samples of a block of items, by size class."""

    def __init__(self, texts: list[str]):
        self.sets = [distinct(shingles(word_hashes(text, _WORDS))) for text in texts]
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for item, held in enumerate(self.sets):
            if len(held):
                level = max(0, (len(held) - 1).bit_length() - 1)
                low = _hashed(held).min(axis=1).astype(np.uint64)[:, None] | _FUNCTION
                found.setdefault(level, []).append((low.ravel(), np.full(SAMPLES, item)))
        self.levels = {}
        for level, parts in found.items():
            keys, owners = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[keys & np.uint64(0xFFFFF)] = True
            self.levels[level] = keys[order], owners[order], seen

    def candidates(self, run: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of this run of shingles."""
        items: set[int] = set()
        top = max(self.levels, default=-1)
        overlap = 3 << max(top, 0)
        for start in range(0, len(run) if top >= 0 else 0, STRETCH):
            minima = _hashed(run[start:start + STRETCH + overlap])
            for level in range(top + 1):
                if level in self.levels:
                    items |= self._matches(minima, *self.levels[level])
                if level < top:
                    minima = _halved(minima)
        return items

    @staticmethod
    def _matches(blocks: np.ndarray, keys: np.ndarray, owners: np.ndarray, seen: np.ndarray) -> set[int]:
        windows = blocks
        for shift in (1, 2):
            if blocks.shape[1] > shift:
                windows = windows[:, :blocks.shape[1] - shift]
                windows = np.minimum(windows, blocks[:, shift:])
        row, column = np.nonzero(seen.take(windows & np.uint32(0xFFFFF)))
        wanted = windows[row, column].astype(np.uint64) | _FUNCTION[row, 0]
        first = np.searchsorted(keys, wanted)
        wanted = wanted[keys.take(first, mode="clip") == wanted]
        if not len(wanted):
            return set()
        wanted = distinct(wanted)
        first, last = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        return {int(item) for a, b in zip(first, last) for item in owners[a:b]}


def _blocks(items: DataFrame) -> list[list[tuple]]:
    """Sizes the blocks, then yields the rows of one block at a time."""
    n, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = max(1, -(-n // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_found, containment)`` for each item inside a document.

    ``containment`` is the share of the item's distinct five-word shingles that the whole
    document holds; pairs below the limit are left out. Words ignore case and ASCII
    punctuation. A text of fewer than five words is one shingle, so such an item is only
    found as a whole document. NULL, empty and blank texts hold and match nothing.
    Repeated items count once; every row of a repeated document is reported, NULL ids
    included. Columns other than the ids and texts are ignored.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id bigint, item_id bigint, n_shingles bigint, n_found bigint, containment double"
    result = None
    for rows in _blocks(items):
        ids, index = [row.item_id for row in rows], ItemIndex([row.text for row in rows])

        def compute(batch: pa.RecordBatch, ids: list = ids, index: ItemIndex = index) -> list[pa.Array]:
            where, found = [], []
            for position, text in enumerate(batch.column(1)):
                run = shingles(word_hashes(text.as_py(), _WORDS))
                if items_near := index.candidates(run):
                    held = distinct(run)
                    for item in sorted(items_near):
                        wanted = index.sets[item]
                        places = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                        both = int((held[places] == wanted).sum())
                        if both >= containment * len(wanted):
                            where.append(position)
                            found.append((ids[item], len(wanted), both, both / len(wanted)))
            columns = list(zip(*found)) or [[]] * 4
            return [batch.column(0).take(pa.array(where, pa.int64())),
                    *(pa.array(column, pa.int64()) for column in columns[:3]), pa.array(columns[3], pa.float64())]

        part = map_columns(docs, compute, schema)
        result = part if result is None else result.unionByName(part)
    return result
