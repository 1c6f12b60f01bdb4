"""Stretches of text that repeat a block of words over and over, found by recompression.

A *run* is a stretch of words with smallest period ``q``: words ``q`` apart are equal, and no
neighbouring word continues it. Runs of at least three periods and ``LEAST_WORDS`` words are
the stuck records of crawled text: menus, log lines, generated filler.

For each period, positions on a grid as wide as the period are compared with the word one
period on. Every run holds such a position from which the match goes on for at least a grid
step, so the candidates number about ``n log n`` and few of them survive. How far a match
reaches is asked of a run-length grammar of the text (:class:`Grammar`), in which equal
stretches become equal symbols: a query climbs while symbols agree and descends into
the first pair that differs, in as many steps as the grammar has levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import map_columns

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Candidates compared at once, which bounds the memory that a long text takes.
_AT_ONCE = 1 << 21


@dataclass
class Level:
    """Symbols of one level of a grammar, and how the next level groups them."""

    symbols: np.ndarray
    #: For each symbol, the number of the group that holds it; for each group, its first symbol, and the end.
    group: np.ndarray
    first: np.ndarray
    blocks: bool


class Grammar:
    """Run-length grammar of a sequence, built level by level as far as queries need it.

    Levels alternate: blocks of one repeated symbol become one symbol, then pairs do whose
    left symbol lies in one half of the alphabet and the right one in the other. Both rules
    look only at neighbours, so equal stretches are compressed alike wherever they stand.
    A closing symbol that equals no other ends every level.
    """

    def __init__(self, words: np.ndarray):
        self._levels: list[Level] = []
        self._top = np.append(words, -1)

    def _level(self, number: int) -> Level:
        while len(self._levels) <= number:
            symbols, blocks = self._top, len(self._levels) % 2 == 0
            starts = np.ones(len(symbols), bool)
            if blocks:
                starts[1:] = symbols[1:] != symbols[:-1]
            elif len(symbols) > 2:
                starts[1:-1] = ~_pairs(symbols[:-1])
            first = np.flatnonzero(starts)
            size = np.diff(first, append=len(symbols))
            other = size if blocks else np.where(size == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
            keys = symbols[first] * (int(other.max()) + 1) + other
            self._top = np.unique(keys, return_inverse=True)[1].astype(np.int64)
            self._top[-1] = -1
            self._levels.append(Level(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), blocks))
        return self._levels[number]

    def extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many symbols from there on are equal."""
        start, a, b = a, a.copy(), b.copy()
        met, live, number = np.zeros(len(a), np.int64), np.arange(len(a)), 0
        while len(live):
            level = self._level(number)
            x, y = a[live], b[live]
            equal = level.symbols[x] == level.symbols[y]
            inner = equal & ((level.first[level.group[x]] != x) | (level.first[level.group[y]] != y))
            if level.blocks:
                left, right = level.first[level.group[x] + 1] - x, level.first[level.group[y] + 1] - y
                step = np.where(inner, np.minimum(left, right), 0)
                equal &= ~inner | (left == right)
            else:
                step = inner.astype(np.int64)
            x, y = x + step, y + step
            met[live] = number
            a[live], b[live] = np.where(equal, level.group[x], x), np.where(equal, level.group[y], y)
            live, number = live[equal], number + 1
        for number in range(number - 2, -1, -1):
            level, below = self._levels[number], np.flatnonzero(met > number)
            x, y = a[below], b[below]
            left, right = level.first[x], level.first[y]
            step = (level.symbols[left] == level.symbols[right]).astype(np.int64)
            if level.blocks:
                step *= np.minimum(level.first[x + 1] - left, level.first[y + 1] - right)
            a[below], b[below] = left + step, right + step
        return a - start


def _pairs(symbols: np.ndarray) -> np.ndarray:
    """Marks each symbol but the first that closes a pair, for the halving of the alphabet that makes most pairs."""
    best, most = None, -1
    for bit in range(int(symbols.max()).bit_length()):
        half = (symbols >> bit) & 1
        for closing in (half[1:] > half[:-1], half[1:] < half[:-1]):
            count = int(np.count_nonzero(closing))
            if count > most:
                best, most = closing, count
    return best


def _candidates(n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(position, period, need)``: where a run may be met, and how far its match must then reach at least."""
    periods = np.arange(1, n // LEAST_PERIODS + 1)
    match = np.maximum((LEAST_PERIODS - 1) * periods, LEAST_WORDS - periods)
    grid = np.maximum(periods, match // 2)
    need = match - grid + 1
    counts = np.maximum(0, -(-(n - periods - need + 1) // grid))
    ends = np.cumsum(counts)
    cuts = np.flatnonzero(np.diff(ends // _AT_ONCE)) + 1
    for part in np.split(np.arange(len(periods)), cuts):
        amount = counts[part]
        places = np.arange(amount.sum()) - np.repeat(np.cumsum(amount) - amount, amount)
        yield places * np.repeat(grid[part], amount), np.repeat(periods[part], amount), np.repeat(need[part], amount)


def word_runs(words: list[bytes]) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a list of words, by start, then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, n)
    ahead = behind = None
    found = []
    for at, period, need in _candidates(n):
        for k in (0, 1, 2):
            same = np.flatnonzero(ids[at + k] == ids[at + k + period])
            at, period, need = at[same], period[same], need[same]
        if len(at):
            ahead = ahead or Grammar(ids)
            reach = ahead.extensions(at, at + period)
            long = reach >= need
            at, period, reach = at[long], period[long], reach[long]
        if len(at):
            behind = behind or Grammar(ids[::-1])
            start = at - behind.extensions(n - at, n - at - period)
            length = at + period + reach - start
            whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([start, length, period], axis=1)[whole])
    if not found:
        return np.empty((0, 3), np.int64)
    # A stretch is also met at multiples of its smallest period, which sorts first.
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that only repeat: of each run, the first period stays."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def find_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` is an array of ``(start, length, period)`` in words, numbered from 0, by start and
    period; ``collapsed`` is the text with every run cut to its first period and one space
    between words. Words are runs of characters other than space and tab to carriage return,
    compared exactly. NULL, empty and blank texts have no runs and collapse to an empty text.
    Every row is judged on its own, so repeated rows, repeated ids and rows without id keep
    theirs; columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        all_runs, texts = [], []
        for text in batch.column(1):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            runs = word_runs(words)
            all_runs.append([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()])
            texts.append(b" ".join(collapse(words, runs)).decode("utf-8", "surrogatepass"))
        return [batch.column(0), pa.array(all_runs, kind), pa.array(texts, pa.string())]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
