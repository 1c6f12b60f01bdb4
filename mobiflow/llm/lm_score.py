"""Scores documents by cross-entropy difference between two n-gram language models.

One model is counted on a target collection, the other on the whole corpus. They are matched:
same symbols, same orders, same smoothing, and the corpus counts scaled to the target's size.
Tokens are the characters of lower-case text as UTF-8 bytes, digits and white space
unified, so the shared vocabulary needs no cut-off and no word is unknown. A document whose
tokens are cheaper under the target model than under the corpus model resembles the target.

The models are one table with a row for every distinct run of up to six tokens, so they grow with
the corpus and no two runs share a count. No machine holds the whole table: documents are
scored in blocks, and each block is joined with the rows of its own runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import SPACES

ORDER = 6
#: Weight of the next lower order, in tokens.
BACKOFF = 8.0
#: Bytes of text in a block; larger blocks share fewer runs with others.
BLOCK = 1 << 25
_PIECE = 1 << 21

_SYMBOLS = bytes(32 if byte in SPACES else 48 if 48 <= byte < 58 else byte for byte in range(256))


def _tokens(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_SYMBOLS)


def _pieces(text: str | None) -> list[bytes]:
    """The tokens after ``ORDER`` spaces, in pieces that begin with the context of their first run."""
    whole = b" " * ORDER + _tokens(text)
    return [whole[start:start + _PIECE + ORDER - 1] for start in range(0, len(whole) - ORDER + 1, _PIECE)]


def _runs(pieces: list[bytes]) -> np.ndarray:
    """Every run of ``ORDER`` tokens inside a piece, the last token in the highest byte."""
    tokens = np.frombuffer(b"".join(pieces), np.uint8)
    n = len(tokens) - ORDER + 1
    runs = np.zeros(n, np.int64)
    for place in range(ORDER):
        runs |= tokens[place:place + n].astype(np.int64) << (8 * place)
    within = np.ones(n, bool)
    starts = np.cumsum([len(piece) for piece in pieces[:-1]], dtype=np.int64)
    within[(starts[:, None] - np.arange(1, ORDER)).ravel()] = False
    return runs[within]


def _last(runs: np.ndarray, order: int) -> np.ndarray:
    """Keys of the last ``order`` tokens of runs; the key of no token is 1."""
    return runs >> (8 * (ORDER - order)) | 1 << (8 * order)


def _context(runs: np.ndarray, order: int) -> np.ndarray:
    """Keys of the ``order`` tokens before the last one."""
    return runs >> (8 * (ORDER - order - 1)) & (1 << (8 * order)) - 1 | 1 << (8 * order)


class _Counts:
    """How often texts hold each run; a piece's runs are summed before the next are read."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []
        self.size = 0
        self.runs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, text: str | None) -> None:
        for piece in _pieces(text):
            self.pieces.append(piece)
            self.size += len(piece)
            if self.size >= _PIECE:
                self._sum()

    def _sum(self) -> None:
        runs, times = np.unique(_runs(self.pieces), return_counts=True)
        self.runs.append(runs), self.times.append(times)
        self.pieces, self.size = [], 0

    def by_key(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all orders that end the runs, and how often each does."""
        if self.pieces:
            self._sum()
        if not self.runs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        runs, times = np.concatenate(self.runs), np.concatenate(self.times)
        order = np.argsort(runs, kind="stable")
        runs, times = runs[order], times[order]
        keys, counts = [], []
        for order in range(ORDER + 1):
            ends = _last(runs, order)
            first = np.flatnonzero(np.diff(ends, prepend=-1))
            keys.append(ends[first])
            counts.append(np.add.reduceat(times, first))
        return np.concatenate(keys), np.concatenate(counts)


def _block_counts(docs: pa.Table, chosen: pa.Table) -> pa.Table:
    """Counts a block's runs in the documents with a chosen id, and in the others."""
    sides = _Counts(), _Counts()
    for text, picked in zip(docs["text"], pc.is_in(docs["doc_id"], chosen["doc_id"], skip_nulls=True)):
        sides[picked.as_py()].add(text.as_py())
    (others, seen), (keys, counts) = (side.by_key() for side in sides)
    return pa.table({"gram": np.concatenate([others, keys]), "target": np.concatenate([0 * seen, counts]),
                     "corpus": np.concatenate([seen, counts])})


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` dealt to blocks by id, those without id by text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text") if "text" in docs.columns else F.lit(0))
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(size // BLOCK + 1))).repartition("block")


def _texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Id and text of ``docs``, and the bytes of all texts."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def train_matched_models(docs: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """``(gram, target, corpus)``: how often target and corpus hold each run of up to ``ORDER`` tokens.

    Every row of ``docs (doc_id, text)`` counts for the corpus, and for the target too if its id is
    in ``chosen (doc_id)``; by default, those are the ids of the rows whose column ``chosen`` is true.
    """
    chosen = docs.where("chosen") if chosen is None else chosen
    texts, size = _texts(docs)
    return (_blocks(texts, size).groupBy("block")
            .cogroup(_blocks(chosen.select(F.col("doc_id").cast("long")).where("doc_id is not null"), size).groupBy("block"))
            .applyInArrow(_block_counts, "gram long, target long, corpus long")
            .groupBy("gram").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus")))


def _block_grams(docs: pa.Table) -> pa.Table:
    """The keys of all runs in a block."""
    found = _Counts()
    for text in docs["text"]:
        found.add(text.as_py())
    keys, _ = found.by_key()
    return pa.table({"block": pa.array(np.full(len(keys), docs["block"][0].as_py())), "gram": keys})


def _losses(runs: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Loss in bits of each run's last token after the others, under both models."""

    def count(wanted: np.ndarray) -> np.ndarray:
        place = np.searchsorted(keys, wanted)
        return counts[np.where(keys[place] == wanted, place, -1)]

    chance = (count(_last(runs, 1)) + 1) / (count(_last(runs, 0)) + 256)
    for order in range(2, ORDER + 1):
        chance = (count(_last(runs, order)) + BACKOFF * chance) / (count(_context(runs, order - 1)) + BACKOFF)
    return -np.log2(chance)


def _block_scores(docs: pa.Table, grams: pa.Table) -> pa.Table:
    """Scores a block's documents with the counts of its runs."""
    grams = grams.sort_by("gram")
    # The last row stands for all runs that the models don't hold.
    keys = np.append(grams["gram"].to_numpy(), np.iinfo(np.int64).max)
    counts = np.zeros((len(keys), 2))
    counts[:-1, 0], counts[:-1, 1] = grams["target"].to_numpy(), grams["corpus"].to_numpy()
    if len(keys) > 1 and counts[0, 0]:
        counts[:, 1] *= counts[0, 0] / counts[0, 1]
    sums, sizes = np.zeros((len(docs), 2)), np.full(len(docs), -1)
    pieces: list[bytes] = []
    owners: list[int] = []
    opening: list[bool] = []

    def add() -> None:
        runs, distinct = pd.factorize(_runs(pieces))
        losses = _losses(distinct, keys, counts)[runs]
        lengths = np.array([len(piece) - ORDER + 1 for piece in pieces])
        starts = np.cumsum(lengths) - lengths
        # A document's first run holds only the spaces before it.
        losses[starts[opening]] = 0
        np.add.at(sums, owners, np.add.reduceat(losses, starts))
        np.add.at(sizes, owners, lengths)
        pieces.clear(), owners.clear(), opening.clear()

    waiting = 0
    for row, text in enumerate(docs["text"]):
        for number, piece in enumerate(_pieces(text.as_py())):
            pieces.append(piece), owners.append(row), opening.append(number == 0)
            waiting += len(piece)
            if waiting >= _PIECE:
                add()
                waiting = 0
    if pieces:
        add()
    means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], np.nan)
    target, corpus = (pa.array(means[:, side], from_pandas=True) for side in (0, 1))
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array(sizes, pa.int64()), "target_loss": target,
                     "corpus_loss": corpus, "score": pa.array(means[:, 0] - means[:, 1], from_pandas=True)})


def score_documents(docs: DataFrame, models: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, corpus_loss, score)`` for every row of ``docs``.

    The losses are means per token in bits and ``score`` is their difference, target minus corpus:
    the lower, the more a text resembles the target. NULL and empty texts have no tokens and
    NULL losses and scores. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    blocks = _blocks(*_texts(docs))
    grams = blocks.groupBy("block").applyInArrow(_block_grams, "block long, gram long").join(models, "gram")
    return blocks.groupBy("block").cogroup(grams.groupBy("block")).applyInArrow(
        _block_scores, "doc_id long, n_tokens long, target_loss double, corpus_loss double, score double")
