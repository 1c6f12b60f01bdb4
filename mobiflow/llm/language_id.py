"""Language identification: sparse softmax regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader (per-coordinate steps, elastic-net
penalties, so most weights are exactly zero) on a bounded sample of labelled documents,
and its confidence is set by a temperature fitted on documents left out of training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import map_columns

#: n-grams are hashed to this many features.
FEATURES = 1 << 16
UNDETERMINED = "und"
_LETTERS = np.zeros(0x110000, bool)


def _letters() -> np.ndarray:
    if not _LETTERS[97]:
        _LETTERS[:] = [chr(code).isalpha() for code in range(len(_LETTERS))]
    return _LETTERS


def ngram_features(text: str | None) -> np.ndarray:
    """Feature of every 2- and 3-gram of a text's letters in lower case; other characters part words."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    framed = np.zeros(len(codes) + 2, np.uint32)
    framed[1:-1] = np.where(letter, codes, 0)
    keep = framed != 0
    keep[1:] |= keep[:-1]
    keep[0] = True
    framed = framed[keep]
    pairs = framed[:-1] * np.uint32(0x9E3779B1) ^ framed[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ framed[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs * np.uint32(0x165667B1) >> np.uint32(16), triples * np.uint32(0x2C1B3C6D) >> np.uint32(16)])


@dataclass
class LanguageModel:
    languages: list[str]
    #: Per feature and language, the weight times the feature's inverse document frequency.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str | None) -> np.ndarray | None:
        """Scores before calibration; None for a text without letters."""
        found = ngram_features(text)
        return self.weights[found].mean(axis=0) + self.bias if len(found) else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text) if self.languages else None
        if logits is None:
            return UNDETERMINED, 0.0
        shares = _softmax(logits / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.02, scale: float = 30.0, seed: int = 5) -> LanguageModel:
    """Fits the model; every fifth text sets the temperature instead of the weights."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    rows = []
    for text, label in zip(texts, labels):
        found = ngram_features(text)
        if len(found):
            held, counts = np.unique(found, return_counts=True)
            rows.append((held, counts / len(found), languages.index(label)))
    rows = [rows[k] for k in rng.permutation(len(rows))]
    tuning, rows = (rows[::5], [row for k, row in enumerate(rows) if k % 5]) if len(rows) >= 50 else (rows, rows)
    seen = np.zeros(FEATURES)
    for held, _, _ in rows:
        seen[held] += 1
    idf = scale * (np.log((1 + len(rows)) / (1 + seen)) + 1)

    z, n = np.zeros((FEATURES + 1, len(languages))), np.zeros((FEATURES + 1, len(languages)))

    def solved(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            held, share, label = rows[k]
            at, value = np.append(held, FEATURES), np.append(share * idf[held], 1.0)
            weights = solved(at)
            error = _softmax(value @ weights)
            error[label] -= 1
            step = value[:, None] * error[None, :]
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / alpha * weights
            n[at] += step**2
    weights = solved(np.arange(FEATURES + 1))
    model = LanguageModel(languages, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1].astype(np.float32))
    if tuning:
        logits = np.array([share @ model.weights[held] + model.bias for held, share, _ in tuning])
        truth = np.array([label for _, _, label in tuning])
        choices = np.geomspace(0.05, 20, 80)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def fit_language_model(labelled: DataFrame, per_language: int = 1500, seed: int = 5) -> LanguageModel:
    """Trains on ``labelled (doc_id, text, lang)``, about ``per_language`` documents of each language.

    The sample is chosen by a hash of the id, so a rerun trains on the same documents, and only
    the sampled texts reach the driver. Rows without text or language are ignored; without any
    row the model finds every text undetermined.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))) for lang, n in counts.items()])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < share).select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text"])
    return train(sample.text.tolist(), sample.lang.tolist(), seed=seed)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, judged by the text alone.

    ``score`` is the calibrated probability of ``lang_pred``. NULL and empty texts, and texts
    without a letter, are ``und`` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
        return [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64())]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "doc_id bigint, lang_pred string, score double")
