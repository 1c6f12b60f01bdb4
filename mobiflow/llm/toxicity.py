"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The features are densities of a lexicon learned from labelled documents, closeness of its
terms to second-person words, rates of capitals and punctuation, and spellings that hide a
word behind digits or symbols. Lexicon, trees and calibration are fitted on a bounded
sample of labelled rows; the calibration uses rows that the other two never saw.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import map_columns
from mobiflow.session import ensure_checkpoint_dir

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros")
#: Digits and symbols that stand for letters.
DISGUISES = str.maketrans("013457@$!*", "oleastasii")

_ADDRESS = re.compile(rf"\b(?:{'|'.join(SECOND_PERSON)})\b")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")
_UPPER, _MARKS = slice(65, 91), [33, 63, 42, 35, 36, 37, 38, 64]
FEATURES = 10


@dataclass
class Lexicon:
    """Beginnings of words that toxic documents use, with their log-odds."""

    weights: dict[str, float]

    def __post_init__(self) -> None:
        self._finder = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self._finder.add_word(term, (len(term), weight))
        self._finder.make_automaton()

    def __reduce__(self) -> tuple:
        return Lexicon, (self.weights,)

    def hits(self, text: str) -> dict[int, float]:
        """Start of each word with a term, and the term's weight."""
        found: dict[int, float] = {}
        if self.weights:
            for end, (length, weight) in self._finder.iter(text):
                start = end - length + 1
                if (start == 0 or not text[start - 1].isalpha()) and weight > found.get(start, 0.0):
                    found[start] = weight
        return found

    def features(self, text: str | None) -> np.ndarray:
        text = text or ""
        lower = text.lower()
        counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
        chars, words = max(1, len(text)), 1 + int(counts[32]) + int(counts[10])
        hits = self.hits(lower)
        near = sum(1 for start in hits if _ADDRESS.search(lower, max(0, start - 40), start + 40))
        disguised = _DISGUISED.findall(lower)
        hidden = sum(1 for word in disguised if self.hits(word.translate(DISGUISES)) and not self.hits(word))
        return np.array([sum(hits.values()) / words, len(hits) / words, max(hits.values(), default=0.0),
                         np.log1p(len(hits)), near / words, counts[_UPPER].sum() / chars, counts[_MARKS].sum() / chars,
                         len(disguised) / words, hidden, np.log(words)])


def learn_lexicon(labelled: DataFrame, size: int = 600, least_gain: float = 20.0) -> Lexicon:
    """The word beginnings that tell toxic documents of ``(text, toxic)`` from others best.

    Counts the documents holding each beginning of 4 to 10 letters and keeps up to ``size`` terms
    by likelihood ratio, each at least four times as frequent in toxic documents.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    starts = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda word: F.length(word) >= 4),
        lambda word: F.transform(F.sequence(F.lit(4), F.least(F.length(word), F.lit(10))),
                                 lambda n: F.substring(word, F.lit(1), n)))))
    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return Lexicon({})
    t, c = F.col("toxic"), F.col("held") - F.col("toxic")
    share, expected = toxic / (toxic + clean), F.col("held") * toxic / (toxic + clean)
    gain = 2 * (t * F.log(t / expected) + F.when(c > 0, c * F.log(c / (F.col("held") * (1 - share)))).otherwise(0))
    odds = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    best = (labelled.select("toxic", F.explode(starts).alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("held")).where("toxic > 2")
            .select("term", gain.alias("gain"), odds.alias("odds")).where((F.col("gain") >= least_gain) & (F.col("odds") > np.log(4)))
            .orderBy(F.desc("gain"), "term").limit(size))
    return Lexicon({row.term: row.odds for row in best.collect()})


def _with_features(docs: DataFrame, lexicon: Lexicon, columns: str) -> DataFrame:
    """``columns`` (ids and labels, declared as ``name type``) and the features of ``text``, the last column."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [lexicon.features(text.as_py()) for text in batch.column(batch.num_columns - 1)]
        return [*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))]

    names = [part.split()[0] for part in columns.split(", ")]
    return (map_columns(docs.select(*names, F.col("text").cast("string")), compute, f"{columns}, features array<double>")
            .withColumn("features", array_to_vector("features")))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: object
    calibration: object
    #: Score of every text when the labels are all alike.
    constant: float = 0.0


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 9000, seed: int = 3) -> ToxicityModel:
    """Learns from up to ``sample`` rows of ``labels (doc_id, toxic)`` and the texts of their documents.

    The rows are chosen by a hash of the id. NULL labels are ignored. If no row or only one
    label is left, every text scores the share of toxic rows (0 without any).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # At most `sample` rows of two numbers are broadcast.
    chosen = (labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id is not null and toxic is not null")
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "toxic").limit(sample))
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(4))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", (fold == 0).alias("tuning"), "text").checkpoint())
    toxic, count, tuning_toxic, tuning = rows.agg(
        F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1)),
        F.coalesce(F.sum(F.when(F.col("tuning"), F.col("toxic"))), F.lit(0)), F.count_if("tuning")).first()
    if toxic in (0, count):
        return ToxicityModel(Lexicon({}), None, None, toxic / count if count else 0.0)
    # A sample too small to spare rows with both labels is used for both steps.
    apart = 5 <= tuning_toxic < min(tuning, toxic)
    fitting = rows.where("not tuning") if apart else rows
    lexicon = learn_lexicon(fitting)
    table = _with_features(rows, lexicon, "toxic int, tuning boolean").coalesce(4).checkpoint()
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=seed).fit(
        table.where("not tuning") if apart else table)
    scored = trees.transform(table.where("tuning") if apart else table)
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="probability", featureIndex=1).fit(
        scored.select("toxic", "probability"))
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``, the calibrated probability that a text is toxic, for every row of ``docs``.

    NULL texts score like empty ones. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model.trees is None:
        return docs.select("doc_id", F.lit(float(model.constant)).alias("score"))
    scored = model.trees.transform(_with_features(docs, model.lexicon, "doc_id bigint"))
    scored = model.calibration.transform(scored.select("doc_id", "probability"))
    return scored.select("doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
