"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. :func:`run` writes every
stage's result as Parquet and reads it back as the next stage's documents, so a lost executor
costs at most one stage's work. All stages but the last keep the columns of ``documents``.

Rows with a NULL, empty or blank text have no language, so the first stage drops them if any document
is labelled; where they stay, later stages keep them and the mix, made of words, leaves them out.
Repeated rows are dropped or kept together, as decisions go by ``doc_id``. An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm import decontamination, language_id, mixture, near_duplicates, secret_scan
from mobiflow.llm.queries import SOURCE_WEIGHTS
from mobiflow.session import run_dir

#: Documents whose language is less certain than this are dropped.
LEAST_CERTAINTY = 0.5
#: Documents that share this percentage of their word runs are copies of each other.
COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those whose language the model can't tell.

    The model learns from the ``lang`` of the documents themselves. Where none has one, no language
    can be told, so all documents stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs
    found = language_id.identify_languages(docs, model)
    unclear = found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < LEAST_CERTAINTY))
    return docs.join(unclear, "doc_id", "left_anti")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs, COPY_PERCENT).where("not kept"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts and keeps every document."""
    clean = secret_scan.redact_secrets(docs, secret_scan.fit_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents repeated, cut or left out so that sources meet their weights."""
    return mixture.mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` of a folder; results lie under ``spark.checkpoint.dir``."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
