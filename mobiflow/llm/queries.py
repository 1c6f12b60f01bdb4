"""The corpus operators applied to the tables of one folder, with production parameters.

Functions that take ``(spark, folder)`` read ``documents``, ``labels``, ``pages`` and ``benchmark``
from ``<name>.parquet`` in that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm import (chat_format, decontamination, fingerprints, host_reputation, language_id, licence_scan, lm_score,
                          mixture, near_duplicates, secret_scan, source_audit, toxicity)
from mobiflow.llm.text import held_out

#: Share of each source in the mix, dealt to the sources by name.
SOURCE_WEIGHTS = (5, 2, 1)
#: A text is reported as toxic from this score on.
TOXIC_SCORE = 0.3
#: Hosts and paths that are allowed or blocked whatever their reputation.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))

#: Notices that every scan reports by place, whatever else it finds.
STANDARD_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each item found."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited version and of the next document."""
    return fingerprints.compare_edits(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for testing."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out for testing."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the documents labelled as good, against the whole corpus.

    Labels grow with the corpus, so they are dealt to the blocks of their documents, never broadcast.
    """
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1")
    return lm_score.score_documents(docs, lm_score.train_matched_models(docs, good))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, all spans, and a digest of the patterns' spans."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "other")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the rules, else by its host's labelled pages (low quality or toxic is bad)."""
    outcomes = _table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return host_reputation.judge_urls(_table(spark, folder, "pages"), outcomes, URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation as training text, summarised by digests of what can be read back from it."""
    read = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.parse_formatted(F.col("formatted")).alias("turns"), F.length("formatted").alias("chars"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: chat_format.unescape(p["text"])), "")
        .alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return (mixture.plan_mixture(_table(spark, folder, "documents"), SOURCE_WEIGHTS)
            .select("doc_id", "size", "source_size", "target", "taken"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language, and by which terms."""
    return source_audit.compare_sources(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, places of the standard notices, and how much the terms restrict reuse."""
    standard = F.filter("notices", lambda n: n["phrase"].isin(*STANDARD_NOTICES))
    places, named = F.transform("standard", lambda n: n["word"]), F.transform("standard", lambda n: n["label"])
    return (licence_scan.find_licences(_table(spark, folder, "documents")).withColumn("standard", standard)
            .select("doc_id", "n_words", F.size("standard").cast("long").alias("n_base"),
                    F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(named, "labels")), ",").alias("labels"),
                    F.col("restriction").alias("score")))
