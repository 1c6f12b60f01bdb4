"""Every stage of the pipeline on small rows made up for the tests, odd ones included."""

import random

import pytest

import corpus_pipeline
from mobiflow.session import ensure_checkpoint_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house and river with morning garden they which have nothing together another question window".split()
GERMAN = "das haus und fluss mit morgen garten sie welche haben nichts zusammen andere frage fenster".split()


def _text(seed, words, n=60):
    return " ".join(random.Random(seed).choices(words, k=n))


def _table(spark, rows):
    ensure_checkpoint_dir(spark)
    return spark.createDataFrame([(i, text, lang, source, len(text or "")) for i, text, lang, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("corpus"))
    item = _text(900, ENGLISH, 20)
    docs = [(k, _text(k, GERMAN if k % 3 == 0 else ENGLISH), "de" if k % 3 == 0 else "en", f"s{k % 2}") for k in range(60)]
    docs += [(100, docs[7][1], "en", "s0"), (101, f"{_text(5000, ENGLISH)} {item} {_text(5001, ENGLISH)}", "en", "s1"),
             (102, None, None, None), (103, "", "en", "s0"), (104, "12 34", None, "s1"), (105, f"{_text(5002, ENGLISH)} secret = abcdef123456", None, "s1")]
    _table(spark, docs).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def test_unlabelled_documents_pass_the_language_stage_whole(spark):
    docs = _table(spark, [(k, _text(k, ENGLISH), None, "s") for k in range(20)] + [(20, None, None, None), (20, None, None, None)])
    assert sorted(corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == sorted(docs.collect())


def test_whole_pipeline(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        kept[name] = {row.doc_id for row in after.collect()}
        docs = after.checkpoint()
    everything = set(range(60)) | {100, 101, 102, 103, 104, 105}
    assert kept["language"] == everything - {102, 103, 104}
    assert kept["near duplicates"] == kept["language"] - {100}
    assert kept["benchmark leaks"] == kept["near duplicates"] - {101} == kept["secrets"]
    masked = docs.where("doc_id = 105").first()
    assert "abcdef123456" not in masked.text and masked.n_chars == len(masked.text)
    mixed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in mixed.select("doc_id").collect()} <= kept["secrets"] and mixed.count() > 0


@pytest.mark.parametrize("number", range(5))
def test_stages_take_odd_and_no_rows(spark, folder, number):
    odd = _table(spark, [(None, None, None, None), (1, None, None, None), (1, None, None, None), (2, "", None, "s"), (3, "one two", "en", None),
                         (3, "one two", "en", None)])
    stage = corpus_pipeline.STAGES[number][1]
    assert stage(spark, odd, folder).count() <= 7
    assert stage(spark, odd.limit(0), folder).count() == 0
