"""Source comparison against a direct sum over the whole vocabulary, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from mobiflow.llm import source_audit
from mobiflow.llm.source_audit import compare_sources
from mobiflow.session import ensure_checkpoint_dir

WORDS = ["Maß", "ñu", "été", "a", "The", "the", "of", "x1y", "don't", "Ünder", "日本", "é"] + [f"w{chr(97 + k)}" for k in range(20)]


def _direct(rows):
    rows = [(lang or "", source or "", text or "") for lang, source, text in rows]
    out = []
    for lang in {row[0] for row in rows}:
        seen, counts = Counter(), {source: Counter() for row_lang, source, _ in rows if row_lang == lang}
        for row_lang, source, text in rows:
            if row_lang == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
                terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
                seen.update(set(terms))
                counts[source].update(terms)
        kept = sorted(term for term, n in seen.items() if n >= 3)

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        p, q = {source: shares(count) for source, count in counts.items()}, shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = [(sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept), other) for other in counts if other != source]
            terms = [((p[source][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found) if part == "pair" or k < 200]
    return sorted(out)


def _compared(spark, rows):
    ensure_checkpoint_dir(spark)
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "'x' as term", "1 as count")
    return sorted(tuple(row) for row in compare_sources(docs).collect())


def _rows(seed, n):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, [1 / (k + 1) for k in range(len(WORDS))], k=rng.randint(0, 60))) for _ in range(n // 2)]
    return [(rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "é", None]), rng.choice([*texts, None, texts[0], ""])) for _ in range(n)]


def test_equals_direct_sum(spark):
    rows = _rows(1, 150) + [("fr", "s1", "seul"), ("fr", "s2", ""), ("it", "s1", None)]
    assert _compared(spark, rows) == _direct(rows)


def test_small_buffers_change_nothing(spark, monkeypatch):
    batches = [source_audit.pa.RecordBatch.from_pylist(
        [{"lang": lang or "", "source": source or "", "text": text or ""} for lang, source, text in _rows(2, 60)])]
    monkeypatch.setattr(source_audit, "_HELD_CHARS", 50)
    combined = [row for batch in source_audit._combine_copies(batches) for row in batch.to_pylist()]
    assert sum(entry["copies"] for row in combined for entry in row["sources"]) == 60
    placed = sorted(({"place": hash((row["lang"], row["text"])), **row} for row in combined), key=lambda row: row["place"])

    def counted():
        total = Counter()
        for batch in source_audit._count_terms([source_audit.pa.RecordBatch.from_pylist(placed)]):
            for row in batch.to_pylist():
                total[row["lang"], row["source"], row["term"]] += row["occurrences"] + 1000 * row["documents"]
        return total

    whole = counted()
    monkeypatch.setattr(source_audit, "_HELD_TERMS", 5)
    assert counted() == whole


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [("en", "s", "one two")] * 4])
def test_few_rows(spark, rows):
    assert _compared(spark, rows) == _direct(rows)
