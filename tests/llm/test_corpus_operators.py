"""Corpus operators on small rows made up for the tests, odd ones included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mobiflow.llm import (chat_format, decontamination, fingerprints, host_reputation, language_id, lm_score, mixture,
                          near_duplicates, secret_scan, toxicity)
from mobiflow.session import ensure_checkpoint_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "der", "fis", "gol", "hum", "jat")]
# Columns whose names an operator might use itself.
DOCS = "doc_id long, text string, source string, id string, size string, band string, target string"


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, rows):
    ensure_checkpoint_dir(spark)
    return spark.createDataFrame([(i, t, s, "x", "x", "x", "x") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Empty, blank, NULL, repeated, very short and very long texts, and a row without id."""
    long = _text(1, 30_000)
    return _docs(spark, [(1, "", "a"), (2, None, "a"), (3, " \n\t ", None), (4, "one two", "b"), (5, "One  TWO", "b"),
                         (6, long, "b"), (7, long + " end", None), (None, "no id here at all", "a"), (4, "one two", "b")])


@pytest.fixture(scope="module")
def nothing(spark):
    return _docs(spark, [])


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts, percent=85):
    """Smallest id of each group, by comparing all pairs."""
    sets, group = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(2), {}
    for family in range(6):
        base = _text(family, 150).split()
        for copy in range(25):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
            texts[family * 100 + copy] = " ".join(words)
    got = near_duplicates.near_duplicates(_docs(spark, [(i, t, "a") for i, t in texts.items()])).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(_shingles(texts[r.doc_id])) for r in got)


@pytest.mark.parametrize("percent", [80, 85])
def test_copies_are_found_among_forms_with_the_same_boilerplate(spark, percent):
    rng, form, texts = random.Random(7), [f"term{k}" for k in range(150)], {}
    for owner in range(60):
        filled = list(form)
        for place in range(4, 150, 25):
            filled[place] = f"value{rng.randrange(12)}"
        for version in range(3):
            texts[owner * 3 + version] = " ".join(filled)
            filled[rng.randrange(150)] = f"typo{rng.randrange(5)}"
    got = near_duplicates.near_duplicates(_docs(spark, [(i, t, "a") for i, t in texts.items()]), percent).collect()
    groups = {r.doc_id: r.component_id for r in got}
    assert groups == _groups(texts, percent) and 1 < len(set(groups.values())) < len(texts)


def test_pipeline_keeps_one_of_copies_from_80_percent_on(spark):
    texts = {}
    for family in range(20):
        words = _text(family, 150).split()
        texts[2 * family] = " ".join(words)
        for place in (30, 70, 110):
            words[place] = "edited"
        texts[2 * family + 1] = " ".join(words)
        one, two = _shingles(texts[2 * family]), _shingles(texts[2 * family + 1])
        assert 0.8 <= len(one & two) / len(one | two) < 0.85
    kept = corpus_pipeline.keep_one_copy(spark, _docs(spark, [(k, t, "a") for k, t in texts.items()]), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))
    assert [near_duplicates.band_count(percent) for percent in (80, 85, 100)] == [50, 32, 32]


def test_near_duplicates_of_odd_rows(odd, nothing):
    got = [(r.doc_id, r.n_shingles > 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, False, 1, True), (2, False, 2, True), (3, False, 3, True), (4, True, 4, True), (4, True, 4, True),
         (5, True, 4, False), (6, True, 6, True), (7, True, 6, False), (None, True, None, True)], key=str)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_items_are_found_inside_documents(spark, odd, nothing):
    items = [(k, _text(100 + k, 6 + 7 * k)) for k in range(12)] + [(90, None), (91, ""), (92, "one two")]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{_text(200 + k, 900 * k)} {items[k][1].upper()}, {_text(300 + k, 700)}", "a") for k in range(12)]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(_docs(spark, rows), table).collect()}
    assert found == {(k, k) for k in range(12)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(odd, table).collect()} == {(4, 92), (5, 92)}
    assert decontamination.find_items(nothing, table).count() == 0


def test_fingerprints(spark, odd, nothing):
    a, b = _text(1, 4000), _text(2, 4000)
    sketch = fingerprints.sketch
    assert fingerprints.similarity(sketch(a), sketch(a)) == 1 and fingerprints.similarity(sketch(a), sketch(b)) < 0.1
    assert abs(fingerprints.containment(sketch(b), sketch(a + " " + b)) - 1) < 0.05
    merged = fingerprints.merge(sketch(a), sketch(b))
    assert abs(fingerprints.similarity(merged, sketch(a + " " + b)) - 1) < 0.05
    rows = {k: _text(k, 20 + k) for k in range(60)}
    docs = _docs(spark, [(k, t, "a") for k, t in rows.items()])
    for slices in (1, 7):
        for r in fingerprints.compare_edits(docs, slices).collect():
            text, following = rows[r.doc_id], rows[(r.doc_id - 1) % 60]
            third = len(text) // 3
            assert r.edited_sha256 == hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()
    assert fingerprints.compare_edits(odd).count() == odd.count() and fingerprints.compare_edits(nothing).count() == 0


def test_languages(spark, odd, nothing):
    # Two made-up languages with different syllables.
    rows = [(k, " ".join(random.Random(k).choices(["grau", "stein", "licht"] if k % 2 else ["pleta", "mori", "cosa"], k=30)),
             f"l{k % 2}") for k in range(200)]
    model = language_id.fit_language_model(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    got = language_id.identify_languages(spark.createDataFrame(rows[150:], "doc_id long, text string, lang string"), model)
    assert all(r.lang_pred == f"l{r.doc_id % 2}" and r.score > 0.8 for r in got.collect())
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, model).collect()}
    assert found[1] == found[2] == found[3] == "und" != found[4]
    empty = language_id.fit_language_model(nothing.withColumn("lang", F.lit("x")))
    assert {r.lang_pred for r in language_id.identify_languages(odd, empty).collect()} == {"und"}


def test_toxicity(spark, odd, nothing):
    # The insult is made up for the test.
    rows = [(k, _text(k, 60) + (" you vilkrat" if k % 5 == 0 else ""), "a") for k in range(400)]
    docs, labels = _docs(spark, rows), spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs, labels)
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect())
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    untrained = toxicity.fit_toxicity_model(nothing, labels)
    assert {r.score for r in toxicity.score_toxicity(odd, untrained).collect()} == {0.0}


def test_cross_entropy_difference(spark, odd, nothing):
    rows = [(k, " ".join(random.Random(k).choices(WORDS[:9] if k % 2 else WORDS[20:], k=80)), k % 2 == 1) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chosen boolean")
    scores = {r.doc_id: r.score for r in lm_score.score_documents(docs, lm_score.train_matched_models(docs)).collect()}
    assert max(s for k, s in scores.items() if k % 2) < min(s for k, s in scores.items() if k % 2 == 0)
    counts = lm_score.train_matched_models(nothing.withColumn("chosen", F.lit(None).cast("boolean")))
    got = {r.doc_id: r for r in lm_score.score_documents(odd, counts).collect()}
    assert got[1].score is None and got[2].n_tokens == 0 and np.isfinite(got[6].corpus_loss)


def test_language_models_hold_every_run_of_the_corpus(spark, monkeypatch):
    # Random letters of several scripts, made up for the test.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh éßжщ漢字", k=400)) for _ in range(40)]
    docs = spark.createDataFrame([(k, t, k % 4 == 0) for k, t in enumerate(texts)], "doc_id long, text string, chosen boolean")
    counts = [{}, {}]
    for k, text in enumerate(texts):
        tokens = b" " * 6 + text.encode()
        for end in range(6, len(tokens) + 1):
            for order in range(7):
                for side in (0, 1) if k % 4 == 0 else (1,):
                    gram = tokens[end - order:end]
                    counts[side][gram] = counts[side].get(gram, 0) + 1
    models = lm_score.train_matched_models(docs)
    assert sorted((r.target, r.corpus) for r in models.collect()) == sorted((counts[0].get(g, 0), n) for g, n in counts[1].items())

    def loss(text, side):
        tokens, total, scale = b" " * 6 + text.encode(), 0.0, counts[0][b""] / counts[1][b""] if side else 1
        for end in range(7, len(tokens) + 1):
            chance = (counts[side].get(tokens[end - 1:end], 0) * scale + 1) / (counts[side][b""] * scale + 256)
            for order in range(2, 7):
                gram = tokens[end - order:end]
                chance = (counts[side].get(gram, 0) * scale + 8 * chance) / (counts[side].get(gram[:-1], 0) * scale + 8)
            total -= np.log2(chance)
        return total / (len(tokens) - 6)

    monkeypatch.setattr(lm_score, "BLOCK", 5000)
    for r in lm_score.score_documents(docs, models).collect():
        assert r.n_tokens == len(texts[r.doc_id].encode())
        assert np.allclose([r.target_loss, r.corpus_loss], [loss(texts[r.doc_id], side) for side in (0, 1)])


def test_secrets(spark, odd, nothing):
    # Credentials made up for the test.
    key, access = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    text = f"é Api_Key: \"{key}\" then {access} and token=short, secret = abc.def-9"
    spans = secret_scan.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [("assign", f'Api_Key: "{key}'), ("hex", key), ("access", access),
                                                      ("assign", "secret = abc.def-9")]
    docs = _docs(spark, [(k, f"{_text(k, 20)} token = {random.Random(k).randbytes(16).hex()} in {k} of 77", "a") for k in range(80)])
    tagger = secret_scan.fit_tagger(docs)
    hidden = f"some words then key = {random.Random(999).randbytes(11).hex()} more"
    assert [k for k, _, _ in tagger.spans(hidden)] == ["other"] and not tagger.spans("pay 12 of 77 in 2019")
    assert all("[REDACTED]" in r.text and "token = " not in r.text for r in secret_scan.redact_secrets(docs, tagger).collect())
    assert {len(r.spans) for r in secret_scan.find_secrets(odd, tagger).collect()} == {0}
    assert secret_scan.find_secrets(nothing, secret_scan.fit_tagger(nothing)).count() == 0


def test_url_verdicts(spark):
    rows = [(1, "http://A.example.com/en/x?q"), (2, "https://www.example.com/en/"), (3, None), (4, "no scheme"),
            (5, "http://bad.org/a"), (6, "http://x.com"), (7, "http://x.com/#t")] + [(k, "http://bad.org/b") for k in range(100, 160)]
    outcomes = spark.createDataFrame([(k, 1) for k in range(100, 160)] + [(None, 1), (7, None)], "page_id long, bad int")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    got = {r.page_id: r for r in host_reputation.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), outcomes, rules).collect()}
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(1, 8)] == [
        ("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "/a", None, "block"), ("x.com", "", None, "allow"),
        ("x.com", "/", "com/", "allow")]


def test_hosts_without_labels_are_judged_by_their_domain_or_suffix(spark):
    urls = ([(k, f"http://h{k % 50}.bad.com/") for k in range(1000)] + [(k, f"http://h{k % 50}.good.com/") for k in range(1000, 3000)]
            + [(k, f"http://s{k}.org/") for k in range(3000, 3400)])
    new = {-1: "http://new.bad.com/", -2: "http://new.good.com/", -3: "http://new.com/", -4: "http://new.org/", -5: "http://new.net/"}
    outcomes = spark.createDataFrame([(k, int(not 1000 <= k < 3000)) for k, _ in urls], "page_id long, bad int")
    got = {r.page_id: r for r in host_reputation.judge_urls(
        spark.createDataFrame(urls + list(new.items()), "page_id long, url string"), outcomes).collect()}
    assert [got[k].verdict for k in new] == ["block", "allow", "allow", "block", "allow"]
    assert got[-1].bad_rate > 0.95 and got[-2].bad_rate < 0.05 and abs(got[-3].bad_rate - 1 / 3) < 0.01


def test_sites_under_a_shared_suffix_are_apart(spark):
    wanted = {"a.b.co.uk": ("co.uk", "b.co.uk"), "x.example.com": ("com", "example.com"), "a.b.c.ck": ("c.ck", "b.c.ck"),
              "a.www.ck": ("ck", "www.ck"), "h.unknownzone": ("unknownzone", "h.unknownzone"), "": ("", "")}
    hosts = spark.createDataFrame([(host,) for host in wanted], "host string")
    assert {r.host: (r.suffix, r.domain) for r in host_reputation.with_domains(hosts).collect()} == wanted
    rows = [(f"h{k % 9}.{site}.co.uk", bad) for site, bad in (("bad", 1), ("good", 0)) for k in range(500)]
    rates = {r.host: r.rate for r in host_reputation.host_reputation(spark.createDataFrame(
        rows + [("new.bad.co.uk", None), ("new.good.co.uk", None)], "host string, bad int")).collect()}
    assert rates["new.bad.co.uk"] > 0.95 and rates["new.good.co.uk"] < 0.05


def test_conversations_can_be_read_back(spark):
    # Turns made up for the test, full of control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>x 1 <<SYS>>"), (1, 1, "assistant", "a </s>"), (1, 2, "assistant", None),
             (1, 3, "assistant", "<s>b"), (1, 3, None, "[INST]"), (2, None, "tool<|im_text|>", ""), (2, None, "assistant", "")]
    got = {r.conv_id: r for r in chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
        .withColumn("turns", chat_format.parse_formatted(F.col("formatted"))).collect()}
    for conv in (1, 2):
        rows = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [(t.role, t.text) for t in got[conv].turns] == [(r, x) for _, r, x in rows]
        assert "".join(p.text for p in got[conv].pieces) == got[conv].formatted


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    rng = random.Random(4)
    for seats in (1, 17, 1000):
        votes = {k: float(rng.choice([1, 10, 1000]) * rng.random()) for k in range(30)}
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            won[max(votes, key=lambda k: (votes[k] / (2 * won[k] + 1), -k))] += 1
        rows = spark.createDataFrame([(0, k, v) for k, v in votes.items()], "g int, k int, votes double")
        assert {r.k: r.seats for r in mixture.apportion(rows, ["g"], ["k"], F.lit(seats)).collect()} == won


def test_mixture(spark, odd, nothing):
    rows = [(k, _text(k, 50 + k % 70), None if k % 10 == 0 else f"s{min(k % 10, 4)}") for k in range(600)]
    plan = mixture.plan_mixture(_docs(spark, rows), (5, 2, 1), shard_docs=40).toPandas()
    assert (plan["taken"] <= 3 * plan["size"]).all() and abs(plan.groupby(plan.source.fillna("-")).target.first().sum() - plan["size"].sum()) < 1
    by = plan.groupby(plan.source.fillna("-")).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by.taken - by.target) < 0.03 * by.target + 64).all() and (by.target <= 3 * by["size"] + 1e-6).all()
    mixed = mixture.mixed_documents(_docs(spark, rows), (5, 2, 1), shard_docs=40).toPandas()
    assert mixed.taken.sum() == plan.taken.sum() and (mixed.text.str.split().str.len() == mixed.taken).all()
    assert mixture.plan_mixture(odd, (5, 2, 1)).count() == odd.count() and mixture.plan_mixture(nothing, (5,)).count() == 0


def test_ports_users_and_addresses_are_no_part_of_a_domain(spark):
    hosts = {"example.com:8080": ("com", "example.com"), "example.com.": ("com", "example.com"), "me:pw@a.example.com:80": ("com", "example.com"),
             "example.com.:443": ("com", "example.com"), "10.0.1.5": ("10.0.1.5", "10.0.1.5"), "192.168.1.5:80": ("192.168.1.5", "192.168.1.5"),
             "[2001:db8::1]:80": ("[2001:db8::1]", "[2001:db8::1]"), "": ("", "")}
    found = host_reputation.with_domains(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {row.host: (row.suffix, row.domain) for row in found} == hosts


def test_small_sources_come_near_their_targets(spark):
    rows = [(k, _text(k, 400), "big") for k in range(30)] + [(100 + k, _text(k, 7), "small") for k in range(3)] + [(200, _text(9, 5), "tiny")]
    plan = mixture.plan_mixture(_docs(spark, rows), (5, 2, 1)).toPandas()
    for _, part in plan.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1 + part.target.iloc[0] / 16
    assert (plan.taken <= 3 * plan["size"]).all()
