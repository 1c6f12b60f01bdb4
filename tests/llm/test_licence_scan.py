"""Licence notices and expressions in texts made up for the tests."""

import random
import re

import pytest

from mobiflow.llm.licence_scan import NOTICES, evaluate_expression, find_licences, licence_label, scan_text


def test_notices_equal_a_search_word_by_word():
    rng = random.Random(4)
    vocabulary = sorted({word for phrase in NOTICES for word in phrase.split()}) + ["é", "x"]
    phrases = list(NOTICES)
    for _ in range(300):
        parts = [rng.choice([rng.choice(vocabulary), rng.choice(phrases)]) for _ in range(rng.randint(0, 25))]
        text = "".join(rng.choice([part, part.upper(), part.title()]) + rng.choice([" ", ", ", "-\n", "  (", "_"]) for part in parts)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(phrase, label, k) for k in range(len(words)) for phrase, label in NOTICES.items()
                  if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        n_words, notices, *_ = scan_text(text)
        assert n_words == len(words)
        assert notices == sorted(places, key=lambda n: (n[2], n[0]))


@pytest.mark.parametrize("text, expression, labels, restriction", [
    ("MIT", "MIT", ["mit"], 0.2),
    ("MIT OR GPL-3.0-only */", "MIT OR GPL-3.0-only", ["mit", "gpl-3"], 0.2),
    ("MIT AND GPL-3.0-or-later", "MIT AND GPL-3.0-or-later", ["mit", "gpl-3"], 0.7),
    ("CC-BY-NC-4.0 OR MIT AND GPL-2.0+", "CC-BY-NC-4.0 OR MIT AND GPL-2.0+", ["cc-by-nc", "mit", "gpl-2"], 0.7),
    ("(CC-BY-NC-4.0 OR MIT) AND ISC", "(CC-BY-NC-4.0 OR MIT) AND ISC", ["cc-by-nc", "mit", "isc"], 0.2),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", "GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", ["gpl-2", "mit"], 0.5),
    ("MIT and nothing else", "MIT", ["mit"], 0.2),
    ("((MIT OR AGPL-3.0", "((MIT OR AGPL-3.0", ["mit", "agpl-3"], 0.2),
    ("MIT AND (", "MIT", ["mit"], 0.2),
    ("MIT) OR GPL-3.0", "MIT", ["mit"], 0.2),
    ("LicenseRef-Acme-7", "LicenseRef-Acme-7", ["licenseref-acme-7"], 1.0),
])
def test_expressions(text, expression, labels, restriction):
    assert evaluate_expression(text.encode()) == (expression, labels, restriction)


@pytest.mark.parametrize("text", ["", "see the file", "AND MIT", ")", "OR", "(", "the Apache License"])
def test_no_expression(text):
    assert evaluate_expression(text.encode()) is None


def test_nested_expressions_equal_direct_evaluation():
    rng = random.Random(9)
    values = {"MIT": 0.2, "MPL-2.0": 0.5, "GPL-3.0-only": 0.7, "CC0-1.0": 0.1, "AGPL-3.0-only": 0.8}

    def build(depth):
        if depth == 0 or rng.random() < 0.2:
            name = rng.choice(list(values))
            return name, values[name]
        parts, joint = [build(depth - 1) for _ in range(rng.randint(1, 3))], rng.random() < 0.5
        return f"({(' AND ' if joint else ' or ').join(part[0] for part in parts)})", (max if joint else min)(part[1] for part in parts)

    for _ in range(300):
        text, value = build(4)
        expression, _, restriction = evaluate_expression(text.encode())
        assert (expression, restriction) == (text, value)


def test_texts():
    assert scan_text("Licensed under CC BY-NC-SA 4.0.")[3:] == (["cc-by-nc-sa"], 0.9)
    assert scan_text("// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode")[2:] == ([("Apache-2.0 OR MIT", 0.2)], ["apache-2", "mit"], 0.2)
    assert scan_text('{"license": "GPL-3.0-only"}')[3:] == (["gpl-3"], 0.7)
    assert scan_text("This is licensed under the GNU General Public License, version 3.")[3:] == (["gpl-3"], 0.7)
    assert scan_text("She had a license to drive. Their license was renewed; mit mir, isc, gpl.")[2:] == ([], [], 0.0)
    assert licence_label("BSD-3-Clause") == "bsd-3" and licence_label("house") is None


def test_odd_rows(spark):
    long = "word " * 300_000 + "all rights reserved"
    rows = [(1, None), (2, ""), (3, "..."), (None, "released under the MIT license"), (4, long), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as labels", "'x' as n_words")
    got = sorted((r.doc_id or 0, r.n_words, [n.word for n in r.notices], r.labels, r.restriction) for r in find_licences(docs).collect())
    whole = (4, 300_003, [300_000], ["all-rights-reserved"], 1.0)
    assert got == [(0, 5, [1], ["mit"], 0.2), (1, 0, [], [], 0.0), (2, 0, [], [], 0.0), (3, 0, [], [], 0.0), whole, whole]
    assert find_licences(docs.limit(0)).count() == 0
