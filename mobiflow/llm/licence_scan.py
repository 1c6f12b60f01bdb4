"""Finds under which licences documents stand, and how much they restrict reuse.

One Aho-Corasick automaton looks for all notice phrases and for tags that announce a licence
expression, such as ``SPDX-License-Identifier:``. An expression behind a tag, for example
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``, is evaluated with a
shunting-yard parser: of alternatives the mildest counts, of joint terms the strictest.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.text import map_columns

#: Licences by how much they restrict reuse: 0 not at all, 1 all rights reserved.
RESTRICTIONS = {
    0.1: ("cc0", "unlicense", "public-domain", "0bsd", "wtfpl"),
    0.2: ("mit", "isc", "bsd", "bsd-2", "bsd-3", "apache", "apache-2", "zlib", "bsl-1", "cc-by", "python-2"),
    0.5: ("lgpl", "lgpl-2", "lgpl-2.1", "lgpl-3", "mpl", "mpl-1.1", "mpl-2", "epl", "epl-1", "epl-2", "cddl-1", "cddl-1.1"),
    0.7: ("gpl", "gpl-1", "gpl-2", "gpl-3", "cc-by-sa", "eupl-1.2", "gfdl", "gfdl-1.3"),
    0.8: ("agpl", "agpl-3", "sspl-1"),
    0.9: ("cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd", "busl-1.1"),
    1.0: ("all-rights-reserved",),
}
_RESTRICTION = {label: value for value, labels in RESTRICTIONS.items() for label in labels}
#: An exception makes strict terms as mild as those of a library.
_EXCEPTED = 0.5

#: Notice phrases in lower case, punctuation as spaces, with the licence they name.
NOTICES = {
    "under the mit license": "mit",
    "the mit license mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "apache license": "apache",
    "bsd 2 clause": "bsd-2",
    "bsd 3 clause": "bsd-3",
    "under the bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license version 1 0": "bsl-1",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license": "agpl",
    "gnu affero general public license version 3": "agpl-3",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "eclipse public license": "epl",
    "eclipse public license v 2 0": "epl-2",
    "creative commons zero": "cc0",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "all rights reserved": "all-rights-reserved",
    "may not be reproduced without permission": "all-rights-reserved",
}
#: Phrases behind which a licence expression may stand, and what must part the two.
_COLON, _SPACE = re.compile(rb"[\"']?[ \t]*[:=][ \t]*[\"']?"), re.compile(rb"[ \t]+")
TAGS = {
    "spdx license identifier": _COLON,
    "license": _COLON,
    "licence": _COLON,
    "license expression": _COLON,
    "licensed under": _SPACE,
    "licensed under the": _SPACE,
    "licensed under either": _SPACE,
    "released under": _SPACE,
    "released under the": _SPACE,
}

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
#: Everything but letters, digits and characters beyond ASCII parts words.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


@lru_cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *TAGS]:
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def licence_label(identifier: str) -> str | None:
    """The label of a licence identifier such as ``GPL-3.0-or-later``; None for an ordinary word.

    Versions lose a final ``.0``, Creative Commons licences their version. An identifier
    that is not known keeps its name.
    """
    name = re.sub(r"(-only|-or-later|-clause|\+)$", "", identifier.lower().rstrip(".:"))
    name = re.sub(r"^(cc0|cc-by[a-z-]*?)-[\d.]+$", r"\1", re.sub(r"\.0$", "", name))
    return name if name in _RESTRICTION or re.search(r"[a-z]-?\d|^licenseref-", name) else None


def evaluate_expression(text: bytes) -> tuple[str, list[str], float] | None:
    """``(expression, labels, restriction)`` of the licence expression that a text begins with.

    ``WITH`` binds closest, then ``AND``, then ``OR``. Reading stops at the first word that does
    not continue the expression; an operator left without its right side is ignored.
    """
    values, operators, labels = [], [], []
    place, end, operand = 0, 0, True

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append({"OR": min, "AND": max, "WITH": lambda a, b: min(a, _EXCEPTED)}[operators.pop()](left, right))

    while token := _TOKEN.match(text, place):
        word = token[1].decode()
        if operand and word == "(":
            operators.append(word)
        elif operand and word != ")":
            exception = operators[-1:] == ["WITH"]
            label = None if exception else licence_label(word)
            if not (label or exception):
                break
            values.append(_RESTRICTION.get(label, 1.0))
            labels += [label] if label else []
            operand, end = False, token.end()
        elif not operand and word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
            end = token.end()
        elif not operand and word.upper() in _PRECEDENCE:
            word = word.upper()
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand = True
        else:
            break
        place = token.end()
    if not values:
        return None
    while operand and operators and (operators[-1] == "(" or len(values) < 1 + sum(o != "(" for o in operators)):
        operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return text[:end].decode().strip(), labels, values[0]


def scan_text(text: str | None) -> tuple[int, list[tuple[str, str, int]], list[tuple[str, float]], list[str], float]:
    """``(n_words, notices, expressions, labels, restriction)`` of one text; see :func:`find_licences`."""
    raw = (text or "").encode("utf-8", "replace")
    spaced = raw.translate(_WORDS)
    joined = b" " + spaced + b" "
    while b"  " in joined:
        joined = joined.replace(b"  ", b" ")
    notices, tags, spans, words, done = [], [], [], 0, 0
    for end, (phrase, length) in _automaton().iter(joined.decode("latin-1")):
        words, done = words + joined.count(b" ", done, end), end
        if phrase in TAGS:
            tags.append((phrase, words - 1))
        if phrase in NOTICES:
            notices.append((phrase, NOTICES[phrase], words - length))
            spans.append((words - length, -words, NOTICES[phrase]))
    labels, reach = set(), 0
    for _, end, label in sorted(spans):
        # A phrase inside a longer one, as "cc by nc" in "cc by nc sa", names the wrong licence.
        if -end > reach:
            labels.add(label)
            reach = -end
    strictest = max((_RESTRICTION[label] for label in labels), default=0.0)
    expressions = []
    if tags:
        ends = np.flatnonzero(np.diff((np.frombuffer(spaced + b" ", np.uint8) != 32).astype(np.int8)) == -1) + 1
        for phrase, word in tags:
            parted = TAGS[phrase].match(raw, int(ends[word]))
            found = parted and evaluate_expression(raw[parted.end():_line_end(raw, parted.end())])
            if found:
                expressions.append((found[0], found[2]))
                labels.update(found[1])
                strictest = max(strictest, found[2])
    return joined.count(b" ") - 1, sorted(notices, key=lambda n: (n[2], n[0])), expressions, sorted(labels), strictest


def _line_end(raw: bytes, start: int) -> int:
    end = raw.find(b"\n", start)
    return len(raw) if end < 0 else end


def find_licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, notices, expressions, labels, restriction)`` for every row of ``docs``.

    ``notices`` lists every place of a phrase of ``NOTICES`` as ``(phrase, label, word)``, words
    numbered from 0; ``expressions`` the licence expressions behind tags, with how much each
    restricts reuse. ``labels`` are the distinct licences of both, in order, where the longest of
    phrases within each other counts. ``restriction`` is that of the strictest, 0 without any.
    NULL and empty texts have none; every row is judged on its own, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    notice = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
    expression = pa.struct([("expression", pa.string()), ("restriction", pa.float64())])
    kinds = [pa.int64(), pa.list_(notice), pa.list_(expression), pa.list_(pa.string()), pa.float64()]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text in batch.column(1):
            words, notices, expressions, labels, restriction = scan_text(text.as_py())
            rows.append((words, [dict(zip(("phrase", "label", "word"), n)) for n in notices],
                         [dict(zip(("expression", "restriction"), e)) for e in expressions], labels, restriction))
        return [batch.column(0), *(pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 5, kinds))]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "doc_id bigint, n_words bigint, notices array<struct<phrase:string,label:string,word:bigint>>, "
                       "expressions array<struct<expression:string,restriction:double>>, labels array<string>, restriction double")
