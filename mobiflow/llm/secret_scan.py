"""Finds credentials in text: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to password-like names, access key ids and long hexadecimal
runs. The random field tags tokens as the beginning of a secret, inside one or outside, from
their shape, the words around them and features of the file, and finds secrets that no pattern
describes. It learns from the corpus' own texts, in which the patterns' finds are known and
credentials of many other shapes are planted (:mod:`mobiflow.llm.secret_lessons`), with the
telling words hidden half of the time, so that shape and context must each be enough.

Tokens with a digit or a capital inside, values after a colon or equals sign, and the words that
follow a telling one such as "password" can be part of a secret. All others are outside by
definition, which cuts the chain: decoding the runs between them separately gives exactly the
best path of the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.secret_lessons import plant
from mobiflow.llm.text import map_columns

#: A span is ``(kind, start, end)`` in characters, end exclusive; kinds in order of precedence.
KINDS = ("assign", "access", "hex", "other")
Span = tuple[str, int, int]

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

FEATURES = 1 << 12
OUTSIDE, BEGIN, INSIDE = range(3)
#: Words that announce a secret.
_TELLING = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|bearer|key|login|contraseña|passwort"
#: A telling word opens so many tokens behind it.
_TOLD = 3
_HINT = re.compile(rf"[0-9:=]|(?<=[a-z])[A-Z]|(?<![a-z])(?:{_TELLING})(?![a-z])|(?<![A-Z])(?:{_TELLING.upper()})(?![A-Z])")
_TELL = re.compile(rf"(?<![^\W\d_])(?:{_TELLING})(?![^\W\d_])", re.I)
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]*")
_VALUE = re.compile(r"\x20{0,2}[\"']?(?=[A-Za-z0-9+/_.-]{6})")
_NEXT = re.compile(r"[^A-Za-z0-9+/_.\n-]{1,4}([A-Za-z0-9+/_.-]+)")
_CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]+", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_IN_TOKEN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.-")


def pattern_spans(text: str) -> list[Span]:
    """Secrets that fixed patterns find, by start."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def open_tokens(text: str) -> Iterator[tuple[int, int]]:
    """The tokens that may belong to a secret, in order."""
    done, hint = 0, _HINT.search(text)
    while hint:
        start = hint.start()
        if hint[0] in ":=":
            value = _VALUE.match(text, start + 1)
            if not value:
                hint = _HINT.search(text, start + 1)
                continue
            start = value.end()
        while start > done and text[start - 1] in _IN_TOKEN:
            start -= 1
        done = _TOKEN.match(text, start).end()
        yield start, done
        if len(hint[0]) > 1:
            for _ in range(_TOLD):
                following = _NEXT.match(text, done)
                if not following:
                    break
                yield following.span(1)
                done = following.end()
        hint = _HINT.search(text, done)


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Open tokens in runs with at most three characters, and no word, between neighbours."""
    run: list[tuple[int, int]] = []
    for token in open_tokens(text):
        if run and (token[0] - run[-1][1] > 3 or _WORD.search(text, run[-1][1], token[0])):
            yield run
            run = []
        run.append(token)
    if run:
        yield run


def _features(text: str, start: int, end: int, file: str, hide_words: bool = False) -> list[int]:
    """Hashed features of one token: shape, neighbours and file."""
    token = text[start:end]
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", token))))
    size = min(len(token), 64).bit_length() * 2 + (len(token) >= 24) + (len(token) >= 12)
    variety = min(9, len(set(token)) // 3)
    names = ["bias", f"size {size}", f"variety {variety} {size}", f"kinds {''.join(sorted(set(shape)))} {size}",
             f"shape {shape if len(shape) < 8 else 'mixed'}", f"switches {min(9, len(shape) // 2)}",
             f"consonants {min(7, max(map(len, _CONSONANTS.findall(token)), default=0))} {size}",
             f"before {text[max(0, start - 1):start]}", f"after {text[end:end + 1]}", f"{file} {size}"]
    if not hide_words:
        before = _WORD.findall(text[max(0, start - 30):start].lower())
        after = _WORD.search(text, end, end + 30)
        names += [f"told {bool(_TELL.search(text, max(0, start - 30), start))}", f"word {before[-1] if before else ''}", f"next {after[0].lower() if after else ''}"]
    return [zlib.crc32(name.encode("utf-8", "replace")) % FEATURES for name in names]


def _file_feature(text: str) -> str:
    """How much a text looks like code or configuration."""
    marks = sum(map(text.count, "={};")) * 1000 // (len(text) + 1)
    return f"file {min(5, marks.bit_length())}"


@dataclass
class SecretTagger:
    emissions: np.ndarray
    #: ``[before, after]``; a run is preceded by a word outside.
    transitions: np.ndarray

    def tags(self, features: list[list[int]]) -> list[int]:
        """The best path through one run of tokens (Viterbi)."""
        scores, back = None, []
        for row in features:
            emitted = self.emissions[row].sum(axis=0)
            if scores is None:
                scores = self.transitions[OUTSIDE] + emitted
            else:
                paths = scores[:, None] + self.transitions
                back.append(paths.argmax(axis=0))
                scores = paths.max(axis=0) + emitted
        path = [int(scores.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def spans(self, text: str) -> list[Span]:
        """Secrets by the patterns, and those that only the random field finds."""
        known, file, more = pattern_spans(text), None, []
        for run in _runs(text):
            file = file or _file_feature(text)
            tags = self.tags([_features(text, *token, file) for token in run])
            for (start, end), tag in zip(run, tags):
                if tag == BEGIN:
                    more.append(("other", start, end))
                elif tag == INSIDE and more:
                    more[-1] = ("other", more[-1][1], end)
        more = [(kind, start, start + len(text[start:end].rstrip(".-"))) for kind, start, end in more]
        place = 0
        kept = []
        reach = np.maximum.accumulate([end for _, _, end in known]) if known else []
        for span in more:
            while place < len(known) and known[place][1] < span[2]:
                place += 1
            if not place or reach[place - 1] <= span[1]:
                kept.append(span)
        return sorted(known + kept, key=lambda span: (span[1], KINDS.index(span[0]))) if kept else known


def train_tagger(texts: list[str], epochs: int = 4, rate: float = 0.3, penalty: float = 1e-4, seed: int = 11) -> SecretTagger:
    """Fits the random field by adaptive gradient steps on its likelihood."""
    rng = np.random.default_rng(seed)
    runs = []
    for text in texts:
        text, planted = plant(text, rng)
        known, file = pattern_spans(text) + planted, _file_feature(text)
        for run in _runs(text):
            tags, owner = [], None
            for start, end in run:
                holder = next((span for span in known if span[1] < end and start < span[2]), None)
                tags.append(OUTSIDE if holder is None else INSIDE if holder == owner else BEGIN)
                owner = holder
            runs.append(([[_features(text, *t, file, hidden) for t in run] for hidden in (False, True)], tags))
    emissions, transitions = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    transitions[OUTSIDE, INSIDE] = -20.0
    emissions_seen, transitions_seen = np.full((FEATURES, 3), 1e-6), np.full((3, 3), 1e-6)
    for _ in range(epochs):
        for k in rng.permutation(len(runs)):
            variants, tags = runs[k]
            features = variants[int(rng.integers(2))]
            scores = np.array([emissions[row].sum(axis=0) for row in features])
            n = len(tags)
            ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
            ahead[0] = transitions[OUTSIDE] + scores[0]
            for t in range(1, n):
                ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + transitions, axis=0) + scores[t]
            for t in range(n - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(transitions + scores[t + 1] + behind[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            moves = np.zeros((3, 3))
            moves[OUTSIDE] += np.exp(ahead[0] + behind[0] - total)
            moves[OUTSIDE, tags[0]] -= 1
            for t in range(1, n):
                moves += np.exp(ahead[t - 1][:, None] + transitions + scores[t] + behind[t] - total)
                moves[tags[t - 1], tags[t]] -= 1
            for t, row in enumerate(features):
                step = np.exp(ahead[t] + behind[t] - total)
                step[tags[t]] -= 1
                step = step + penalty * emissions[row]
                emissions_seen[row] += step**2
                emissions[row] -= rate * step / np.sqrt(emissions_seen[row])
            transitions_seen += moves**2
            transitions -= rate * moves / np.sqrt(transitions_seen)
    return SecretTagger(emissions, transitions)


def fit_tagger(docs: DataFrame, sample: int = 1200, seed: int = 11) -> SecretTagger:
    """Trains on about ``sample`` documents, chosen by a hash of the id; only their texts reach the driver."""
    docs = docs.select("doc_id", "text").where("text is not null")
    share = min(1.0, sample / max(1, docs.select("doc_id").count()))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    texts = docs.where(draw < share).toPandas().sort_values(["doc_id", "text"]).text.tolist()
    return train_tagger(texts, seed=seed)


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: ``array<struct<kind, start, end>>`` by start.

    Finds of the patterns are always kept; the random field adds spans of kind ``other`` that
    overlap none of them. NULL and empty texts have none. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [[dict(zip(("kind", "start", "end"), span)) for span in tagger.spans(text.as_py() or "")]
                 for text in batch.column(1)]
        return [batch.column(0), pa.array(found, kind)]

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute,
                       "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping secrets become one mark."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _redacted(text, tagger.spans(text), mark), na_action="ignore")

    return docs.withColumn("text", redacted(F.col("text").cast("string")))


def _redacted(text: str, spans: list[Span], mark: str) -> str:
    pieces, done = [], 0
    for _, start, end in spans:
        if start >= done:
            pieces += [text[done:start], mark]
        done = max(done, end)
    return "".join(pieces) + text[done:] if pieces else text
