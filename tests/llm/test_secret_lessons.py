"""The secret tagger on credentials made up for the tests, none of which is real or matches a fixed pattern."""

import random

import numpy as np
import pytest

from mobiflow.llm.secret_lessons import plant
from mobiflow.llm.secret_scan import open_tokens, pattern_spans, train_tagger

WORDS = ("the of and to in is was for on as with by at from his her they which not have had were their one all river "
         "house morning garden letter window children already between through nothing together another question").split()


def _prose(rng, n=80):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    return train_tagger([_prose(rng) for _ in range(400)])


@pytest.mark.parametrize("text, secret", [
    ("key = 9f8A7b6C5d4E3f2G1h", "9f8A7b6C5d4E3f2G1h"),
    ("they said the password is hunter2Qz99xk to all", "hunter2Qz99xk"),
    ("from the house ghp_16C7e42F292c6912E7710c838347Ae178B4a to the river", "ghp_16C7e42F292c6912E7710c838347Ae178B4a"),
    ("the password is QwzLmXvBtrPa.", "QwzLmXvBtrPa"),
])
def test_secrets_beyond_the_patterns(tagger, text, secret):
    assert not pattern_spans(text)
    assert [text[start:end] for _, start, end in tagger.spans(text)] == [secret]


@pytest.mark.parametrize("text", [
    "pay 12 of 77 in 2019", "see https://example.com/morning/garden?id=123 on 2024-05-06 at 10:30", "getWindow LetterQuestion iPhone",
    "call +49 170 1234567 or garden.b12@mail.de", "version 1.2.3, build 20240506", "the key is under the letter",
])
def test_ordinary_strings_stay(tagger, text):
    assert tagger.spans(text) == []


def test_most_planted_secrets_are_found_in_new_texts(tagger):
    rng, draws = random.Random(2), np.random.default_rng(3)
    found = missed = wrong = 0
    for _ in range(200):
        text, planted = plant(_prose(rng), draws)
        spans = tagger.spans(text)
        hits = [any(a < end and start < b for _, a, b in spans) for _, start, end in planted]
        found, missed = found + sum(hits), missed + len(hits) - sum(hits)
        wrong += sum(kind == "other" and not any(a < end and start < b for _, a, b in planted) for kind, start, end in spans)
    assert found > 20 * missed and wrong < found / 20


def test_open_tokens_are_ordered_and_linear_in_long_ones():
    text = "key " + "a1B2" * 100_000 + " password: x=1 token token token9 y"
    tokens = list(open_tokens(text))
    assert all(a[1] <= b[0] for a, b in zip(tokens, tokens[1:])) and (4, 400_004) in tokens
