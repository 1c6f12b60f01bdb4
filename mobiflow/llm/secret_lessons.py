"""Made-up credentials and lookalikes, planted in texts that the secret tagger learns from."""

from __future__ import annotations

import re

import numpy as np

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_SYLLABLES = ("ba", "der", "fi", "gol", "hun", "ter", "ma", "nik", "po", "ra", "sun", "ti", "vel", "wo")
_NAMES = ("password", "passwd", "pwd", "secret", "token", "key", "api key", "access key", "login", "credentials", "passphrase")
#: How a secret is introduced; the last ones give no hint.
_FRAMES = ("{name} = {value}", "{name}: {value}", "{name} is {value}", "the {name} is {value}", "{name} {value}",
           "export APP_{NAME}={value}", '"{name}": "{value}"', "Authorization: Bearer {value}", "use {value} as {name}",
           "{value}", "({value})", "see {value} for")
#: What looks alike but is none; ``0`` stands for any digit, ``w`` and ``W`` in braces for a word of the text.
_HARMLESS = ("0000-00-00", "00:00", "00/00/0000", "v0.00.0", "000.00.0.000", "+00 000 0000000", "{w}.{w}00@{w}.com", "0,000.00", "{W}-0000-00000",
             "https://www.{w}.com/{w}/0000/{w}-{w}", "https://{w}.org/{w}/{w}", "http://{w}.{w}.net/0/{w}?id=000", "see https://{w}.com/{w}.",
             "{w}_0000.txt", "src/{w}/{w}.py", "/usr/{w}/{w}", "{w}{W}", "{W}{W}", "{w}{W}{W}", "{W}{W}{W}", "{w}{W}{W}(0)", "{w}-{w}-{w}", "{w}_{w}_{w}",
             "AA00 0000 0000 0000", "0000", "000000000", "the password is {w}", "password: {w}", "key = {w}", "token {w}", "{w}: {w}", "secret {w} {w}",
             "login: {w}", "key {w} 00", "A00", "0{w}", "0000000-0", "{w} = 00", "login: {W}", '"login": "{w}"', '"key": "{w}"')


def _drawn(rng: np.random.Generator, letters: str, length: int) -> str:
    return "".join(letters[k] for k in rng.integers(0, len(letters), length))


def _word(rng: np.random.Generator, length: int) -> str:
    return "".join(_SYLLABLES[k] for k in rng.integers(0, len(_SYLLABLES), length))[:length]


def _secret(rng: np.random.Generator) -> str:
    """A credential: random letters and digits, with or without a prefix, or a word made hard to guess."""
    kind, every = int(rng.integers(6)), _LOWER + _UPPER + _DIGITS
    if kind == 0:
        return _drawn(rng, every, int(rng.integers(14, 44)))
    if kind == 1:
        return _drawn(rng, _LOWER + _UPPER, int(rng.integers(12, 28)))
    if kind == 2:
        return _drawn(rng, _LOWER, int(rng.integers(2, 5))) + str(rng.choice(["_", "-", "_live_"])) + _drawn(rng, every, int(rng.integers(16, 40)))
    if kind == 3:
        return _drawn(rng, every + "+/", int(rng.integers(20, 60)))
    if kind == 4:
        return _drawn(rng, _DIGITS + "abcdef", int(rng.integers(16, 24)))
    return _word(rng, int(rng.integers(4, 8))) + _drawn(rng, _DIGITS, int(rng.integers(1, 4))) + _drawn(rng, every, int(rng.integers(3, 8)))


def _lookalike(rng: np.random.Generator, words: list[str]) -> str:
    form = _HARMLESS[int(rng.integers(len(_HARMLESS)))]
    form = re.sub("0", lambda m: _DIGITS[int(rng.integers(10))], form)

    def word(found: re.Match) -> str:
        drawn = words[int(rng.integers(len(words)))].lower() if words else _word(rng, int(rng.integers(3, 10)))
        return drawn if found[0] == "{w}" else drawn.title()

    return re.sub(r"\{[wW]\}", word, form)


def plant(text: str, rng: np.random.Generator) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with a few credentials and lookalikes between its words, and the credentials' spans."""
    gaps = [m.start() for m in re.finditer(" ", text)] or [len(text)]
    words = re.findall(r"(?<!\S)[A-Za-z]{2,12}(?!\S)", text)
    pieces, spans, done, size = [], [], 0, 0
    for gap in sorted(gaps[int(k)] for k in rng.integers(0, len(gaps), 6)):
        piece, value = _lookalike(rng, words), None
        if rng.random() < 0.5:
            value = _secret(rng)
            name = str(rng.choice(_NAMES))
            # A guessable password shows only by what introduces it.
            frame = _FRAMES[int(rng.integers(len(_FRAMES) - (3 if len(value) < 16 else 0)))]
            piece = frame.format(name=name, NAME=name.upper().replace(" ", "_"), value=value)
        pieces += [text[done:gap], " ", piece]
        size += gap - done + 1
        if value:
            start = size + piece.index(value)
            spans.append(("other", start, start + len(value)))
        size, done = size + len(piece), gap
    return "".join(pieces) + text[done:], spans
