"""Search for short licence notices, exact or with a few typing errors.

Texts and notices are compared as lower-cased words with single spaces. A
notice that may hold ``k`` errors is cut into ``k + 1`` pieces. By the
pigeonhole principle at least one of them stands unchanged in any occurrence,
so exact search for the pieces finds every candidate place. There the regex
library's bounded-error matching decides, and gives span and number of errors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.llm.texts import spaced_words, text_udf

# Phrases whose exact occurrences are counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices searched with errors, with their labels.
NOTICES = {
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "dedicated to the public domain": "public-domain",
}
CHARS_PER_ERROR = 10

COLUMNS = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
    "base_labels": "string", "labels": "string", "score": "double", "spans": "string",
}


@dataclass(frozen=True)
class Notice:
    """A phrase ready to be searched with at most ``errors`` errors."""

    label: str
    size: int
    errors: int
    pieces: list[tuple[int, bytes]]
    pattern: regex.Pattern


@cache
def _notice(phrase: str, label: str, errors: int) -> Notice:
    words = phrase.encode()
    cuts = [len(words) * i // (errors + 1) for i in range(errors + 2)]
    pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(words), errors))
    return Notice(label, len(words), errors, [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])], pattern)


def _places(text: bytes, piece: bytes) -> list[int]:
    found, at = [], text.find(piece)
    while at >= 0:
        found.append(at)
        at = text.find(piece, at + 1)
    return found


def near_matches(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """``start, end, errors`` of the notice's occurrences in spaced words, without overlaps."""
    starts = sorted({at - offset for offset, piece in notice.pieces for at in _places(text, piece)})
    found: list[tuple[int, int, int]] = []
    for start in starts:
        lo = max(0, start - notice.errors - 1, found[-1][1] if found else 0)
        hi = start + notice.size + notice.errors + 1
        if hi > lo and (m := notice.pattern.search(text[lo:hi])):
            found.append((lo + m.start(), lo + m.end(), sum(m.fuzzy_counts)))
    return found


def scan_text(text: str | None, phrases: dict[str, str], notices: list[Notice]) -> tuple:
    """One row of ``COLUMNS`` for a text."""
    spaced = spaced_words(text)
    exact = [(at, label) for phrase, label in phrases.items() for at in _places(spaced, b" %b " % phrase.encode())]
    near = [(start, end, errors, n) for n in notices for start, end, errors in near_matches(spaced, n)]
    n_words = spaced.count(b" ") - 1
    if not exact and not near:
        return n_words, 0, None, None, "", "", 0.0, ""
    spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    places = np.searchsorted(spaces, [at for at, _ in exact])
    base = {label for _, label in exact}
    spans = sorted(
        (int(np.searchsorted(spaces, start)) - 1, int(np.searchsorted(spaces, end)) - 1, n.label, errors)
        for start, end, errors, n in near
    )
    score = 1.0 if exact else max(1 - errors / n.size for *_, errors, n in near)
    return (
        n_words,
        len(exact),
        int(places.min()) if exact else None,
        int(places.max()) if exact else None,
        ",".join(sorted(base)),
        ",".join(sorted(base | {n.label for *_, n in near})),
        score,
        ",".join(f"{label}:{start}:{end + 1}:{errors}" for start, end, label, errors in spans),
    )


def scan_licenses(
    text: Column | str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    chars_per_error: int = CHARS_PER_ERROR,
) -> Column:
    """A struct column with what a text says about its licence.

    ``n_words`` counts words; ``n_base`` counts places where the words of one
    of ``phrases`` (lower-cased) stand consecutively, ``first_word`` and
    ``last_word`` are the smallest and largest word number they start at (null
    without any) and ``base_labels`` their labels. ``labels`` adds those of
    ``notices`` found with at most one error per ``chars_per_error``
    characters; ``spans`` lists these as ``label:first word:end word:errors``.
    ``score`` is 1 for an exact phrase, less by the share of errors else, and
    0 if nothing is found. A null or empty text has no words and finds nothing.
    """
    phrases = PHRASES if phrases is None else phrases
    fuzzy = [(p, label, len(p) // chars_per_error) for p, label in (NOTICES if notices is None else notices).items()]

    def work(texts: list) -> dict:
        ready = [_notice(*n) for n in fuzzy]
        rows = [scan_text(t, phrases, ready) for t in texts]
        return {name: list(column) for name, column in zip(COLUMNS, zip(*rows))}

    return text_udf(work, COLUMNS)(F.col(text) if isinstance(text, str) else text)
