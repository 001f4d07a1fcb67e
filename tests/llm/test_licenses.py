"""Licence notices against a plain word-by-word search."""

import re

from starlens.llm.licenses import PHRASES, scan_licenses

TEXTS = [
    None, "", "Nothing here.", "CC BY cc-by CC\tBY 4.0", "All rights  reserved. ALL RIGHTS RESERVED",
    "GNU General Public License; général public license", "a general publlc license too", "cc byte, acc by",
    "É all rights reserved", "all righs reserved", "x " * 30_000 + "cc by",
]


def _plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_matches_plain_search_and_finds_typing_errors(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r.found for r in docs.select("doc_id", scan_licenses().alias("found")).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[:5] == _plain(text)
    assert rows[6].labels == "gpl" and rows[6].spans == "gpl:1:4:1" and 0.9 < rows[6].score < 1
    assert rows[9].labels == "reserved" and rows[2].labels == "" and rows[2].score == 0
    assert docs.limit(0).select(scan_licenses()).count() == 0
