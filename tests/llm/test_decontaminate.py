"""Benchmark hits against a search for every window of every item."""

import hashlib
import random
import re

from starlens.llm.decontaminate import benchmark_hits


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items):
    doc, hit, found = _words(text), set(), set()
    for item_id, item in items:
        words = _words(item)
        size = min(13, len(words))
        windows = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(doc)


def _check(spark, docs, items):
    got = benchmark_hits(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    want = sorted(((d, *_plain(t, items)) for d, t in docs), key=str)
    assert sorted(map(tuple, got), key=str) == want


def test_made_up_texts(spark):
    """Few different words, so that items repeat and overlap in many ways."""
    r = random.Random(5)

    def text(n):
        return " ".join(r.choice(["a", "b", "É", "c9"]) for _ in range(n))

    items = [(i, text(13 + i)) for i in range(12)] + [(50, None), (51, ""), (52, "zz Yy"), (53, "a b c9 zz")]
    docs = [(i, text(r.choice([0, 5, 12, 13, 40, 300]))) for i in range(40)]
    docs += [(100 + i, f"{text(9)}, {item} {text(i * 20)}".upper()) for i, item in items]
    docs += [(200, None), (200, None), (None, items[3][1]), (201, items[3][1] * 2), (201, "other"), (202, "q " * 50_000 + items[5][1])]
    _check(spark, docs, items)


def test_tables(spark, data_dir):

    def read(name):
        return [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir}/odd/{name}.parquet").collect()]

    _check(spark, read("documents")[:300], read("benchmark"))


def test_one_word_repeated(spark):
    docs = [(1, "w " * 50_000), (2, "w " * 12), (3, "w " * 13 + "v " * 300), (4, "w v " * 20_000)]
    _check(spark, docs, [(1, "w " * 40), (2, "v"), (3, "w v " * 30)])


def test_empty_tables(spark):
    _check(spark, [], [(1, "a")])
    _check(spark, [(1, "a")], [])
