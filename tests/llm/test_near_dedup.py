"""Near-duplicates against the exact similarity of all pairs."""

import random
from collections import Counter

import numpy as np

from starlens.llm.near_dedup import near_duplicates, signatures


def _words(r, n):
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def _similarity(a, b):
    x, y = (Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b))
    return (x & y).total() / (x | y).total()


def _edited(r, text, edits):
    words = text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def test_coordinates_agree_as_often_as_texts_are_similar():
    r = random.Random(1)
    base = " ".join(_words(r, 300) + ["again"] * 60)
    texts = [base, *(_edited(r, base, n) for n in (1, 5, 15, 40)), base + " " + base, "one two", ""]
    got = signatures(texts, 2048)
    for text, row in zip(texts[:6], got):
        assert abs((row == got[0]).mean() - _similarity(base, text)) < 0.04
    assert got[6].any() and not got[7].any()
    assert (signatures(texts[::-1], 2048)[::-1] == got).all()  # the other texts of a batch don't matter


def test_classes(spark):
    """A large group of copies around one original, a chain, exact copies and unrelated texts."""
    r = random.Random(2)
    hub = " ".join(_words(r, 200))
    texts = [hub] + [_edited(r, hub, r.choice([1, 1, 2, 12])) for _ in range(120)]
    texts += [" ".join(_words(r, 120)) for _ in range(60)]
    for _ in range(5):
        texts.append(_edited(r, texts[-1], 1))
    texts += [texts[130], texts[130].upper(), "short text", "Short, text!"]
    root = list(range(len(texts)))
    sure = [[s >= 0.9 for s in (_similarity(a, b) if len(a) > 20 and len(b) > 20 else float(a.lower() == b.lower()) for b in texts)] for a in texts]
    for i in range(len(texts)):
        for j in np.flatnonzero(sure[i]):
            old, new = root[i], root[j]
            root = [new if x == old else x for x in root]
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, "..."), (None, "null id " * 5)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.count() == len(rows)
    classes = {x.doc_id: x for x in got.collect()}
    for i in range(len(texts)):
        same = [j for j in range(len(texts)) if root[j] == root[i]]
        assert len({classes[j].class_id for j in same}) == 1
    assert classes[130].class_size == 3 and all(classes[i].class_size == 1 for i in range(131, 180))
    assert classes[len(texts) - 1].class_size == 2
    assert all(classes[i].kept and classes[i].class_size == 1 for i in (1000, 1001, 1002))
    assert sum(x.kept for x in classes.values()) == len({x.class_id for x in classes.values()})


def test_pairs_near_the_threshold(spark):
    """Pairs with a similarity just above and just below 0.8, each of unrelated words."""
    r = random.Random(3)
    texts, similar = [], []
    for pair in range(120):
        words = [f"p{pair}w{k}" for k in range(204)]
        n = 22 if pair % 2 else 23  # 200 shingles each, of which 178 or 177 are common
        cut = r.randrange(2)
        other = words[:-n] + [f"p{pair}x{k}" for k in range(n)] if cut else [f"p{pair}x{k}" for k in range(n)] + words[n:]
        texts += [" ".join(words), " ".join(other)]
        similar.append(_similarity(*texts[-2:]) >= 0.8)
    assert 0 < sum(similar) < len(similar)
    got = {x.doc_id: x.class_size for x in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[2 * i] == 2 for i in range(len(similar))] == similar


def test_pairs_near_the_threshold_beside_a_larger_group(spark):
    """The last text of each family is like one copy of an original, but not like the original."""
    texts, similar = [], []
    for family in range(16):
        words = [f"f{family}w{k}" for k in range(204)]
        texts += [" ".join(words[:-1] + [f"f{family}c{k}"]) for k in range(6)]
        copy = words[:-12] + [f"f{family}x{k}" for k in range(12)]
        n = 22 if family % 2 else 23
        texts += [" ".join(copy), " ".join([f"f{family}y{k}" for k in range(n)] + copy[n:])]
        similar.append(_similarity(*texts[-2:]) >= 0.8)
    assert 0 < sum(similar) < len(similar)
    got = {x.doc_id: x.class_size for x in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[8 * i] for i in range(len(similar))] == [8 if s else 7 for s in similar]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
