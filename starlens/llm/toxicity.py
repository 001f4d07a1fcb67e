"""Toxicity categories by a chain of linear classifiers.

The categories have an order. Each has a logistic regression on the text's
features and on the probabilities of all earlier categories. For training,
these probabilities are out-of-fold predictions: each row's come from a model
that has not seen the row's text, so later models learn how far to trust them.
Equal texts are one example with a weight, and share a fold.

Features are the presence of telling words and word beginnings, chosen per
category by how far their document frequencies differ between both labels, and
a few measures of how the text is written. Beginnings catch inflected and
compound forms of a stem.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.texts import hash_words, map_texts, text_udf

BUCKETS = 1 << 20
BEGINNING = 4  # bytes
WORDS_PER_CATEGORY = 200
MAX_TRAINING_ROWS = 8000
FOLDS = 5

_KINDS = np.zeros(256, np.uint8)  # of bytes: 1 upper case, 2 digit, 3 punctuation, 0 other
_KINDS[[b for b in range(33, 127)]] = 3
_KINDS[[b for b in range(33, 127) if chr(b).islower()]] = 0
_KINDS[[b for b in range(33, 127) if chr(b).isupper()]] = 1
_KINDS[[b for b in range(33, 127) if chr(b).isdigit()]] = 2
STYLE = 5


@dataclass(frozen=True)
class ToxicityChain:
    """``place`` gives each telling bucket's feature; weights and the best threshold are per category."""

    categories: list[str]
    place: dict[int, int]
    weights: list[np.ndarray]
    thresholds: list[float]


def _style(texts: list[str | None]) -> np.ndarray:
    """Shares of upper case, digits and punctuation, length and mean word length, each about 0 to 1."""
    data = [np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8) for t in texts]
    sizes = np.array([max(len(d), 1) for d in data])
    kinds = np.array([np.bincount(_KINDS[d], minlength=4)[1:] for d in data])
    gaps = np.array([np.count_nonzero(d == 32) + 1 for d in data])
    return np.column_stack((kinds / sizes[:, None], np.log(sizes) / 12, np.minimum(sizes / gaps / 20, 1)))


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its beginning, next to each other, and where each text's start."""
    hashes, starts = hash_words(texts)
    beginnings, _ = hash_words(texts, BEGINNING)
    both = np.stack((hashes, beginnings ^ np.uint64(1 << 19)), axis=1).ravel()
    return (both % np.uint64(BUCKETS)).astype(np.int64), 2 * starts


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression with a squared penalty, by Newton's method; the last is the intercept.

    ``n`` is how often each row counts.
    """
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (n * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ w[:-1] + w[-1])


def _best_threshold(p: np.ndarray, y: np.ndarray, n: np.ndarray) -> float:
    """The probability from which on predicting the category gives the best F1 score; 0.5 without examples."""
    if not y.any():
        return 0.5
    grid = np.arange(0.1, 0.9, 0.05)
    return float(grid[np.argmax([2 * (n * y * (p >= t)).sum() / ((n * y).sum() + (n * (p >= t)).sum()) for t in grid])])


def _telling(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Buckets whose frequency in different texts differs most, in standard errors, between both labels."""
    if not 0 < y.sum() < len(y):
        return np.zeros(0, np.int64)
    seen = [np.bincount(np.concatenate([r for r, v in zip(rows, y) if v == k]), minlength=BUCKETS) for k in (0, 1)]
    n = [len(y) - y.sum(), y.sum()]
    share = (seen[0] + seen[1]) / len(y)
    z = (seen[1] / n[1] - seen[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]) + 1e-12)
    z[seen[0] + seen[1] < 3] = 0
    best = np.argsort(-np.abs(z), kind="stable")[:WORDS_PER_CATEGORY]
    return best[np.abs(z[best]) > 4]


def train(labelled: DataFrame, categories: list[str], max_rows: int = MAX_TRAINING_ROWS) -> ToxicityChain:
    """Fit the chain to rows with ``text`` and one 0/1 column per category, in that order.

    Rows with a null label are not used. Rows that are equal in text and labels
    are one example that counts as often as they occur. If there are more than
    ``max_rows`` rows, only that share of the different texts is used, chosen by their
    hashes; the same rows always give the same model. A category with one label only gets that
    label's share as its constant probability, and so does every category, with
    share 0, if there are no rows.
    """
    rows = labelled.select("text", *categories).dropna(subset=categories).withColumn("_hash", F.xxhash64("text"))
    # Counting rows needs no texts, and the filter applies before they are joined with labels.
    share = min(1.0, max_rows / max(rows.count(), 1))
    picked = rows.where(F.pmod(F.xxhash64("_hash"), F.lit(1_000_000)) < int(share * 1_000_000))
    picked = picked.groupBy("_hash", *categories).agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("_n"))

    def features(batch) -> dict:
        texts = batch.column("text").to_pylist()
        buckets, starts = _buckets(texts)
        words = [np.unique(buckets[a:b]).astype("<i4").tobytes() for a, b in zip(starts, starts[1:])]
        return {"_words": words, "_style": [s.tobytes() for s in _style(texts)], **{c: batch.column(c) for c in ("_hash", "_n", *categories)}}

    kinds = {"_words": "binary", "_style": "binary", "_hash": "long", "_n": "long", **dict.fromkeys(categories, "int")}
    table = map_texts(picked, features, kinds).toPandas().sort_values(["_hash", *categories], ignore_index=True)
    words = [np.frombuffer(w, "<i4").astype(np.int64) for w in table["_words"]]
    labels = {c: table[c].to_numpy(float) for c in categories}
    telling = np.unique(np.concatenate([_telling(words, labels[c]) for c in categories])).tolist()
    place = {bucket: i for i, bucket in enumerate(telling)}
    x = np.zeros((len(table), len(place) + STYLE))
    for i, (own, style) in enumerate(zip(words, table["_style"])):
        x[i, [place[b] for b in own.tolist() if b in place]] = 1
        x[i, len(place) :] = np.frombuffer(style)
    weights, thresholds, fold, n = [], [], table["_hash"].to_numpy() % FOLDS, table["_n"].to_numpy(float)
    for category in categories:
        weights.append(_fit(x, labels[category], n))
        unseen = np.zeros(len(table))
        for k in range(FOLDS):
            unseen[fold == k] = _predict(x[fold == k], _fit(x[fold != k], labels[category][fold != k], n[fold != k]))
        thresholds.append(_best_threshold(unseen, labels[category], n))
        x = np.column_stack((x, unseen))
    return ToxicityChain(categories, place, weights, thresholds)


def rate_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> Column:
    """A struct column with the probability of each category for whole texts; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def work(texts: list) -> dict:
        chain = shared.value
        feature = np.full(BUCKETS, -1)
        feature[list(chain.place)] = list(chain.place.values())
        buckets, starts = _buckets(texts)
        found = feature[buckets]
        x = np.zeros((len(texts), len(chain.place)))
        x[np.repeat(np.arange(len(texts)), np.diff(starts))[found >= 0], found[found >= 0]] = 1
        x = np.column_stack((x, _style(texts)))
        out = {}
        for category, w in zip(chain.categories, chain.weights):
            out[category] = _predict(x, w)
            x = np.column_stack((x, out[category]))
        return out

    return text_udf(work, dict.fromkeys(chain.categories, "double"))(F.col(text))
