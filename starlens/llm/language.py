"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, ASCII characters that are no letters become spaces, and
all pairs and triples of characters are hashed into a fixed number of buckets.
Training counts the buckets per language over all labelled documents with a
Spark aggregation; the model is their smoothed log-probability matrix, whose
size depends on the number of languages and buckets only. It is broadcast, and
texts are scored in batches with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.texts import SLICE, map_texts, text_udf

UNKNOWN = "und"
BUCKETS = 1 << 15

_LETTERS_ONLY = np.arange(128, dtype=np.uint32)
_LETTERS_ONLY[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages in sorted order, and log-probabilities by bucket (one more, all 0) and language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def gram_buckets(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all pairs (first row) and triples (second row), and where each text starts.

    Each text is followed by two places that hold the extra bucket ``buckets``.
    """
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer("".join(t + "  " for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 2 for t in lowered])
    chars = np.where(chars < 128, _LETTERS_ONLY[np.minimum(chars, 127)], chars)
    padded = np.concatenate((chars, np.full(2, 32, np.uint32)))
    pairs = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77)
    triples = (pairs ^ (pairs >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + padded[2:] * np.uint32(0x27D4EB2F)
    found = np.stack((pairs, triples))
    found = ((found ^ (found >> np.uint32(16))) * np.uint32(0x165667B1) >> np.uint32(8)) % np.uint32(buckets)
    found[:, ends - 1] = found[:, ends - 2] = buckets
    return found, np.concatenate(([0], ends[:-1]))


def train(labelled: DataFrame, buckets: int = BUCKETS, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to all rows of ``labelled`` whose ``text`` and ``lang`` are not null."""

    def count(batch) -> dict:
        texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
        out = {"lang": [], "bucket": [], "n": []}
        for lang in np.unique(langs):
            own, _ = gram_buckets([t for t, x in zip(texts, langs) if x == lang], buckets)
            n = np.bincount(own.ravel(), minlength=buckets + 1)[:buckets]
            seen = np.flatnonzero(n)
            out["lang"] += [str(lang)] * (len(seen) + 1)
            out["bucket"] += [*seen.tolist(), -1]  # -1 counts documents
            out["n"] += [*n[seen].tolist(), int((langs == lang).sum())]
        return out

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    # A slice gives a row per bucket and language, so few large ones are better here.
    counted = map_texts(rows, count, {"lang": "string", "bucket": "int", "n": "long"}, max_bytes=4 * SLICE)
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((buckets, len(languages)))
    priors = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[grams["bucket"].to_numpy(), i] = grams["n"]
        priors[i] = own.loc[own["bucket"] < 0, "n"].sum()
    smooth = counts + smoothing
    log_probs = np.vstack((np.log(smooth / smooth.sum(axis=0)), np.zeros(len(languages)))) if languages else counts
    return LanguageModel(languages, log_probs.astype(np.float32), np.log(priors / max(priors.sum(), 1)))


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Most probable language and its probability; ties go to the first language in sorted order."""
    langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not known or not model.languages:
        return langs, scores
    grams, starts = gram_buckets([texts[i] for i in known], len(model.log_probs) - 1)
    if len(known) == 1:  # of any length: counting first needs no row per character
        logs = np.bincount(grams.ravel(), minlength=len(model.log_probs))[None].astype(np.float64) @ model.log_probs
    else:
        logs = sum(np.add.reduceat(model.log_probs[row], starts, axis=0, dtype=np.float64) for row in grams)
    logs += model.log_priors
    best = logs.argmax(axis=1)
    scores[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    for i, b in zip(known, best):
        langs[i] = model.languages[b]
    return langs, scores


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column ``lang_pred, score`` for the texts of ``docs``.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0
    where the text is null or holds no letter, or the model knows no language.
    Whole texts are read; no other column is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list) -> dict:
        langs, scores = classify(shared.value, texts)
        return {"lang_pred": langs, "score": scores}

    # Scoring takes a row of all languages per character.
    max_chars = 4 * SLICE // max(len(model.languages), 4)
    return text_udf(work, {"lang_pred": "string", "score": "double"}, max_chars)(F.col(text))
