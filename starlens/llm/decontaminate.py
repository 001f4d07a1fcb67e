"""Find benchmark passages in documents by winnowing.

The hashes of all ``GRAM`` consecutive words of a text are taken, and of every
``WINDOW`` adjacent hashes the smallest is kept as a fingerprint, with its
position. Two texts that share ``GRAM + WINDOW - 1`` consecutive words share
all hashes of that stretch and so its smallest one: no shared passage of that
length is missed, while only about one hash in five is kept.

Joining the fingerprints of documents and benchmark items gives the places in
documents where a shared passage may lie. Each hit is extended from there: the
passages of full length around it are compared with those of the items, by two
independent 64-bit hashes of their words.

Items shorter than that have no complete window. They are looked for in the
documents that hold their longest word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.texts import keyed, words
from starlens.operators.prefilter import likely_matches
from starlens.session import checkpoint

GRAM, WINDOW = 5, 9
PASSAGE = GRAM + WINDOW - 1
_POSITION_BITS = 28  # of a fingerprint; the others hold the hash


def _from(array: str, start: int) -> Column:
    return F.slice(array, start + 1, F.size(array))


def _first(array: str, n: Column) -> Column:
    return F.slice(array, 1, F.greatest(n, F.lit(0)))


def fingerprints(texts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``hash`` and ``at``: winnowed hashes of the column ``words``, with their word positions.

    Each step combines an array with a shifted copy of itself, so runs of any
    length take a few passes over the text.
    """
    def both(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    def smaller(a: Column, b: Column) -> Column:
        return F.least(a, b)  # null counts as larger

    low = (1 << _POSITION_BITS) - 1
    steps = {
        "_1": F.transform("words", lambda word: F.xxhash64(word)),
        "_2": F.zip_with("_1", _from("_1", 1), both),
        "_4": F.zip_with("_2", _from("_2", 2), both),
        "_5": F.zip_with("_4", _from("_1", 4), both),
        "_g": F.transform(
            _first("_5", F.size("words") - (GRAM - 1)),
            lambda h, i: F.shiftleft(h, _POSITION_BITS).bitwiseOR(i.cast("long").bitwiseAND(F.lit(low))),
        ),
        "_m2": F.zip_with("_g", _from("_g", 1), smaller),
        "_m4": F.zip_with("_m2", _from("_m2", 2), smaller),
        "_m8": F.zip_with("_m4", _from("_m4", 4), smaller),
        "_m9": F.zip_with("_m8", _from("_g", 8), smaller),
    }
    for name, step in steps.items():
        texts = texts.withColumn(name, step)
    kept = F.array_distinct(_first("_m9", F.size("words") - (PASSAGE - 1)))
    return texts.select(*keep, F.explode(kept).alias("_f")).select(
        *keep,
        F.shiftright("_f", _POSITION_BITS).alias("hash"),
        F.col("_f").bitwiseAND(F.lit(low)).cast("int").alias("at"),
    )


def _passages(starts: Column) -> Column:
    """``at, a, b``: start and hashes of the passages of ``size`` words that start at the given words."""

    def passage(at: Column) -> Column:
        own = F.slice("words", at + 1, F.col("size"))
        return F.struct(at.alias("at"), F.xxhash64(F.lit(1), own).alias("a"), F.xxhash64(F.lit(2), own).alias("b"))

    return F.transform(starts, passage)


def _item_passages(items: DataFrame) -> DataFrame:
    """``size, a, b, items``: the distinct passages of all items, with the ids of those that hold them."""
    sized = items.withColumn("size", F.least(F.lit(PASSAGE), F.size("words")))
    every = F.explode(_passages(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
    found = sized.select(F.col("item_id").cast("string").alias("item_id"), "size", every.alias("p"))
    return found.groupBy("size", "p.a", "p.b").agg(F.collect_set("item_id").alias("items"))


def _places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row, size, seeds``: documents that may hold item passages of ``size`` words.

    ``seeds`` are the places of shared fingerprints; it is null for short
    items, which may lie anywhere.
    """
    of_items = fingerprints(items.where(F.size("words") >= PASSAGE), []).select("hash").distinct()
    of_docs = fingerprints(docs.select("row", words(F.col("text")).alias("words")), ["row"])
    long = of_docs.join(of_items, "hash").groupBy("row").agg(F.collect_set("at").alias("seeds"))
    short_items = items.where(F.size("words") < PASSAGE)
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    anchors = short_items.select(longest.alias("_word"), F.size("words").alias("size")).distinct()
    vocabulary = docs.select("row", F.explode(F.array_distinct(words(F.col("text")))).alias("_word"))
    short = vocabulary.join(anchors, "_word").select("row", "size").distinct()
    return long.select("row", F.lit(PASSAGE).alias("size"), "seeds").unionByName(short, allowMissingColumns=True)


def _starts() -> Column:
    """Where passages of ``size`` words that hold one of the ``seeds`` can start."""
    last = F.size("words") - F.col("size")
    around = F.transform(
        "seeds", lambda at: F.sequence(F.greatest(at - (PASSAGE - GRAM), F.lit(0)), F.least(at, last))
    )
    anywhere = F.when(last >= 0, F.sequence(F.lit(0), last))
    return F.when(F.col("seeds").isNull(), anywhere).otherwise(F.array_distinct(F.flatten(around)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``: one row per document.

    A window is 13 consecutive words of a benchmark ``text``, or a whole text
    of 1 to 12 words. ``n_hit`` counts the document's words inside an
    occurrence of a window, ``n_items`` the items with such windows, and
    ``items_sha256`` is the digest of their ids, sorted as strings and joined
    by commas. A document is contaminated if at least one word in 20 is hit.
    Null and empty texts have no words. Rows of ``docs`` that repeat are
    reported each; items that share an ``item_id`` count once.
    """
    docs = keyed(docs)
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    places = checkpoint(_places(docs, items))
    texts = likely_matches(docs.select("row", "text"), places, "row").join(places, "row")
    tried = texts.select("row", "size", "seeds", words(F.col("text")).alias("words")).select(
        "row", "size", F.explode(_passages(_starts())).alias("p")
    )
    found = tried.select("row", "size", "p.*").join(_item_passages(items), ["size", "a", "b"])
    hits = found.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    counted = docs.select("row", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
