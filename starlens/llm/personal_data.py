"""Find personal data: known formats, and identifiers that stand in the same phrases.

E-mail addresses, IP addresses, card numbers and phone numbers have formats
that regular expressions and checksums recognise. These finds are the seeds of
a bootstrap: the two words before a seed are a lexical pattern, in which marks
stand for earlier identifiers and for the start of the text. All tokens
that look like identifiers form a graph with the patterns they follow, and
scores pass back and forth between both: a pattern is as good as the
identifiers it introduces, an identifier as good as the best pattern that
introduces it elsewhere, so no pattern can confirm itself.
Tokens introduced by patterns of high confidence are reported too.

Everything is column expressions, joins and aggregations. A match's position
is the running sum of the lengths of all gaps and matches before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.texts import keyed
from starlens.session import checkpoint

# Kinds in report order: what a text must contain at least, and the format. Possessive
# repeats keep matching linear; \G lets a match begin right where the last one ended.
FORMATS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
# A token with an @ or at least five digits.
IDENTIFIER = ("@|[0-9]", r"(?<!\S)(?=[^\s@]*+@|(?:[^\s0-9]*+[0-9]){5})\S++")
DISCOVERED = "context"
LAST_WORDS = r"(?<!\S)(?:\S++\s++)?\S*+\s*+\z"  # the last two
# Marks in patterns; a word with an @ is an identifier, so no other word looks like them.
EARLIER, START = " @ ", "@@ @@ "

ROUNDS = 3
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8


def _matches(kind: str, needs: str, pattern: str) -> Column:
    """All matches of a text with the length and the last words of the gap before each."""
    gaps = F.transform(
        F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("size"), F.regexp_extract(g, LAST_WORDS, 0).alias("end"))
    )
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
    return F.struct(F.lit(kind).alias("kind"), F.when(F.col("text").rlike(needs), found).alias("found"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled and its own digits added, sum to tens."""

    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (place % 2 + 1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid() -> Column:
    match, kind = F.col("match"), F.col("kind")
    digits = _digits(match)
    small = F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(12, 19) & _luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def _spans(docs: DataFrame) -> DataFrame:
    """``row, kind, start, end, match, before``: valid matches and identifier-like tokens with positions."""
    formats = {**FORMATS, DISCOVERED: IDENTIFIER}
    kinds = docs.select("row", F.explode(F.array(*[_matches(k, *f) for k, f in formats.items()])).alias("_k"))
    found = kinds.select("row", "_k.kind", F.posexplode("_k.found").alias("_n", "_m")).where("_m.match is not null")
    # Rows that repeat a text give the same matches, which are needed once.
    found = found.repartition("row").dropDuplicates(["row", "kind", "_n"])
    up_to = Window.partitionBy("row", "kind").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    match = F.col("_m.match")
    end = F.sum(F.col("_m.gap.size") + F.length(match)).over(up_to)
    in_order = Window.partitionBy("row", "kind").orderBy("_n")
    gap, last = F.col("_m.gap.end"), F.lag("_m.gap.end").over(in_order)
    # The gap before the last match is enough: with that match and its mark, there are always two words.
    lead = F.when(F.col("_n") == 0, START).otherwise(F.concat(F.when(F.col("_n") == 1, START).otherwise(EARLIER), last, F.lit(EARLIER)))
    spans = found.select("row", "kind", match.alias("match"), F.concat(lead, gap).alias("gap"), end.alias("end"))
    spans = spans.withColumn("start", F.col("end") - F.length("match")).where(_valid())
    words = F.split(F.trim(F.regexp_replace(F.lower("gap"), r"\s+", " ")), " ")
    return spans.select("row", "kind", "start", "end", "match", F.array_join(F.slice(words, -2, 2), " ").alias("before"))


def _trusted_patterns(tokens: DataFrame) -> DataFrame:
    """``before``: patterns of high confidence, from ``before, match, seed`` rows."""
    edges = tokens.groupBy("before", F.xxhash64("match").alias("token"))
    edges = checkpoint(edges.agg(F.max(F.col("seed").cast("double")).alias("seed")))
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("before").agg(F.avg("score").alias("confidence"), F.sum("seed").alias("seeds"))
        patterns = checkpoint(patterns.where(F.col("seeds") >= MIN_SEEDS))
        rated = edges.join(patterns, "before")
        best = rated.groupBy("token").agg(F.max(F.struct("confidence", "before")).alias("best"))
        second = rated.join(best, "token").where(F.col("before") != F.col("best.before"))
        second = second.groupBy("token").agg(F.max("confidence").alias("second"))
        elsewhere = F.when(F.col("before") == F.col("best.before"), F.col("second")).otherwise(F.col("best.confidence"))
        scored = edges.join(best, "token", "left").join(second, "token", "left")
        scored = scored.withColumn("score", F.greatest("seed", F.coalesce(elsewhere, F.lit(0.0))))
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("before")


def find_spans(docs: DataFrame) -> DataFrame:
    """``row, kind, start, end``: personal data in keyed documents, in characters, end exclusive."""
    spans = checkpoint(_spans(docs))
    known = F.col("kind") != DISCOVERED
    in_order = Window.partitionBy("row").orderBy("start", "end")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # In falling order, so that each frame only grows.
    from_here = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seed = (F.max(F.when(known, F.col("end"))).over(so_far) > F.col("start")) | (
        F.min(F.when(known, F.col("start"))).over(from_here) < F.col("end")
    )
    marked = spans.withColumn("seed", F.coalesce(seed, F.lit(False)))
    tokens = marked.where(~known).select("row", "kind", "start", "end", "match", "before", "seed")
    new = tokens.where(~F.col("seed")).join(_trusted_patterns(tokens), "before", "left_semi")
    return spans.where(known).select("row", "kind", "start", "end").unionByName(new.select("row", "kind", "start", "end"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: one row per document.

    ``spans`` lists all finds as ``kind:start:end`` by start, then kind, joined
    by commas; ``base_sha256`` is the digest of the same list without those
    that only their context gave away. Null and empty texts have none, and
    rows that repeat are reported each.
    """
    docs = keyed(docs)
    place = F.coalesce(*[F.when(F.col("kind") == k, i) for i, k in enumerate(FORMATS)], F.lit(len(FORMATS)))
    span = F.struct("start", place.alias("place"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = find_spans(docs).groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in FORMATS], F.sort_array(F.collect_list(span)).alias("found")
    )
    base = F.filter("found", lambda s: s["place"] < len(FORMATS))

    def text(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: s["span"]), ","), F.lit(""))

    return docs.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("found")).alias("spans"),
    )
