"""Keep rows that cannot match out of the shuffle before a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without nearly all those whose ``key`` does not occur in ``wanted``.

    For wide rows of which few will match. The filter that is broadcast is a
    bitmap of ``FILTER_BITS`` bits, whatever the size of ``wanted``; keys that
    share a bit are let through, so a join has to follow.
    """

    def word_and_bit() -> list[Column]:
        place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
        return [F.floor(place / 64).cast("int").alias("_word"), (place % 64).cast("int").alias("_bit")]

    one = F.lit(1).cast("long")
    bits = F.bit_or(F.call_function("shiftleft", one, F.col("_bit"))).alias("_bits")
    bitmap = wanted.select(*word_and_bit()).groupBy("_word").agg(bits)
    found = rows.select("*", *word_and_bit()).join(F.broadcast(bitmap), "_word")
    return found.where(F.getbit("_bits", F.col("_bit")) == 1).select(*rows.columns)
