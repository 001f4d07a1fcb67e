"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of characters. The distinct
blocks are sorted, and a block's name is its place in that order, an integer.
Adjacent names are then paired, the distinct pairs are sorted and named in the
same way, and so on, until each document has one name left. Two documents
have the same final name exactly if their texts are equal.

Blocks are sorted by two 64-bit hashes, so texts need not cross the network.
That order separates blocks only if no two different blocks share both
hashes; this is verified on the texts of all blocks that occur repeatedly, and
if it fails, naming starts again with other hash seeds.

A group of copies of any size is combined on the map side at each step. All
steps are joins and aggregations of a few numbers per block.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.texts import lower_ascii
from starlens.session import checkpoint

_LEVEL_BITS = 6  # a text of 2**63 blocks would need 64 levels


def _name_in_order(keys: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct keys with ``name``, an integer that grows in their sort order."""
    ordered = keys.select(*columns).distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
    return ordered.withColumn("name", F.monotonically_increasing_id())


def _blocks(text: Column, size: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.length(text) == 0, F.array(F.lit(""))).otherwise(found)


def _hashes(block: Column, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b")
    )


def _block_hashes(text: Column, size: int, hashes, seed: int) -> Column:
    return F.transform(_blocks(text, size), lambda block: hashes(block, seed))


def _hashes_separate(rows: DataFrame, blocks: DataFrame, size: int, hashes, seed: int) -> bool:
    """Whether blocks with the same hashes always have the same text."""
    repeated = blocks.groupBy("a", "b").count().where("count > 1").select("a", "b")
    texts = rows.select(F.explode(_blocks(F.col("_text"), size)).alias("_block"))
    texts = texts.select("_block", hashes(F.col("_block"), seed).alias("_h"))
    texts = texts.select("_block", "_h.a", "_h.b").join(repeated, ["a", "b"], "left_semi")
    clash = texts.groupBy("a", "b").agg(F.min("_block").alias("lo"), F.max("_block").alias("hi")).where("lo != hi")
    return clash.isEmpty()


def name_documents(docs: DataFrame, block_chars: int = 4096, hashes=_hashes) -> DataFrame:
    """``row, doc_id, text_sha256, identity``: one row per input row, numbered in ``row``.

    ``identity`` is equal for two rows exactly if their texts are equal after
    lower-casing A-Z; a null text counts as empty. ``text_sha256`` is the
    digest of the lower-cased text. Rows may repeat and doc_id may be null.
    ``hashes(block, seed)`` gives the two sort keys ``a, b`` of a block.
    """
    rows = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("_text"))
    for seed in count():
        slim = checkpoint(
            rows.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                F.sha2("_text", 256).alias("text_sha256"),
                _block_hashes(F.col("_text"), block_chars, hashes, seed).alias("blocks"),
            )
        )
        blocks = slim.select("row", F.posexplode("blocks").alias("pos", "h")).select("row", "pos", "h.a", "h.b")
        if _hashes_separate(rows, blocks, block_chars, hashes, seed):
            break
    identity = None
    for level in count():
        named = checkpoint(
            blocks.join(_name_in_order(blocks, ["a", "b"]), ["a", "b"]).select("row", "pos", "name")
        )
        # A document is done when its first name is its last; at each level the others have more than one.
        longer = named.where("pos = 1").select("row")
        done = named.join(longer, "row", "left_anti").select(
            "row", (F.shiftleft("name", _LEVEL_BITS) + level).alias("identity")
        )
        identity = done if identity is None else identity.unionByName(done)
        rest = named.join(longer, "row", "left_semi")
        if longer.isEmpty():
            break
        odd = F.col("pos") % 2 == 1
        blocks = (
            rest.groupBy("row", F.shiftright("pos", 1).alias("half"))
            .agg(
                F.max(F.when(~odd, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("b"),
            )
            .withColumnRenamed("half", "pos")
        )
    return slim.select("row", "doc_id", "text_sha256").join(identity, "row")


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per input row.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty. Of each group the row with the largest doc_id stays, a null being
    smaller than any other. Of rows that share that doc_id too, one stays.
    """
    named = checkpoint(name_documents(docs, block_chars))
    groups = named.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("_kept"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, "identity").select(
        "doc_id",
        F.col("_kept.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("_kept.row")).alias("kept"),
        "text_sha256",
    )
