"""Pack tokenised documents into fixed-length training sequences with little padding.

Long documents are cut into full sequences and a remainder. The remainders are
packed as a cutting-stock problem: their lengths are rounded up to classes, and
the histogram of classes, whose size is fixed, goes into a linear program over
patterns (how many pieces of each class share a sequence). Columns are
generated as needed: the program's prices go into a knapsack dynamic program,
which finds the most valuable further pattern. Pattern counts are rounded
down, the few pieces left are packed first-fit decreasing, and each piece finds
its sequence by its rank within its class.

Tokenising, ranking and assigning are Spark jobs over all pieces; only the
histogram comes to the driver.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.texts import map_texts
from starlens.session import checkpoint

SEQUENCE_TOKENS = 2048
CLASSES = 256  # length classes of a sequence; each piece loses half a class on average
RANK_GROUPS = 1024  # pieces of one class are ranked in this many groups, so no class is one task
END_OF_DOCUMENT = 1

_VOCABULARY = "byte_bpe_50k"
_SPECIAL = {"<|endoftext|>": 50256}
# How the tokenizer splits text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, f"{_VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(_VOCABULARY, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_SPECIAL)


@cache
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, f"{_VOCABULARY}.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's token ids and the end-of-document id; null counts as empty.

    ``folder`` holds one vocabulary in the formats of two libraries. The faster
    one gives up on very long runs of white space; the other takes those texts.
    """
    text = text or ""
    try:
        ids = _encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids = np.array(_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")


def cut_documents(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenise whole documents and cut them into pieces of at most ``size`` ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` per piece, and with
    ``with_ids`` also ``ids`` (little-endian unsigned 32-bit). ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR of each Python process.
    """

    def cut(batch) -> dict:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        out: dict[str, list] = {name: [] for name in columns}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = token_ids(text, folder)
            for start in range(0, len(ids), size):
                piece = ids[start : start + size].tobytes()
                out["doc_id"].append(doc_id)
                out["start"].append(start)
                out["length"].append(len(piece) // 4)
                out["ids_crc32"].append(zlib.crc32(piece))
                out["doc_tokens"].append(len(ids))
                if with_ids:
                    out["ids"].append(piece)
        return out

    columns = dict.fromkeys(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), "long")
    if with_ids:
        columns["ids"] = "binary"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), cut, columns)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fit into ``capacity`` with the highest total price (unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room], choice[room] = value[room - 1], -1
        fits = np.flatnonzero(sizes <= room)
        if len(fits):
            worth = value[room - sizes[fits]] + prices[fits]
            if worth.max() > value[room] + 1e-12:
                value[room], choice[room] = worth.max(), fits[worth.argmax()]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and their fractional counts that cover ``demand`` with the fewest sequences.

    A revised simplex method keeps one pattern per size. It stops when the best
    pattern's value proves the total to be within ``gap`` of the optimum.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    counts = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        column = best_pattern(prices, sizes, capacity)
        if prices @ column <= 1 + gap:
            return patterns, np.maximum(counts, 0)
        change = inverse @ column
        ratios = np.where(change > 1e-9, counts / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        counts = np.maximum(counts - step * change, 0)
        counts[leaving] = step
        patterns[:, leaving] = column
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row


def plan_sequences(histogram: dict[int, int], capacity: int = CLASSES) -> list[tuple[int, dict[int, int]]]:
    """``(count, {size: pieces})`` per pattern, covering every piece of ``histogram`` exactly once."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram, reverse=True))
    left = np.array([histogram[s] for s in sizes.tolist()])
    patterns, counts = solve_patterns(sizes, left.astype(float), capacity)
    plan = []
    for pattern, count in zip(patterns.T.astype(int), np.floor(counts + 1e-6).astype(int)):
        used = pattern > 0
        count = min(int(count), int((left[used] // pattern[used]).min()))
        if count > 0:
            plan.append((count, {int(s): int(n) for s, n in zip(sizes[used], pattern[used])}))
            left -= count * pattern
    while left.any():
        room, pattern = capacity, np.zeros_like(left)
        for i, size in enumerate(sizes):
            pattern[i] = min(left[i], room // size)
            room -= pattern[i] * size
        used = pattern > 0
        count = int((left[used] // pattern[used]).min())
        plan.append((count, {int(s): int(n) for s, n in zip(sizes[used], pattern[used])}))
        left -= count * pattern
    return plan


def assign_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (gapless from 0 in each sequence) to pieces.

    ``pieces`` needs ``doc_id, start, length, ids_crc32`` with lengths of 1 to
    ``size`` and must give the same rows each time it is read.
    """
    classes = min(classes, size)
    # Lengths are rounded up to the next class, so classes that fit together also fit in tokens.
    sized = pieces.withColumn("_size", F.ceil(F.col("length") * classes / size).cast("int"))
    histogram = {r["_size"]: r["count"] for r in sized.groupBy("_size").count().collect()}
    shares, filled, sequences = [], dict.fromkeys(histogram, 0), 0
    for count, pattern in plan_sequences(histogram, classes):
        place = 0
        for piece_size, n in pattern.items():
            shares.append((piece_size, filled[piece_size], filled[piece_size] + n * count, n, sequences, place))
            filled[piece_size] += n * count
            place += n
        sequences += count
    spark = pieces.sparkSession
    # At most one row per pattern and size, whatever the number of pieces.
    table = spark.createDataFrame(shares, "_size int, _from long, _to long, _n long, _first long, _place long")

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))
    order = Window.partitionBy("_size", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = sized.withColumn("_group", group).withColumn("_row", F.row_number().over(order) - 1)
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = sized.groupBy("_size", group.alias("_group")).agg(F.count(F.lit(1)).alias("_pieces"))
    groups = groups.select("_size", "_group", F.coalesce(F.sum("_pieces").over(before), F.lit(0)).alias("_before"))
    ranked = ranked.join(groups, ["_size", "_group"]).withColumn("_rank", F.col("_before") + F.col("_row"))
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(table), "_size").where(inside)
    nth = F.col("_rank") - F.col("_from")
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor(nth / F.col("_n"))).withColumn(
        "_place", F.col("_place") + nth % F.col("_n")
    )
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    )


def pack_documents(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenise, cut and pack all documents; one row per piece.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` (and ``ids``). Null and empty texts are documents of one id; rows
    that repeat are packed each. An empty table gives no rows.
    """
    return assign_sequences(checkpoint(cut_documents(docs, size, tokenizer_dir, with_ids)), size)
