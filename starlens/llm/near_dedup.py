"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the weighted set of its five-word shingles, weighted by how often
they occur. DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted
Sets", 2020) throws darts, hashed from the shingle alone, into the region that
each shingle's weight spans; every dart has a rank and belongs to one
coordinate of the signature, and the earliest dart of each coordinate stays.
Two documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity. The work is about the document's length plus the number
of darts, not their product.

Documents with the same shingles are one node. Nodes that agree in a whole
band of coordinates share a bucket, and are compared in two steps:

* with the most central node of the bucket, the one with the most company in
  all its buckets. This joins a large group of copies around its original with
  one comparison per node and bucket;
* nodes that this leaves outside the group of the central node are compared
  with all nodes of the bucket, in blocks of bounded size.

Signatures only estimate the similarity. Pairs whose estimate is near the
threshold are settled by the exact similarity of their shingles.

Connected components of all links of at least the threshold are the classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.texts import hash_words, map_texts, mix
from starlens.operators.graph import connected_components
from starlens.operators.prefilter import likely_matches
from starlens.session import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
COORDINATES = 512  # the similarity estimate has a standard error of 0.018 at 0.8
BANDS, BAND_SIZE = 26, 5  # a pair of similarity 0.8 shares a band with probability 0.99997
BLOCK = 512
MARGIN = 0.08  # over four standard errors: estimates farther from the threshold are on the right side of it

_AT_ONCE = 1 << 15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the number of the text each belongs to.

    A text of fewer words has one shingle of all its words, a text without words none.
    """
    hashes, starts = hash_words(texts)
    counts = np.diff(starts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(hashes))
    combined = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        inside = at + k < starts[text_of + 1]
        combined = mix(combined * _STEP + np.where(inside, padded[k : k + len(hashes)], np.uint64(k)))
    first = at - starts[text_of]
    keep = (first + size <= counts[text_of]) | (first == 0)
    return combined[keep], text_of[keep]


def _throw(units: np.ndarray, owner: np.ndarray, reach: np.ndarray, n: int, coordinates: int) -> np.ndarray:
    """The earliest dart per text and coordinate: its rank in the high half, its hash in the low half.

    Each unit of weight receives darts at the times of a Poisson process, up to
    the rank that its text's ``reach`` allows.
    """
    best = np.full(n * coordinates, np.iinfo(np.uint64).max, np.uint64)
    rank, thrown = np.zeros(len(units)), 0
    while len(units):
        # Few units left: several darts each at once.
        numbers = np.arange(thrown, thrown + max(1, min(_AT_ONCE // len(units), int(reach[owner].max()) + 1)), dtype=np.uint64)
        thrown += len(numbers)
        darts = mix(units[:, None] + numbers * _STEP)
        waits = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
        waits[:, 0] += rank
        ranks = np.cumsum(waits, axis=1)
        near = ranks <= reach[owner][:, None]
        mark = mix(darts[near] ^ _STEP)
        place = np.repeat(owner, near.sum(axis=1)) * coordinates + (mark % np.uint64(coordinates)).astype(np.int64)
        order = ranks[near].astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(best, place, (order << np.uint64(32)) | (mark >> np.uint64(32)))
        alive = near[:, -1]
        units, owner, rank = units[alive], owner[alive], ranks[alive, -1]
    return best.reshape(n, coordinates)


def _units(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all units of weight, different within a text, and the number of the text each belongs to."""
    shingles, owner = _shingles(texts, size)
    # The n-th occurrence of a shingle in a text is a unit of its own.
    key = mix(shingles + owner.astype(np.uint64) * _STEP)
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    nth = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    return mix(shingles[order] + nth.astype(np.uint64)), owner[order]


def signatures(texts: list[str | None], coordinates: int = COORDINATES, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A row of 32-bit coordinates per text; all zero for a text without words."""
    return _sign(*_units(texts, size), len(texts), coordinates)


def _sign(units: np.ndarray, owner: np.ndarray, n: int, coordinates: int) -> np.ndarray:
    weights = np.bincount(owner, minlength=n)
    result = np.zeros((n, coordinates), np.uint32)
    todo, darts = np.flatnonzero(weights), coordinates * (np.log(coordinates) + 2)
    while len(todo):
        number = np.full(n, -1)
        number[todo] = np.arange(len(todo))
        own = number[owner] >= 0
        best = _throw(units[own], number[owner[own]], darts / weights[todo], len(todo), coordinates)
        full = (best != np.iinfo(np.uint64).max).all(axis=1)
        result[todo[full]] = best[full].astype(np.uint32)
        todo, darts = todo[~full], 2 * darts  # a coordinate without a dart: throw farther
    return result


def _similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from four bits per coordinate, of which one in 16 agrees by chance."""
    return (np.count_nonzero(a == b, axis=-1) / b.shape[-1] - 1 / 16) / (1 - 1 / 16)


def _sketches(column: pd.Series) -> np.ndarray:
    pairs = np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)
    return np.concatenate((pairs & 15, pairs >> 4), axis=1)


@F.pandas_udf(T.DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_similarity(_sketches(a), _sketches(b)), dtype="float64")


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text_key, bands, sketch, whole, weight``: a row per document.

    ``bands`` has the band values and ``sketch`` four bits per coordinate (both
    null without words), ``whole`` is a hash of all shingles together and
    ``weight`` their number.
    """

    def work(batch) -> dict:
        units, owner = _units(batch.column("text").to_pylist())
        found = _sign(units, owner, len(batch), COORDINATES)
        whole = np.zeros(len(batch), np.uint64)
        np.add.at(whole, owner, mix(units))
        worded = found.any(axis=1)
        bands, sketch = found[:, : BANDS * BAND_SIZE].astype("<u4"), (found & 15).astype(np.uint8)
        half = COORDINATES // 2
        sketch = sketch[:, :half] | (sketch[:, half:] << 4)
        return {
            "row": batch.column("row"),
            "doc_id": batch.column("doc_id"),
            "text_key": batch.column("text_key"),
            "whole": whole.view(np.int64),
            "weight": np.bincount(owner, minlength=len(batch)),
            "bands": [b.tobytes() if w else None for b, w in zip(bands, worded)],
            "sketch": [s.tobytes() if w else None for s, w in zip(sketch, worded)],
        }

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _text_key().alias("text_key"), "text")
    columns = {
        "row": "long", "doc_id": rows.schema["doc_id"].dataType.simpleString(), "text_key": "long",
        "bands": "binary", "sketch": "binary", "whole": "long", "weight": "long",
    }
    return map_texts(rows, work, columns)


def _shingles_of(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, shingles`` of the wanted nodes, read from their texts."""

    def work(batch) -> dict:
        units, owner = _units(batch.column("text").to_pylist())
        ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
        units = units[np.argsort(owner, kind="stable")].view(np.int64)
        return {"node": batch.column("node"), "shingles": np.split(units, ends[:-1])}

    keys = checkpoint(wanted.join(nodes.select("node", "text_key"), "node"))
    texts = likely_matches(docs.select(_text_key().alias("text_key"), "text"), keys, "text_key")
    texts = texts.join(keys, "text_key").select("node", "text")
    # Rows that repeat both doc_id and text are found once each.
    return checkpoint(map_texts(texts, work, {"node": "long", "shingles": "array<long>"}).dropDuplicates(["node"]))


def _settled(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """``u, v``: the links among ``u, v, estimate``, by exact similarity where the estimate leaves it open."""
    pairs = checkpoint(pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "estimate").distinct())
    sure = F.col("estimate") >= threshold + MARGIN
    unsure = pairs.where(~sure).select("u", "v")
    shingles = _shingles_of(unsure.select(F.explode(F.array("u", "v")).alias("node")).distinct(), nodes, docs)
    both = unsure.join(shingles.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u")
    both = both.join(shingles.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
    common = F.size(F.array_intersect("a", "b"))
    exact = both.where(common / (F.size("a") + F.size("b") - common) >= threshold)
    return pairs.where(sure).select("u", "v").unionByName(exact.select("u", "v"))


def _central_links(buckets: DataFrame, sketches: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Possible links of nodes to central nodes with their estimates, and ``bucket, center`` of all buckets."""
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    company = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("company"))
    centers = buckets.join(company, "node").groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("c"))
    centers = checkpoint(centers.select("bucket", F.col("c.node").alias("center")))
    pairs = buckets.join(centers, "bucket").where("node != center").select("node", "center").distinct()
    own = sketches.select(F.col("node").alias("center"), F.col("sketch").alias("other"))
    close = pairs.join(sketches, "node").join(own, "center").withColumn("estimate", _estimate("sketch", "other"))
    close = close.where(F.col("estimate") >= threshold - MARGIN)
    return close.select(F.col("node").alias("u"), F.col("center").alias("v"), "estimate"), centers


def _in_blocks(members: DataFrame, key: str, details: DataFrame):
    """Members ``outside`` (as ``left``) and all members of each key, dealt into blocks in which each pair meets once."""
    sizes = members.groupBy(key).agg(F.count_if("outside").alias("n_outside"), F.count(F.lit(1)).alias("n"))
    open_members = members.join(sizes.where("n_outside > 0"), key)

    def blocks(n: str):
        return F.ceil(F.col(n) / BLOCK).cast("int")

    def dealt(rows: DataFrame, own: str, own_n: str, other: str, other_n: str, left: bool) -> DataFrame:
        return rows.select(
            *members.columns, F.lit(left).alias("left"),
            F.pmod(F.xxhash64("node"), blocks(own_n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), blocks(other_n) - 1)).alias(other),
        )

    left = dealt(open_members.where("outside"), "i", "n_outside", "j", "n", True)
    right = dealt(open_members, "j", "n", "i", "n_outside", False)
    # Comparing takes long for its bytes, so blocks are spread by number, not by size.
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.unionByName(right).join(details, "node").repartition(n_tasks, key, "i", "j").groupBy(key, "i", "j")


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of ``a`` has in common with each of ``b``."""
    _, number = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    text = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in [*a, *b]])
    order = np.argsort(number, kind="stable")
    number, text = number[order], text[order]
    common = np.zeros((len(a), len(b)), np.float32)
    cuts = np.searchsorted(number, np.arange(0, number[-1] + 1 + 4096, 4096))
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        has = np.zeros((len(a) + len(b), 4096), np.float32)
        has[text[start:end], number[start:end] - 4096 * k] = 1
        common += has[: len(a)] @ has[len(a) :].T
    return common


def _block_links(buckets: DataFrame, centers: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links between nodes outside the group of their bucket's central node and all nodes of the bucket.

    Nodes with pairs that the estimate leaves open meet again under their
    central node, once for all its buckets, and are compared by their shingles.
    """
    center_group = centers.join(groups.withColumnRenamed("node", "center"), "center")
    center_group = center_group.select("bucket", "center", F.col("component").alias("_center_component"))
    members = buckets.join(groups, "node").join(center_group, "bucket")
    members = members.withColumn("outside", F.col("component") != F.col("_center_component")).drop("_center_component")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        a, b = block[block["left"]], block[~block["left"]]
        links, unsure_a, unsure_b = [], np.zeros(len(a), bool), np.zeros(len(b), bool)
        if len(a) and len(b):
            # Texts whose weights differ too much cannot be similar; the others are next to each other.
            b = b.sort_values("weight")
            other, nodes, components = _sketches(b["sketch"]), b["node"].to_numpy(), b["component"].to_numpy()
            first = np.searchsorted(b["weight"], np.floor(a["weight"] * threshold))
            last = np.searchsorted(b["weight"], np.ceil(a["weight"] / threshold), side="right")
            for k, (node, component, sketch) in enumerate(zip(a["node"], a["component"], _sketches(a["sketch"]))):
                near = slice(first[k], last[k])
                estimates = np.zeros(len(b))
                estimates[near] = _similarity(sketch, other[near])
                apart = components != component
                sure = apart & (estimates >= threshold + MARGIN)
                # One link to each group says as much as links to all its nodes.
                linked, one_each = np.unique(components[sure], return_index=True)
                links += [(node, other_node) for other_node in nodes[sure][one_each]]
                unsure = apart & (estimates >= threshold - MARGIN) & ~np.isin(components, linked)
                unsure_a[k] = unsure.any()
                unsure_b |= unsure
        again = pd.concat((a[unsure_a], b[unsure_b]))[["center", "node", "component", "outside"]]
        found = pd.DataFrame(links, columns=["u", "v"], dtype="int64").assign(center=0, component=0, outside=False)
        # A node paired with itself is to be compared again.
        return pd.concat((found, again.rename(columns={"node": "u"}).assign(v=again["node"])))[["u", "v", "center", "component", "outside"]]

    def compare_shingles(block: pd.DataFrame) -> pd.DataFrame:
        a, b = block[block["left"]], block[~block["left"]]
        links = []
        if len(a) and len(b):
            common = _common(list(a["shingles"]), list(b["shingles"]))
            size_a, size_b = (x["shingles"].map(len).to_numpy() for x in (a, b))
            near = common / (size_a[:, None] + size_b - common.astype(np.float64)) >= threshold
            nodes, components = b["node"].to_numpy(), b["component"].to_numpy()
            for node, component, row in zip(a["node"], a["component"], near):
                row = row & (components != component)
                _, first = np.unique(components[row], return_index=True)
                links += [(node, other_node) for other_node in nodes[row][first]]
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    schema = "u long, v long, center long, component long, outside boolean"
    found = checkpoint(_in_blocks(members, "bucket", nodes.select("node", "sketch", "weight")).applyInPandas(compare, schema).distinct())
    again = found.where("u = v").select("center", F.col("u").alias("node"), "component", "outside")
    shingles = _shingles_of(again.select("node").distinct(), nodes, docs)
    return found.where("u != v").select("u", "v").unionByName(
        _in_blocks(again, "center", shingles).applyInPandas(compare_shingles, "u long, v long")
    )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, class_size, kept``: one row per document.

    Documents are in one class if a chain of links of at least ``threshold``
    connects them. The largest doc_id of a class is its ``class_id``, and its
    row stays; of rows that share that doc_id, one stays. Texts without words
    (null and empty ones too) have no duplicates.
    """
    width = 4 * BAND_SIZE
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("bands", 1 + i * width, width)) for i in range(BANDS)])
    signature = F.md5(F.concat("bands", "sketch", F.encode(F.col("whole").cast("string"), "utf-8"))).alias("signature")
    rows = checkpoint(sketch_documents(docs).select("row", "doc_id", "text_key", "sketch", "weight", keys.alias("keys"), signature))
    worded = rows.where("signature is not null")
    nodes = checkpoint(
        worded.groupBy("signature").agg(
            F.min("row").alias("node"), *[F.any_value(c).alias(c) for c in ("text_key", "keys", "sketch", "weight")]
        )
    )
    sketches = nodes.select("node", "sketch")
    buckets = nodes.select("node", F.explode("keys").alias("bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = checkpoint(buckets.join(shared, "bucket"))

    links, centers = _central_links(buckets, sketches, threshold)
    links = checkpoint(_settled(links, nodes, docs, threshold))
    groups = checkpoint(connected_components(buckets.select("node").distinct(), links))
    more = checkpoint(_block_links(buckets, centers, groups, nodes, docs, threshold))
    if not more.isEmpty():
        # The groups found so far stand for their links.
        stars = groups.where("node != component").select(F.col("node").alias("u"), F.col("component").alias("v"))
        groups = connected_components(groups.select("node"), stars.unionByName(more))

    classes = worded.select("row", "doc_id", "signature").join(nodes.select("signature", "node"), "signature")
    classes = classes.join(groups, "node", "left").select("row", "doc_id", F.coalesce("component", "node").alias("component"))
    alone = rows.where("signature is null").select("row", "doc_id", F.col("row").alias("component"))
    members = checkpoint(classes.unionByName(alone))
    sizes = members.groupBy("component").agg(F.max(F.struct("doc_id", "row")).alias("_kept"), F.count(F.lit(1)).alias("class_size"))
    return members.join(sizes, "component").select(
        "doc_id", F.col("_kept.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("_kept.row")).alias("kept")
    )
