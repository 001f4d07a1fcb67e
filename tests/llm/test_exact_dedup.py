"""Block naming against grouping by the whole text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starlens.llm.exact_dedup import exact_duplicates, name_documents

SCHEMA = "doc_id long, text string, identity string, name long"


def _rows():
    """Made-up texts; block size 4 below cuts them into up to nine levels of pairs."""
    texts = ["", None, "a", "A", "Éa", "éa", "abcd", "abcdabcd", "ABCDabcd", "abcdabcdabcd", "abcd" * 200, "abcd" * 200,
             "abcd" * 199 + "abce", "\n", "x\ny", "abcdx", "xabcd"]
    return [(i, t, "clash", 7) for i, t in enumerate(texts)]


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")].append(doc_id)
    return {d: (max(ids), len(ids), d == max(ids)) for ids in groups.values() for d in ids}


def test_groups_equal_texts(spark):
    rows = _rows()
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), block_chars=4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == _expected(rows)


def test_clashing_hashes_start_again(spark):
    """The first seed gives all blocks the same hashes, which must not merge documents."""
    def weak(block, seed):
        h = F.xxhash64(block) if seed else F.lit(1).cast("long")
        return F.struct(h.alias("a"), h.alias("b"))

    rows = _rows()
    got = name_documents(spark.createDataFrame(rows, SCHEMA), 4, weak).collect()
    assert len({r["identity"] for r in got}) == len({k for k, _, _ in _expected(rows).values()})


@pytest.mark.parametrize("n", [0, 3])
def test_one_of_repeated_rows_stays(spark, n):
    got = exact_duplicates(spark.createDataFrame([(1, "x", None, None)] * n, SCHEMA)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 1, 3, k > 1) for k in range(n)]


def test_copies_without_an_id_and_long_texts(spark):
    long = "word " * 400_000  # hundreds of blocks at the default size
    rows = [(None, "x"), (None, "X"), (2, long + "a"), (1, long + "A"), (3, long + "b")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got) == [
        (0, None, 2, False), (0, None, 2, True), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True),
    ]
