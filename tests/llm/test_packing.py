"""Packing: the exact round trip to token ids, and how full the sequences are."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starlens.llm.packing import pack_documents, plan_sequences, solve_patterns


def test_round_trip_and_padding(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    extra = spark.createDataFrame([(-1, "<|endoftext|> x"), (-2, " " * 1_000_000), (-3, None), (-4, "")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(extra)
    pieces = pack_documents(docs, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        by_doc[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        by_sequence[p.sequence_id][p.offset] = p.length
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in docs.collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        got = []
        for start, ids in sorted(by_doc[row.doc_id].items()):
            assert start == len(got)
            got += ids
        assert got == want
    for slots in by_sequence.values():
        assert list(np.cumsum([0] + [slots[o] for o in sorted(slots)]))[:-1] == sorted(slots)
    used = sum(p.length for p in pieces)
    assert max(sum(s.values()) for s in by_sequence.values()) <= 2048
    assert used / (2048 * len(by_sequence)) > 0.98


def test_plan_covers_each_piece_once_and_is_tight():
    histogram = {100: 5000, 60: 5000, 130: 3000, 256: 10, 7: 999, 1: 3}
    plan = plan_sequences(histogram, 256)
    for size, n in histogram.items():
        assert sum(count * pattern.get(size, 0) for count, pattern in plan) == n
    assert all(sum(s * n for s, n in pattern.items()) <= 256 for _, pattern in plan)
    sizes = np.array(sorted(histogram))
    _, fewest = solve_patterns(sizes, np.array([histogram[s] for s in sizes.tolist()], float), 256)
    # By hand: 3000 sequences hold a 130, with a 100 or two 60s; the other 100s go in twos, 60s in fours.
    assert abs(fewest.sum() - 5260) < 6
    assert sum(count for count, _ in plan) <= fewest.sum() + len(sizes)
    assert plan_sequences({}) == []


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sequence_lengths_that_classes_do_not_divide(spark):
    """Repeated rows and clashing column names; made-up texts."""
    docs = spark.createDataFrame([(i % 50, f"word{i} " * (i * 7), 1, 2) for i in range(150)], "doc_id long, text string, length int, offset int")
    for size in (2047, 100):
        filled = defaultdict(int)
        for p in pack_documents(docs, size).collect():
            filled[p.sequence_id] += p.length
        assert max(filled.values()) <= size and sum(filled.values()) > 0.9 * size * (len(filled) - 1)
