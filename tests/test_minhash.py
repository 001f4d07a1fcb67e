"""MinHash pairs against brute-force Jaccard on built reviewer sets."""

import itertools

import numpy as np
from pyspark.sql import types as T

from starlens.operators.minhash import similar_items

SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("member", T.StringType())])


def _sets():
    rng = np.random.default_rng(3)
    base = [set(rng.choice(400, size=int(rng.integers(5, 40)), replace=False).tolist()) for _ in range(30)]
    sets = {f"i{j:02d}": s for j, s in enumerate(base)}
    # Near copies: overlap well above and near the threshold.
    for j in range(10):
        s = set(base[j])
        drop = set(rng.choice(sorted(s), size=max(1, len(s) // (3 + j % 3)), replace=False).tolist())
        sets[f"n{j:02d}"] = (s - drop) | {1000 + j, 2000 + j}
    sets["tiny"] = {1, 2, 3}
    return sets


def test_pairs_match_brute_force(spark):
    sets = _sets()
    rows = [(i, f"u{m}") for i, s in sets.items() for m in s] + [("i00", "u_dup")] * 2
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.a, r.b): r.jaccard for r in similar_items(df, "item", "member", threshold=0.4).collect()}
    members = {i: {f"u{m}" for m in s} for i, s in sets.items()}
    members["i00"].add("u_dup")
    want = {}
    for a, b in itertools.combinations(sorted(members), 2):
        if len(members[a]) < 5 or len(members[b]) < 5:
            continue
        j = len(members[a] & members[b]) / len(members[a] | members[b])
        if j >= 0.4:
            want[(a, b)] = j
    assert want, "the built sets must contain similar pairs"
    assert set(got) <= set(want)
    for key, j in got.items():
        assert abs(want[key] - j) < 1e-12
    found = sum(1 for k in want if k in got)
    assert found >= 0.95 * len(want)
