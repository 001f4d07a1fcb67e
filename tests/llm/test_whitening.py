import math

import numpy as np

from starlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for size, scale in ((1, 5), (63, 1), (64, 300), (200, 1 << 26)):
        x = rng.integers(-scale, scale + 1, size=(size, 5))
        want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]
        assert whitening.cross_products(x).tolist() == want
    assert whitening.cross_products(np.zeros((0, 2), np.int64)).tolist() == [[0, 0], [0, 0]]


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    mix = rng.normal(size=(6, 6))
    rows = [(i, (rng.normal(size=6) @ mix).tolist(), "own", 1) for i in range(300)]
    odd = [(1, None, "", 1), (2, [1.0] * 5 + [None], "", 1), (3, [1.0] * 5 + [float("nan")], "", 1), (-1, [1.0], "", 1)]
    rows += [rows[0]] * 200 + [(None, rows[1][1], None, 1)]  # repeated vectors count once in the model
    found = whitening.whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()

    units = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v, *_ in rows}
    fit = np.array(sorted({tuple(x) for x in units.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * (len(rows) + 1)
    for r in found:
        if r.vec_id == -1:  # of another length
            assert r.whitened is None and r.deviation is None
            continue
        x, k = units[r.vec_id], -r.component
        want = (np.array(x) - fit.mean(axis=0)) @ directions[:, k] / math.sqrt(variances[k])
        assert math.isclose(abs(r.whitened), abs(want), rel_tol=1e-7, abs_tol=1e-9)
        assert r.n == n and r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        assert math.isclose(r.explained, variances[k] / variances.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    signs = {(r.component, np.sign(r.whitened)) for r in found if r.vec_id == 0}
    assert len(signs) == 4  # repeated rows get the same signs


def test_tables_without_variance(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    same = whitening.whiten_vectors(spark.createDataFrame([(i, [0.5, 0.25], "", 1) for i in range(3)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(1, 0, None, None)] * 6
    line = whitening.whiten_vectors(spark.createDataFrame([(i, [i / 2, i / 4], "", 1) for i in range(3)], SCHEMA)).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}
