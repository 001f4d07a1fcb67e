"""Whitening of embeddings from exact, bit-sliced cross-products.

The covariance needs the sum of products of every two dimensions. For a batch of vectors,
each dimension is shifted to start at 0 and cut into bit planes: plane ``a``
holds bit ``a`` of all vectors, 64 of them to a machine word. The number of ones
in the AND of two planes, times the planes' place values, is their part of the
sum of products. These sums are whole numbers, are added up exactly over all
tasks and centred before anything is rounded, however many rows there are.

The eigenvectors of the covariance, scaled to unit variance, whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.vectors import matrix, whole_vectors
from starlens.session import checkpoint

COMPONENTS = 4
_NO_VARIANCE = 1e-12  # share of the total variance that is rounding only
_SUM = -1  # in place of a dimension


def _bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """A row of 64-bit words per dimension and bit of the non-negative ``x``, with one bit per vector."""
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.int64)
    padded[: len(x)] = x
    columns = np.ascontiguousarray(padded.T)
    planes = [np.packbits((columns >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)]
    return np.stack(planes, axis=1).reshape(-1, len(padded) // 64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns of a matrix of whole numbers, as Python integers."""
    if not len(x):
        return np.zeros((x.shape[1], x.shape[1]), object)
    low = x.min(axis=0)
    shifted = x - low
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = _bit_planes(shifted, bits)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    common = np.triu(common) + np.triu(common, 1).T
    counts = common.reshape(x.shape[1], bits, x.shape[1], bits)
    products = np.zeros((x.shape[1], x.shape[1]), object)
    for a in range(bits):
        for b in range(bits):
            products += counts[:, a, :, b].astype(object) << (a + b)
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _scatter(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums per dimension and sums of products, all exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            x = matrix(batch.column("x"), dimensions)
            n, sums, products = n + len(x), sums + x.sum(axis=0).astype(object), products + cross_products(x)
        i, j = np.triu_indices(dimensions)
        rows = [(_SUM, _SUM, n), *((k, _SUM, s) for k, s in enumerate(sums)), *zip(i, j, products[i, j])] if n else []
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int32()) for c in columns[:2]), pa.array([Decimal(int(v)) for v in columns[2]], pa.decimal128(38, 0))],
            names=["i", "j", "total"],
        )

    found = vectors.select("x").mapInArrow(run, "i int, j int, total decimal(38,0)")
    totals = {(r[0], r[1]): int(r[2]) for r in found.groupBy("i", "j").agg(F.sum("total")).collect()}
    products = np.array([[totals[min(i, j), max(i, j)] for j in range(dimensions)] for i in range(dimensions)], object)
    return totals[_SUM, _SUM], np.array([totals[i, _SUM] for i in range(dimensions)], object), products


def _identity_error(vectors: DataFrame, dimensions: int, mean: np.ndarray, scaled: np.ndarray) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    size = scaled.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        n = 0
        for batch in batches:
            white = (matrix(batch.column("x"), dimensions) - mean) @ scaled
            total += white.T @ white
            n += len(white)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.ravel().tolist()])], names=["n", "total"])

    parts = vectors.select("x").mapInArrow(run, "n long, total array<double>").select("n", F.posexplode("total"))
    rows = parts.groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    covariance = np.array([r["total"] / r["n"] for r in rows]).reshape(size, size)
    return float(np.abs(covariance - np.eye(size)).max())


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    The columns ``vec_id`` and ``embedding`` are read. Vectors are taken in
    whole units of 1/256, rounded down; rows with a null or non-finite
    component are left out. The model is fitted to each distinct vector once:
    ``n`` of them with sums ``S``. Components are the eigenvectors of their
    covariance, numbered from 1 by falling variance. ``whitened`` is the
    centred vector along the component in standard deviations, ``explained``
    the component's share of all variance, ``deviation`` the exact sum of
    ``(n * x - S) ** 2`` over the dimensions, and ``identity_error`` how far
    the whitened vectors' covariance is from the identity at most.

    Rows that repeat are returned each. ``whitened`` is null for components
    without variance, ``explained`` and ``identity_error`` if there is no variance
    at all, and ``deviation`` if it does not fit 64 bits. The most common length is the
    model's number of dimensions (ties: the larger); vectors of another length have
    null results. An empty table gives no rows.
    """
    kept = whole_vectors(vectors)
    id_type = kept.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if not lengths or not lengths["length"]:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = lengths["length"]
    distinct = checkpoint(kept.where(F.size("x") == dimensions).select("x").distinct())
    n, sums, products = _scatter(distinct, dimensions)
    covariance = (n * products - np.outer(sums, sums)).astype(float) / float(n) ** 2
    variances, directions = np.linalg.eigh(covariance)
    size = min(components, dimensions)
    variances, directions = variances[::-1][:size], directions[:, ::-1][:, :size]
    total = np.trace(covariance)
    real = variances > _NO_VARIANCE * total
    mean = sums.astype(float) / n
    scaled = directions[:, real] / np.sqrt(variances[real])
    error = _identity_error(distinct, dimensions, mean, scaled) if real.any() else None
    explained = (np.maximum(variances, 0) / total).tolist() if total else [None] * size

    def deviations(x: np.ndarray) -> list[int | None]:
        kind = object if int(np.abs(sums).max()) * int(np.abs(x).max(initial=0)) * dimensions >= 1 << 62 else np.int64
        squares, along, fixed = (x**2).sum(axis=1).tolist(), (x.astype(kind) @ sums.astype(kind)).tolist(), int((sums**2).sum())
        exact = [n * n * a - 2 * n * b + fixed for a, b in zip(squares, along)]
        return [v if v < 1 << 63 else None for v in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([len(x) == dimensions for x in batch.column("x")], bool)
            x = matrix(batch.column("x").filter(pa.array(own)), dimensions)
            white = np.full((len(own), size), np.nan)
            white[np.ix_(own, real)] = (x - mean) @ scaled
            deviation = np.full(len(own), None, object)
            deviation[own] = deviations(x)
            every = np.repeat(np.arange(len(own)), size)
            columns = [
                batch.column("vec_id").take(pa.array(every)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(own))),
                pa.array([n] * len(every), pa.int64()),
                pa.array(deviation[every], pa.int64()),
                pa.array(white.ravel(), mask=np.isnan(white.ravel())),
                pa.array(explained * len(own), pa.float64()),
                pa.array([error] * len(every), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return kept.mapInArrow(run, schema)
