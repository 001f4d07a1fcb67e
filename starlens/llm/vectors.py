"""What the vector operators share: embeddings as exact vectors of whole numbers.

A component ``c`` becomes ``floor(256 * c)``. Sums, products and distances of
such vectors are exact, so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNITS = 256
LIMIT = 1 << 26  # larger components count as this, so that squared distances fit 64 bits


def whole_vectors(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """``vec_id, x``: the vectors in whole units.

    Rows whose ``embedding`` is null or holds a null, NaN or infinite
    component are left out, and with ``dimensions`` those of another length.
    """

    def units(c):
        return F.floor(F.greatest(F.least(c.cast("double") * UNITS, F.lit(LIMIT)), F.lit(-LIMIT))).cast("int")

    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    kept = vectors.select("vec_id", "embedding").where(F.coalesce(finite, F.lit(False)))
    if dimensions is not None:
        kept = kept.where(F.size("embedding") == dimensions)
    return kept.select("vec_id", F.transform("embedding", units).alias("x"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A row per vector; all must have ``dimensions`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), dimensions)
