"""K-means clustering of embeddings with Orchard's nearest-centroid search.

Each centroid has a list of all centroids in order of their distance from it.
A search (Orchard, "A fast nearest-neighbor search algorithm", 1991) walks the
list of the closest centroid found so far. As soon as a closer one turns up it
goes on in that one's list, skipping centroids it has met before. It stops
where the list is farther away than twice the current distance: by the triangle
inequality no centroid from there on can be closer, and none exactly at twice
the distance is skipped, so ties are all seen.

All vectors of an Arrow batch take their next step together. Every round is one
pass over the vectors, which sends back a sum per cluster and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.vectors import matrix, whole_vectors

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
_COUNT, _DISTANCE = -1, -2  # in place of a dimension


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and its squared distance; ties go to the smaller number."""
    between = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    lists = np.argsort(between, axis=1, kind="stable")
    current = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    place = np.zeros(len(vectors), np.int64)
    met = np.zeros((len(vectors), len(centroids)), bool)
    met[:, 0] = True
    searching = np.arange(len(vectors))
    while len(searching):
        other = lists[current[searching], place[searching]]
        reachable = between[current[searching], other] <= 4 * distance[searching]
        searching, other = searching[reachable], other[reachable]
        place[searching] += 1
        new = ~met[searching, other]
        rows, other = searching[new], other[new]
        met[rows, other] = True
        found = ((vectors[rows] - centroids[other]) ** 2).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (other < current[rows]))
        rows = rows[better]
        current[rows], distance[rows], place[rows] = other[better], found[better], 0
        searching = searching[place[searching] < len(centroids)]
    return current, distance


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums per cluster and dimension of the vectors nearest to each centroid, with their number and distances."""
    n, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n, dimensions + 2), np.int64)  # the last two columns are those at -2 and -1
        for batch in batches:
            x = matrix(batch.column("x"), dimensions)
            cluster, distance = nearest_centroids(x, centroids)
            np.add.at(sums, cluster, np.column_stack((x, distance, np.ones(len(x), np.int64))))
        clusters = np.repeat(np.flatnonzero(sums[:, _COUNT]), dimensions + 2)
        places = np.tile([*range(dimensions), _DISTANCE, _COUNT], len(clusters) // (dimensions + 2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters, pa.int32()), pa.array(places, pa.int32()), pa.array(sums[clusters, places])],
            names=["cluster", "place", "total"],
        )

    found = vectors.select("x").mapInArrow(run, "cluster int, place int, total long")
    return {(r[0], r[1]): r[2] for r in found.groupBy("cluster", "place").agg(F.sum("total")).collect()}


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    picked = vectors.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    return np.array([r["x"] for r in picked], np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``: one row per vector.

    The columns ``vec_id`` and ``embedding`` are read. Vectors are taken in
    whole units of 1/256, rounded down; rows with a null, a non-finite component or
    another number of dimensions are left out. The first centroids are the
    vectors whose salted ids have the smallest digests; each of ``rounds``
    replaces them by the mean of their vectors, rounded down, and a centroid
    without vectors stays. ``distance`` is squared, ``cluster_inertia`` and
    ``inertia`` are its sums over the cluster and over all vectors.

    Rows that repeat a vec_id or a vector count and are returned each. A null
    vec_id is chosen as a first centroid only if others run out. Fewer vectors
    than ``clusters`` give as many clusters; an empty table gives no rows.
    """
    kept = whole_vectors(vectors, dimensions)
    id_type = kept.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    centroids = _first_centroids(kept, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        totals = _totals(kept, centroids)
        for cluster in {c for c, _ in totals}:
            n = totals[cluster, _COUNT]
            centroids[cluster] = [totals[cluster, i] // n for i in range(dimensions)]
    totals = _totals(kept, centroids)
    inertia = np.array([totals.get((c, _DISTANCE), 0) for c in range(len(centroids))])
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(matrix(batch.column("x"), dimensions), centroids)
            columns = [cluster.astype(np.int32), distance, inertia[cluster], np.full(len(cluster), inertia.sum()), digests[cluster]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), *map(pa.array, columns)],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    return kept.mapInArrow(assign, schema)
