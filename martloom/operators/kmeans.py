"""K-means clustering on the L2-normalized values of a `vector` column.

MLlib's KMeans computes distances point by point and tests convergence on centroid movement. With many thousands of
centroids it is faster to assign a whole block with one matrix product, and to stop as soon as the cost converges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from martloom.functions.vectors import vector_sum
from martloom.operators.ranking import sample_distinct_keys
from martloom.operators.scoring import as_matrix, as_unit_matrix

CONVERGENCE_TOLERANCE = 0.015
NEGLIGIBLE_COST = 1e-9
MAX_ITERATIONS = 100
QUANTIZATION_SCALE = 1 << 16
DISTANCES_PER_MATRIX = 1 << 21


def iter_similarity_blocks(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of unit vectors, each with a vectors x centroids similarity matrix (higher is nearer).

    The matrix buffer is reused, so each block overwrites the previous block's similarities.
    """
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    block_size = max(1, DISTANCES_PER_MATRIX // len(centroids))
    buffer = np.empty((min(block_size, len(vectors)), len(centroids)))
    for start in range(0, len(vectors), block_size):
        points = as_unit_matrix(vectors.slice(start, block_size))
        similarities = np.matmul(points, centroids.T, out=buffer[: len(points)])
        similarities -= half_squared_norms
        yield points, similarities


def assign_clusters(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of unit vectors, with the index of and distance to each vector's nearest centroid."""
    for points, similarities in iter_similarity_blocks(vectors, centroids):
        labels = similarities.argmax(axis=1)
        yield points, labels, np.linalg.norm(points - centroids[labels], axis=1)


def fit_centroids(
    vectors: DataFrame,
    num_vectors: int,
    num_clusters: int,
    iterations: int | None = None,
) -> np.ndarray:
    """Fit `num_clusters` centroids to `num_vectors` vectors, or fewer if there are fewer distinct directions.

    Every iteration scans all of `vectors`. Unless `iterations` is given, fitting stops once another iteration would
    reduce the sum of squared distances by a fraction of at most `CONVERGENCE_TOLERANCE`.
    """
    vectors = vectors.select("vector")
    seeds = sample_distinct_keys(
        _quantize_directions(vectors), "direction", num_clusters, num_vectors
    ).toArrow()
    centroids = np.unique(as_unit_matrix(seeds["direction"]), axis=0)
    if iterations is not None:
        for _ in range(iterations):
            centroids = _update_centroids(vectors, centroids)[1]
        return centroids
    cost, updated_centroids = _update_centroids(vectors, centroids)
    for _ in range(MAX_ITERATIONS):
        updated_cost, next_centroids = _update_centroids(vectors, updated_centroids)
        if cost - updated_cost <= CONVERGENCE_TOLERANCE * cost + NEGLIGIBLE_COST:
            return centroids
        cost = updated_cost
        centroids = updated_centroids
        updated_centroids = next_centroids
    raise RuntimeError(
        f"The {len(centroids)} centroids have not settled after {MAX_ITERATIONS} iterations."
    )


def _quantize_directions(vectors: DataFrame) -> DataFrame:
    """Normalize the vectors and quantize them to integers, so that rescaled copies of a vector compare equal."""

    @arrow_udf("array<int>")
    def quantize(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(np.rint(as_unit_matrix(batch) * QUANTIZATION_SCALE).astype(np.int32))
        )

    # Mark the UDF nondeterministic, or Spark inlines it into a later filter and every task starts a second
    # Python worker for it.
    return vectors.select(quantize.asNondeterministic()("vector").alias("direction"))


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run one k-means iteration. Return the cost of the input `centroids` and the updated centroids."""
    dim = centroids.shape[1]
    centroids_broadcast = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # One row per centroid: vector sum, vector count, sum of squared distances.
        sums = np.zeros((len(centroids_broadcast.value), dim + 2))
        for batch in batches:
            for points, labels, distances in assign_clusters(
                batch["vector"], centroids_broadcast.value
            ):
                np.add.at(
                    sums,
                    labels,
                    np.column_stack([points, np.ones(len(points)), distances**2]),
                )
        non_empty = np.flatnonzero(sums[:, dim])
        yield pa.record_batch(
            {
                "centroid": non_empty,
                "sums": pa.array(list(sums[non_empty]), pa.list_(pa.float64())),
            }
        )

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "centroid bigint, sums array<double>"
    )
    totals = (
        partial_sums.groupBy("centroid")
        .agg(vector_sum("sums", dim + 2).alias("sums"))
        .toArrow()
    )
    centroids_broadcast.destroy()

    sums = as_matrix(totals["sums"])
    updated_centroids = centroids.copy()
    updated_centroids[totals["centroid"].to_numpy()] = sums[:, :dim] / sums[:, [dim]]
    return sums[:, dim + 1].sum(), updated_centroids
