"""Exact top-k nearest-neighbour search, pruned using segment statistics at multiple resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum over segments of length *
(squared difference of the means + squared difference of the standard deviations). Shorter segments give a tighter bound
at a higher cost. A candidate is pruned as soon as a bound shows that it cannot beat the query's current k-th best, and
only candidates that pass the finest bound are scored exactly. Since q.x = (|q|^2 + |x|^2 - distance^2) / 2, the same
bound applies to inner products.

Queries are partitioned into blocks and items into shards. Each task holds one block and streams one shard, so neither
side is broadcast or has to fit in memory, and only k result rows per query and shard are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from martloom.llm.corpus import deduplicate_by_key
from martloom.llm.texts import concat_ranges
from martloom.operators.ranking import top_per_group

Metric = Literal["inner_product", "euclidean"]

# Target size of a query block, applied to both its vector components and its top-k entries.
BLOCK_VALUES = 1 << 21
SHARD_ITEMS = 1 << 20

# Item chunks start small and double up to this size, so that pruning thresholds are set early.
BLOCK_ITEMS = 1024
BLOCK_QUERIES = 128
EXACT_VALUES = 1 << 17

# Factor by which the number of segments grows at each level.
REFINEMENT_FACTOR = 4

# Bounds are relaxed by this fraction of the squared norms so that they stay valid under floating-point rounding.
ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own: bool = True,
) -> DataFrame:
    """Return up to `k` nearest items per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both DataFrames need `vec_id` and an `embedding` array. The score is the inner product, highest first, or the
    squared Euclidean distance, lowest first. Ties go to the smaller id. Scores of integer vectors are exact 64-bit
    integers. `skip_own` excludes the item with the same id as the query.

    Vectors that are null or contain a null or non-finite value are ignored. Shorter vectors are zero-padded.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric 'inner_product' or 'euclidean'."
        )
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    element_type = "bigint" if is_integral else "double"
    queries, items = (
        _filter_valid_vectors(df, element_type) for df in (queries, items)
    )
    vectors = queries.withColumn("is_item", lit(False)).union(
        items.withColumn("is_item", lit(True))
    )
    n_vectors, n_items, width = vectors.agg(
        F.count("*"), count_if("is_item"), F.max(F.size("embedding"))
    ).first()
    width = width or 1

    n_blocks = max(1, math.ceil((n_vectors - n_items) * max(width, k) / BLOCK_VALUES))
    n_shards = math.ceil(
        max(
            n_items / SHARD_ITEMS,
            items.sparkSession.sparkContext.defaultParallelism / n_blocks,
        )
    )
    block_id, shard_id = (
        pmod(xxhash64("vec_id"), lit(count)).cast("int")
        for count in (n_blocks, n_shards)
    )
    item_tile_ids = sequence(shard_id, lit(n_blocks * n_shards - 1), lit(n_shards))
    query_tile_ids = sequence(block_id * n_shards, block_id * n_shards + n_shards - 1)
    tiles = vectors.withColumn(
        "tile", explode(when(col("is_item"), item_tile_ids).otherwise(query_tile_ids))
    )
    tiles = tiles.repartitionById(n_blocks * n_shards, "tile").sortWithinPartitions(
        "is_item", "vec_id"
    )

    search = partial(_search_tile, k, metric, skip_own, width)
    local_top_k = tiles.mapInArrow(
        search, f"query_id bigint, vec_id bigint, score {element_type}"
    )
    ranked = top_per_group(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    score = col("score") if metric == "inner_product" else 0 - col("score")
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    df = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{element_type}>")
    )
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return deduplicate_by_key(df, "vec_id", "embedding").filter(is_finite)


def segment_lengths(width: int) -> list[int]:
    """Return the segment length for each level, from coarsest to finest, ending at 2."""
    lengths = [2]
    while lengths[0] * REFINEMENT_FACTOR < width:
        lengths.insert(0, lengths[0] * REFINEMENT_FACTOR)
    return lengths


def summarise(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to preserve norms and give a lower bound on distances."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class Vectors:
    """A batch of vectors with their ids, squared norms and segment summaries at every level."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.norms = np.square(values, dtype=np.float64).sum(axis=1)
        self.summaries = [
            summarise(values, length) for length in segment_lengths(values.shape[1])
        ]

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> "Vectors":
        """Build from the `vec_id` and `embedding` columns, zero-padding each vector to `width`."""
        flat_values = batch["embedding"].flatten().to_numpy()
        lengths = batch["embedding"].value_lengths().to_numpy()
        values = np.zeros(len(batch) * width, flat_values.dtype)
        values[concat_ranges(np.arange(len(batch)) * width, lengths)] = flat_values
        return cls(batch["vec_id"].to_numpy(), values.reshape(-1, width))


class TopKAccumulator:
    """Track the top `k` items per query. Items must arrive in ascending id order, since ties keep the earlier item.

    Higher scores are better here, so distances are negated. `scored` counts the pairs that were not pruned.
    """

    def __init__(self, queries: Vectors, k: int, metric: Metric, skip_own: bool):
        self.queries = queries
        self.metric = metric
        self.skip_own = skip_own
        dtype = queries.values.dtype
        self._unset = np.iinfo(dtype).min + 1 if dtype.kind == "i" else -np.inf
        self._scores = np.full((len(queries.ids), k), self._unset, dtype)
        self._ids = np.zeros(self._scores.shape, np.int64)
        self.scored = 0

    def offer(self, items: Vectors) -> None:
        """Score `items` and merge them into each query's top k."""
        rows, columns = self._survivors(items)
        self.scored += len(rows)
        scores = np.full(
            (len(self._scores), len(items.ids)), self._unset, self._scores.dtype
        )
        chunk_size = max(1, EXACT_VALUES // items.values.shape[1])
        for start in range(0, len(rows), chunk_size):
            query_idx = rows[start : start + chunk_size]
            item_idx = columns[start : start + chunk_size]
            scores[query_idx, item_idx] = self._exact(
                self.queries.values[query_idx], items.values[item_idx]
            )
        above_threshold = scores > self._scores[:, -1:]
        rows = np.flatnonzero(above_threshold.any(axis=1))
        columns = np.flatnonzero(above_threshold.any(axis=0))
        scores = np.hstack([self._scores[rows], scores[np.ix_(rows, columns)]])
        ids = np.hstack([self._ids[rows], np.tile(items.ids[columns], (len(rows), 1))])
        top_k_idx = np.argsort(-scores, axis=1, kind="stable")[
            :, : self._scores.shape[1]
        ]
        self._scores[rows], self._ids[rows] = (
            np.take_along_axis(values, top_k_idx, 1) for values in (scores, ids)
        )

    def rows(self) -> pa.RecordBatch:
        """Return the current top-k results as `query_id`, `vec_id` and `score`."""
        is_filled = self._scores != self._unset
        ids = np.repeat(self.queries.ids, is_filled.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": ids,
                "vec_id": self._ids[is_filled],
                "score": self._scores[is_filled],
            }
        )

    def _survivors(self, items: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item indices of the pairs that remain after pruning.

        Each level only checks the queries and items that still have a candidate pair.
        """
        queries = self.queries
        rows = np.arange(len(queries.ids))
        columns = np.arange(len(items.ids))
        active = (queries.ids[:, None] != items.ids) | (not self.skip_own)
        for query_summaries, item_summaries in zip(queries.summaries, items.summaries):
            norms = queries.norms[rows, None] + items.norms[columns]
            min_distance = (
                norms * (1 - ROUNDING_TOLERANCE)
                - 2 * query_summaries[rows] @ item_summaries[columns].T
            )
            max_score = (
                -min_distance
                if self.metric == "euclidean"
                else (norms - min_distance) / 2
            )
            active &= max_score >= self._scores[rows, -1:]
            active_rows = active.any(axis=1)
            active_columns = active.any(axis=0)
            rows = rows[active_rows]
            columns = columns[active_columns]
            active = active[active_rows][:, active_columns]
        row_idx, column_idx = np.nonzero(active)
        return rows[row_idx], columns[column_idx]

    def _exact(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.metric == "euclidean":
            return -np.square(left - right).sum(axis=1)
        return np.einsum("ij,ij->i", left, right)


def _search_tile(
    k: int,
    metric: Metric,
    skip_own: bool,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` items for each query in a tile. All query rows must precede the item rows."""
    accumulators: list[TopKAccumulator] = []
    size = min(2 * k, BLOCK_ITEMS)
    for batch in batches:
        n_queries = batch["is_item"].false_count
        for start in range(0, n_queries, BLOCK_QUERIES):
            queries = Vectors.of(
                batch[start : min(start + BLOCK_QUERIES, n_queries)], width
            )
            accumulators.append(TopKAccumulator(queries, k, metric, skip_own))
        pending = batch[n_queries:]
        while len(pending):
            items = Vectors.of(pending[:size], width)
            pending = pending[size:]
            size = min(2 * size, BLOCK_ITEMS)
            for accumulator in accumulators:
                accumulator.offer(items)
    yield from (accumulator.rows() for accumulator in accumulators)
