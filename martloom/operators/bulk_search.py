"""Cosine similarity search over a cell index for a large table of queries.

Cells are concatenated and split into a few *shards* of bounded size, and queries are hashed into enough buckets
(the `lane` column) to saturate the cluster. Each task loads one shard and streams one query bucket against it. A query
is therefore shuffled, and yields a match list, once per shard regardless of how many cells it probes. An item is
replicated once per bucket regardless of the number of queries.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from martloom.operators.cell_index import CellIndex
from martloom.operators.matching import (
    ITEMS_PER_MATRIX,
    QUERIES_PER_BLOCK,
    SCORE_DECIMALS,
)
from martloom.operators.scoring import as_unit_matrix, round_half_up

MIN_SHARDS = 4
# 128 MB of single-precision vectors.
VALUES_PER_SHARD = 1 << 25
TASKS_PER_CORE = 2
QUERIES_PER_MATRIX = 256

# Match lists store each score as a `loss`: negated and scaled to an integer, so that the best match sorts first.
SCORE_SCALE = 10**SCORE_DECIMALS

# Within a task, a match is packed into one integer: loss in the high bits, the item's sorted-key position in the low.
_POSITION_BITS = 32
_EMPTY_SLOT = (2 * SCORE_SCALE) << _POSITION_BITS


def find_top_matches(
    queries: DataFrame, n_queries: int, index: CellIndex, query_key: str, item_key: str
) -> DataFrame:
    """For each query (key, `vector`, `depth`, `cells`), return an array of the top `matches` in its probed cells."""
    n_shards = max(
        MIN_SHARDS,
        math.ceil(index.sizes.sum() * index.centroids.shape[1] / VALUES_PER_SHARD),
    )
    target_tasks = TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        1, math.ceil(min(target_tasks / n_shards, n_queries / QUERIES_PER_BLOCK))
    )
    queries, items = _assign_shards(
        queries.select(query_key, "vector", "depth", "cells"), index, item_key, n_shards
    )
    queries = queries.withColumn("lane", pmod(xxhash64(query_key), lit(n_buckets)))
    items = items.withColumn("lane", explode(sequence(lit(0), lit(n_buckets - 1))))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_batches, shard = [], None
        for batch in batches:
            n_items = len(batch) - batch["cell_id"].null_count
            if n_items:
                item_batches.append(
                    batch.slice(0, n_items).select([item_key, "item_vector", "cell_id"])
                )
            if item_batches and n_items < len(batch):
                shard = shard or _Shard(pa.Table.from_batches(item_batches), item_key)
                query_batch = batch.slice(n_items)
                yield pa.record_batch(
                    {
                        query_key: query_batch[query_key],
                        "depth": query_batch["depth"],
                        **shard.search(query_batch),
                    }
                )

    query_type = dict(queries.dtypes)[query_key]
    item_type = dict(items.dtypes)[item_key]
    shard_matches = (
        items.unionByName(queries, allowMissingColumns=True)
        .repartitionById(
            n_shards * n_buckets, (col("lane") * n_shards + col("shard")).cast("int")
        )
        .drop("lane", "shard")
        .sortWithinPartitions(asc_nulls_last("cell_id"))
        .mapInArrow(
            search_partition,
            f"{query_key} {query_type}, depth int, loss array<int>, item array<{item_type}>",
        )
    )
    merged_matches = sort_array(flatten(collect_list(arrays_zip("loss", "item"))))
    # Each task emits one list per query, so map-side aggregation would only add a sort.
    by_query = shard_matches.repartition(query_key).groupBy(query_key)
    return by_query.agg(F.slice(merged_matches, 1, F.max("depth")).alias("matches"))


def explode_matches(df: DataFrame, query_key: str, item_key: str) -> DataFrame:
    """Explode the first `depth` of each query's `matches` into (query key, `depth`, item key, `score`, `rank`) rows."""
    matches = df.select(
        query_key,
        "depth",
        posexplode(F.slice("matches", 1, "depth")).alias("place", "match"),
    )
    return matches.selectExpr(
        query_key,
        "depth",
        f"match.item AS {item_key}",
        f"-match.loss / {SCORE_SCALE} AS score",
        "place + 1 AS rank",
    )


def _assign_shards(
    queries: DataFrame, index: CellIndex, item_key: str, n_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per query and `shard` with the `cells` it probes there, and each item with its `shard`.

    Cells are renumbered so that similar ones, which are probed together, share a shard. A cell that spans a shard
    boundary is split by hash, so an oversized cell does not skew shard sizes.
    """
    order = _order_cells_by_similarity(np.arange(len(index.centroids)), index.centroids)
    sizes = index.sizes[order]
    new_cell_ids = np.argsort(order)
    shard_size = max(1, math.ceil(sizes.sum() / n_shards))
    ends = np.cumsum(sizes)
    starts = ends - sizes

    def build_lookup(values: np.ndarray) -> str:
        return f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)[cell_id]"

    queries = queries.withColumn(
        "cells", expr(f"transform(cells, cell_id -> int({build_lookup(new_cell_ids)}))")
    )
    items = index.items.selectExpr(
        item_key,
        "vector AS item_vector",
        f"int({build_lookup(new_cell_ids)}) AS cell_id",
    )
    position_sql = (
        f"{build_lookup(starts)} + pmod(xxhash64({item_key}), {build_lookup(sizes)})"
    )
    items = items.withColumn("shard", expr(f"({position_sql}) DIV {shard_size}"))

    boundaries = np.arange(n_shards + 1) * shard_size
    cell_ranges = zip(
        np.searchsorted(ends, boundaries[:-1], "right"),
        np.searchsorted(starts, boundaries[1:]),
    )
    ranges_sql = ", ".join(
        f"({shard_id}L, {low}, {high})"
        for shard_id, (low, high) in enumerate(cell_ranges)
    )
    in_shard = "cell -> cell >= low AND cell < high"
    routed = queries.selectExpr(
        "*", f"inline(array({ranges_sql})) AS (shard, low, high)"
    )
    routed = routed.filter(f"exists(cells, {in_shard})").withColumn(
        "cells", expr(f"filter(cells, {in_shard})")
    )
    return routed.drop("low", "high"), items


def _order_cells_by_similarity(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Order cells by recursively bisecting them along the first principal component of their centroids."""
    if len(cells) <= 2:
        return cells
    centered = centroids[cells] - centroids[cells].mean(axis=0)
    principal_axis = np.linalg.svd(centered, full_matrices=False).Vh[0]
    halves = np.array_split(cells[np.argsort(centered @ principal_axis)], 2)
    return np.concatenate(
        [_order_cells_by_similarity(half, centroids) for half in halves]
    )


class _Shard:
    """In-memory index of one task's items, which must be sorted by cell."""

    def __init__(self, items: pa.Table, item_key: str):
        key_order = pc.sort_indices(items[item_key])
        self.keys = items[item_key].take(key_order).combine_chunks()
        self.places = np.argsort(key_order.to_numpy())
        self.vectors = items["item_vector"]
        self.cells, starts = np.unique(items["cell_id"].to_numpy(), return_index=True)
        self.spans = list(itertools.pairwise([*starts, len(items)]))

    def search(self, queries: pa.RecordBatch) -> dict[str, pa.Array]:
        """Return each query's top matches as parallel `loss` and `item` list arrays."""
        depth = queries["depth"].to_numpy()
        top_k = np.full((len(queries), max(1, depth.max())), _EMPTY_SLOT)
        for rows, positions, scores in self._scores(queries):
            thresholds = (
                -((top_k[rows, depth[rows] - 1] >> _POSITION_BITS) + 1) / SCORE_SCALE
            )
            to_update, candidates = _contenders(
                scores, thresholds, positions, top_k.shape[1]
            )
            top_k[rows[to_update]] = np.sort(
                np.hstack([top_k[rows[to_update]], candidates])
            )[:, : top_k.shape[1]]

        is_valid = (top_k != _EMPTY_SLOT) & (np.arange(top_k.shape[1]) < depth[:, None])
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        losses, positions = np.divmod(top_k[is_valid], 1 << _POSITION_BITS)
        columns = {"loss": losses.astype(np.int32), "item": self.keys.take(positions)}
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }

    def _scores(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query row indices, item positions, cosine similarities) per probed cell, in blocks of bounded size."""
        query_matrix = as_unit_matrix(queries["vector"])
        probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
        order = np.argsort(probed_cells)
        query_indices = np.repeat(
            np.arange(len(queries)), pc.list_value_length(queries["cells"]).to_numpy()
        )[order]
        lower, upper = (
            np.searchsorted(probed_cells[order], self.cells, side)
            for side in ("left", "right")
        )
        for cell in np.flatnonzero(lower < upper):
            cell_queries, (start, end) = (
                query_indices[lower[cell] : upper[cell]],
                self.spans[cell],
            )
            for item_offset in range(start, end, ITEMS_PER_MATRIX):
                block = slice(item_offset, min(item_offset + ITEMS_PER_MATRIX, end))
                item_matrix = as_unit_matrix(self.vectors[block]).T
                for query_offset in range(0, len(cell_queries), QUERIES_PER_MATRIX):
                    rows = cell_queries[
                        query_offset : query_offset + QUERIES_PER_MATRIX
                    ]
                    yield rows, self.places[block], query_matrix[rows] @ item_matrix


def _contenders(
    scores: np.ndarray, thresholds: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of rows with top-k candidates, including ties, and a padded matrix of the packed matches."""
    is_candidate = scores >= thresholds[:, None]
    rows_to_prune = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 2 * depth)
    if len(rows_to_prune):
        row_scores = scores[rows_to_prune]
        is_candidate[rows_to_prune] = (
            row_scores
            >= np.partition(row_scores, -depth, axis=1)[:, [-depth]] - 1 / SCORE_SCALE
        )
    query_indices, item_indices = np.divmod(
        np.flatnonzero(is_candidate), scores.shape[1]
    )
    losses = -round_half_up(
        scores[query_indices, item_indices] * SCORE_SCALE, 0
    ).astype(np.int64)
    counts = np.bincount(query_indices)
    rows = np.flatnonzero(counts)
    matches = np.full((len(rows), counts.max(initial=0)), _EMPTY_SLOT)
    matches[np.arange(matches.shape[1]) < counts[rows, None]] = (
        losses << _POSITION_BITS
    ) + positions[item_indices]
    return rows, matches
