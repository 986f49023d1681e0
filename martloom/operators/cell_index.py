"""Inverted file (IVF) index that groups vectors into cells around k-means centroids.

Searches join queries and items on `cell_id`, avoiding a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    sqrt,
)

from martloom.operators.kmeans import (
    assign_clusters,
    iter_similarity_blocks,
    fit_centroids,
)
from martloom.operators.matching import SearchSpec, top_matches
from martloom.operators.scoring import as_unit_matrix, cosine
from martloom.storage.scratch import materialize

# Centroids are broadcast, so their total size is capped at 512 MB. That is enough for
# a trillion items with 64 dimensions, or four billion with 1,024.
MAX_CENTROID_VALUES = 1 << 26

INITIAL_PROBES = 4

# Number of standard deviations by which an item's score may exceed its centroid's. High-dimensional embeddings
# have a much lower intrinsic dimension, so a cell's spread is assumed to cover a capped number of directions.
RADIUS_STDDEVS = 4
MAX_SPREAD_DIRECTIONS = 64


def default_cell_count(num_items: int, width: int) -> int:
    """Return the default number of cells, ceil(sqrt(num_items))."""
    num_cells = math.isqrt(num_items - 1) + 1 if num_items else 0
    if num_cells * width > MAX_CENTROID_VALUES:
        raise ValueError(
            f"{num_cells} centroids of width {width} are too many to broadcast; index the items in parts."
        )
    return num_cells


def cluster_items(
    items_df: DataFrame, num_items: int, num_cells: int, iterations: int | None = None
) -> tuple[np.ndarray, DataFrame]:
    """Fit k-means and return the centroids, and the items with their `cell_id` and `distance` to its centroid."""
    centroids = (
        fit_centroids(items_df, num_items, num_cells, iterations)
        if num_items
        else np.empty((0, 0))
    )
    broadcast_centroids = items_df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("struct<cell_id:int,distance:double>")
    def nearest_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for _, cell_ids, distances in assign_clusters(
                vectors, broadcast_centroids.value
            ):
                yield pa.StructArray.from_arrays(
                    [cell_ids.astype(np.int32), distances], ["cell_id", "distance"]
                )

    return centroids, items_df.withColumn("place", nearest_cell("vector")).select(
        *items_df.columns, "place.*"
    )


@dataclass(frozen=True)
class CellIndex:
    """IVF index holding stored items (with `vector` and `cell_id`) and each cell's centroid, size and spread.

    The spread is the root mean square distance of a cell's items from its centroid.
    """

    items: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, items_df: DataFrame) -> CellIndex:
        """Build an index from the output of `cluster_items`."""
        sizes = np.zeros(len(centroids), np.int64)
        spreads = np.zeros(len(centroids))
        cell_stats_df = items_df.groupBy("cell_id").agg(
            count("*"), sqrt(avg(F.pow("distance", 2)))
        )
        for cell_id, size, spread in cell_stats_df.collect():
            sizes[cell_id], spreads[cell_id] = size, spread
        return cls(items_df, centroids, sizes, spreads)

    @cached_property
    def _shared_cells(self):
        return self.items.sparkSession.sparkContext.broadcast(
            (self.centroids, self.sizes, self.spreads)
        )

    def nearest_cells(self, num_probes: Column, min_items: Column) -> Column:
        """Return the `num_probes` cells nearest to `vector`, nearest first, adding more to reach `min_items` items."""
        broadcast_cells = self._shared_cells

        def select_cells(
            similarities: np.ndarray, num_cells: int, required_items: int
        ) -> np.ndarray:
            num_cells = min(num_cells, len(similarities))
            cells = np.argpartition(-similarities, num_cells - 1)[:num_cells]
            if (
                num_cells < len(similarities)
                and broadcast_cells.value[1][cells].sum() < required_items
            ):
                return select_cells(similarities, 2 * num_cells, required_items)
            return cells[np.lexsort((cells, -similarities[cells]))]

        @arrow_udf("array<int>")
        def nearest_cells(
            vectors: pa.Array, probe_counts: pa.Array, min_item_counts: pa.Array
        ) -> pa.Array:
            rows = (
                row
                for _, block in iter_similarity_blocks(
                    vectors, broadcast_cells.value[0]
                )
                for row in block
            )
            return pa.array(
                list(
                    map(
                        select_cells,
                        rows,
                        probe_counts.to_pylist(),
                        min_item_counts.to_pylist(),
                    )
                ),
                pa.list_(pa.int32()),
            )

        return (
            nearest_cells("vector", num_probes, min_items)
            if len(self.centroids)
            else _empty_cell_array()
        )

    def promising_cells(self, min_score: Column) -> Column:
        """Return the cells that may contain an item scoring at least `min_score` against a row's `vector`.

        A cell's best score is estimated as its centroid's score plus a margin proportional to its spread.
        """
        broadcast_cells = self._shared_cells

        @arrow_udf("array<int>")
        def promising_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            centroids, _, spreads = broadcast_cells.value
            # Thresholds are rounded scores, so even a cell of identical items needs a small tolerance.
            margins = (
                RADIUS_STDDEVS
                * spreads
                / min(centroids.shape[1], MAX_SPREAD_DIRECTIONS) ** 0.5
                + 1e-5
            )
            pairs = zip(as_unit_matrix(vectors), thresholds.to_pylist())
            cells = [
                np.flatnonzero(centroids @ vector + margins >= threshold)
                for vector, threshold in pairs
            ]
            return pa.array(cells, pa.list_(pa.int32()))

        return (
            promising_cells("vector", min_score)
            if len(self.centroids)
            else _empty_cell_array()
        )

    def search_cells(
        self, queries_df: DataFrame, cells: Column, spec: SearchSpec
    ) -> DataFrame:
        """Return each query's top matches among the items in its `cells`."""
        return top_matches(
            materialize(queries_df.withColumn("cells", cells), "probes"),
            self.items,
            spec,
        )

    def search_filtered(self, queries_df: DataFrame, spec: SearchSpec) -> DataFrame:
        """Run a two-pass cosine search for filters that may be too selective for a fixed probe count.

        The first pass probes the nearest cells to set a score threshold per query. The second probes every remaining
        cell that might meet the threshold, or all of them if the first pass found fewer than `depth` matches.
        """
        initial_cells = self.nearest_cells(lit(INITIAL_PROBES), col("depth"))
        first_pass_df = materialize(
            self.search_cells(queries_df, initial_cells, spec), "first-look"
        )
        thresholds_df = first_pass_df.filter("rank = depth").select(
            spec.query_key, col("score").alias("floor")
        )
        remaining_cells = array_except(
            self.promising_cells(coalesce("floor", lit(-math.inf))), initial_cells
        )
        second_pass_df = self.search_cells(
            queries_df.join(thresholds_df, spec.query_key, "left"),
            remaining_cells,
            spec,
        )
        return spec.rank(first_pass_df.union(second_pass_df))

    def probe_yield(
        self, queries_df: DataFrame, query_key: str, item_key: str, num_probes: int
    ) -> DataFrame:
        """Measure the scan cost and recall contribution of each successive probe, summed over all queries.

        Return one row per `probe` number with counts of items `scanned` and exact cosine top matches `found`.
        """
        items_df = self.items.select(item_key, "vector", "cell_id")
        exact_matches_df = top_matches(
            queries_df,
            items_df,
            SearchSpec(cosine, query_key, item_key, carry=("cell_id",)),
        )
        hit_counts_df = exact_matches_df.groupBy(query_key, "cell_id").agg(
            count("*").alias("found")
        )
        cell_sizes = pa.table(
            {"cell_id": np.arange(len(self.sizes)), "scanned": self.sizes}
        )
        probes_df = queries_df.select(
            query_key,
            posexplode(self.nearest_cells(lit(num_probes), lit(0))).alias(
                "position", "cell_id"
            ),
        )
        return (
            probes_df.join(hit_counts_df, [query_key, "cell_id"], "left")
            .join(
                broadcast(items_df.sparkSession.createDataFrame(cell_sizes)), "cell_id"
            )
            .groupBy((col("position") + 1).alias("probe"))
            .agg(
                *(
                    coalesce(F.sum(name), lit(0)).alias(name)
                    for name in ("found", "scanned")
                )
            )
        )


def _empty_cell_array() -> Column:
    return array().cast("array<int>")
