"""Exact top-k join: find the highest-scoring items for every query.

Query-item pairs are never materialized as rows. Each task scores a block of queries against a block of items as
one matrix and emits only the top-k items per query; a window then merges these partial results.

* If the queries fit within the broadcast limits, they are broadcast and the items are not shuffled.
* Otherwise both sides are hash-partitioned into blocks of bounded size, and each pair of blocks is cogrouped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from martloom.operators.combining import repartition_by_key
from martloom.operators.ranking import top_per_group
from martloom.operators.scoring import NO_MATCH, Scorer, cell_filtered_scorer
from martloom.operators.shortlists import TopKBuffer
from martloom.storage.scratch import materialize

SCORE_DECIMALS = 6

MAX_BROADCAST_QUERIES = 2048
MAX_BROADCAST_BYTES = 32 << 20
QUERIES_PER_BLOCK = 1024
ITEMS_PER_BLOCK = 32_768
ITEMS_PER_MATRIX = 2048
MAX_LISTED_CELLS = 1024

# A side replicated more times than this is repartitioned first, so that no single task writes all the copies.
MAX_COPIES_IN_PLACE = 16


@dataclass(frozen=True)
class SearchSpec:
    """Configuration of a top-k join. Queries need a unique `query_key` and an int `depth`, the per-query k.

    Items are ranked by score, rounded to `decimals`, then by their unique numeric `item_key`. `carry` lists item
    columns to pass through to the result. All input columns are sent to Python, so select only what is needed.
    """

    scorer: Scorer
    query_key: str
    item_key: str
    carry: tuple[str, ...] = ()
    decimals: int = SCORE_DECIMALS

    def rank(self, matches: DataFrame, max_depth: int | None = None) -> DataFrame:
        """Rank each query's matches from 1 and keep the top `depth`. `max_depth` enables a pre-shuffle limit."""
        order_by = [desc("score"), self.item_key]
        return top_per_group(
            matches, [self.query_key], order_by, max_depth or col("depth")
        ).filter("rank <= depth")


def top_matches(
    queries: DataFrame,
    items: DataFrame,
    spec: SearchSpec,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top matches as (query key, `depth`, item key, `carry` columns, `score`, `rank`).

    `excluded` contains (query key, item key) pairs that must not match. If `queries` has a `cells` array column,
    each query is matched only against items whose `cell_id` is in that array.
    """
    # Fetch one row more than the broadcast limit to detect whether it is exceeded.
    query_batch = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if (
        len(query_batch) > MAX_BROADCAST_QUERIES
        or query_batch.nbytes > MAX_BROADCAST_BYTES
    ):
        if "cells" in queries.columns:
            inputs = (
                queries.withColumn("cell_id", explode("cells")).drop("cells"),
                items,
            )
        else:
            inputs = (
                materialize(df, "match-input").withColumn("cell_id", lit(0))
                for df in (queries, items)
            )
        return _top_matches_in_blocks(*inputs, spec, excluded)

    if "cells" in queries.columns:
        items = _prune_by_cells(
            items, pc.list_flatten(query_batch["cells"]).unique().to_pylist()
        )
        spec = replace(spec, scorer=cell_filtered_scorer(spec.scorer))
    queries_broadcast = items.sparkSession.sparkContext.broadcast(query_batch)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _best_matches(
            queries_broadcast.value, (pa.table(batch) for batch in batches), spec
        )
        yield from top_k.to_batches() if top_k else ()

    candidates = items if len(query_batch) else items.limit(0)
    if excluded is not None:
        candidates = _with_excluded_queries(candidates, excluded, spec, [spec.item_key])
    matches = candidates.mapInArrow(
        match_partition, _result_schema(queries, items, spec)
    )
    return spec.rank(matches, pc.max(query_batch["depth"]).as_py())


def _top_matches_in_blocks(
    queries: DataFrame,
    items: DataFrame,
    spec: SearchSpec,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Like `top_matches`, but match each query row only against items with the same `cell_id`.

    A query has one row per cell it searches. Large cells are split into as many blocks as needed, and cells
    without queries are pruned at the scan. Both inputs are read one extra time to count their rows.
    """
    schema = _result_schema(queries, items, spec)
    cells = _blocks_per_cell(queries, items)
    max_depth, cells = pc.max(cells["deepest"]).as_py(), cells.drop_columns("deepest")

    def assign_blocks(df: DataFrame, key_col: str, side: str) -> DataFrame:
        block_id = pmod(xxhash64(key_col), col(f"{side}_blocks"))
        return _with_block_counts(df, cells).withColumn(f"{side}_block", block_id)

    def replicate_to_blocks(df: DataFrame, key_col: str, side: str) -> DataFrame:
        if max(cells[f"{side}_blocks"].to_pylist(), default=0) > MAX_COPIES_IN_PLACE:
            df = repartition_by_key(df, key_col)
        return df.withColumn(
            f"{side}_block", expr(f"explode(sequence(0, {side}_blocks - 1))")
        )

    queries = assign_blocks(queries, spec.query_key, "query")
    items = assign_blocks(items, spec.item_key, "item")
    items = replicate_to_blocks(items, spec.item_key, "query")
    if excluded is not None:
        block_exclusions = excluded.join(
            queries.select(spec.query_key, "cell_id", "query_block"), spec.query_key
        )
        items = _with_excluded_queries(
            items, block_exclusions, spec, [spec.item_key, "cell_id", "query_block"]
        )
    queries = replicate_to_blocks(queries, spec.query_key, "item")

    def match_blocks(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _best_matches(query_block, [item_block], spec) or pa.table({})

    def group_by_blocks(df: DataFrame) -> GroupedData:
        return df.drop("query_blocks", "item_blocks").groupBy(
            "cell_id", "query_block", "item_block"
        )

    return spec.rank(
        group_by_blocks(queries)
        .cogroup(group_by_blocks(items))
        .applyInArrow(match_blocks, schema),
        max_depth,
    )


def _blocks_per_cell(queries: DataFrame, items: DataFrame) -> pa.Table:
    """Collect the block counts and maximum depth of each cell that has both queries and items.

    The result is safe to collect because an index has a bounded number of cells.
    """
    combined = queries.selectExpr("cell_id", "true AS is_query", "depth").union(
        items.selectExpr("cell_id", "false", "0")
    )
    block_counts = combined.groupBy("cell_id").agg(
        expr(f"ceil(count_if(is_query) / {QUERIES_PER_BLOCK}) AS query_blocks"),
        expr(f"ceil(count_if(NOT is_query) / {ITEMS_PER_BLOCK}) AS item_blocks"),
        F.max("depth").alias("deepest"),
    )
    return block_counts.filter("query_blocks > 0 AND item_blocks > 0").toArrow()


def _prune_by_cells(df: DataFrame, cell_ids: list[int]) -> DataFrame:
    """Add a `cell_id` filter for predicate pushdown: an IN list for few cells, otherwise their min/max range."""
    if len(cell_ids) > MAX_LISTED_CELLS:
        return df.filter(col("cell_id").between(min(cell_ids), max(cell_ids)))
    return df.filter(f"cell_id IN ({', '.join(map(str, cell_ids)) or 'NULL'})")


def _with_block_counts(df: DataFrame, cells: pa.Table) -> DataFrame:
    """Filter to the cells returned by `_blocks_per_cell` and add each cell's block counts."""
    df = _prune_by_cells(df, cells["cell_id"].to_pylist())
    if len(cells) == 1:
        counts = cells.drop_columns("cell_id").to_pylist()[0]
        return df.withColumns(
            {name: lit(count).cast("bigint") for name, count in counts.items()}
        )
    return df.join(broadcast(df.sparkSession.createDataFrame(cells)), "cell_id")


def _with_excluded_queries(
    items: DataFrame, excluded: DataFrame, spec: SearchSpec, join_keys: list[str]
) -> DataFrame:
    """Add each item's excluded query keys. Collecting per item bounds the array by the query block size."""
    return items.join(
        excluded.groupBy(*join_keys).agg(collect_set(spec.query_key).alias("barred")),
        join_keys,
        "left",
    )


def _result_schema(
    queries: DataFrame, items: DataFrame, spec: SearchSpec
) -> StructType:
    fields = [queries.schema[name] for name in (spec.query_key, "depth")]
    fields += [items.schema[name] for name in (spec.item_key, *spec.carry)]
    return StructType(fields).add("score", "double").toNullable()


def _best_matches(
    queries: pa.Table, item_tables: Iterable[pa.Table], spec: SearchSpec
) -> pa.Table | None:
    """Score a stream of items against a block of queries, buffering only the top `depth` items per query."""
    if not len(queries):
        return None
    score_items = spec.scorer(queries)
    top_k = TopKBuffer(queries["depth"].to_numpy(), spec.item_key, spec.decimals)
    for table in item_tables:
        for start in range(0, len(table), ITEMS_PER_MATRIX):
            items = table.slice(start, ITEMS_PER_MATRIX)
            scores = score_items(items)
            if "barred" in items.column_names:
                _mask_excluded_pairs(scores, items["barred"], queries[spec.query_key])
            top_k.offer(items.select([spec.item_key, *spec.carry]), scores)

    if top_k.entries is None:
        return None
    query_rows = queries.select([spec.query_key, "depth"]).take(top_k.owners)
    return pa.table(
        query_rows.columns + top_k.entries.columns,
        query_rows.column_names + top_k.entries.column_names,
    )


def _mask_excluded_pairs(
    scores: np.ndarray, excluded_keys: pa.ChunkedArray, query_keys: pa.ChunkedArray
) -> None:
    query_indices = pc.index_in(
        pc.list_flatten(excluded_keys), query_keys.combine_chunks()
    )
    item_indices = pc.list_parent_indices(excluded_keys).filter(
        query_indices.is_valid()
    )
    scores[query_indices.drop_null().to_numpy(), item_indices.to_numpy()] = NO_MATCH
