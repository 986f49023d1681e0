"""Approximate nearest neighbour (ANN) search by cosine similarity, for large query and item tables."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    least,
    lit,
    size,
    sqrt,
)

from martloom.functions.vectors import fingerprint
from martloom.operators.bulk_search import explode_matches, find_top_matches
from martloom.operators.cell_index import CellIndex, cluster_items, default_cell_count
from martloom.operators.combining import filter_by_keys
from martloom.operators.matching import SearchSpec, top_matches
from martloom.operators.ranking import sample_distinct_keys, top_per_group
from martloom.operators.scoring import cosine
from martloom.session import run_concurrently
from martloom.storage.scratch import materialize, materialize_all

log = logging.getLogger(__name__)

# Maximum number of extra items fetched per query to compensate for excluded items.
OVERFETCH_ITEMS = 30


@dataclass(frozen=True)
class AnnConfig:
    """Settings for the trade-off between search cost and recall.

    The probe count is the smallest number of cells that reaches `recall` on a sample of `trial_queries` queries.
    The index is used for a single search, so k-means runs only a few `iterations`: more would cost more than they save.
    """

    recall: float = 0.97
    trial_queries: int = 512
    iterations: int = 2


DEFAULT_ANN_CONFIG = AnnConfig()


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    item_key: str,
    max_depth: int,
    config: AnnConfig = DEFAULT_ANN_CONFIG,
) -> DataFrame:
    """Return the `depth` nearest items for each query, or all items if there are fewer.

    Queries have a key, a `vector` and a `depth` of at most `max_depth`. Items have a unique key, a `vector` and
    any columns to return. Scores are exact; only the selection of items is approximate. Duplicate vectors add no
    search cost on either side: identical queries are searched once, and only the first `max_depth` identical items
    can appear in any result, since ties are broken by the smaller key.
    """
    queries, candidates = materialize_all(
        queries=queries.withColumn("vector_key", fingerprint("vector")),
        items=top_per_group(items, [fingerprint("vector")], [item_key], max_depth).drop(
            "rank"
        ),
    )
    distinct_queries = queries.groupBy("vector_key").agg(
        first("vector").alias("vector"),
        F.max("depth").alias("depth"),
        count("*").alias("copies"),
    )

    spec = SearchSpec(cosine, "vector_key", item_key)
    results = _search_by_index(
        distinct_queries, candidates.select(item_key, "vector"), spec, config
    )

    # Materialize the results so the join gets its own shuffle, which Spark can split if a hot vector causes skew.
    match_lists = queries.select(query_key, "depth", "vector_key").join(
        materialize(results, "answers"), "vector_key"
    )
    return _with_item_columns(
        explode_matches(match_lists, query_key, item_key), candidates, item_key
    )


def nearest_unseen(
    queries: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    query_key: str,
    item_key: str,
    k: int,
    config: AnnConfig = DEFAULT_ANN_CONFIG,
) -> DataFrame:
    """Like `nearest_neighbours` at depth `k`, but exclude the (query key, item key) pairs in `seen`.

    Each query overfetches a few items and filters out those it has seen. The rare query left with fewer than `k`
    results, because it has seen most of its neighbours, falls back to exact search. `items` and `seen`
    are read several times.
    """
    spec = SearchSpec(cosine, query_key, item_key)
    vectors = items.select(item_key, "vector")
    seen_counts = seen.groupBy(query_key).agg(count("*").alias("seen"))
    overfetch = least(coalesce("seen", lit(0)), lit(OVERFETCH_ITEMS)).cast("int")
    overfetch_queries = queries.join(seen_counts, query_key, "left").withColumn(
        "depth", k + overfetch
    )
    candidates = nearest_neighbours(
        overfetch_queries, vectors, query_key, item_key, k + OVERFETCH_ITEMS, config
    )
    unseen = candidates.join(seen, [query_key, item_key], "left_anti").withColumn(
        "depth", lit(k)
    )
    matches = materialize(spec.rank(unseen), "unseen")

    incomplete = seen_counts.filter(col("seen") > OVERFETCH_ITEMS).join(
        matches.filter("rank = depth"), query_key, "left_anti"
    )
    if not incomplete.isEmpty():
        fallback_queries = filter_by_keys(queries, incomplete, query_key).withColumn(
            "depth", lit(k)
        )
        exact = top_matches(
            fallback_queries,
            vectors,
            spec,
            excluded=filter_by_keys(seen, incomplete, query_key),
        )
        matches = matches.join(incomplete, query_key, "left_anti").unionByName(exact)
    return _with_item_columns(matches, items, item_key)


def _with_item_columns(
    matches: DataFrame, items: DataFrame, item_key: str
) -> DataFrame:
    """Join the remaining item columns onto the final matches, so that intermediate candidate rows stay narrow."""
    extra_columns = items.drop(item_key, "vector").columns
    if not extra_columns:
        return matches
    item_details = items.select(
        col(item_key).alias("described"), *extra_columns
    ).dropDuplicates(["described"])
    enriched = matches.join(item_details, col(item_key).eqNullSafe(col("described")))
    return enriched.select(
        *matches.drop("score", "rank").columns, *extra_columns, "score", "rank"
    )


def _search_by_index(
    queries: DataFrame, items: DataFrame, spec: SearchSpec, config: AnnConfig
) -> DataFrame:
    def build_index() -> CellIndex:
        num_items, dim = items.agg(count("*"), F.max(size("vector"))).first()
        centroids, assigned = cluster_items(
            items, num_items, default_cell_count(num_items, dim or 0), config.iterations
        )
        return CellIndex.of(centroids, materialize(assigned, "index"))

    def prepare_queries() -> tuple[DataFrame, DataFrame]:
        all_queries = materialize(queries, "distinct-queries")
        sample = sample_distinct_keys(
            all_queries, spec.query_key, config.trial_queries, all_queries.count()
        )
        return all_queries, materialize(sample, "trial")

    index, (all_queries, sample_queries) = run_concurrently(
        items.sparkSession, build_index, prepare_queries
    )
    base_probes = _tune_probe_count(index, sample_queries, spec, config.recall)
    log.info("A query probes %d of %d cells.", base_probes, len(index.centroids))
    # A vector shared by many queries has more weight in the overall recall, so it probes more cells.
    num_probes = ceil(base_probes * sqrt("copies"))
    routed_queries = all_queries.withColumn(
        "cells", index.nearest_cells(num_probes, col("depth"))
    )
    return find_top_matches(
        routed_queries, all_queries.count(), index, spec.query_key, spec.item_key
    )


def _tune_probe_count(
    index: CellIndex, sample_queries: DataFrame, spec: SearchSpec, target_recall: float
) -> int:
    """Measure the probe count needed to reach `target_recall`, rather than assume the data is well clustered."""
    hits_per_probe = index.probe_yield(
        sample_queries, spec.query_key, spec.item_key, len(index.centroids)
    )
    cumulative_hits = np.cumsum(
        [0, *(row.found for row in sorted(hits_per_probe.collect()))]
    )
    return max(
        1, int(np.searchsorted(cumulative_hits, target_recall * cumulative_hits[-1]))
    )
