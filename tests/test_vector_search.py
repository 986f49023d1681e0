"""Tests for exact and approximate top-k search against a brute-force NumPy baseline."""

import logging
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martloom.operators import kmeans, matching
from martloom.operators.cell_index import CellIndex, cluster_items, default_cell_count
from martloom.operators.matching import SearchSpec, top_matches
from martloom.operators.neighbours import AnnConfig, nearest_neighbours, nearest_unseen
from martloom.operators.ranking import sample_distinct_keys
from martloom.operators.scoring import cosine, equals, filtered_scorer, round_half_up
from martloom.storage.scratch import materialize
from tests.support import assert_same_rows, recall, records

VECTOR_DIM = 16
FEW_TRIALS = AnnConfig(trial_queries=150)


def clustered(count, seed):
    centres = np.random.default_rng(0).normal(size=(12, VECTOR_DIM))
    rng = np.random.default_rng(seed)
    return (
        centres[rng.integers(12, size=count)] + rng.normal(0, 0.4, (count, VECTOR_DIM))
    ).astype(np.float32)


def structureless(count, seed):
    return (
        np.random.default_rng(seed).normal(size=(count, VECTOR_DIM)).astype(np.float32)
    )


def a_third_are_copies(count, seed):
    vectors = clustered(count, seed)
    vectors[::3] = clustered(1, 99)
    return vectors


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def make_vector_df(spark, id_col, vectors, **columns):
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(vectors)), "vector": list(vectors), **columns})
    )


def brute_force_top_k(queries, items, k, allowed=True):
    scores = np.where(
        allowed, np.round(l2_normalize(queries) @ l2_normalize(items).T, 6), -np.inf
    )
    return [
        {"query": query, "item": int(item), "rank": rank, "score": float(row[item])}
        for query, row in enumerate(scores)
        for rank, item in enumerate(
            np.argsort(-row, kind="stable")[: np.resize(k, len(scores))[query]], 1
        )
        if row[item] > -np.inf
    ]


def compute_recall(matches, queries, items, k, allowed=True):
    exact, eligible = (
        brute_force_top_k(queries, items, count, allowed) for count in (k, len(items))
    )
    return recall(matches, exact, eligible, "query", "item", "score")


def make_pairs_df(spark, mask):
    return spark.createDataFrame(
        pa.table(dict(zip(["query", "item"], map(np.array, np.nonzero(mask)))))
    )


def test_round_half_up_rounds_ties_away_from_zero():
    assert round_half_up(np.array([2.0**-7, -(2.0**-7), -1e-9]), 6).tolist() == [
        0.007813,
        -0.007813,
        0.0,
    ]


@pytest.mark.parametrize("broadcast_limit", [1000, 5], ids=["broadcast", "blocks"])
def test_top_matches_is_exact_with_ties_filters_and_exclusions(
    spark, monkeypatch, capsys, broadcast_limit
):
    sizes = {
        "MAX_BROADCAST_QUERIES": broadcast_limit,
        "QUERIES_PER_BLOCK": 16,
        "ITEMS_PER_BLOCK": 200,
    }
    for name, size in (
        sizes | {"ITEMS_PER_MATRIX": 64, "MAX_COPIES_IN_PLACE": 2}
    ).items():
        monkeypatch.setattr(matching, name, size)
    rng = np.random.default_rng(1)
    queries = a_third_are_copies(50, 2)
    items = a_third_are_copies(700, 3)
    k = rng.integers(1, 12, 50, dtype=np.int32)
    query_colours = rng.choice(["red", "rare", "unknown", None], 50)
    item_colours = np.array(["red", "blue"] * 349 + ["rare"] * 2)
    excluded = rng.random((50, 700)) < np.linspace(0, 1, 50)[:, None]

    matches = top_matches(
        make_vector_df(spark, "query", queries, depth=k, colour=query_colours),
        make_vector_df(spark, "item", items, colour=item_colours).repartition(3),
        SearchSpec(filtered_scorer(cosine, equals("colour")), "query", "item"),
        excluded=make_pairs_df(spark, excluded),
    )
    matches.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)
    allowed = (
        (query_colours[:, None] == item_colours)
        | np.equal(query_colours, None)[:, None]
    ) & ~excluded
    assert_same_rows(
        matches.select("query", "item", "rank", "score"),
        brute_force_top_k(queries, items, k, allowed),
    )


@pytest.mark.parametrize("vectors", [clustered, structureless, a_third_are_copies])
def test_ann_search_meets_recall_target_without_probing_all_cells(
    spark, caplog, vectors
):
    caplog.set_level(logging.INFO, "martloom")
    queries, items = vectors(400, 4), vectors(1500, 5)
    queries_df = make_vector_df(spark, "query", queries).withColumn("depth", lit(5))
    matches = nearest_neighbours(
        queries_df, make_vector_df(spark, "item", items), "query", "item", 5, FEW_TRIALS
    )
    assert compute_recall(matches, queries, items, 5) >= 0.93
    num_probes, num_cells = caplog.records[-1].args
    assert num_probes < 0.6 * num_cells


def test_recall_metric_rejects_incorrect_scores_and_ineligible_items():
    vectors = clustered(20, 1)
    non_self_mask = ~np.eye(20, dtype=bool)
    exact = brute_force_top_k(vectors, vectors, 1, non_self_mask)
    assert compute_recall(exact, vectors, vectors, 1, non_self_mask) == 1
    with pytest.raises(AssertionError, match="false score"):
        compute_recall(
            [row | {"item": (row["query"] + 1) % 20} for row in exact],
            vectors,
            vectors,
            1,
            non_self_mask,
        )
    with pytest.raises(AssertionError, match="not eligible"):
        compute_recall(
            brute_force_top_k(vectors, vectors, 1), vectors, vectors, 1, non_self_mask
        )


def test_nearest_unseen_returns_remaining_items_when_most_are_excluded(spark):
    queries = a_third_are_copies(60, 6)
    items = a_third_are_copies(600, 7)
    seen = np.random.default_rng(8).random((60, 600)) < 0.02
    seen[0, 4:], seen[1], seen[3, :400:3] = True, True, True
    matches = nearest_unseen(
        make_vector_df(spark, "query", queries),
        make_vector_df(spark, "item", items),
        make_pairs_df(spark, seen),
        "query",
        "item",
        10,
        FEW_TRIALS,
    )
    matches = records(matches)
    assert not any(seen[row["query"], row["item"]] for row in matches)
    assert compute_recall(matches, queries, items, 10, ~seen) >= 0.93


@pytest.mark.parametrize(
    ("vectors", "small_batch"),
    [(clustered, False), (structureless, True), (a_third_are_copies, True)],
)
def test_filtered_index_search_returns_full_top_k_and_avoids_item_shuffle_for_small_batches(
    spark, monkeypatch, capsys, vectors, small_batch
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_QUERIES", 90 if small_batch else 89)
    monkeypatch.setattr(matching, "MAX_LISTED_CELLS", 40)
    queries, items = vectors(90, 9), vectors(2000, 10)
    item_colours = np.where(
        np.arange(2000) % 400 == 1,
        "rare",
        np.where(items[:, 0] > 0.5, "one side", "common"),
    )
    query_colours = np.resize(np.array(["rare", "one side", None]), 90)
    centroids, assignments = cluster_items(
        make_vector_df(spark, "item", items, colour=item_colours),
        2000,
        default_cell_count(2000, VECTOR_DIM),
    )
    index = CellIndex.of(centroids, materialize(assignments, "index"))

    queries_df = make_vector_df(
        spark, "query", queries, colour=query_colours
    ).withColumn("depth", lit(10))
    matches = index.search_filtered(
        queries_df,
        SearchSpec(filtered_scorer(cosine, equals("colour")), "query", "item"),
    )
    allowed = (query_colours[:, None] == item_colours) | np.equal(query_colours, None)[
        :, None
    ]
    assert compute_recall(matches, queries, items, 10, allowed) >= 0.95
    matches.explain()
    assert ("CoGroup" in capsys.readouterr().out) != small_batch


@pytest.mark.parametrize(
    ("vectors", "cells"),
    [(clustered, 40), (a_third_are_copies, 40), (structureless, 5)],
)
def test_kmeans_converges_and_assigns_items_to_nearest_centroid(spark, vectors, cells):
    points = l2_normalize(vectors(1600, 11))
    centroids, assignments = cluster_items(
        make_vector_df(spark, "item", vectors(1600, 11)), 1600, cells
    )
    assignments = assignments.orderBy("item").toArrow()

    def compute_distances(centres):
        return np.linalg.norm(points[:, None] - centres, axis=2)

    cell_ids = assignments["cell_id"].to_numpy()
    assert (cell_ids == compute_distances(centroids).argmin(axis=1)).all()
    assert assignments["distance"].to_numpy() == pytest.approx(
        compute_distances(centroids).min(axis=1), abs=1e-9
    )
    assert len(set(cell_ids)) >= cells / 2
    means = np.array([points[cell_ids == cell].mean(axis=0) for cell in set(cell_ids)])
    cost, next_cost = (
        (compute_distances(centres).min(axis=1) ** 2).sum()
        for centres in (centroids, means)
    )
    assert next_cost >= (1 - kmeans.CONVERGENCE_TOLERANCE) * cost


def test_centroid_count_is_capped_by_distinct_unit_vectors(spark):
    vectors = np.repeat(clustered(2, 12), 50, axis=0) * np.resize([1, 2, 4], 100)[
        :, None
    ].astype(np.float32)
    assert (
        len(kmeans.fit_centroids(make_vector_df(spark, "item", vectors), 100, 10)) == 2
    )


def test_scaled_duplicate_vectors_do_not_reduce_cluster_count(spark):
    directions = structureless(16, 13)
    vectors = np.vstack(
        [
            directions[1:],
            directions[0] * np.linspace(0.3, 7, 85, dtype=np.float32)[:, None],
        ]
    )
    centroids, assignments = cluster_items(
        make_vector_df(spark, "item", vectors), 100, default_cell_count(100, VECTOR_DIM)
    )
    assert len(centroids) == assignments.select("cell_id").distinct().count() == 10


def test_initial_centroid_sampling_uses_one_python_worker_per_task(spark, capsys):
    directions_df = kmeans._quantize_directions(
        make_vector_df(spark, "item", structureless(1000, 15))
    )
    sample_distinct_keys(directions_df, "direction", 5, 1000).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_cluster_assignment_keeps_one_distance_matrix_in_memory():
    vectors = pa.array(list(structureless(10_000, 16)))
    centroids = l2_normalize(structureless(1000, 17))
    tracemalloc.start()
    try:
        num_assigned = sum(
            len(labels) for _, labels, _ in kmeans.assign_clusters(vectors, centroids)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert num_assigned == 10_000
    assert peak_bytes < 1.5 * 8 * kmeans.DISTANCES_PER_MATRIX


def test_exceeding_index_size_or_iteration_limit_raises(spark, monkeypatch):
    with pytest.raises(ValueError, match="too many"):
        default_cell_count(10**10, 1024)
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.fit_centroids(
            make_vector_df(spark, "item", structureless(200, 14)), 200, 5
        )
