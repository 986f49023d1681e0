"""Tests for the correctness and shuffle volume of bulk index search."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martloom.operators import bulk_search
from martloom.operators.cell_index import CellIndex
from martloom.operators.neighbours import nearest_neighbours, nearest_unseen
from martloom.storage import scratch
from tests.support import assert_same_rows, records
from tests.test_vector_search import (
    FEW_TRIALS,
    VECTOR_DIM,
    a_third_are_copies,
    brute_force_top_k,
    make_vector_df,
    make_pairs_df,
    structureless,
)


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrames written to scratch storage during a test."""
    saved_dfs, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, path: saved_dfs.append(df) or original_save(df, path),
    )
    return saved_dfs


@pytest.mark.parametrize("items_per_shard", [1000, 90])
def test_top_k_is_exact_within_probed_cells_even_if_cell_spans_shards(
    spark, settings, monkeypatch, items_per_shard
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(bulk_search, "VALUES_PER_SHARD", items_per_shard * VECTOR_DIM)
    monkeypatch.setattr(bulk_search, "QUERIES_PER_BLOCK", 50)
    monkeypatch.setattr(bulk_search, "TASKS_PER_CORE", 4)
    rng = np.random.default_rng(1)
    query_vectors = a_third_are_copies(100, 2)
    item_vectors = a_third_are_copies(700, 3)
    item_cell_ids = rng.choice(8, 700, p=[0, 0.1, 0.6, 0, 0.01, 0.19, 0.1, 0]).astype(
        np.int32
    )
    probe_mask = rng.random((100, 8)) < 0.4
    top_k = rng.integers(1, 12, 100, dtype=np.int32)
    items_df = make_vector_df(
        spark, "item", item_vectors, cell_id=item_cell_ids
    ).repartition(3)
    index = CellIndex(
        items_df,
        structureless(8, 4),
        np.bincount(item_cell_ids, minlength=8),
        np.zeros(8),
    )
    probed_cells = pa.array(list(map(np.flatnonzero, probe_mask)), pa.list_(pa.int32()))
    queries_df = make_vector_df(
        spark, "query", query_vectors, depth=top_k, cells=probed_cells
    )

    matches_df = bulk_search.find_top_matches(
        queries_df, 100, index, "query", "item"
    ).join(queries_df, "query")
    actual_df = bulk_search.explode_matches(matches_df, "query", "item").select(
        "query", "item", "rank", "score"
    )
    assert_same_rows(
        actual_df,
        brute_force_top_k(
            query_vectors, item_vectors, top_k, probe_mask[:, item_cell_ids]
        ),
    )


def test_search_does_not_shuffle_one_row_per_probed_cell(spark, steps, capsys):
    queries_df = make_vector_df(spark, "query", structureless(3000, 4)).withColumn(
        "depth", lit(5)
    )
    items_df = make_vector_df(spark, "item", structureless(1500, 5))
    assert (
        nearest_neighbours(queries_df, items_df, "query", "item", 5, FEW_TRIALS).count()
        == 5 * 3000
    )
    steps[-1].collect()
    steps[-1].explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 3000 < max(map(float, shuffle_row_counts)) <= 6 * 3000


def test_item_columns_are_joined_only_to_final_results(spark, steps):
    seen_mask = np.random.default_rng(6).random((40, 300)) < 0.05
    seen_mask[0, 10:] = True
    queries_df = make_vector_df(spark, "query", structureless(40, 7))
    items_df = make_vector_df(
        spark,
        "item",
        structureless(300, 8),
        name=[f"item {item}" for item in range(300)],
    )
    matches = records(
        nearest_unseen(
            queries_df,
            items_df,
            make_pairs_df(spark, seen_mask),
            "query",
            "item",
            5,
            FEW_TRIALS,
        )
    )
    assert len(matches) == 5 * 40
    assert all(
        row["name"] == f"item {row['item']}"
        and not seen_mask[row["query"], row["item"]]
        for row in matches
    )
    assert not any("name" in df.columns for df in steps)


def test_query_probing_similar_cells_is_routed_to_one_shard(spark):
    centroids = np.tile(np.arange(4.0), 2)[:, None] * np.ones(VECTOR_DIM)
    items_df = make_vector_df(
        spark, "item", structureless(80, 9), cell_id=np.arange(80, dtype=np.int32) % 8
    )
    index = CellIndex(items_df, centroids, np.full(8, 10), np.zeros(8))
    probed_cells = pa.array(
        [[cell, cell + 4] for cell in range(4)], pa.list_(pa.int32())
    )
    routed_df, _ = bulk_search._assign_shards(
        make_vector_df(spark, "query", structureless(4, 10), cells=probed_cells),
        index,
        "item",
        4,
    )
    assert routed_df.count() == 4
