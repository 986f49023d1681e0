"""Test the pruned nearest-neighbour search against brute-force k-NN."""

import numpy as np
import pytest

from martloom.llm import nearest as search
from martloom.llm.nearest import (
    TopKAccumulator,
    Vectors,
    find_nearest_neighbours,
    segment_lengths,
    summarise,
)
from tests.llm.support import with_conflicting_columns


def brute_force_knn(vectors, query_ids, k, metric):
    dim = max(map(len, vectors.values()))
    padded = {
        vec_id: np.array(values + [0] * (dim - len(values)))
        for vec_id, values in vectors.items()
    }
    sign = -1 if metric == "inner_product" else 1
    expected = []
    for query_id in query_ids:
        query = padded[query_id]
        costs = [
            (-(query @ item) if sign < 0 else np.square(query - item).sum(), vec_id)
            for vec_id, item in padded.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, sign * cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(
    ("number", "block_values"), [("bigint", 1 << 21), ("double", 300)]
)
def test_neighbours_match_brute_force(spark, monkeypatch, metric, number, block_values):
    monkeypatch.setattr(search, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(0)
    dtype = int if number == "bigint" else float
    values = [
        *rng.integers(-3, 4, (500, 21)),
        *rng.integers(-2, 3, (300, 21)).cumsum(axis=1),
    ]
    values += [values[0]] * 300 + [
        np.zeros(21),
        np.ones(3),
        np.ones(0),
        np.full(21, 10**6),
    ] * 5
    vectors = {
        int(vec_id): list(map(dtype, vector))
        for vec_id, vector in zip(rng.permutation(len(values)), values)
    }
    invalid_rows = [(-20, None), (-40, [dtype(1), None]), (None, vectors[1])]
    if number == "double":
        invalid_rows += [(-60, [float("nan")]), (-80, [1.0, float("-inf")])]

    rows = [*vectors.items(), (0, vectors[0]), *invalid_rows]
    items = with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{number}>")
    )
    actual_df = find_nearest_neighbours(
        items.filter("vec_id % 20 = 0"), items, 7, metric
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_knn(
        vectors, range(0, len(values), 20), 7, metric
    )


def test_returns_fewer_than_k_neighbours_for_small_or_empty_tables(spark):
    items = spark.createDataFrame(
        [(1, [1, 2]), (2, [-3, 0])], "vec_id int, embedding array<int>"
    )
    assert sorted(find_nearest_neighbours(items, items, 5).collect()) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert sorted(
        find_nearest_neighbours(items.limit(1), items, 5, skip_own=False).collect()
    ) == [(1, 1, 1, 5), (1, 2, 2, -3)]
    assert (
        find_nearest_neighbours(items, items.limit(0), 5).count()
        == find_nearest_neighbours(items.limit(0), items, 5).count()
        == 0
    )


def test_each_level_gives_a_tighter_lower_bound():
    left, right = np.random.default_rng(1).normal(size=(2, 200, 100))
    bounds = [
        np.square(summarise(left, size) - summarise(right, size)).sum(axis=1)
        for size in segment_lengths(100)
    ]
    assert len(bounds) == 3
    assert (
        np.diff([*bounds, np.square(left - right).sum(axis=1)], axis=0) >= -1e-9
    ).all()


def test_prunes_most_smooth_vectors_before_exact_scoring():
    random_walks = np.random.default_rng(2).normal(size=(5020, 64)).cumsum(axis=1)
    top_k = TopKAccumulator(
        Vectors(np.arange(20), random_walks[:20]), 5, "euclidean", skip_own=True
    )
    for start in range(20, len(random_walks), 100):
        top_k.offer(
            Vectors(np.arange(start, start + 100), random_walks[start : start + 100])
        )
    assert top_k.scored < 0.05 * 20 * 5000
