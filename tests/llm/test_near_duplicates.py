"""Test near-duplicate grouping against a brute-force pairwise Jaccard comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martloom.llm import near_duplicates
from martloom.llm.components import find_connected_components
from martloom.llm.corpus import workspace
from martloom.llm.minhash import MinHashConfig
from martloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from martloom.storage import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    lower_ascii,
    assign_random_ids,
    random_words,
    with_conflicting_columns,
    split_words,
)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    roots = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ],
    )
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in roots.items()
    }


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def make_near_duplicate_corpus():
    """Build exact duplicates, variants around the similarity threshold, an edit chain, and texts sharing a passage."""
    rng = random.Random(1)
    base, revision, passage = (
        random_words(120, "cloud"),
        random_words(150, "chain"),
        random_words(60, "passage"),
    )
    texts = [base] * 30 + [
        apply_random_edits(base, rng.randint(1, 12), rng) for _ in range(150)
    ]
    texts += [revision := apply_random_edits(revision, 2, rng) for _ in range(60)]
    texts += [passage + random_words(rng.randint(3, 40), seed) for seed in range(80)]
    texts += [random_words(30, seed, vocabulary=4) for seed in range(60)]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "roomy"), [(2, True), (5, False)])
def test_groups_match_brute_force(spark, monkeypatch, settings, width, roomy):
    if not roomy:
        monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 16)
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_doc = random_words(200_000, "long")
    boundary_texts = [
        " ".join("abcdefghijklmn"[: width - 1 + num_shingles])
        for num_shingles in (10, 8, 6)
    ]
    rows = assign_random_ids(
        [
            *make_near_duplicate_corpus(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *boundary_texts,
        ]
    )
    rows += [(10**15, " ".join(long_doc)), (-99, " ".join(long_doc[900:]))]
    docs = with_conflicting_columns(corpus(spark, rows))
    assert collect_by_id(
        near_duplicate_groups(docs, MinHashConfig(width))
    ) == brute_force_near_duplicates(rows, width)


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = random.Random(2)
    base = random_words(200, "base")
    candidate_counts = []
    original_links = near_duplicates._links

    def spy_links(candidates_df, *args):
        candidate_counts.append(candidates_df.filter("NOT is_host").count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    rows = list(
        enumerate(" ".join(apply_random_edits(base, 1, rng)) for _ in range(3000))
    )
    rows += [(0, rows[0][1]), (None, "no id"), (5000, None), (5000, "stands for both")]
    deduped_df = drop_near_duplicates(corpus(spark, rows))
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduped_df).items()
    } == {0: rows[0][1], 5000: "stands for both"}
    assert sum(candidate_counts) < 1.2 * len(rows)


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).count() == 0


def test_minhash_collisions_follow_binomial_distribution():
    config, match_counts = MinHashConfig(1), []
    for seed in range(400):
        words = [f"{seed}-{i}" for i in range(50)]
        shingle_sets = list(
            config.shingle_sets(pa.array([" ".join(words[:45]), " ".join(words[5:])]))
        )
        left, right = config.signatures(shingle_sets)
        match_counts.append((left == right).sum())
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, abs=1)
    assert np.std(match_counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert min(match_counts) >= config.min_matches > 64


@pytest.mark.parametrize(
    "settings",
    [{"shingle_words": 0}, {"percent": 101}, {"percent": 5, "coordinates": 16}],
)
def test_rejects_invalid_minhash_config(settings):
    with pytest.raises(ValueError):
        MinHashConfig(**settings)


def test_finds_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark) as checkpoint:
        actual = find_connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint"), checkpoint
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
