"""Test that source mixing meets each source's word budget exactly, sampling documents in hash order."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from martloom.llm import mixing
from martloom.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    random_words,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_PER_SOURCE = {
    "B": 4,
    "a": 400,
    "b": 30,
    "empty": 0,
    "é": 60,
    "～": 20,
    "\U0001f600": 45,
    None: 25,
}


def make_source_rows():
    rows = [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "empty"),
        (" ".join(random_words(30_000, "long")), "a"),
    ]
    for source, count in DOCUMENTS_PER_SOURCE.items():
        rows += [
            (" \n".join(random_words(20 + 37 * (i % 9), i)), source)
            for i in range(count)
        ]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(rows)]


def reference_allocation(sizes, weights, total_budget, max_epochs):
    allocated = {}
    while active_sources := [
        source for source in sizes if source not in allocated and weights[source] > 0
    ]:
        per_weight = (total_budget - sum(allocated.values())) / sum(
            weights[source] for source in active_sources
        )
        targets = {source: per_weight * weights[source] for source in active_sources}
        limits = {source: max_epochs * sizes[source] for source in active_sources}
        allocated |= {
            source: limit for source, limit in limits.items() if targets[source] > limit
        } or targets
    return dict.fromkeys(sizes, 0) | allocated


@pytest.mark.parametrize(
    ("weights", "share", "range_bits"),
    [
        (None, 1.0, 12),
        (None, 0.3, 2),
        (None, 9.0, 2),
        ({"a": 1, None: 2.5, "b": 0, "B": -1}, 0.5, 3),
    ],
)
def test_plan_matches_sequential_reference(
    spark, monkeypatch, weights, share, range_bits
):
    monkeypatch.setattr(mixing, "RANGE_BITS", range_bits)
    docs = with_conflicting_columns(corpus(spark, make_source_rows()))
    plan = collect_by_id(
        plan_mix(
            docs,
            named_weights(weights) if weights else cyclic_weights([5, 2, 1]),
            share,
        )
    )

    shuffled = (
        docs.orderBy(xxhash64("doc_id", lit(0)))
        .select("doc_id", "text", "source")
        .collect()
    )
    sizes = Counter()
    for row in shuffled:
        sizes[row.source] += len(split_words(row.text))
    weights = Counter(weights or dict(zip(DOCUMENTS_PER_SOURCE, [5, 2, 1] * 3)))
    targets = reference_allocation(sizes, weights, share * sizes.total(), 3)
    remaining_budget = {source: int(target + 0.5) for source, target in targets.items()}
    sampled_counts = Counter()
    for row in shuffled * 3:
        word_count = min(len(split_words(row.text)), remaining_budget[row.source])
        sampled_counts[row.doc_id] += word_count
        remaining_budget[row.source] -= word_count

    assert not any(remaining_budget.values())
    assert plan == {
        row.doc_id: {
            "doc_id": row.doc_id,
            "size": len(split_words(row.text)),
            "source_size": sizes[row.source],
            "target": pytest.approx(targets[row.source]),
            "taken": sampled_counts[row.doc_id],
            "source": row.source,
        }
        for row in shuffled
    }


def test_apply_mix_produces_planned_word_counts(spark):
    rows = make_source_rows()
    docs = with_conflicting_columns(
        corpus(spark, [*rows, rows[-1], (None, "no id", None, "a")])
    )
    plan = plan_mix(docs, cyclic_weights([5, 2, 1]), share=0.5)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns

    word_counts, epochs_by_id = Counter(), {}
    for row in mixed_df.collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.taken == "theirs"
        word_counts[row.doc_id] += len(split_words(row.text))
        epochs_by_id.setdefault(row.doc_id, []).append(row.epoch)
    assert word_counts == {
        doc_id: row["taken"]
        for doc_id, row in collect_by_id(plan).items()
        if row["taken"]
    }
    assert {tuple(sorted(epochs)) for epochs in epochs_by_id.values()} == {
        (0,),
        (0, 1),
        (0, 1, 2),
    }


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_plan(partitions, seed):
        return collect_by_id(
            plan_mix(
                corpus(spark, make_source_rows(), partitions),
                cyclic_weights([1]),
                seed=seed,
            )
        )

    assert collect_plan(1, seed=0) == collect_plan(7, seed=0) != collect_plan(7, seed=1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = corpus(spark, rows)
    plan = plan_mix(docs, cyclic_weights([5, 2, 1]))
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(rows)
    assert apply_mix(docs, plan).count() == 0
