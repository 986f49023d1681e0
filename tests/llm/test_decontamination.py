"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from martloom.llm import decontamination
from martloom.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    lower_ascii,
    assign_random_ids,
    expand_spans,
    random_words,
    with_conflicting_columns,
)

QUESTION = random_words(30, "question")
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, ", ".join(QUESTION[15:]).upper()),
    (9, "a second text of one item"),
    (2, "École"),
    (3, "two_words"),
    (None, "an item without id"),
    (4, None),
    (5, " ... "),
    (6, "ha " * 12),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTION[:9]),
    "-".join(QUESTION[:10]),
    "Before: "
    + "\n".join(QUESTION[3:14])
    + "! between "
    + " ".join(QUESTION[18:]).title()
    + " (after)",
    "école is not it, nor is two",
    "AN ITEM, WITHOUT ID; a second text of one item",
    "ha " * 5000,
    " ".join(random_words(200_000, "long") + QUESTION),
]


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_search(text):
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_normalized_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return sorted(hit_positions), sorted(item_ids - {None})


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(
            BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id bigint, text string"
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2500])
def test_hits_match_reference_with_single_or_multiple_scans(
    spark, monkeypatch, benchmark, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows = assign_random_ids(TEXTS)
    docs = with_conflicting_columns(
        corpus(spark, [*rows, rows[-3], (None, "two words")])
    )
    actual = collect_by_id(find_contamination(docs, benchmark))
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        row, (hit_positions, item_ids) = actual[doc_id], reference_search(text)
        assert (expand_spans(row["hit_spans"]), row["item_ids"]) == (
            hit_positions,
            item_ids,
        )
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (
            len(split_normalized_words(text)),
            len(hit_positions),
            bool(hit_positions),
        )


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    rows = assign_random_ids(TEXTS)
    docs = with_conflicting_columns(corpus(spark, rows))
    filtered, redacted = drop_contaminated(docs, benchmark), cut_contaminated(
        docs, benchmark
    )
    assert filtered.columns == redacted.columns == docs.columns
    filtered, redacted = collect_by_id(filtered), collect_by_id(redacted)
    for doc_id, text in rows:
        hit_positions = set(reference_search(text)[0])
        assert (
            (doc_id in filtered)
            == (redacted[doc_id]["text"] == text)
            == (not hit_positions)
        )
        assert split_normalized_words(redacted[doc_id]["text"]) == [
            word
            for i, word in enumerate(split_normalized_words(text))
            if i not in hit_positions
        ]
    assert "Before: between after)" in {row["text"] for row in redacted.values()}


def test_deduplicates_ngrams_shared_by_benchmark_items(spark):
    preamble = " ".join(QUESTION[:10])
    items = spark.range(3000).selectExpr(
        "id AS item_id", f"'{preamble} ' || id AS text"
    )
    docs = corpus(spark, [(1, preamble)])
    with decontamination._scan_for_contamination(docs, items, 10) as (hits, _):
        assert hits.count() == 1
    assert find_contamination(docs, items).first().item_ids == list(range(3000))


def test_ignores_partial_matches_and_lowercases_only_ascii(spark):
    items = spark.createDataFrame(
        [(1, "Über den großen Fluß")], "item_id bigint, text string"
    )
    texts = [
        "ÜBER DEN GROßEN FLUß",
        "über den großen Fluß",
        "Über den kleinen Fluß",
        "am Ende: Über den großen",
    ]
    assert sorted(
        collect_by_id(drop_contaminated(corpus(spark, list(enumerate(texts))), items))
    ) == [1, 2, 3]


def test_empty_corpus_or_benchmark_has_no_hits(spark, benchmark):
    assert find_contamination(corpus(spark, []), benchmark).count() == 0
    assert (
        not find_contamination(corpus(spark, [(1, "two words")]), benchmark.limit(0))
        .first()
        .contaminated
    )
