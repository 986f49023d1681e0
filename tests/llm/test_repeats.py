"""Test duplicate span removal against a sequential sliding-window reference."""

import random

import pytest

from martloom.llm import repeats
from martloom.llm.repeats import remove_duplicate_spans
from martloom.storage import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    assign_random_ids,
    expand_spans,
    random_words,
    with_conflicting_columns,
    split_words,
)


def reference_removed_words(rows, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def make_repeated_passages(window):
    """Build repeats just below, at and above the window size at every block offset, copies, and low-entropy texts."""
    rng, common, texts = random.Random(window), random_words(3 * window, "common"), []
    for i in range(300):
        passage = random_words(window - 1 + i % 3, f"passage {i}", vocabulary=10**9)
        for copy in "ab":
            prefix, suffix = (
                random_words(rng.randrange(12), f"{side}{copy}{i}") for side in "<>"
            )
            texts.append(prefix + passage + suffix)
    texts += [random_words(seed % 13, seed) + common[seed % 7 :] for seed in range(100)]
    texts += [random_words(400, seed, vocabulary=2) for seed in range(10)]
    texts += [["again"] * 100, ["Again"] * window, common + ["between"] + common]
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    ("window", "chunk_bytes"), [(20, 1 << 22), (20, 1), (7, 2000), (1, 2000)]
)
def test_removed_words_match_sliding_window_reference(
    spark, monkeypatch, window, chunk_bytes
):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    if chunk_bytes == 1:
        monkeypatch.setattr(repeats, "BUCKET_TEXT_BYTES", 50_000)
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    long_doc = random_words(100_000, "long")
    rows = assign_random_ids(
        [
            *make_repeated_passages(window),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            " ".join(long_doc + long_doc[50_003:70_000]),
        ]
    )
    actual = collect_by_id(
        remove_duplicate_spans(with_conflicting_columns(corpus(spark, rows)), window)
    )
    removed = reference_removed_words(rows, window)
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        row, words = actual[doc_id], split_words(text)
        assert expand_spans(row["repeats"]) == sorted(removed[doc_id])
        assert (row["n_words"], row["n_removed"], row["spans"]) == (
            len(words),
            len(removed[doc_id]),
            "theirs",
        )
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed[doc_id]
        ]
        assert removed[doc_id] or row["text"] == text


def test_preserves_remaining_whitespace_and_ignores_duplicate_rows(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, " x\n\na b\tc d\ny  z\n"),
        (None, "y z"),
    ]
    actual = collect_by_id(remove_duplicate_spans(corpus(spark, rows), window=3))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        1: "a b c d",
        2: " x\n\ny  z\n",
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_is_unchanged(spark, rows):
    assert (
        remove_duplicate_spans(corpus(spark, rows)).select("doc_id", "text").collect()
        == rows
    )
