"""Test language identification and check code lengths against a reference PPM coder."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martloom.llm import language
from martloom.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "de": [
        "der schnelle Bär läuft über die Straße",
        "ein Hund und eine Katze schlafen in der Küche",
        "a",
    ],
    "en": [
        "the quick bear runs across the street",
        "a dog and a cat are sleeping in the kitchen",
        "",
    ],
    "zh": ["一只狗和一只猫在厨房里睡觉", "熊跑过街道"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(0, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return corpus(spark, [*rows, (1, None, "fr"), (2, "no label", None)])


def reference_code_length(text, training_texts, order):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\n" * order + training_text.encode()
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    data, bits = b"\n" * order + (text or "").encode(), 0
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[pos - depth : pos]] for depth in range(order, -1, -1)),
        ):
            denominator = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(data[pos], len(counts)) / denominator)
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    ("order", "strip_bytes"), [(0, 1000), (2, 1000), (4, 7), (7, 50)]
)
def test_code_lengths_match_reference_coder(labelled, monkeypatch, order, strip_bytes):
    monkeypatch.setattr(language, "STRIP_BYTES", strip_bytes)
    texts = [*EDGE_CASE_TEXTS, "the cat runs über die 街道", *TRAINING_TEXTS["de"]]
    expected = [
        [
            reference_code_length(text, examples, order)
            for examples in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        train_language_model(labelled, order).code_lengths(pa.array(texts)),
        expected,
        rtol=1e-9,
    )


def test_next_byte_probabilities_sum_to_one_in_pruned_model(labelled):
    model = train_language_model(labelled, order=2, max_grams=60)
    assert 0 < sum(len(tree.levels[-1][0].keys) for tree in model.trees.values()) <= 60
    for tree in model.trees.values():
        for context in (b"th", b"ze", b"??"):
            ngrams = np.array(
                [
                    int.from_bytes(context + bytes([byte]), "little")
                    for byte in range(256)
                ],
                np.uint64,
            )
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_from_full_text_of_each_row(spark, labelled):
    expected = {
        "die Katze läuft": "de",
        "the dog runs": "en",
        "猫在街道": "zh",
        "der Hund schlafen " * 1000 + "the street " * 500_000: "en",
        None: "und",
        "": "und",
        "12 345 !!! \U0001f600": "und",
    }
    docs = with_conflicting_columns(
        corpus(spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(expected)])
    )
    model = train_language_model(labelled)
    predictions = collect_by_id(identify_languages(docs, model)).values()
    assert {row["text"]: row["lang_pred"] for row in predictions} == expected
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.9 < row["score"] <= 1
        for row in predictions
    )

    identified_df = drop_unidentified(docs.union(docs), model)
    assert identified_df.columns == docs.columns
    assert sorted(row.doc_id for row in identified_df.select("doc_id").collect()) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_drops_unknown_languages_and_scores_each_text_once(spark, labelled, capsys):
    docs = corpus(
        spark,
        [
            (1, "the dog runs"),
            (2, "собака бежит через улицу"),
            (3, "ο σκύλος τρέχει στον δρόμο"),
        ],
    )
    model = train_language_model(labelled)
    assert sorted(
        collect_by_id(drop_unidentified(docs, model, max_bits_per_byte=math.inf))
    ) == [1, 2, 3]
    identified_df = drop_unidentified(docs, model)
    identified_df.explain()
    assert capsys.readouterr().out.count("guess_language(") == 1
    assert list(collect_by_id(identified_df)) == [1]


def test_ties_resolve_alphabetically_and_are_dropped(spark):
    docs = corpus(spark, [(None, "the same words", lang) for lang in "cab"])
    model = train_language_model(docs)
    assert (
        identify_languages(docs, model)
        .select("lang_pred", F.round("score", 3))
        .collect()
        == [("a", 0.333)] * 3
    )
    assert drop_unidentified(docs, model).count() == 0


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = corpus(spark, [(1, "words"), (2, "123")])
    model = train_language_model(corpus(spark, []))
    assert (
        identify_languages(docs, model).select("lang_pred", "score").collect()
        == [("und", 0)] * 2
    )
    assert list(collect_by_id(drop_unidentified(docs, model))) == [1]
