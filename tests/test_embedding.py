"""The embedder and its built-in model."""

import numpy as np
import pytest

from martloom.operators.embedding import Embedder
from tests.support import assert_unit_vectors

TEXTS = [
    "red camping tent",
    "red camping lamp",
    "steel soup pot",
    "",
    "!?",
    "适合送长辈",
    "适合送朋友",
    "\U0001f3d5",
]


def length_model(width):
    """A stand-in for a real model, which the executors load by name."""
    return lambda texts: [[len(text) + 1] + [1] * (width - 1) for text in texts]


def embed(spark, texts, embedder, tasks=1):
    rows = spark.createDataFrame(
        list(enumerate(texts)), "position int, text string"
    ).repartition(tasks)
    return np.array(
        [
            vector
            for _, vector in sorted(
                rows.select("position", embedder.embed("text")).collect()
            )
        ]
    )


def test_vectors_have_norm_one_and_do_not_depend_on_batching(spark):
    vectors = embed(spark, TEXTS, Embedder(width=100))
    assert_unit_vectors(vectors, 100)
    assert (
        vectors
        == embed(spark, TEXTS[::-1], Embedder(width=100, batch_size=3), tasks=2)[::-1]
    ).all()


def test_shared_words_bring_texts_closer(spark):
    tent, lamp, pot, _, _, for_elders, for_friends, _ = embed(
        spark, TEXTS, Embedder(width=256)
    )
    assert tent @ lamp > 0.4 > tent @ pot
    assert for_elders @ for_friends > for_elders @ pot


def test_the_end_of_a_long_text_counts(spark):
    first, second = embed(
        spark, ["filler " * 20_000 + ending for ending in ("tent", "lamp")], Embedder()
    )
    assert (first != second).any()


def test_a_model_can_be_named(spark):
    vectors = embed(spark, ["", "abc"], Embedder(f"{__name__}:length_model", width=2))
    assert vectors[:, 0] / vectors[:, 1] == pytest.approx([1, 4])


@pytest.mark.parametrize(
    ("row", "problem"),
    [([1.0], "shape"), ([0.0, 0.0], "zero"), ([1.0, np.nan], "non-finite")],
)
def test_the_check_refuses_a_broken_model(spark, row, problem):
    with pytest.raises(Exception, match=problem):
        Embedder(lambda _: lambda texts: [row] * len(texts), width=2).check(spark)
