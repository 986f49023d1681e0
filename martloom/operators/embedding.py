"""Embed text columns as unit vectors using a pluggable model."""

import hashlib
import logging
import pkgutil
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, md5

from martloom.functions.vectors import VECTOR_WIDTH

log = logging.getLogger(__name__)

# Instruction prefix that retrieval models expect on queries, but not on documents.
QUERY_PREFIX = "为这个句子生成表示以用于检索相关文章："

# A model maps n texts to an n x width matrix. Its loader takes the width and runs once per task.
Model = Callable[[list[str]], np.ndarray]
ModelLoader = Callable[[int], Model]

_WORD = re.compile(r"[^\W_]+")


def hashing_model(width: int) -> Model:
    """Return a training-free model that embeds text as a weighted sum of deterministic pseudo-random word vectors.

    Texts that share words get similar embeddings. Non-ASCII words also contribute character bigrams, to support
    scripts without spaces. All terms are integers, so the result does not depend on summation order.
    """

    @lru_cache(maxsize=1 << 16)
    def encode_word(word: str) -> np.ndarray:
        bigrams = (
            []
            if word.isascii()
            else [word[start : start + 2] for start in range(len(word) - 1)]
        )
        digests = [
            hashlib.shake_128(feature.encode()).digest(width)
            for feature in (word, *bigrams)
        ]
        signs = np.frombuffer(b"".join(digests), np.int8).reshape(-1, width) >> 7 | 1
        return np.rint(signs.sum(axis=0) * (16 / len(digests) ** 0.5))

    def encode_text(text: str) -> np.ndarray:
        counts = Counter(_WORD.findall(text.lower()) or [text])
        weights = [count.bit_length() for count in counts.values()]
        # The sum is integer-valued, so adding 0.5 guarantees a non-zero vector.
        return np.dot(weights, [encode_word(word) for word in counts]) + 0.5

    return lambda texts: np.array([encode_text(text) for text in texts])


@dataclass(frozen=True)
class Embedder:
    """A text embedding model and its inference settings.

    `model` is a loader, or a 'package.module:function' reference to one that the executors can import.
    """

    model: ModelLoader | str = hashing_model
    width: int = VECTOR_WIDTH
    batch_size: int = 256

    @property
    def name(self) -> str:
        """Identifier that distinguishes embeddings by model and vector width."""
        loader_name = (
            self.model
            if isinstance(self.model, str)
            else f"{self.model.__module__}:{self.model.__qualname__}"
        )
        return f"{loader_name}/{self.width}"

    def embed(self, text_col: Column | str) -> Column:
        """Return the L2-normalized embedding of a non-null text column. Text is passed to the model untruncated."""

        @arrow_udf("array<float>")
        def embed_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            loader = (
                pkgutil.resolve_name(self.model)
                if isinstance(self.model, str)
                else self.model
            )
            model = loader(self.width)
            for batch in batches:
                for start in range(0, len(batch), self.batch_size):
                    yield self._unit_vectors(
                        model, batch.slice(start, self.batch_size).to_pylist()
                    )

        return embed_text(text_col)

    def columns(self, text_col: Column | str) -> dict[str, Column]:
        """Return the `embedding` column and its provenance columns, `model` and `text_md5`."""
        return {
            "embedding": self.embed(text_col),
            "model": lit(self.name),
            "text_md5": md5(text_col),
        }

    def warn_of_others(self, table: str, existing_models: Iterable[str | None]) -> None:
        """Log a warning if the target table also contains embeddings from other models."""
        if other_models := sorted(
            {model or "an unknown model" for model in existing_models} - {self.name}
        ):
            log.warning(
                "%s mixes incomparable vectors of %s and %s.",
                table,
                self.name,
                " and ".join(other_models),
            )

    def check(self, spark: SparkSession) -> None:
        """Embed one text on an executor to fail fast if the model cannot be loaded or run there."""
        spark.range(1, numPartitions=1).select(
            self.embed(col("id").cast("string"))
        ).collect()

    def _unit_vectors(self, model: Model, texts: list[str]) -> pa.ListArray:
        vectors = np.asarray(model(texts), np.float64)
        if vectors.shape != (len(texts), self.width):
            raise ValueError(
                f"The model gave shape {vectors.shape}, not {(len(texts), self.width)}."
            )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if not (np.isfinite(norms) & (norms > 0)).all():
            raise ValueError("The model gave a zero or non-finite vector.")
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.width
        return pa.ListArray.from_arrays(
            offsets, (vectors / norms).astype(np.float32).ravel()
        )


DEFAULT_EMBEDDER = Embedder()
