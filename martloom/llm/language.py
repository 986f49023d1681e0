"""Language identification using prediction by partial matching (PPM, escape method C, with exclusion).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, plus an
escape cost for each longer context. The statistics are frozen after training, so a text's code length is a sum over its
byte n-grams. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, struct, when

from martloom.llm.corpus import with_derived, workspace
from martloom.llm.texts import LOW_BYTE_MASKS, TextBuffer, chunk_by_bytes, concat_ranges
from martloom.llm.workers import broadcast_worker_singleton

UNDETERMINED = "und"

# Chunk size in bytes for counting n-grams and scoring texts.
STRIP_BYTES = 3 << 19

PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class CodeLengthTable:
    """Lookup table from sorted keys to code lengths in bits."""

    def __init__(self, keys: np.ndarray, probabilities: np.ndarray):
        self.keys = keys
        self._bits = -np.log2(probabilities)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `keys` found in the table, and their code lengths (0 for missing keys)."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, np.where(found, self._bits[indices], 0)


class ContextTree:
    """PPM code lengths for one language. An n-gram is packed into an integer with its first byte least significant.

    Level `n` stores the code lengths of bytes observed after `n`-byte contexts, and the escape costs of those contexts.
    Bytes observed in a context are excluded after escaping from it. They are a subset of those observed in its parent,
    so the saving from exclusion is included in the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[tuple[CodeLengthTable, CodeLengthTable]] = []
        for depth in range(order + 1):
            keys, key_idx = np.unique(
                ngrams >> 8 * (order - depth), return_inverse=True
            )
            contexts, context_idx = np.unique(
                keys & LOW_BYTE_MASKS[depth], return_inverse=True
            )
            freqs = np.bincount(key_idx, counts)
            totals = np.bincount(context_idx, freqs + 1)
            excluded_mass = np.bincount(context_idx, np.exp2(-self.bits(keys >> 8)))
            escapes = np.bincount(context_idx) / totals / (1 - excluded_mass)
            self.levels.append(
                (
                    CodeLengthTable(keys, freqs / totals[context_idx]),
                    CodeLengthTable(contexts, escapes),
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        total_bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, (symbol_table, escape_table) in reversed(
            list(enumerate(self.levels))
        ):
            found, bits = symbol_table.look_up(ngrams)
            total_bits[pending] += bits
            pending, ngrams = pending[~found], ngrams[~found]
            total_bits[pending] += escape_table.look_up(ngrams & LOW_BYTE_MASKS[depth])[
                1
            ]
            ngrams = ngrams >> 8
        total_bits[pending] += 8
        return total_bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, ngrams in _iter_ngram_chunks(texts, self.order):
            codes, unique_ngrams = pd.factorize(
                ngrams, sort=True, size_hint=len(ngrams) // 16
            )
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[rows, lang_idx] += np.add.reduceat(
                    tree.bits(unique_ngrams)[codes], starts
                )
        return bits

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, its probability among the model's languages, and its bits per byte."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1, keepdims=True)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        columns = {
            "lang_pred": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits - bits).sum(axis=1),
            "bits_per_byte": min_bits[:, 0] / np.maximum(byte_lengths, 1),
        }
        return pa.record_batch(columns).to_struct_array()


def train_language_model(
    labelled_docs: DataFrame, order: int = 4, max_grams: int = 1 << 20
) -> LanguageModel:
    """Count the byte n-grams of all rows with a `text` and a `lang`, and build a context tree per language.

    The model is broadcast, so it is capped at `max_grams` n-grams, split equally across languages, most frequent first.
    Rows with a null in either column or an empty text are ignored. Duplicate rows are counted each time.
    """
    if not 0 <= order <= 7:
        raise ValueError("Contexts can have from 0 to 7 bytes.")
    examples = labelled_docs.select("lang", "text").dropna()
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, times bigint"
    )
    with workspace(labelled_docs.sparkSession) as keep:
        counts = keep(
            partial_counts.groupBy("lang", "gram").agg(F.sum("times").alias("times")),
            "grams",
        )
        lang_quota = max_grams // max(counts.select("lang").distinct().count(), 1)
        cum_count = F.sum("count").over(
            Window.partitionBy("lang").orderBy(desc("times"))
        )
        top_freqs = (
            counts.groupBy("lang", "times")
            .count()
            .withColumn("fits", cum_count <= lang_quota)
            .where("fits")
        )
        top_ngrams = counts.join(
            broadcast(top_freqs), ["lang", "times"], "left_semi"
        ).toArrow()
    trees = {}
    for language in sorted(top_ngrams["lang"].unique().to_pylist()):
        ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
        trees[language] = ContextTree(
            ngrams["gram"].to_numpy().view(np.uint64), ngrams["times"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to every row, based only on its full `text`.

    `score` is the probability of `lang_pred`, assuming the text is in one of the model's languages; a high
    `bits_per_byte` suggests that it is not. Ties go to the first language in sorted order. A text that is null or has
    no letters is labelled 'und' with score 0, as is every text if the model is empty.
    """
    fields = ("lang_pred", "score", "bits_per_byte")
    return with_derived(
        docs,
        _predict_language(docs.sparkSession, model),
        lambda pred: {name: pred[name] for name in fields},
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8,
) -> DataFrame:
    """Filter to rows whose text contains a letter and whose language score is at least `min_score`, adding no columns.

    The score only compares the model's languages, so one of them is predicted even for text in an unseen script. Such
    text is dropped for exceeding `max_bits_per_byte`, which defaults to the uncompressed size.
    If the model is empty, every text that contains a letter is kept.
    """
    if not model.trees:
        return docs.where(_has_letter())
    pred = _predict_language(docs.sparkSession, model)
    return docs.where(
        _has_letter()
        & (pred.score >= min_score)
        & (pred.bits_per_byte <= max_bits_per_byte)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        f"struct<{PREDICTION_SCHEMA}>"
    )
    if not model.trees:
        return undetermined
    get_model = broadcast_worker_singleton(spark, lambda: model)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        return get_model().guess(texts)

    return when(_has_letter(), predict_language_udf("text")).otherwise(undetermined)


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in chunks of (row indices, start offset of each row, n-grams).

    Each text is left-padded with newlines so that its first bytes have a context.
    """
    for chunk in chunk_by_bytes(texts, STRIP_BYTES):
        buffer = TextBuffer(pc.binary_replace_slice(texts[chunk], 0, 0, "\n" * order))
        for offset in range(0, len(buffer.data), 2 * STRIP_BYTES):
            bounds = (offset, offset + 2 * STRIP_BYTES)
            starts = np.clip(buffer.offsets[:-1], *bounds)
            stops = np.clip(buffer.offsets[1:] - order, *bounds)
            rows = np.flatnonzero(stops > starts)
            lengths = (stops - starts)[rows]
            if len(rows):
                ngrams = (
                    buffer.lanes[concat_ranges(starts[rows], lengths)]
                    & LOW_BYTE_MASKS[order + 1]
                )
                yield chunk.start + rows, np.cumsum(lengths) - lengths, ngrams


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, _, ngrams in _iter_ngram_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                uniques, counts = (
                    pa.array(ngrams.view(np.int64)).value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(uniques)),
                        "gram": uniques,
                        "times": counts,
                    }
                )
