"""Span-level deduplication using fixed-block anchors.

1. Anchor. Split each document into non-overlapping blocks of half a window, so every window contains a full block.
   Index the blocks, then probe the index with the block-sized n-gram at every word position.
2. Extend. Extend each matching probe and block left and right, word by word, into the surrounding windows. Group these
   extensions by fingerprint; all but the earliest in a group are duplicates. This compares all matches of an anchor at
   once, whereas a span found in a million documents would otherwise produce a trillion pairs.
3. Merge overlapping extensions into maximal duplicate spans and remove them from the text.

Occurrences are shuffled as packed arrays, in buckets whose count scales with the corpus. Duplicates within a chunk of
text are resolved locally and their key is emitted once, so a very common span does not skew its bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, octet_length

from martloom.llm.corpus import (
    deduplicate_by_key,
    shuffle_partitions,
    with_derived,
    join_document_results,
    workspace,
)
from martloom.llm.spans import SPANS_TYPE, total_span_length, spans_or_empty
from martloom.llm.texts import (
    ByteRanges,
    TextBuffer,
    chunk_by_bytes,
    concat_ranges,
    window_hashes,
)
from martloom.storage.scratch import broadcast_if_small, materialize

# Slightly larger than an Arrow batch, so a batch fits in one chunk.
CHUNK_BYTES = 5 << 20

# How much a task holds in memory at a time: the blocks or matches for this much text, or this many extensions.
BUCKET_TEXT_BYTES = 32 << 20
EXTENSIONS_PER_BUCKET = 1 << 21

# Roles of the occurrences in a message, in the order they are processed within a bucket.
INDEXED, PROBING, SETTLED = range(3)

MESSAGE_SCHEMA = "bucket int, role int, keys binary, doc_ids binary, starts binary"

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that also occurs earlier.

    Occurrences are ordered by document ID and then start position, so the first occurrence of each span is kept. Words
    are split on ASCII whitespace and compared without normalization, using fingerprints of more than 64 bits. Removing
    a word also removes its trailing whitespace. Adds `repeats` (spans of word indices), `n_words` and `n_removed`. Null
    texts and texts shorter than a window are unchanged. Rows with a null ID are dropped, and the rest are deduplicated
    by ID.
    """
    if window < 1:
        raise ValueError("A window needs one word or more.")
    block = (window + 1) // 2
    docs = deduplicate_by_key(docs)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with workspace(docs.sparkSession) as checkpoint:
        buckets = _bucket_count(texts, octet_length("text"), BUCKET_TEXT_BYTES)
        merge_anchors = partial(_merge_spans, 1 - block, 1)
        anchors = checkpoint(
            _shuffle_and_match(
                texts,
                buckets,
                partial(_emit_anchors, block),
                _probe_blocks,
                merge_anchors,
            ),
            "anchors",
        )

        buckets = _bucket_count(
            anchors, total_span_length(col("spans")), EXTENSIONS_PER_BUCKET
        )
        anchors = texts.join(broadcast_if_small(anchors), "doc_id")
        steps = (
            partial(_emit_extensions, window),
            _compare_extensions,
            partial(_merge_spans, 0, window),
        )
        duplicate_spans = materialize(
            _shuffle_and_match(anchors, buckets, *steps), "repeats"
        )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "text": coalesce(result.text, "text"),
            "n_words": result.n_words,
            "n_removed": total_span_length(col("repeats")),
        }

    annotated = join_document_results(
        docs,
        duplicate_spans,
        lambda matches: {"repeats": spans_or_empty(matches.spans)},
    )
    return with_derived(
        annotated,
        arrow_udf(_remove_spans, "n_words bigint, text string")("text", "repeats"),
        build_columns,
    )


class Occurrences:
    """Word n-gram occurrences, stored as parallel arrays of hash, document ID and starting word index."""

    def __init__(self, keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray):
        self.keys = keys
        self.doc_ids = doc_ids
        self.starts = starts

    def __getitem__(self, indexer: np.ndarray) -> "Occurrences":
        return Occurrences(
            self.keys[indexer], self.doc_ids[indexer], self.starts[indexer]
        )

    @classmethod
    def unpack(
        cls, messages: list[pa.RecordBatch], role: int, key_type: type
    ) -> "Occurrences":
        """Deserialize all occurrences with the given role from `messages`."""
        filtered = [_filter_by_role(batch, role) for batch in messages]
        columns = (
            np.frombuffer(
                b"".join(
                    chain.from_iterable(batch[name].to_pylist() for batch in filtered)
                ),
                dtype,
            )
            for name, dtype in (
                ("keys", key_type),
                ("doc_ids", np.int64),
                ("starts", np.int32),
            )
        )
        return cls(*columns)

    def pack(self, role: int, partition_keys: np.ndarray, buckets: int) -> Batches:
        """Bucket the occurrences by the non-negative `partition_keys`, and emit one message per non-empty bucket."""
        if not len(partition_keys):
            return
        bucket_ids = (partition_keys % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        used_buckets, bounds = _runs(bucket_ids[order])
        packed = {
            "bucket": used_buckets.astype(np.int32),
            "role": np.full(len(used_buckets), role, np.int32),
        }
        for name, values in vars(self[order]).items():
            buffers = [
                None,
                pa.py_buffer(bounds * values.itemsize),
                pa.py_buffer(values),
            ]
            packed[name] = pa.Array.from_buffers(
                pa.binary(), len(used_buckets), buffers
            )
        yield pa.record_batch(packed)

    def settle(self, buckets: int) -> Batches:
        """Emit the occurrences as confirmed matches (SETTLED messages), bucketed by document ID."""
        keyless = Occurrences(
            np.zeros(len(self.keys), np.uint8), self.doc_ids, self.starts
        )
        yield from keyless.pack(SETTLED, pd.util.hash_array(self.doc_ids), buckets)

    def is_later(self) -> np.ndarray:
        """Return a boolean mask of the occurrences that duplicate the key of an earlier one."""
        order = np.lexsort((self.starts, self.doc_ids))
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = pd.Index(self.keys[order]).duplicated()
        return is_duplicate


def _filter_by_role(messages: pa.RecordBatch, role: int) -> pa.RecordBatch:
    return messages.filter(messages["role"].to_numpy() == role)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted, non-empty array and the boundary offsets of their runs."""
    bounds = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    ).astype(np.int32)
    return sorted_values[bounds[:-1]], bounds


def _bucket_count(df: DataFrame, row_size: Column, bucket_size: int) -> int:
    """Return the number of buckets needed for the total row size, rounded up to a multiple of the shuffle partitions."""
    total = df.agg(F.sum(row_size)).first()[0] or 1
    partitions = shuffle_partitions(df.sparkSession)
    return partitions * math.ceil(total / bucket_size / partitions)


def _shuffle_and_match(
    texts: DataFrame, buckets: int, emit: Callable, compare: Callable, merge: Callable
) -> DataFrame:
    """Shuffle occurrences by key to compare them, then shuffle the matches by document to merge them into spans."""
    # Sort the input so that a retried task produces the same chunks, and therefore the same messages.
    messages = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(emit, buckets), MESSAGE_SCHEMA
    )
    matches = _map_buckets(messages, partial(compare, buckets), MESSAGE_SCHEMA)
    return _map_buckets(matches, merge, f"doc_id bigint, spans {SPANS_TYPE}")


def _map_buckets(
    messages: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each bucket's messages through `func`, ordered by role."""

    def split_by_bucket(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[start:stop]
                for start, stop in pairwise(_runs(batch["bucket"].to_numpy())[1])
            )

    def process_partition(batches: Batches) -> Batches:
        for _, bucket_batches in groupby(
            split_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        ):
            yield from func(bucket_batches)

    partitioned = messages.repartitionById(
        shuffle_partitions(messages.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket", "role").mapInArrow(
        process_partition, schema
    )


def _emit_anchors(block: int, buckets: int, batches: Batches) -> Batches:
    """Emit block-sized n-grams as index entries or probes, and duplicates within a chunk as matches.

    The high 32 bits of a hash select the bucket and the low 32 bits are the key. The extension step filters out the
    rare false positives.
    """
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
            words = TextBuffer(batch["text"][chunk]).words()
            counts = np.maximum(np.diff(words.bounds) - block + 1, 0)
            hashes = window_hashes(words.hashes(), block)[
                concat_ranges(words.bounds[:-1], counts)
            ]
            starts = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)
            ngrams = Occurrences(
                hashes.astype(np.uint32),
                np.repeat(batch["doc_id"][chunk].to_numpy(), counts),
                starts,
            )

            is_repeated = pd.Index(hashes).duplicated(keep=False)
            is_block = starts % block == 0
            repeated = np.concatenate(
                [
                    np.flatnonzero(is_repeated & is_block),
                    np.flatnonzero(is_repeated & ~is_block),
                ]
            )
            should_emit = ~is_repeated
            should_emit[repeated[~pd.Index(hashes[repeated]).duplicated()]] = True
            for role, mask in (
                (INDEXED, should_emit & is_block),
                (PROBING, should_emit & ~is_block),
            ):
                yield from ngrams[mask].pack(role, hashes[mask] >> 32, buckets)
            yield from ngrams[is_repeated].settle(buckets)


def _read_index(batches: Batches, key_type: type) -> tuple[Occurrences, Batches]:
    """Return a bucket's indexed occurrences, which sort first, and the batches containing its remaining occurrences."""
    consumed = []
    for batch in batches:
        consumed.append(batch)
        if batch["role"][-1].as_py() != INDEXED:
            break
    return Occurrences.unpack(consumed, INDEXED, key_type), chain(
        consumed[-1:], batches
    )


def _probe_blocks(buckets: int, batches: Batches) -> Batches:
    """Emit the probes that match a block, and the blocks that match a probe or another block."""
    blocks, remaining = _read_index(batches, np.uint32)
    codes, index = pd.Index(blocks.keys).factorize()
    is_matched = np.bincount(codes) > 1
    for batch in remaining:
        probes = Occurrences.unpack([batch], PROBING, np.uint32)
        probe_codes = index.get_indexer(probes.keys)
        is_matched[probe_codes[probe_codes >= 0]] = True
        yield from probes[probe_codes >= 0].settle(buckets)
        yield _filter_by_role(batch, SETTLED)
    yield from blocks[is_matched[codes]].settle(buckets)


def _span_bounds(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    return rows, *(field.to_numpy() for field in spans.flatten().flatten())


def _emit_extensions(window: int, buckets: int, batches: Batches) -> Batches:
    """Fingerprint the windows that start within `spans`. Bucketing by a second hash effectively widens the key."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
            words = TextBuffer(batch["text"][chunk]).words()
            rows, starts, stops = _span_bounds(batch["spans"][chunk])
            starts = np.maximum(starts, 0)
            counts = np.maximum(
                np.minimum(stops, np.diff(words.bounds)[rows] - window + 1) - starts, 0
            )
            hashes = words.hashes()
            positions = concat_ranges(words.bounds[rows] + starts, counts)
            ngrams = Occurrences(
                window_hashes(hashes, window)[positions],
                np.repeat(batch["doc_id"][chunk].to_numpy()[rows], counts),
                concat_ranges(starts, counts).astype(np.int32),
            )
            is_duplicate = ngrams.is_later()
            yield from ngrams[~is_duplicate].pack(
                INDEXED,
                window_hashes(hashes, window, seed=1)[positions[~is_duplicate]],
                buckets,
            )
            yield from ngrams[is_duplicate].settle(buckets)


def _compare_extensions(buckets: int, batches: Batches) -> Batches:
    extensions, remaining = _read_index(batches, np.uint64)
    yield from extensions[extensions.is_later()].settle(buckets)
    yield from (_filter_by_role(batch, SETTLED) for batch in remaining)


def _merge_spans(first: int, stop: int, batches: Batches) -> Batches:
    """Expand each match to `[start + first, start + stop)` and merge overlapping or adjacent spans per document."""
    matches = Occurrences.unpack(list(batches), SETTLED, np.uint8)
    if not len(matches.starts):
        return
    order = np.lexsort((matches.starts, matches.doc_ids))
    doc_ids = matches.doc_ids[order]
    starts = matches.starts[order]
    is_new_span = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > stop - first)
    offsets = np.flatnonzero(np.concatenate([[True], is_new_span, [True]]))
    spans = pa.StructArray.from_arrays(
        [starts[offsets[:-1]] + first, starts[offsets[1:] - 1] + stop],
        ["start", "stop"],
    )
    distinct_doc_ids, bounds = _runs(doc_ids[offsets[:-1]])
    yield pa.record_batch(
        {"doc_id": distinct_doc_ids, "spans": pa.ListArray.from_arrays(bounds, spans)}
    )


def _remove_spans(strings: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count and its text with `spans` removed (null if there is nothing to remove)."""
    n_words, cleaned = [], []
    for chunk in chunk_by_bytes(strings):
        words = TextBuffer(strings[chunk]).words()
        n_words += np.diff(words.bounds).tolist()
        cleaned += (
            _remaining_text(words, row, row_spans) if row_spans else None
            for row, row_spans in enumerate(spans[chunk].to_pylist())
        )
    columns = {
        "n_words": pa.array(n_words, pa.int64()),
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def _remaining_text(words: ByteRanges, row: int, spans: list[dict[str, int]]) -> bytes:
    text_start, text_stop = words.texts.offsets[row : row + 2]
    word_offsets = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]], text_stop
    )
    starts = [text_start, *(word_offsets[span["stop"]] for span in spans)]
    stops = [*(word_offsets[span["start"]] for span in spans), text_stop]
    return b"".join(words.texts.data[start:stop] for start, stop in zip(starts, stops))
