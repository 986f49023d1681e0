"""Tokenization with a pre-token cache.

A subword tokenizer first splits text on whitespace and punctuation, and never merges across those boundaries. Text can
therefore be split there in advance, so the tokenizer encodes each distinct pre-token only once per worker. The token
IDs are identical to those from encoding the whole text.
"""

import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martloom.llm.texts import ByteRanges, TextBuffer, lengths_to_offsets, concat_ranges
from martloom.storage.location import Location

CACHE_ENTRIES = 1 << 21
IDS_PER_ENTRY = 6
ENCODER_BATCH = 4096

PUNCTUATION = b".,;:!?"

# UTF-8 lead bytes of the two-byte and three-byte whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}

# Covers every type of split boundary; used to check that a tokenizer is compatible.
VALIDATION_TEXT = (
    "It's a trial,  of cuts!?\n\n\tNo. 12:30; e.g. café  中文　 end... 'd \r\n"
)


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Return the contents of a `tokenizers` JSON file in `folder`, which defaults to the local TOKENIZER_DIR.

    Raises ValueError if the tokenizer produces tokens that cross pre-token boundaries.
    """
    path = (
        Location(
            spark, folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        )
        / name
    )
    if not path.exists():
        raise FileNotFoundError(path.path)
    tokenizer_json = path.read_text()
    encoder = CachingEncoder(tokenizer_json, ENCODER_BATCH)
    added_tokens = [
        token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()
    ]
    sample = " ".join([VALIDATION_TEXT, *added_tokens, VALIDATION_TEXT])
    if (
        encoder.encode(pa.array([sample]))[0].tolist()
        != encoder.tokenizer.encode(sample, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"The tokenizer {name} does not split texts at white space and punctuation."
        )
    return tokenizer_json


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


def pretokenize(strings: pa.Array) -> ByteRanges:
    """Split texts losslessly before each whitespace run, and between an ASCII letter and punctuation."""
    texts = TextBuffer(strings)
    data = texts.data
    lowercased = data | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = texts.is_blank()[1:] & (data[:-1] > 0x20)
    for width, lead_bytes in MULTIBYTE_SPACE_LEAD_BYTES.items():
        is_boundary[width:-1] &= ~_is_in(data[:-width], lead_bytes)
    is_boundary[1:-1] |= (
        _is_in(data[1:], PUNCTUATION)
        & (lowercased[:-1] >= ord("a"))
        & (lowercased[:-1] <= ord("z"))
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ByteRanges(texts, boundaries[:-1], boundaries[1:])


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values of `keys`, the index of one occurrence of each, and the inverse indices."""
    codes, distinct = pd.factorize(keys)
    positions = np.empty(len(distinct), np.intp)
    positions[codes] = np.arange(len(keys))
    return distinct, positions, codes


class HashTable:
    """Array-backed hash table with linear probing that maps up to `capacity` 64-bit hashes to positive integers."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._keys = np.zeros(2 << (capacity - 1).bit_length(), np.uint64)
        self._values = np.zeros(len(self._keys), np.uint32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys. When several collide on an empty slot, one is inserted and the others are retried."""
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if the key is missing."""
        mask = len(self._keys) - 1
        slots = (keys & mask).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending := pending[self._values[slots[pending]] != 0]):
            slots[pending] = (slots[pending] + 1) & mask
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return slots


class CachingEncoder:
    """Tokenizer that caches the token IDs of up to `capacity` pre-tokens and clears the cache when it is full."""

    def __init__(self, tokenizer_json: str, capacity: int = CACHE_ENTRIES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self._capacity = capacity
        self._forget(capacity)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets. No special tokens are added."""
        pretokens = pretokenize(strings)
        starts, lengths = self.locate(
            pretokens, pretokens.hashes(), np.arange(len(pretokens.starts))
        )
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[pretokens.bounds],
        )

    def locate(
        self, pretokens: ByteRanges, keys: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of the pre-tokens at `indices`, whose hashes are `keys`."""
        entries = self._entries.get(keys)
        misses = np.flatnonzero(entries == 0)
        new_keys, positions, codes = distinct_keys(keys[misses])
        capacity = self._entries.capacity
        if (
            self._size + len(new_keys) > capacity
            or self._stops[self._size] > capacity * IDS_PER_ENTRY
        ):
            self._forget(max(self._capacity, len(pd.unique(keys))))
            return self.locate(pretokens, keys, indices)
        new_entries = self._size + 1 + np.arange(len(new_keys))
        self._entries.add(new_keys, new_entries)
        uncached = pretokens.strings(indices[misses[positions]])
        for offset in range(0, len(uncached), ENCODER_BATCH):
            self._remember(uncached[offset : offset + ENCODER_BATCH])
        entries[misses] = new_entries[codes]
        starts = self._stops[entries - 1]
        return starts, self._stops[entries] - starts

    def _forget(self, capacity: int) -> None:
        self._entries, self._size = HashTable(capacity), 0
        self._stops = np.zeros(capacity + 1, np.int64)
        self._ids = np.empty(capacity * IDS_PER_ENTRY, np.uint32)

    def _remember(self, strings: list[str]) -> None:
        encoded = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        stops = self._stops[self._size] + lengths_to_offsets(
            [len(ids) for ids in encoded]
        )
        if stops[-1] > len(self._ids):
            self._ids = np.resize(self._ids, 2 * stops[-1])
        self._ids[stops[0] : stops[-1]] = list(chain.from_iterable(encoded))
        self._stops[self._size : self._size + len(stops)] = stops
        self._size += len(strings)
