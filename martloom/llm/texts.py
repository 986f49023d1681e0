"""Vectorized splitting and hashing of Arrow strings as NumPy byte buffers, avoiding per-word Python overhead."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Length limit for vectorized hashing. Longer byte ranges are rare and are hashed individually.
SHORT_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes, in about log2(window_size) passes."""
    hashes = mix64(hashes + np.uint64((seed << 32) + window_size))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        current_size += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_bytes(strings: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split `strings` into chunks of at most `max_bytes`. An oversized string gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
    start = 0
    while start < len(strings):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class TextBuffer:
    """Contiguous UTF-8 buffer of texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`; nulls are treated as empty."""

    def __init__(self, strings: pa.Array):
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        self.offsets = offsets - offsets[0]
        size = self.offsets[-1]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data = padded[:size]
        # Overlapping uint64 view: element `i` holds the eight bytes starting at offset `i`.
        self.lanes = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    def is_blank(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def words(self) -> ByteRanges:
        """Return the byte ranges of whitespace-delimited words."""
        is_word_byte = ~self.is_blank()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        return ByteRanges(
            self,
            np.flatnonzero(is_word_byte & ~continues_word[:-1]),
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        )


class ByteRanges:
    """Sorted, non-empty byte ranges of `texts`. The ranges at `bounds[i]:bounds[i + 1]` belong to text `i`."""

    def __init__(self, texts: TextBuffer, starts: np.ndarray, stops: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.stops = stops
        self.bounds = np.searchsorted(starts, texts.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        starts = self.starts
        lengths = self.stops - self.starts
        hashes = mix64(lengths.astype(np.uint64) * GOLDEN ^ self._lane(starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._lane(starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.texts.data[starts[index] : self.stops[index]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the ranges at `indices`, replacing invalid UTF-8 with U+FFFD."""
        data = self.texts.data.tobytes()
        ranges = zip(self.starts[indices].tolist(), self.stops[indices].tolist())
        return [data[start:stop].decode(errors="replace") for start, stop in ranges]

    def _lane(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.texts.lanes[positions] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
