"""Shingle sets and MinHash signatures of the texts in a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martloom.llm.texts import (
    TextBuffer,
    chunk_by_bytes,
    mix64,
    lengths_to_offsets,
    window_hashes,
)


@dataclass(frozen=True)
class MinHashConfig:
    """When two texts are near duplicates: their sets of word shingles share `percent` of their union, or more.

    Signatures have `coordinates` values. A pair that lies exactly on the limit fails the match threshold with at
    most `miss_chance`, and a closer pair far more rarely.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity must be from 1 to 100 percent."
            )
        if self.min_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few to find pairs of {self.percent} percent."
            )

    @property
    def min_matches(self) -> int:
        """The match threshold: in how many coordinates the signatures of a pair must collide."""
        size, share = self.coordinates, self.percent / 100
        chances = (
            math.comb(size, k) * share**k * (1 - share) ** (size - k)
            for k in range(size)
        )
        return sum(at_most <= self.miss_chance for at_most in accumulate(chances))

    def shingle_sets(self, strings: pa.Array) -> Iterator[np.ndarray]:
        """Each text's distinct shingles, as sorted 64-bit hashes.

        A-Z are lower-cased and words end at ASCII white space. A text with too few words for a shingle has their
        whole sequence as its only one; a text without words has none.
        """
        width = self.shingle_words
        for chunk in chunk_by_bytes(strings):
            words = TextBuffer(pc.ascii_lower(strings[chunk])).words()
            hashes = words.hashes()
            shingles = window_hashes(hashes, width)
            for first, stop in pairwise(words.bounds.tolist()):
                if stop - first < width:
                    yield window_hashes(hashes[first:stop], stop - first)
                else:
                    own = np.sort(shingles[first : stop - width + 1])
                    yield own[np.concatenate([[True], own[1:] != own[:-1]])]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row per set; each value stands for a coordinate together with the set's minimum there. Empty: zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        permuted = np.empty_like(shingles)
        minima = [
            np.minimum.reduceat(np.multiply(shingles, factor, permuted), starts)
            for factor in multipliers
        ]
        signatures = np.zeros((len(sets), self.coordinates), np.uint64)
        signatures[sizes > 0] = mix64(np.stack(minima, axis=1) + multipliers)
        return signatures
