"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from loadledger.llm.alignment import is_within_edit_distance
from loadledger.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    mix64,
    concat_ranges,
    find_runs,
)
from loadledger.llm.words import Words, window_hashes

# Limits the number of hash values held in memory at once for a single text.
_MAX_RANKS_PER_BATCH = 1 << 22

# Compare similarities as integer millionths so that Spark and Python round identically.
_MILLION = 1_000_000


def word_sequences(texts: pa.Array) -> list[pa.Array]:
    """Encode each text as the concatenated 32-bit hashes of its words."""
    words = Words(texts)
    return [
        to_binary_array(
            (words.hashes() >> 32).astype("<u4").view(np.uint8), 4 * words.offsets
        )
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Mix the occurrence index into repeated shingles so that each occurrence has a distinct hash."""
    order = np.argsort(shingles, kind="stable")
    _, run_lengths = find_runs(shingles[order])
    if len(run_lengths) == len(shingles):
        return shingles
    labelled = shingles.copy()
    labelled[order] += mix64(concat_ranges(0, run_lengths))
    return labelled


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches texts and checks whether the edit similarity of their shingle sequences is at least `similarity`.

    Edit similarity is 1 - (edit distance / length of the longer sequence). A shingle is `shingle_words`
    consecutive words, or the entire text if it is shorter. Each of the `sketches` holds the `picks`
    occurrence-labelled shingles with the smallest hashes, in text order. With the defaults, the false negative
    rate (no shared sketch) is about 1 in 6,000 at the threshold and 1 in 10^10 at a similarity of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 4
    sketches: int = 40

    def matches_needed(self, length: int) -> int:
        """Return the minimum number of matches, out of `length` shingles, needed to meet the threshold."""
        return -(-length * round(self.similarity * _MILLION) // _MILLION)

    def can_reach(self, matches: Column, length: Column) -> Column:
        """Return a boolean column that is true where `matches` is at least `matches_needed(length)`."""
        return matches * _MILLION >= length * round(self.similarity * _MILLION)

    def shingles(self, words: bytes) -> np.ndarray:
        """Return the shingle hashes of a word sequence."""
        hashes = np.frombuffer(words, "<u4")
        return window_hashes(hashes, min(self.shingle_words, len(hashes)))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.sketches + 1)).astype(np.uint32)[:, None] | 1

    def sketch(self, words: bytes) -> np.ndarray:
        """Compute one 64-bit bucket key per sketch."""
        labelled = label_occurrences(self.shingles(words))
        hashes = (labelled >> 32).astype(np.uint32)
        batch_size = max(_MAX_RANKS_PER_BATCH // len(labelled), 1)
        positions = np.empty((min(self.picks, len(labelled)), self.sketches), np.int64)
        for start in range(0, self.sketches, batch_size):
            ranks = self._multipliers[start : start + batch_size] * hashes
            for min_positions in positions[:, start : start + batch_size]:
                min_positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        keys = np.arange(self.sketches, dtype=np.uint64)
        for shingles in labelled[np.sort(positions, axis=0)]:
            keys = keys * ODD_MULTIPLIER + shingles
        return keys.view(np.int64)

    def describe(self, sequences: pa.Array) -> list:
        """Compute the digest and sketches of each word sequence."""
        sequences = sequences.to_pylist()
        return [
            list(map(xxh3_128_digest, sequences)),
            list(map(self.sketch, sequences)),
        ]

    def similar(self, first: bytes, second: bytes) -> bool:
        """Check whether two word sequences meet the similarity threshold.

        Unmatched shingles give a lower bound on the edit distance, so most dissimilar pairs skip alignment.
        """
        first = self.shingles(first)
        second = self.shingles(second)
        length = max(len(first), len(second))
        overlap = len(
            np.intersect1d(
                label_occurrences(first), label_occurrences(second), assume_unique=True
            )
        )
        return is_within_edit_distance(
            first,
            second,
            length - self.matches_needed(length),
            at_least=length - overlap,
        )
