"""Per-text statistics: counts of words, lines, character classes and repetitions."""

import string

import numpy as np
import pyarrow as pa

from loadledger.llm.arrays import hash_spans, mix64, find_runs
from loadledger.llm.tasks import ColumnTransform
from loadledger.llm.words import Words, window_hashes

REPEAT_NGRAM_SIZE = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": ".,;:!?",
}


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _count_word_characters(words: Words) -> np.ndarray:
    word_bytes = np.bincount(
        _offsets_to_text_indices(words.offsets),
        words.ends - words.starts,
        len(words.offsets) - 1,
    )
    return word_bytes.astype(np.int64) - _count_per_text(
        words.data >> 6 == 0b10, words.byte_offsets
    )


def _count_character_classes(words: Words) -> list[np.ndarray]:
    lookup_table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        lookup_table[list(characters.encode())] = class_id
    class_ids = lookup_table[words.data]
    return [
        _count_per_text(class_ids == class_id + 1, words.byte_offsets)
        for class_id in range(len(_CHARACTER_CLASSES))
    ]


def _count_lines(words: Words) -> list[np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    boundaries = np.union1d(
        words.byte_offsets, np.flatnonzero(words.data == ord("\n")) + 1
    )
    has_word = np.diff(np.searchsorted(words.starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    ends = boundaries[1:][has_word]
    offsets = np.searchsorted(starts, words.byte_offsets)
    hashes = hash_spans(words.data, starts, ends - (words.data[ends - 1] == ord("\n")))
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(hashes + mix64(_offsets_to_text_indices(offsets)), return_index=True)[
            1
        ]
    ] = False
    return [np.diff(offsets), _count_per_text(is_duplicate, offsets)]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    ngram_hashes = window_hashes(words.hashes(), REPEAT_NGRAM_SIZE)
    text_indices = _offsets_to_text_indices(words.offsets)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_NGRAM_SIZE - 1 :]
    )
    keys = ngram_hashes[starts] + mix64(text_indices[starts])
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[
        starts[order[np.repeat(run_lengths > 1, run_lengths)], None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return _count_per_text(is_covered, words.offsets)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    word_stats = np.diff(words.offsets), _count_word_characters(words)
    return [
        *word_stats,
        *_count_lines(words),
        _count_repeated_words(words),
        *_count_character_classes(words),
    ]


COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
]

# Lines and n-grams are compared by 64-bit hash. All counts are zero for a null text.
TEXT_STATISTICS_STEP = ColumnTransform(
    "text", ", ".join(f"{name} long" for name in COUNT_COLUMNS), _compute_statistics
)
