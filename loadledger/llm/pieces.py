"""Cached tokenization: encode each distinct word once instead of at every occurrence.

Tokenizers that pre-tokenize text into words never merge a word with the whitespace or sentence punctuation
that follows it. Texts are split into pieces at those boundaries, and each task caches the pieces' token IDs.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from loadledger.llm.arrays import to_binary_array, get_text_buffers
from loadledger.llm.words import is_space

REMEMBERED_BYTES = 64 << 20

# Non-ASCII Unicode whitespace. A run of whitespace must not be split across pieces.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _MULTIBYTE_SPACES
]

_PROBE_TEXT = "It's 3.14, isn't it?  Yes.\n\nDéjà vu, e.g. x.y <|endoftext|> end "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Relative paths are resolved against TOKENIZER_DIR."""
    tokenizer_file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    space_mask = is_space(data)
    split_mask = np.zeros(len(data) + 1, bool)
    word_ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    suffixes = data[word_ends - 2].astype(np.int32) << 8 | data[word_ends - 1]
    split_mask[word_ends[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = True
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    prev_lowercase = data[punctuation_offsets - 1] | 0x20
    split_mask[
        punctuation_offsets[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
    ] = True
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)


class PieceEncoder:
    """Encodes texts piece by piece, calling `encode_pieces` only for pieces that are not cached."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]]):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        if self(pa.array([_PROBE_TEXT])).to_pylist() != encode_pieces([_PROBE_TEXT]):
            raise ValueError(
                "the tokenizer does not encode words independently of their neighbours"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Null texts produce an empty list."""
        data, offsets = get_text_buffers(texts)
        split_points = _find_split_points(data, offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        token_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(split_points, offsets)),
            token_ids.values,
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        while self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache: the pieces seen first tend to be the most frequent.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = pc.index_in(self._pieces, value_set=distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = distinct_pieces.take(cache_misses)
        new_ids = self._encode_pieces(
            [piece.decode(errors="replace") for piece in np.asarray(new_pieces)]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        return self._ids.take(cache_indices)
