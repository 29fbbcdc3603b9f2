"""Byte-level byte-pair encoding and decoding. Both work row by row, without a shuffle."""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from loadledger.llm.arrays import counts_to_offsets, get_text_buffers
from loadledger.llm.pieces import PieceEncoder, broadcast_tokenizer
from loadledger.llm.tasks import ColumnTransform, apply_transforms

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_HIDDEN_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), start=0x100)
)

_NO_SYMBOL = -1

MergeTable = dict[tuple[int, int], tuple[int, int]]


def merge_symbols(symbols: list[int], merges: MergeTable) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties. `merges` maps an id pair to (rank, merged id).

    Symbols are stored in a doubly linked list, with candidate pairs in a heap ordered by rank and position.
    Entries invalidated by a merge stay in the heap and are skipped when popped (lazy deletion), so a word
    of n symbols takes O(n log n) time.
    """
    symbols = [_NO_SYMBOL, *symbols, _NO_SYMBOL]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    heap = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], _NO_SYMBOL
        next_index[left] = next_index[right]
        prev_index[next_index[right]] = left
        for position in (prev_index[left], left):
            if merge := merges.get((symbols[position], symbols[next_index[position]])):
                heappush(heap, (merge, position))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class _Vocabulary:
    """A tokenizer's encoding and decoding lookup tables, cached per Python worker."""

    def __init__(self, tokenizer: dict):
        self._ids = ids = tokenizer["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        self._merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._specials = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")
        # Use the library's pre-tokenizer, because the set of letters differs between Unicode versions.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

        id_to_bytes = {
            token_id: token.translate(_HIDDEN_BYTES).encode("latin-1")
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.large_binary(),
        )
        self.encode = PieceEncoder(
            lambda pieces: [self._encode_piece(piece) for piece in pieces]
        )

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(piece):
            if part in self._specials:
                ids.append(self._specials[part])
                continue
            for word, _ in self._split_words(part):
                ids += merge_symbols(
                    [self._ids[symbol] for symbol in word], self._merges
                )
        return ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = get_text_buffers(
            self._strings.take(
                np.where((flat >= 0) & (flat < self._unknown), flat, self._unknown)
            )
        )
        offsets = offsets[
            counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(offsets)
        ]


@lru_cache(maxsize=1)
def _load_vocabulary(tokenizer_json: str) -> _Vocabulary:
    return _Vocabulary(json.loads(tokenizer_json))


class BytePairCodec:
    """Encodes and decodes DataFrames with a byte-level BPE tokenizer in the `tokenizers` JSON format.

    Each input row, including duplicates, produces one output row, so empty input returns an empty DataFrame.
    Other columns pass through unchanged unless an output column of the same name overwrites them. Texts are
    never truncated, and special tokens that appear literally in a text are encoded as their special token ids.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str = DEFAULT_TOKENIZER):
        broadcast = broadcast_tokenizer(spark, tokenizer_path)
        _validate_tokenizer(json.loads(broadcast.value))
        self._encoding = ColumnTransform(
            "text",
            "ids array<int>",
            lambda texts: [_load_vocabulary(broadcast.value).encode(texts)],
        )
        self._decoding = ColumnTransform(
            "ids",
            "decoded string",
            lambda ids: [_load_vocabulary(broadcast.value).decode(ids)],
            pc.list_value_length,
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with its token `ids`. Null or empty text encodes to an empty array."""
        return apply_transforms(documents, self._encoding, drop=["text"])

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace `ids` with the `decoded` text. A null array decodes to an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return apply_transforms(df, self._decoding, drop=["ids"])

    def round_trip(self, documents: DataFrame, summary: ColumnTransform) -> DataFrame:
        """Encode and decode in one pass, replacing `text` with `decoded` and a `summary` of the intermediate `ids`."""
        return apply_transforms(
            documents, self._encoding, self._decoding, summary, drop=["text", "ids"]
        )
