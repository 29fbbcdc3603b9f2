"""Sparse suffixes stored with their surrounding bytes, so they can be sorted without the source text.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the 16-byte substring
with the smallest hash. Equal windows have the same anchor offset, so only suffixes that start at an
anchor need to be indexed: about one in 18 for 50-byte windows. Each indexed suffix represents the
consecutive windows that share its anchor and stores the bytes they cover.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from loadledger.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    hash_spans,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    get_text_buffers,
)

ANCHOR_BYTES = 16

# Locates `count` consecutive windows in `doc_id`. The first begins at `start`, `lead` bytes before the anchor.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("verdict", "<i4"),
        ("lead", "u1"),
        ("count", "u1"),
    ]
)

# `verdict` is OPEN (unresolved), REPEAT (duplicate), or the start offset of equal windows in the same
# document, whose verdict is inherited.
OPEN, REPEAT = -2, -1

# Text is scanned in blocks small enough to pack a position and a hash into 32 bits.
_WINDOWS_PER_BLOCK = 65_000


@cache
def _build_window_masks(window_size: int) -> np.ndarray:
    max_lead = window_size - ANCHOR_BYTES
    lead, count, column = np.ogrid[
        : max_lead + 1, : max_lead + 2, : max_lead + window_size
    ]
    return (column >= max_lead - lead) & (
        column < max_lead - lead + count - 1 + window_size
    )


def _get_coverage_mask(locations: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the context bytes covered by each suffix's windows."""
    return _build_window_masks(window_size)[locations["lead"], locations["count"]]


@dataclass
class Suffixes:
    """A batch of suffixes and their locations. Each row of `rows` holds the suffix truncated to the window
    size, then its preceding bytes, lead and count. Sorting by `keys` produces a suffix array.
    """

    window: int
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def from_context(
        cls, window_size: int, context: np.ndarray, locations: np.ndarray
    ) -> Self:
        """Build suffixes from context rows that are aligned on their anchors and zeroed outside their windows."""
        max_lead = window_size - ANCHOR_BYTES
        columns = [
            context[:, max_lead:],
            context[:, :max_lead],
            locations["lead"][:, None],
            locations["count"][:, None],
        ]
        return cls(window_size, np.hstack(columns), locations)

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate one or more batches of suffixes."""
        rows = [batch.rows for batch in batches]
        locations = [batch.places for batch in batches]
        return cls(batches[0].window, np.concatenate(rows), np.concatenate(locations))

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, indices: np.ndarray) -> Self:
        """Return the suffixes at the given indices."""
        return Suffixes(
            self.window, self.rows.take(indices, axis=0), self.places.take(indices)
        )

    @property
    def keys(self) -> np.ndarray:
        """The sort keys: each row viewed as a single byte string."""
        return self.rows.view(f"S{self.rows.shape[1]}").ravel()

    @cached_property
    def anchors(self) -> np.ndarray:
        """The hash of each suffix's anchor."""
        halves = self.rows[:, :ANCHOR_BYTES].copy().view("<u8")
        return mix64(mix64(halves[:, 0]) + halves[:, 1])

    def key_hashes(self) -> np.ndarray:
        """Return the hash of each full row."""
        offsets = np.arange(len(self) + 1) * self.rows.shape[1]
        return hash_spans(self.rows.ravel(), offsets[:-1], offsets[1:])

    def context(self) -> np.ndarray:
        """Return the bytes around each anchor in their original text order."""
        return np.hstack([self.rows[:, self.window : -2], self.rows[:, : self.window]])

    def single_windows(self, counts: np.ndarray) -> Self:
        """Explode the first `counts` windows of each suffix into single-window suffixes."""
        exploded = self.take(np.repeat(np.arange(len(self)), counts))
        locations = exploded.places
        shifts = concat_ranges(0, counts).astype(np.uint8)
        locations["start"] += shifts
        locations["lead"] -= shifts
        locations["count"] = 1
        return Suffixes.from_context(
            self.window,
            exploded.context() * _get_coverage_mask(locations, self.window),
            locations,
        )

    def pack(self, offsets: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Compress the locations and text of each group delimited by `offsets`. Only OPEN suffixes need text."""
        compress = zstandard.ZstdCompressor(level=1).compress
        is_open = self.places["verdict"] == OPEN
        text = self.context()[
            _get_coverage_mask(self.places, self.window) & is_open[:, None]
        ]
        text_offsets = counts_to_offsets(
            (self.places["count"].astype(np.int64) + self.window - 1) * is_open
        )[offsets]
        location_bytes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize)
        return (
            [
                compress(location_bytes[start:end].T.tobytes())
                for start, end in pairwise(offsets)
            ],
            [
                compress(text[start:end].tobytes())
                for start, end in pairwise(text_offsets)
            ],
        )

    @classmethod
    def unpack(
        cls, window_size: int, groups: Sequence[tuple[bytes, bytes]]
    ) -> tuple[Self, np.ndarray]:
        """Decompress packed groups and return the OPEN suffixes and the locations of the resolved ones."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(locations), np.uint8).reshape(
                LOCATION_DTYPE.itemsize, -1
            )
            for locations, _ in groups
        ]
        locations = np.frombuffer(
            b"".join(plane.T.tobytes() for plane in byte_planes), LOCATION_DTYPE
        )
        is_open = locations["verdict"] == OPEN
        open_locations = locations.compress(is_open)
        coverage_mask = _get_coverage_mask(open_locations, window_size)
        context = np.zeros(coverage_mask.shape, np.uint8)
        context[coverage_mask] = np.frombuffer(
            b"".join(decompress(text) for _, text in groups), np.uint8
        )
        return cls.from_context(
            window_size, context, open_locations
        ), locations.compress(~is_open)


def _anchor_positions(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor position of each window in a block. Hash ties go to the leftmost position."""
    words = sliding_uint64(data)
    count = len(data) - ANCHOR_BYTES + 1
    hashes = words[:count] * ODD_MULTIPLIER
    hashes = ((hashes ^ hashes >> 29) + words[8 : 8 + count]) * ODD_MULTIPLIER
    minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(count, dtype=np.uint32)
    span = 1
    num_candidates = window_size - ANCHOR_BYTES + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFF).astype(np.int32)


def scan_texts(
    doc_ids: np.ndarray, texts: pa.Array, window_size: int, stride: int = 1
) -> Iterator[Suffixes]:
    """Yield the suffixes covering all windows of `texts`, one batch per block, sampling every `stride`th suffix."""
    data, offsets = get_text_buffers(texts)
    max_lead = window_size - ANCHOR_BYTES
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    crosses_boundary = np.zeros(len(data), bool)
    crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
    for block_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BLOCK):
        block = data[block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1]
        anchors = _anchor_positions(block, window_size)
        anchors[crosses_boundary[block_start : block_start + len(anchors)]] = -1
        run_starts, run_lengths = find_runs(anchors)
        selected = np.flatnonzero(anchors[run_starts] >= 0)[::stride]
        run_starts = run_starts[selected]
        run_lengths = run_lengths[selected]
        text_indices = np.searchsorted(offsets, block_start + run_starts, "right") - 1
        locations = np.zeros(len(run_starts), LOCATION_DTYPE)
        locations["doc_id"], locations["start"] = (
            doc_ids[text_indices],
            block_start + run_starts - offsets[text_indices],
        )
        locations["lead"], locations["count"], locations["verdict"] = (
            anchors[run_starts] - run_starts,
            run_lengths,
            OPEN,
        )
        context = sliding_window_view(np.pad(block, max_lead), max_lead + window_size)[
            anchors[run_starts]
        ]
        yield Suffixes.from_context(
            window_size, context * _get_coverage_mask(locations, window_size), locations
        )
