"""Log-structured suffix arrays for a single shard, using the logarithmic method (Bentley and Saxe, 1980).

Levels hold 1, 2, 4, ... batches, like the bits of a binary counter. A new batch is merge-scanned against each
level, then repeatedly merged with the level of equal size. After n batches there are at most log2(n) + 1
levels, and each suffix has been merged at most that many times.
"""

from typing import NamedTuple

import numpy as np

from loadledger.llm.arrays import find_runs
from loadledger.llm.suffixes import OPEN, REPEAT, Suffixes


class BatchRange(NamedTuple):
    """The `size` consecutive batches in a level, starting at batch id `first`."""

    first: int
    size: int


def get_level_ranges(num_batches: int) -> list[BatchRange]:
    """Return each level's batch range after `num_batches` batches have been added, oldest first."""
    sizes = [
        1 << bit
        for bit in reversed(range(num_batches.bit_length()))
        if num_batches >> bit & 1
    ]
    return [BatchRange(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def sort_suffixes(suffixes: Suffixes) -> Suffixes:
    """Build a suffix array, marking suffixes that also occur under a smaller `doc_id` as `REPEAT`."""
    suffix_array = suffixes.take(np.argsort(suffixes.keys, kind="stable"))
    run_starts, run_lengths = find_runs(suffix_array.keys)
    doc_ids = suffix_array.places["doc_id"]
    suffix_array.places["verdict"][
        doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), run_lengths)
    ] = REPEAT
    return suffix_array


def collapse_intra_document_duplicates(suffixes: Suffixes) -> None:
    """Leave only one of a document's identical suffixes `OPEN`, so that periodic text cannot overload a shard."""
    open_indices = np.flatnonzero(suffixes.places["verdict"] == OPEN)
    run_starts, run_lengths = find_runs(suffixes.keys[open_indices])
    verdicts = np.repeat(
        suffixes.places["start"][open_indices[run_starts]], run_lengths
    )
    verdicts[run_starts] = OPEN
    suffixes.places["verdict"][open_indices] = verdicts


def split_resolved_suffixes(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Return the unresolved (`OPEN`) suffixes and the locations of the resolved ones."""
    is_open = suffixes.places["verdict"] == OPEN
    return suffixes.take(np.flatnonzero(is_open)), suffixes.places.compress(~is_open)


def _common_prefix_lengths(
    suffixes: Suffixes, other: Suffixes, neighbors: np.ndarray
) -> np.ndarray:
    """Return each suffix's common prefix length in bytes with its neighbor in `other`; 0 if absent or anchors differ."""
    lengths = np.zeros(len(suffixes), np.int64)
    in_bounds = (neighbors >= 0) & (neighbors < len(other))
    anchor_matches = np.flatnonzero(
        in_bounds & (suffixes.anchors == other.anchors.take(neighbors, mode="clip"))
    )
    mismatches = (
        suffixes.rows[anchor_matches, : suffixes.window]
        != other.rows[neighbors[anchor_matches], : suffixes.window]
    )
    lengths[anchor_matches] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.window
    )
    return lengths


def _find_candidate_matches(
    suffixes: Suffixes,
    other: Suffixes,
    predecessors: np.ndarray,
    successors: np.ndarray,
) -> Suffixes:
    """Return the windows that match a suffix in `other` from the anchor to the end of the window.

    Only `predecessors` and `successors` are checked, since no suffix in `other` shares a longer prefix than they do.
    """
    prefix_lengths = np.maximum(
        _common_prefix_lengths(suffixes, other, predecessors),
        _common_prefix_lengths(suffixes, other, successors),
    )
    return suffixes.single_windows(
        np.clip(
            suffixes.places["lead"] + prefix_lengths - suffixes.window + 1,
            0,
            suffixes.places["count"],
        )
    )


def _mark_duplicates(suffixes: Suffixes, level: Suffixes) -> np.ndarray:
    """Mark suffixes that occur in `level` under a smaller `doc_id`, and return every suffix's insertion point."""
    positions = np.searchsorted(level.keys, suffixes.keys)
    if len(level):
        anchor_matches = np.flatnonzero(
            suffixes.anchors == level.anchors.take(positions, mode="clip")
        )
        level_indices = np.minimum(positions[anchor_matches], len(level) - 1)
        is_earlier = (
            level.places["doc_id"][level_indices]
            < suffixes.places["doc_id"][anchor_matches]
        )
        suffixes.places["verdict"][
            anchor_matches[
                is_earlier
                & (level.keys[level_indices] == suffixes.keys[anchor_matches])
            ]
        ] = REPEAT
    return positions


def self_scan(batch: Suffixes) -> np.ndarray:
    """Return the locations of windows that also occur in the same batch under a smaller `doc_id`."""
    positions = np.arange(len(batch))
    return split_resolved_suffixes(
        sort_suffixes(
            _find_candidate_matches(batch, batch, positions - 1, positions + 1)
        )
    )[1]


def merge_scan(batch: Suffixes, level: Suffixes) -> tuple[Suffixes, list[np.ndarray]]:
    """Return the batch's unresolved suffixes and the locations of its windows found in `level` under a smaller id.

    An exact suffix match resolves all of its windows at once. For other suffixes, the neighbors in merged order
    bound how far right a match can extend, and only the windows within that bound are compared in full.
    """
    positions = _mark_duplicates(batch, level)[batch.places["verdict"] == OPEN]
    batch, exact_matches = split_resolved_suffixes(batch)
    if not len(batch) or not len(level):
        return batch, [exact_matches]
    level_positions = np.cumsum(np.bincount(positions, minlength=len(level) + 1))[:-1]
    batch_windows = _find_candidate_matches(batch, level, positions - 1, positions)
    level_windows = sort_suffixes(
        _find_candidate_matches(level, batch, level_positions - 1, level_positions)
    )
    _mark_duplicates(batch_windows, split_resolved_suffixes(level_windows)[0])
    return batch, [exact_matches, split_resolved_suffixes(batch_windows)[1]]


def merge(older: Suffixes, newer: Suffixes) -> Suffixes:
    """Merge two suffix arrays. NumPy's stable sort detects the two sorted runs and merges them in linear time."""
    combined = Suffixes.joined([older, newer])
    return split_resolved_suffixes(sort_suffixes(combined))[0]


def add_batch(
    levels: dict[BatchRange, Suffixes], batch_id: int, batch: Suffixes
) -> np.ndarray:
    """Insert a batch's suffix array into `levels` and return the locations of its repeated windows."""
    repeats = []
    for level in levels.values():
        batch, matches = merge_scan(batch, level)
        repeats += matches
    repeats.append(self_scan(batch))
    batch_range = BatchRange(batch_id, 1)
    while (
        sibling_range := BatchRange(
            batch_range.first - batch_range.size, batch_range.size
        )
    ) in levels:
        batch = merge(levels.pop(sibling_range), batch)
        batch_range = BatchRange(sibling_range.first, 2 * batch_range.size)
    levels[batch_range] = batch
    return np.concatenate(repeats)
