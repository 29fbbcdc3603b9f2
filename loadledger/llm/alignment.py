"""Banded Levenshtein edit distance."""

from collections.abc import Hashable, Sequence

import numpy as np

_MIN_BAND_WIDTH = 28


def banded_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_distance`.

    Only the diagonals reachable within `max_distance` are computed (Ukkonen, 1985). Each column of the
    band is encoded as two bit vectors holding its positive and negative vertical deltas (Hyyrö, 2003).
    """
    rows, columns = (first, second) if len(first) >= len(second) else (second, first)
    distance = length_diff = len(rows) - len(columns)
    if length_diff > max_distance:
        return None
    upper_width = (max_distance - length_diff) // 2
    band_mask = (1 << length_diff + 2 * upper_width + 1) - 1
    final_diagonal_bit = 1 << upper_width + length_diff
    vertical_neg = (1 << upper_width) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Map each symbol to its positions in the band, as a base row and a bitmask relative to that row.
    symbol_masks, next_row = {}, 0
    for band_start, symbol in enumerate(columns, start=-upper_width):
        while next_row <= band_start + length_diff + 2 * upper_width and next_row < len(
            rows
        ):
            base_row, mask = symbol_masks.get(rows[next_row], (next_row, 0))
            if base_row < band_start:
                mask >>= band_start - base_row
                base_row = band_start if mask else next_row
            symbol_masks[rows[next_row]] = base_row, mask | 1 << next_row - base_row
            next_row += 1
        base_row, mask = symbol_masks.get(symbol, (band_start, 0))
        match_mask = (
            mask << base_row - band_start
            if base_row >= band_start
            else mask >> band_start - base_row
        )
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return None
        horizontal_pos = vertical_neg | (diagonal_zero | vertical_pos) ^ band_mask
        vertical_pos = (
            diagonal_zero & vertical_pos
            | (diagonal_zero >> 1 | horizontal_pos) ^ band_mask
        )
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    return int(np.append(first[:min_length] != second[:min_length], True).argmax())


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int, at_least: int = 0
) -> bool:
    """Return whether two arrays are at most `max_distance` edits apart, given the lower bound `at_least`.

    The band starts narrow and doubles on each attempt, so long sequences with few differences are cheap to compare.
    """
    if at_least > max_distance:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(first, second)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    first = first.tolist()
    second = second.tolist()
    band_width = max(at_least * 5 // 4, _MIN_BAND_WIDTH)
    while banded_edit_distance(first, second, min(band_width, max_distance)) is None:
        if band_width >= max_distance:
            return False
        band_width *= 2
    return True
