"""Minimal perfect hashing of 64-bit keys: maps n keys to slots 0 through n - 1 without collisions.

Implements "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into buckets
of about two keys each. Every bucket stores one integer, its pilot: either a seed that hashes its keys to free
slots or, if negative, the bitwise complement of the slot of its only key.
"""

import numpy as np

from loadledger.llm.arrays import ODD_MULTIPLIER, mix64, find_runs

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(size: int) -> int:
    """Return the number of buckets (one pilot each) for a table of `size` keys."""
    return size // 2 + 1


def get_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket index, used to look up its pilot."""
    return (mix64(keys) % bucket_count(size)).astype(np.int64)


def get_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A key that is not in the table maps to another key's slot."""
    hashed_slots = (
        mix64(mix64(keys) + pilots.astype(np.uint64) * ODD_MULTIPLIER) % size
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for a set of distinct keys. Large buckets are placed first, while most slots are free."""
    size = len(keys)
    if len(find_runs(np.sort(keys))[0]) < size:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = get_buckets(keys, size)
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    bucket_starts, bucket_sizes = find_runs(buckets)
    pilots = np.zeros(bucket_count(size), PILOT_DTYPE)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = bucket_starts[bucket_sizes == bucket_size]
        while len(pending):
            slots = get_slots(
                keys[pending[:, None] + np.arange(bucket_size)],
                pilots[buckets[pending], None],
                size,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilots[buckets[pending]] += 1
    pilots[buckets[bucket_starts[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots
