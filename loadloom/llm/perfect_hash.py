"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from loadloom.llm.arrow_text import mix64


@dataclass(frozen=True)
class MinimalPerfectHash:
    """Maps n known, well-mixed 64-bit keys to slots 0 to n - 1 without collisions.

    Each key hashes to one of n buckets. A multi-key bucket stores a displacement that gives each
    of its keys a unique slot. A single-key bucket stores the bitwise complement of its slot.
    Unknown keys map to arbitrary slots in the same range.
    """

    displacements: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> MinimalPerfectHash:
        """Build the hash, placing the largest buckets first while most slots are still free."""
        n_keys = len(keys)
        if not n_keys or len(np.unique(keys)) < n_keys:
            raise ValueError("A perfect hash needs at least one key, and none twice")
        buckets = _reduce_to_slot(keys, n_keys)
        bucket_sizes = np.bincount(buckets, minlength=n_keys)
        displacements = np.zeros(n_keys, np.int32)
        is_occupied = np.zeros(n_keys, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes[buckets] == size)
            candidates = count()
            while len(pending):
                displacements[buckets[pending]] = next(candidates)
                slots = _hash_with_displacement(
                    keys[pending], displacements[buckets[pending]], n_keys
                )
                has_collision = is_occupied[slots] | (np.bincount(slots)[slots] > 1)
                must_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
                is_occupied[slots[~must_retry]] = True
                pending = pending[must_retry]
        displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        return cls(displacements)

    def arrange(self, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return ``values`` in slot order. ``keys`` must contain all known keys."""
        return values[np.argsort(self(keys))]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        n_slots = len(self.displacements)
        entries = self.displacements[_reduce_to_slot(keys, n_slots)]
        return np.where(
            entries < 0, ~entries, _hash_with_displacement(keys, entries, n_slots)
        )


def _hash_with_displacement(
    keys: np.ndarray, displacements: np.ndarray, n_slots: int
) -> np.ndarray:
    return _reduce_to_slot(mix64(keys + displacements.astype(np.uint64)), n_slots)


def _reduce_to_slot(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Map 64-bit keys to slots with a multiply-shift, avoiding the cost of a division."""
    return ((keys >> 32) * n_slots >> 32).view(np.int64)
