"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys.

Each key hashes to three slots in consecutive segments, whose values XOR to its 8-bit fingerprint.
The filter uses about nine bits per key, with no false negatives and a false positive rate of 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from int64 keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        # Sizing parameters from the paper for arity 3, with which construction almost always succeeds.
        log_size = math.log(max(len(keys), 2))
        segment_length = 2 ** min(int(log_size / math.log(3.33) + 2.25), 18)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(math.ceil(capacity / segment_length), ARITY)
        seed = 0
        while not (
            fuse_filter := cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
        )._fill(keys):
            seed, num_segments = seed + 1, num_segments + 1
        return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = self._hash(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices]) == fingerprints

    def _hash(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot indices, with shape (ARITY, len(keys)), and the fingerprint of each key."""
        segment_hash = _splitmix64(keys.view(np.uint64) + np.uint64(self.seed + 1))
        slot_hash = _splitmix64(segment_hash).view(np.int64)
        first_segment = (
            segment_hash % np.uint64(len(self.slots) // self.segment_length - ARITY + 1)
        ).view(np.int64)
        probes = np.arange(ARITY)[:, None]
        slot_indices = (first_segment + probes) * self.segment_length + (
            slot_hash >> 18 * probes & self.segment_length - 1
        )
        return slot_indices, (slot_hash >> 56).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return True on success."""
        slot_indices, fingerprints = self._hash(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        # For a singleton slot, the sum of key indices is the index of its only key.
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.tile(np.arange(len(keys)), ARITY)
        )
        peel_stack = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_stack.append((peeled, singletons[first_indices]))
            affected_slots = slot_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, ARITY))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(peel_stack):
            self.slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[:, peeled]]
            )
        return not key_counts.any()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
