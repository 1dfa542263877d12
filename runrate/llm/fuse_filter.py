"""A static membership filter (Graf and Lemire, "Binary fuse filters", 2022)."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """A filter over 64-bit keys, using about 2.3 bytes per key at a 1/65,536 false positive rate.

    Each key hashes to one slot in each of three consecutive segments. A key tests positive if the
    XOR of those slots equals its 16-bit fingerprint.
    """

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's sizing rules for three slots per key.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 16)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        for seed in count():
            # Peeling fails in rare cases; retry with a new seed and one more segment.
            num_slots = segment_length * (
                max(3, math.ceil(capacity / segment_length)) + seed
            )
            positions, fingerprints = _locate(keys, seed, segment_length, num_slots)
            layers = _peel(positions, num_slots)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        slots = np.zeros(num_slots, "<u2")
        for peeled, singletons in reversed(layers):
            slots[singletons] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                slots[positions[:, peeled]]
            )
        return cls(seed, segment_length, slots.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with rare false positives and no false negatives."""
        slots = np.frombuffer(self.slots, "<u2")
        positions, fingerprints = _locate(
            keys, self.seed, self.segment_length, len(slots)
        )
        return np.bitwise_xor.reduce(slots[positions]) == fingerprints


def _locate(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot positions, with shape ``(3, len(keys))``, and their fingerprints."""
    hashes = _mix(keys.view(np.uint64) + np.uint64(seed))
    rehashed = _mix(~hashes)
    first_segment = hashes % np.uint64(num_slots // segment_length - 2)
    steps = np.arange(3, dtype=np.uint64)[:, None]
    positions = (first_segment + steps) * segment_length + (
        rehashed >> 16 * steps
    ) % segment_length
    return positions.astype(np.int64), (rehashed >> 48).astype(np.uint16)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the 64-bit MurmurHash3 finaliser."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> 33) * np.uint64(factor)
    return values ^ values >> 33


def _peel(positions: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys with a singleton slot; return each layer's key and slot indices."""
    degrees = np.bincount(positions.ravel(), minlength=num_slots)
    # When a slot has one key left, the sum of its key indices is that key's index.
    index_sums = np.zeros(num_slots, np.int64)
    np.add.at(index_sums, positions.ravel(), np.tile(np.arange(positions.shape[1]), 3))
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        peeled, first_indices = np.unique(index_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        affected_slots = positions[:, peeled].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, np.tile(peeled, 3))
        singletons = affected_slots[degrees[affected_slots] == 1]
    return layers
