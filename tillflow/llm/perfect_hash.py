"""Minimal perfect hash function for one shard of digests, based on BBHash (Limasset et al., 2017).

Each level hashes keys into a bit array. Keys that don't collide set their cell's bit, and colliding
keys are rehashed into a smaller array at the next level. A key's slot is the rank of its bit (the
number of set bits before it), so n keys map to slots 0 to n - 1 using just over three bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillflow.llm.blocks import mix64

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as per-level cell counts and the concatenated bit arrays."""

    levels: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for distinct `keys`, each a row of 64-bit integers."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        bitmaps = [np.zeros(0, bool)]
        while len(keys):
            size = _CELLS_PER_KEY * len(keys)
            cells = _hash_to_cells(keys, len(bitmaps) - 1, size)
            bitmaps.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~bitmaps[-1][cells]]
        return cls(
            [len(bitmap) for bitmap in bitmaps[1:]],
            np.packbits(np.concatenate(bitmaps)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys outside the build set map to an arbitrary slot or -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.levels):
            cells = offset + _hash_to_cells(keys[pending], level, size)
            is_set = bits[cells]
            slots[pending[is_set]] = ranks[cells[is_set]]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for part in keys.T:
        hashes = mix64(hashes ^ part)
    return (hashes % np.uint64(size)).astype(np.int64)
