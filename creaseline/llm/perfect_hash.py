"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from creaseline.llm.words import mix64

KEYS_PER_BUCKET = 2
SEARCH_BATCH_SIZE = 64


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1. Unknown keys also map to a slot, so callers must compare keys.

    Keys are hashed into small buckets. From largest to smallest, each bucket gets the first displacement that maps all
    its keys to free slots. Single-key buckets store a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        self.size = len(keys)
        self._displacements = np.zeros(self.size // KEYS_PER_BUCKET + 1, np.int32)

        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(self._displacements))
        bucket_hashes = np.split(hashes[np.argsort(buckets)], np.cumsum(sizes))
        is_free = np.ones(self.size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self._displacements[bucket], slots = self._first_fit(
                bucket_hashes[bucket], is_free
            )
            is_free[slots] = False
        self._displacements[sizes == 1] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        hashes = _hash_keys(keys)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.intp)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (mix64(hashes + displacements.astype(np.uint64)) % self.size).astype(
            np.intp
        )

    def _first_fit(
        self, hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        for batch_start in count(step=SEARCH_BATCH_SIZE):
            candidate_slots = self._displaced(
                hashes, np.arange(batch_start, batch_start + SEARCH_BATCH_SIZE)[:, None]
            )
            for offset in np.flatnonzero(is_free[candidate_slots].all(axis=1)):
                if len(set(candidate_slots[offset].tolist())) == len(hashes):
                    return batch_start + offset, candidate_slots[offset]
