"""A minimal perfect hash table for byte strings, with vectorized lookups."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeroom.llm.batches import sizes_to_offsets
from homeroom.llm.words import hash_strings, mix_hashes

TRIAL_BATCH_SIZE = 64


class PerfectHash:
    """Maps ``n`` distinct keys to exactly ``n`` slots, so a lookup takes a single probe.

    Keys are hashed into buckets. In descending order of size, each bucket gets the first
    displacement that maps its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, "Hash,
    displace, and compress", 2009). Single-key buckets store a remaining slot directly, encoded as a
    negative displacement.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if len(set(hashes.tolist())) < max(len(keys), 1):
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        self._keys = keys
        self._size = np.uint64(len(keys))
        self._displacements = np.zeros(len(keys), np.int64)

        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(keys))
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = sizes_to_offsets(sizes)
        is_free = np.ones(len(keys), dtype=bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            self._displacements[bucket], assigned_slots = self._first_fit(
                bucket_hashes, is_free
            )
            is_free[assigned_slots] = False
        self._displacements[sizes == 1] = ~np.flatnonzero(is_free)
        self._positions = np.argsort(self.slots(hashes))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each hash. Hashes of unknown keys also map to an occupied slot."""
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def find(self, queries: pa.Array) -> np.ndarray:
        """Return each query's index in the key array, or -1 if it is not found."""
        positions = self._positions[self.slots(hash_strings(queries))]
        is_key = pc.equal(self._keys.take(positions), queries).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, positions, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._buckets(mix_hashes(hashes + displacements.astype(np.uint64)))

    def _first_fit(
        self, hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        for batch_start in count(0, TRIAL_BATCH_SIZE):
            trials = np.arange(batch_start, batch_start + TRIAL_BATCH_SIZE)
            slots = np.sort(self._displaced(hashes, trials[:, None]))
            fits = is_free[slots].all(axis=1) & np.diff(slots).all(axis=1)
            if fits.any():
                return trials[fits.argmax()], slots[fits.argmax()]
