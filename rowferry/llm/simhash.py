"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from itertools import combinations

import numpy as np

from rowferry.llm.support.arrays import sizes_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_BITS = 16


class SlidingSimHash:
    """Computes SimHash fingerprints for sliding windows over a sequence of 64-bit feature hashes.

    A fingerprint bit is set if it is set in a majority of the window's features. Bit counts are
    stored as prefix sums, so the cost per window is independent of its width.
    """

    def __init__(self, features: np.ndarray, max_width: int):
        # Several counters are packed into each 64-bit sum. Overflow between them cancels out when
        # two sums are subtracted, as long as a single window's count fits in one counter.
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(features.view(np.uint8)).astype(self._counter, copy=False)
        packed = bits.view(np.uint64).reshape(len(features), 8 * self._counter.itemsize)
        self._sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def fingerprints(self, width: int) -> np.ndarray:
        """Return one fingerprint for each window of ``width`` consecutive features."""
        counts = (self._sums[width:] - self._sums[:-width]).view(self._counter)
        return np.packbits(counts > width // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over 64-bit fingerprints.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each block's table indexes a fingerprint under every key within that distance
    of its block value, so four lookups are guaranteed to find it. The lookups also retrieve most
    fingerprints just outside the radius; those within ``max_distance`` are returned as well.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, max_distance: int = 0):
        self._fingerprints = fingerprints
        self._reach = max(radius, max_distance)
        flip_masks = np.array(
            [
                sum(1 << bit for bit in bits)
                for count in range(radius // _NUM_BLOCKS + 1)
                for bits in combinations(range(_BLOCK_BITS), count)
            ],
            np.uint16,
        )
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=2**_BLOCK_BITS)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of each match. Pairs may be duplicated."""
        matches = []
        for block, (occupied, offsets, entries) in zip(
            _blocks(queries), self._tables, strict=True
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block.take(hits).astype(np.intp)
            starts = offsets.take(keys)
            sizes = offsets.take(keys + 1) - starts
            query_idx = np.repeat(hits, sizes)
            fingerprint_idx = entries.take(concat_ranges(starts, sizes))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(fingerprint_idx)
            )
            in_range = np.flatnonzero(distances <= self._reach)
            matches.append((query_idx[in_range], fingerprint_idx[in_range]))
        query_idx, fingerprint_idx = zip(*matches, strict=True)
        return np.concatenate(query_idx), np.concatenate(fingerprint_idx)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T)
