"""Sort keys for the DC3 difference-cover algorithm (Kärkkäinen and Sanders, 2003).

Level 0 is the text. The next level's string has one symbol per *sampled* position (index 1 or 2
mod 3): the lexicographic name of the triple starting there. Sorting its suffixes ranks the sampled
suffixes of the parent level. Any two suffixes of the parent level reach sampled positions after a
common shift of at most two symbols, so a few symbols and one rank determine their order.

Suffixes are ordered by exactly their first ``depth`` symbols, and those with fewer symbols
remaining in their passage are excluded. Symbols, names and ranks are fixed-width big-endian
integers, so keys can be compared as raw bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowferry.llm.support.byte_strings import count_below, rank_strings

# Indexed by two suffixes' remainders mod 3: the shift that moves both to sampled positions.
_COVER_SHIFTS = ((1, 1, 2), (1, 0, 0), (2, 0, 0))


@dataclass(frozen=True)
class Block:
    """Concatenated text passages and their intermediate sort state.

    Attributes:
        room: For each byte, the number of bytes remaining in its passage, as uint16.
        names: The symbols of levels 2 and deeper. Level 1 uses the raw byte triples as names.
        ranks: The result of the most recent sort, one value per position.
    """

    text: bytes
    room: bytes
    names: list[bytes]
    ranks: bytes

    def string(self, level: int) -> _SymbolString:
        string = _SymbolString(self.text, 1, np.frombuffer(self.room, np.uint16))
        for parent_level in range(level):
            remaining = sampled(string.room) // 3
            symbols = (
                self.names[parent_level - 1]
                if parent_level
                else string.sampled_triples()
            )
            string = _SymbolString(symbols, len(symbols) // len(remaining), remaining)
        return string


@dataclass(frozen=True)
class _SymbolString:
    symbols: bytes
    width: int
    room: np.ndarray

    def runs(self, count: int) -> np.ndarray:
        """Return a sliding-window view of the ``count`` symbols starting at each position."""
        size = count * self.width
        padded = self.symbols + bytes(size)
        return np.ndarray(len(self.room), f"S{size}", padded, strides=self.width)

    def sampled_triples(self) -> bytes:
        """Return the triple starting at each sampled position, grouped by remainder."""
        padded = self.symbols + bytes(3 * self.width)
        size = len(self.room)
        bounds = ((start, start + 3 * len(range(start, size, 3))) for start in (1, 2))
        return b"".join(
            padded[start * self.width : end * self.width] for start, end in bounds
        )


@dataclass(frozen=True)
class KeyedPositions:
    """The ``positions`` included in a sort and their ``keys``, out of ``count`` total positions."""

    keys: np.ndarray
    positions: np.ndarray
    count: int


@dataclass(frozen=True)
class PrefixKeys:
    """Sort keys made of the first ``depth`` symbols, at all positions or only the sampled ones."""

    level: int
    depth: int
    symbol_bytes: int
    sampled_only: bool = False

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"S{self.depth * self.symbol_bytes}")

    @property
    def share(self) -> float:
        """Upper bound on the number of keys per byte of text."""
        return (2 / 3) ** (self.level + self.sampled_only)

    def of(self, block: Block, step: int = 1) -> KeyedPositions:
        string = block.string(self.level)
        remaining = string.room
        keys = string.runs(self.depth)
        if self.sampled_only:
            remaining = sampled(remaining)
            keys = sampled(keys)
        positions = np.flatnonzero(remaining >= self.depth)[::step]
        return KeyedPositions(keys[positions], positions, len(remaining))

    def count_smaller(self, keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """For each key, count the smaller ``sorted_keys``, which must be sorted by ``in_order``."""
        return count_below(keys, sorted_keys)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank each key by the number of smaller keys. Ranks tie exactly when prefixes do."""
        return rank_strings(keys)

    def in_order(self, keys: np.ndarray) -> np.ndarray:
        """Return the permutation that sorts keys for ``count_smaller``."""
        return np.argsort(keys)


@dataclass(frozen=True)
class CoverTupleKeys:
    """Sort keys for merging all suffixes of a level, once its sampled suffixes are ranked.

    Each tuple holds the position's remainder, its first two symbols, the ranks at the two sampled
    positions among its first three, and the trailing symbols up to ``depth`` a rank may not cover.
    """

    level: int
    depth: int
    symbol_bytes: int
    rank_bytes: int

    @staticmethod
    def depth_below(depth: int) -> int:
        """Return the maximum number of triples that fit in ``depth`` symbols after any shift."""
        return (depth - 2) // 3

    @property
    def dtype(self) -> np.dtype:
        tail_length = self.depth - 3 * self.depth_below(self.depth)
        return np.dtype(
            f"S{1 + (2 + tail_length) * self.symbol_bytes + 2 * self.rank_bytes}"
        )

    @property
    def share(self) -> float:
        """Upper bound on the number of keys per byte of text."""
        return (2 / 3) ** self.level

    def of(self, block: Block, step: int = 1) -> KeyedPositions:
        string = block.string(self.level)
        size = len(string.room)
        ranked_depth = 3 * self.depth_below(self.depth)
        positions = np.flatnonzero(string.room >= self.depth)[::step]
        triple_indexes = positions // 3
        remainders = (positions - 3 * triple_indexes).astype(np.uint8)

        # Interleave the ranks into text order so the two that each position needs are adjacent.
        ranks = np.frombuffer(block.ranks, f"S{self.rank_bytes}")
        num_mod1 = (size + 1) // 3
        interleaved = np.empty_like(ranks)
        interleaved[0::2], interleaved[1::2] = ranks[:num_mod1], ranks[num_mod1:]
        rank_pairs = _SymbolString(interleaved.tobytes(), self.rank_bytes, ranks).runs(
            2
        )

        keys = _concat_row_bytes(
            remainders,
            string.runs(2)[positions],
            rank_pairs[2 * triple_indexes + (remainders >> 1)],
            string.runs(self.depth - ranked_depth)[ranked_depth:][positions],
        )
        return KeyedPositions(keys, positions, size)

    def count_smaller(self, keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """For each key, count the smaller ``sorted_keys``, which must be sorted by ``in_order``.

        Binary-searches the sorted group of each remainder and sums the counts.
        """
        sorted_groups = [
            sorted_keys[indexes] for indexes in _group_by_remainder(sorted_keys)
        ]
        counts = np.zeros(len(keys), np.int64)
        for remainder, indexes in enumerate(_group_by_remainder(keys)):
            tuples = keys.take(indexes)
            shifted = {
                shift: self._shifted(tuples, remainder, shift)
                for shift in set(_COVER_SHIFTS[remainder])
            }
            counts[indexes] = sum(
                count_below(
                    shifted[shift], self._shifted(sorted_groups[other], other, shift)
                )
                for other, shift in enumerate(_COVER_SHIFTS[remainder])
            )
        return counts

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank each tuple by the number of smaller tuples, merging the three remainder groups.

        The groups are ranked pairwise. Summing a tuple's two pairwise ranks double-counts the
        smaller tuples in its own group, so those are subtracted once.
        """
        groups = _group_by_remainder(keys)
        tuples = [keys.take(indexes) for indexes in groups]
        ranks = np.zeros(len(keys), np.int64)
        for left, right in ((0, 1), (1, 2), (2, 0)):
            pair_keys = [
                self._shifted(tuples[side], side, _COVER_SHIFTS[left][right])
                for side in (left, right)
            ]
            pair_ranks = rank_strings(np.concatenate(pair_keys))
            left_ranks, right_ranks = np.split(pair_ranks, [len(groups[left])])
            rank_counts = np.bincount(left_ranks)
            ranks[groups[left]] += left_ranks - (
                np.cumsum(rank_counts) - rank_counts
            ).take(left_ranks)
            ranks[groups[right]] += right_ranks
        return ranks

    def in_order(self, keys: np.ndarray) -> np.ndarray:
        """Return the permutation that groups tuples by remainder and sorts within each group."""
        return np.concatenate(
            [
                indexes[
                    np.argsort(
                        self._shifted(
                            keys[indexes],
                            remainder,
                            _COVER_SHIFTS[remainder][remainder],
                        )
                    )
                ]
                for remainder, indexes in enumerate(_group_by_remainder(keys))
            ]
        )

    def _shifted(self, tuples: np.ndarray, remainder: int, shift: int) -> np.ndarray:
        """Build comparison keys: ``shift`` symbols, the rank there, and the uncovered tail."""
        prefix_bytes = shift * self.symbol_bytes
        ranks_start = 1 + 2 * self.symbol_bytes
        rank_offset = ranks_start + self.rank_bytes * (
            shift != min(_COVER_SHIFTS[remainder])
        )
        tail_offset = ranks_start + 2 * self.rank_bytes + prefix_bytes
        spans = [
            (1, prefix_bytes),
            (rank_offset, self.rank_bytes),
            (tail_offset, tuples.itemsize - tail_offset),
        ]
        layout = {
            f"at_{offset}": (f"S{size}", offset) for offset, size in spans if size
        }
        fields = tuples.view(np.dtype({**layout, "whole": (tuples.dtype, 0)}))
        return _concat_row_bytes(*(fields[name] for name in layout))


SortKeys = PrefixKeys | CoverTupleKeys


def sampled(values: np.ndarray, levels: int = 1) -> np.ndarray:
    """Select the values at the sampled positions, recursing ``levels`` levels deep."""
    for _ in range(levels):
        values = np.concatenate((values[1::3], values[2::3]))
    return values


def _group_by_remainder(tuples: np.ndarray) -> list[np.ndarray]:
    remainders = tuples.view(np.uint8)[:: tuples.itemsize]
    return [np.flatnonzero(remainders == remainder) for remainder in range(3)]


def _concat_row_bytes(*columns: np.ndarray) -> np.ndarray:
    """Concatenate each row's values into a single fixed-width byte string."""
    records = np.rec.fromarrays(columns)
    return np.asarray(records).view(f"S{records.itemsize}")
