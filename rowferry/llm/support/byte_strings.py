"""Search and rank fixed-width byte strings as 64-bit integers, which compare much faster."""

import numpy as np

from rowferry.llm.support.arrays import find_run_starts


def count_below(strings: np.ndarray, sorted_strings: np.ndarray) -> np.ndarray:
    """For each string, count the entries of ``sorted_strings`` that are smaller."""
    prefixes = _read_uint64_at(strings, 0)
    sorted_prefixes = _read_uint64_at(sorted_strings, 0)
    counts = np.searchsorted(sorted_prefixes, prefixes)
    if strings.itemsize > 8 and len(sorted_strings):
        tied = np.flatnonzero(sorted_prefixes.take(counts, mode="clip") == prefixes)
        counts[tied] = np.searchsorted(sorted_strings, strings.take(tied))
    return counts


def rank_strings(strings: np.ndarray) -> np.ndarray:
    """Rank each string by the number of smaller strings.

    Strings are first ranked by their leading eight bytes. Ties are then re-ranked by their current
    rank followed by as many further bytes as fit in 64 bits, until the strings differ or end.
    """
    ranks = np.zeros(len(strings), np.int64)
    tied = np.arange(len(strings))
    sort_keys, offset = _read_uint64_at(strings, 0), 8
    bytes_per_pass = (63 - len(strings).bit_length()) // 8
    while True:
        order = np.argsort(sort_keys)
        tied = tied.take(order)
        run_starts = find_run_starts(sort_keys.take(order))
        run_lengths = np.diff(run_starts, append=len(tied))
        prev_ranks = ranks.take(tied.take(run_starts))
        is_group_start = np.diff(prev_ranks, prepend=-1) != 0
        ranks[tied] = np.repeat(
            prev_ranks
            + run_starts
            - np.maximum.accumulate(run_starts * is_group_start),
            run_lengths,
        )
        if offset >= strings.itemsize or len(run_starts) == len(tied):
            return ranks
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        next_bytes = (
            _read_uint64_at(strings.take(tied), offset) >> 64 - 8 * bytes_per_pass
        )
        sort_keys = ranks.take(tied).view(np.uint64) << 8 * bytes_per_pass | next_bytes
        offset = offset + bytes_per_pass


def _read_uint64_at(strings: np.ndarray, offset: int) -> np.ndarray:
    """Read a big-endian uint64 from each string at ``offset``, zero-padding past the end."""
    if strings.itemsize < 8:
        strings = strings.astype("S8")
    start = min(offset, strings.itemsize - 8)
    fields = strings.view(
        np.dtype({"number": (">u8", start), "whole": (strings.dtype, 0)})
    )
    return fields["number"].astype(np.uint64) << 8 * (offset - start)
