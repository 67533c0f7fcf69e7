"""Distributed suffix array construction over blocks of text, using DC3.

Each step of the algorithm (see ``suffix_keys``) is one distributed sample sort. Each block's
distinct keys are range-partitioned by sampled splitters, each range is sorted by one task, and
the ranks are joined back to the blocks. Deduplicating keys before the shuffle prevents skew: even
a string that fills a third of the corpus contributes at most one key per block.

The deepest sort also flags *contested* keys: those that occur in several blocks, or in one block
at positions that are not a multiple of the alignment period apart. A suffix that reaches no such
key can only tie with suffixes in its own block that have an identical tuple. As the recursion
unwinds, the merges therefore exclude it from their shuffles and number those tuples locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, length, lit

from rowferry.llm.suffix_keys import (
    Block,
    CoverTupleKeys,
    KeyedPositions,
    PrefixKeys,
    SortKeys,
    sampled,
)
from rowferry.llm.support.arrays import (
    SPAN_LIST_SCHEMA,
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    concat_ranges,
    find_run_starts,
    merge_spans_by_document,
)
from rowferry.llm.support.shuffles import (
    packet_schema,
    build_packets,
    build_packets_by_document,
)
from rowferry.runtime.balance import get_shuffle_partitions
from rowferry.runtime.scratch import ScratchDir

# ``passages`` holds each passage's offsets in the block and in its document. ``contested`` is
# empty until the deepest sort, which fills it with a bitmap of one bit per byte of text.
BLOCK_SCHEMA = "block long, passages binary, text binary, names array<binary>, ranks binary, contested binary"
PASSAGE_DTYPE = np.dtype(
    [("at", np.int32), ("end", np.int32), ("doc_id", np.int64), ("start", np.int32)]
)

KEYS_PER_RANGE = 2**19

# Up to this depth, prefixes are no wider than the tuples another recursion level would shuffle.
DIRECT_SORT_DEPTH = 10

# These cap the broadcast splitters and the collected sample at 1 GiB of keys in the worst case.
# Beyond 2**37 bytes of text, the ranges grow in size instead of in number.
_MAX_RANGES = 2**18
_SAMPLES_PER_RANGE = 32
_SAMPLED_BLOCK_STEP = 5

_KEYS_PER_PACKET = 16

# Approximate bytes of text per span-merging group. There is at most one span per byte.
_BYTES_PER_SPAN_GROUP = 2**21

# A rank is a range ID followed by an offset, sized for this multiple of the expected range size.
_RANGE_HEADROOM = 32

_RUN_DTYPE = np.dtype([("doc_id", np.int64), ("start", np.int32), ("count", np.int32)])


def get_alignment_period(depth: int) -> int:
    """Return the period at whose multiples copies of a passage have equal keys at every level."""
    return (
        1
        if depth <= DIRECT_SORT_DEPTH
        else 3 * get_alignment_period(CoverTupleKeys.depth_below(depth))
    )


def min_block_bytes(text_bytes: int) -> int:
    """Return the minimum block size (at most 4 MiB) that yields more than a few keys per range."""
    return _KEYS_PER_PACKET * min(text_bytes // KEYS_PER_RANGE, _MAX_RANGES)


def later_occurrences(
    blocks_df: DataFrame, depth: int, scratch: ScratchDir
) -> DataFrame:
    """Find the spans covering every ``depth``-byte substring that also occurs earlier.

    Args:
        blocks_df: ``BLOCK_SCHEMA`` rows pinned in the scratch directory. The sort releases them.

    Returns:
        A DataFrame with ``SPAN_LIST_SCHEMA``.
    """
    sorter = _SuffixSorter(blocks_df, get_alignment_period(depth), scratch)
    return sorter.compare_neighbours(sorter.suffix_keys(0, depth, symbol_bytes=1))


class _SuffixSorter:
    """Runs the DC3 recursion, replacing the pinned blocks after each sort."""

    def __init__(self, blocks_df: DataFrame, period: int, scratch: ScratchDir):
        self._blocks = blocks_df
        self._period = period
        self._scratch = scratch
        sizes = blocks_df.agg(F.sum(length("text")), F.max(length("text"))).first()
        self._text_bytes, self._longest_block = (size or 0 for size in sizes)

    def suffix_keys(self, level: int, depth: int, symbol_bytes: int) -> SortKeys:
        """Run any prerequisite sorts and return keys that order suffixes by ``depth`` symbols."""
        if depth <= DIRECT_SORT_DEPTH:
            return PrefixKeys(level, depth, symbol_bytes)
        name_bytes = 3
        if level:
            triple_keys = PrefixKeys(level, 3, symbol_bytes, sampled_only=True)
            name_bytes = self._rank(triple_keys, level, as_names=True)
        sampled_suffix_keys = self.suffix_keys(
            level + 1, CoverTupleKeys.depth_below(depth), name_bytes
        )
        rank_bytes = self._rank(sampled_suffix_keys, level)
        return CoverTupleKeys(level, depth, symbol_bytes, rank_bytes)

    def compare_neighbours(self, kind: SortKeys) -> DataFrame:
        """Merge all suffixes and return the spans of those with their predecessor's prefix.

        Only a block's earliest suffix per key takes part in the merge. The others would follow it
        in the suffix array, so their spans are computed locally and passed through as metadata.
        """
        splitters = self._splitters(kind).keys
        period = self._period
        num_partitions = get_shuffle_partitions(self._blocks)
        num_span_groups = max(self._text_bytes // _BYTES_PER_SPAN_GROUP, num_partitions)

        def partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                keyed = kind.of(_block(row))
                corpus_order = _CorpusOrder(row)
                keys, codes = _factorize_keys(keyed.keys)
                ordinals = corpus_order.places[keyed.positions]
                earliest = np.full(len(keys), len(corpus_order.places), ordinals.dtype)
                np.minimum.at(earliest, codes, ordinals)

                duplicates = ordinals[ordinals != earliest[codes]]
                run_starts, run_lengths = _find_consecutive_runs(duplicates)
                local_runs = np.rec.fromarrays(
                    [*corpus_order.origins(run_starts), run_lengths], _RUN_DTYPE
                )
                shuffle_mask = _indexes_to_mask(
                    codes[_needs_global_rank(row, keyed, kind.level, period)], len(keys)
                )
                keys, (doc_ids, starts) = keys[shuffle_mask], corpus_order.origins(
                    earliest[shuffle_mask]
                )
                range_ids = kind.count_smaller(keys, splitters.value)
                packets = build_packets(
                    range_ids, keys=keys, doc_ids=doc_ids, starts=starts
                )
                yield _append_metadata_packet(
                    packets, row["block"], own_runs=local_runs
                )

        def find_duplicates(packets: pa.Table) -> pa.Table:
            ranks = kind.ranks(flatten_binary_array(packets["keys"], kind.dtype))
            tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
            ranks = ranks[tied]
            doc_ids = flatten_binary_array(packets["doc_ids"], np.int64)[tied]
            starts = flatten_binary_array(packets["starts"], np.int32)[tied]
            suffix_array = np.lexsort((starts, doc_ids, ranks))
            # Deduplicate so that a document appearing twice in the input does not match itself.
            distinct = find_run_starts(
                ranks[suffix_array], doc_ids[suffix_array], starts[suffix_array]
            )
            suffix_array = suffix_array[distinct]
            sorted_ranks = ranks[suffix_array]
            duplicates = suffix_array[1:][sorted_ranks[1:] == sorted_ranks[:-1]]

            local_runs = flatten_binary_array(packets["own_runs"], _RUN_DTYPE)
            return build_packets_by_document(
                num_span_groups,
                doc_id=np.append(doc_ids[duplicates], local_runs["doc_id"]),
                start=np.append(starts[duplicates], local_runs["start"]),
                count=np.append(
                    np.ones(len(duplicates), np.int32), local_runs["count"]
                ),
            )

        def runs_to_spans(runs: pa.Table) -> pa.Table:
            doc_ids, starts, counts = (
                flatten_binary_array(runs[name], _RUN_DTYPE[name])
                for name in _RUN_DTYPE.names
            )
            return merge_spans_by_document(doc_ids, starts, counts + kind.depth - 1)

        packets_df = self._blocks.mapInArrow(
            partition_keys, packet_schema("keys", "doc_ids", "starts", "own_runs")
        )
        duplicates_df = packets_df.groupBy("address").applyInArrow(
            find_duplicates, packet_schema(*_RUN_DTYPE.names)
        )
        return duplicates_df.groupBy("address").applyInArrow(
            runs_to_spans, SPAN_LIST_SCHEMA
        )

    def _rank(self, kind: SortKeys, level: int, as_names: bool = False) -> int:
        """Sort by the keys, store each position's rank in its block, and return the rank width.

        Each block records its position-to-key and key-to-range mappings in a metadata packet. That
        packet makes the round trip with the keys, so the block does not have to recompute them.

        Args:
            level: The calling level. Deeper levels' strings are no longer needed and are dropped.
            as_names: Store the ranks as the next level's string.
        """
        splitters = self._splitters(kind)
        period = self._period
        # In the deepest sort, the lowest bit of each rank flags whether the key is contested.
        is_deepest = isinstance(kind, PrefixKeys) and not as_names
        max_keys = 2 ** (_RANGE_HEADROOM * splitters.keys_per_range - 1).bit_length()
        ranks_per_range = max_keys << is_deepest
        # Keys that are not shuffled are numbered in a virtual range after the last real one.
        local_range_id = splitters.count + 1
        rank_bytes = math.ceil(
            (local_range_id * ranks_per_range + self._longest_block).bit_length() / 8
        )
        rank_dtype = np.dtype(f"S{rank_bytes}")
        range_id_dtype = np.min_scalar_type(local_range_id)

        def partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                keyed = kind.of(_block(row))
                keys, codes = _factorize_keys(keyed.keys)
                shuffle_mask = _indexes_to_mask(
                    codes[_needs_global_rank(row, keyed, kind.level, period)], len(keys)
                )
                if is_deepest:
                    # Emit misaligned keys twice so they tie, like keys shared by two blocks.
                    offsets = sampled(
                        np.arange(len(row["text"]), dtype=np.int32), kind.level
                    )
                    misaligned = _find_misaligned_keys(
                        codes, offsets[keyed.positions] % period, len(keys)
                    )
                    keys = np.append(keys, keys[misaligned])
                    shuffle_mask = np.append(shuffle_mask, shuffle_mask[misaligned])
                keys, range_ids = keys[shuffle_mask], np.full(
                    len(keys), local_range_id, range_id_dtype
                )
                range_ids[shuffle_mask] = kind.count_smaller(keys, splitters.keys.value)

                # Positions without a key get unused placeholder codes that run-length encode well.
                position_codes = np.arange(keyed.count, dtype=np.int32)
                position_codes[keyed.positions] = codes
                runs = np.column_stack(_find_consecutive_runs(position_codes)).astype(
                    np.int32
                )
                packets = build_packets(range_ids[shuffle_mask], keys=keys)
                packets = _append_metadata_packet(
                    packets, row["block"], addresses=range_ids, runs=runs
                )
                yield packets.append_column(
                    "sender", pa.repeat(row["block"], packets.num_rows)
                )

        def encode_ranks(ranks: np.ndarray) -> np.ndarray:
            return (
                (ranks << 64 - 8 * rank_bytes)
                .astype(">i8")
                .view("S8")
                .astype(rank_dtype)
            )

        def rank_range(packets: pa.Table) -> pa.Table:
            range_id = packets["address"][0].as_py()
            replies = packets.drop_columns("keys")
            if range_id < 0:
                return replies.append_column("ranks", [[b""]])
            keys = flatten_binary_array(packets["keys"], kind.dtype)
            if len(keys) > max_keys:
                raise OverflowError(
                    f"{len(keys)} keys fell between two neighbouring splitters"
                )
            ranks = kind.ranks(keys)
            if is_deepest:
                ranks = 2 * ranks + (np.bincount(ranks) > 1)[ranks]
            ranks += range_id * ranks_per_range
            sizes = pc.binary_length(packets["keys"]).to_numpy() // keys.itemsize
            return replies.append_column(
                "ranks", to_binary_array(encode_ranks(ranks), sizes_to_offsets(sizes))
            )

        def attach_ranks(block: pa.Table, replies: pa.Table) -> pa.Table:
            global_ranks = flatten_binary_array(
                replies.sort_by("address")["ranks"], rank_dtype
            )
            range_ids = flatten_binary_array(replies["addresses"], range_id_dtype)
            local_ranks = encode_ranks(
                local_range_id * ranks_per_range
                + np.arange(len(range_ids) - len(global_ranks))
            )
            key_ranks = np.empty(len(range_ids), rank_dtype)
            key_ranks[np.argsort(range_ids, kind="stable")] = np.append(
                global_ranks, local_ranks
            )
            position_codes = concat_ranges(
                *flatten_binary_array(replies["runs"], np.int32).reshape(-1, 2).T
            )
            position_ranks = key_ranks.take(position_codes, mode="clip")
            if is_deepest:
                bitmap = _build_contested_bitmap(
                    block["passages"][0].as_py(), position_ranks, kind
                )
                block = block.drop_columns("contested").append_column(
                    "contested", [[bitmap]]
                )
            return block.append_column("ranks", [[position_ranks.tobytes()]])

        metadata_schema = "addresses binary, runs binary, sender bigint"
        packets_df = self._blocks.mapInArrow(
            partition_keys, f"{packet_schema('keys')}, {metadata_schema}"
        )
        by_range = packets_df.groupBy("address")
        replies_df = by_range.applyInArrow(
            rank_range, f"{packet_schema('ranks')}, {metadata_schema}"
        )
        pruned_df = self._blocks.withColumn(
            "names", F.slice("names", 1, max(level - 1, 0))
        )
        cogrouped = (
            pruned_df.drop("ranks")
            .groupBy("block")
            .cogroup(replies_df.groupBy("sender"))
        )
        ranked_df = cogrouped.applyInArrow(attach_ranks, BLOCK_SCHEMA)
        if as_names:
            names = array_append("names", col("ranks"))
            ranked_df = ranked_df.withColumns({"names": names, "ranks": lit(b"")})
        previous_df, self._blocks = self._blocks, self._scratch.pin(ranked_df)
        self._scratch.release(previous_df)
        return rank_bytes

    def _splitters(self, kind: SortKeys) -> "_Splitters":
        total_keys = math.ceil(self._text_bytes * kind.share)
        keys_per_range = max(KEYS_PER_RANGE, math.ceil(total_keys / _MAX_RANGES))
        block_step = _SAMPLED_BLOCK_STEP * (keys_per_range // KEYS_PER_RANGE) | 1
        # Keep the step coprime with 3 so that the sample covers every remainder.
        key_step = 3 * (keys_per_range // _SAMPLES_PER_RANGE // block_step // 3) + 1
        period = self._period

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                keyed = kind.of(_block(row), key_step)
                shuffle_keys = keyed.keys[
                    _needs_global_rank(row, keyed, kind.level, period)
                ]
                yield pa.record_batch({"keys": [shuffle_keys.tobytes()]})

        samples_df = self._blocks.filter(f"block % {block_step} = 0").mapInArrow(
            sample_keys, "keys binary"
        )
        keys = flatten_binary_array(samples_df.toArrow()["keys"], kind.dtype)
        splitters = keys[
            np.argsort(kind.ranks(keys))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        ]
        broadcast_keys = samples_df.sparkSession.sparkContext.broadcast(
            splitters[kind.in_order(splitters)]
        )
        return _Splitters(broadcast_keys, len(splitters), keys_per_range)


@dataclass(frozen=True)
class _Splitters:
    keys: Broadcast
    count: int
    keys_per_range: int


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _block(row: dict) -> Block:
    return Block(
        row["text"],
        _remaining_passage_bytes(row["passages"]).tobytes(),
        row["names"],
        row["ranks"],
    )


def _remaining_passage_bytes(packed_passages: bytes) -> np.ndarray:
    """For each byte of a block, return the bytes remaining in its passage, clipped to uint16."""
    passages = np.frombuffer(packed_passages, PASSAGE_DTYPE)
    sizes = np.diff(passages["at"], prepend=0, append=passages["end"][-1])
    remaining = np.repeat(np.insert(passages["end"], 0, 0), sizes)
    remaining -= np.arange(len(remaining), dtype=np.int32)
    return remaining.clip(0, 2**16 - 1, out=remaining).astype(np.uint16)


def _indexes_to_mask(indexes: np.ndarray, count: int) -> np.ndarray:
    mask = np.zeros(count, bool)
    mask[indexes] = True
    return mask


def _find_misaligned_keys(
    codes: np.ndarray, phases: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask over ``count`` keys of those that occur at several phases of the period."""
    reference_phases = np.empty(count, phases.dtype)
    reference_phases[codes] = phases
    return _indexes_to_mask(codes[reference_phases[codes] != phases], count)


def _build_contested_bitmap(
    packed_passages: bytes, ranks: np.ndarray, kind: PrefixKeys
) -> bytes:
    """Build a bitmap of the block offsets at which a contested key of the deepest sort starts."""
    remaining = _remaining_passage_bytes(packed_passages)
    low_bytes = ranks.view(np.uint8)[ranks.itemsize - 1 :: ranks.itemsize]
    starts = sampled(np.arange(len(remaining), dtype=np.int32), kind.level)[
        low_bytes & 1 == 1
    ]
    has_key = remaining >= kind.depth * 3**kind.level
    return np.packbits(_indexes_to_mask(starts, len(remaining)) & has_key).tobytes()


def _needs_global_rank(
    row: dict, keyed: KeyedPositions, level: int, period: int
) -> np.ndarray:
    """Return a mask of the block's keyed positions that must be ranked against other blocks.

    Two equal suffixes of the text reach equal deepest-level keys within one period. Suffixes that
    reach a contested key are shuffled, as are the deeper positions whose ranks they depend on.
    """
    if not row["contested"]:
        return np.ones(len(keyed.positions), bool)
    contested = np.unpackbits(
        np.frombuffer(row["contested"], np.uint8), count=len(row["text"])
    )
    lookback = 3**level - 1
    near_contested = np.pad(contested.view(bool), (lookback, period - 1))
    window_size = 1
    while window_size < lookback + period:
        step = min(window_size, lookback + period - window_size)
        near_contested = near_contested[:-step] | near_contested[step:]
        window_size = window_size + step
    return sampled(near_contested, level)[keyed.positions]


class _CorpusOrder:
    """Maps a block's positions to ordinals (``places``) with its passages in corpus order."""

    def __init__(self, row: dict):
        passages = np.frombuffer(row["passages"], PASSAGE_DTYPE)
        order = np.lexsort((passages["start"], passages["doc_id"]))
        sizes = np.diff(passages["at"], append=len(row["text"]))[order]
        self._passages = passages[order]
        self._firsts = sizes_to_offsets(sizes)[:-1]
        shifts = np.empty(len(order), np.int32)
        shifts[order] = self._firsts - self._passages["at"]
        self.places = np.arange(len(row["text"]), dtype=np.int32)
        self.places += np.repeat(shifts, np.diff(passages["end"], prepend=0))

    def origins(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ID and document offset of each ordinal in ``places``."""
        passage_indexes = np.searchsorted(self._firsts, places, side="right") - 1
        shifts = self._passages["start"] - self._firsts
        return self._passages["doc_id"][passage_indexes], (
            places + shifts[passage_indexes]
        ).astype(np.int32)


def _find_consecutive_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and the length of each run of consecutive integers."""
    run_starts = find_run_starts(values - np.arange(len(values), dtype=values.dtype))
    return values[run_starts], np.diff(run_starts, append=len(values))


def _append_metadata_packet(
    packets: pa.RecordBatch, block: int, **metadata: np.ndarray
) -> pa.RecordBatch:
    """Append a packet with metadata instead of keys, at a negative address unique to the block."""
    columns = {"address": np.append(packets["address"].to_numpy(), -1 - block)}
    for name in packets.schema.names[1:]:
        columns[name] = pa.concat_arrays([packets[name], pa.array([b""])])
    for name, payload in metadata.items():
        columns[name] = pa.array([b""] * packets.num_rows + [payload.tobytes()])
    return pa.record_batch(columns)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance, and each key's index into them."""
    buffers = [None, pa.py_buffer(keys.view(np.uint8))]
    encoded = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), buffers
    ).dictionary_encode()
    data = encoded.dictionary.buffers()[1] or b""
    return (
        np.frombuffer(data, keys.dtype, len(encoded.dictionary)),
        encoded.indices.to_numpy(),
    )
