"""Bloom filter cascade for exact membership tests over a known universe of keys.

The first level encodes the member keys. The second encodes the first level's false positives from
the universe, the third encodes the member keys that are false positives of the second, and so on
until a level has no false positives (Larisch et al., 2017). A key is a member if it passes an odd
number of levels.

A key is a 128-bit hash stored in the columns ``high`` and ``low``. Each level is sized to produce
fewer false positives than the number of keys it encodes, so the cascade grows linearly with the
member count and only logarithmically with the universe. It uses less than ``MAX_BYTES_PER_KEY``
per member key.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_or

from rowferry.llm.support.arrays import mix64
from rowferry.runtime.scratch import ScratchDir

MAX_BYTES_PER_KEY = 16

# (depth, number of probes, bit array as 64-bit words). The depth seeds the level's hashes.
CascadeLevel = tuple[int, int, np.ndarray]

# Probes added beyond the point where a level has as many false positives as encoded keys.
# Each extra probe halves the false positive rate.
_EXTRA_PROBES = 4


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> list[CascadeLevel]:
    """Build the cascade levels that separate the member keys from the rest of the universe.

    The universe is scanned once, and only the keys that pass the first level are shuffled.

    Args:
        universe_size: Upper bound on the number of distinct keys in the universe.
    """
    levels: list[CascadeLevel] = []
    with ScratchDir.temporary(members.sparkSession) as scratch:
        encoded, tested, tested_count = (
            scratch.pin(members.distinct()),
            universe,
            universe_size,
        )
        while key_count := encoded.count():
            levels.append(
                _build_level(encoded, key_count, tested_count, depth=len(levels))
            )
            positives = _filter_by_level(tested, levels[-1]).distinct()
            false_positives = scratch.pin(
                positives.join(encoded, ["high", "low"], "left_anti")
            )
            encoded, tested, tested_count = false_positives, encoded, key_count
    return levels


def check_membership(
    spark: SparkSession, levels: list[CascadeLevel], keys: Column
) -> Column:
    """Return a membership flag for each key in an array of ``(high, low)`` keys from the universe."""
    broadcast_levels = spark.sparkContext.broadcast(levels)

    @arrow_udf("array<boolean>")
    def probe_cascade(arrays: pa.Array) -> pa.Array:
        high, low = arrays.flatten().flatten()
        is_member = np.zeros(len(high), bool)
        remaining = np.arange(len(high))
        for level in broadcast_levels.value:
            remaining = remaining[
                _probe_level(level, high.take(remaining), low.take(remaining))
            ]
            is_member[remaining] ^= True
        return pa.ListArray.from_arrays(
            arrays.offsets.to_numpy() - arrays.offsets[0].as_py(), is_member
        )

    return probe_cascade(keys)


def _build_level(
    keys: DataFrame, key_count: int, tested_count: int, depth: int
) -> CascadeLevel:
    num_probes = math.ceil(math.log2(max(tested_count / key_count, 1))) + _EXTRA_PROBES
    num_words = math.ceil(key_count * num_probes / math.log(2) / 64)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hash_for_level(batch["high"], batch["low"], depth)
            for probe in range(num_probes):
                word_index, bit_mask = _cell(hashes, probe, num_words)
                yield pa.record_batch(
                    {"word": word_index, "bits": bit_mask.view(np.int64)}
                )

    bit_masks = keys.mapInArrow(compute_bit_masks, "word bigint, bits bigint")
    nonzero_words = (
        bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return depth, num_probes, words


def _filter_by_level(keys: DataFrame, level: CascadeLevel) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                _probe_level(broadcast_level.value, batch["high"], batch["low"])
            )

    return keys.select("high", "low").mapInArrow(
        filter_batches, "high bigint, low bigint"
    )


def _probe_level(level: CascadeLevel, high: pa.Array, low: pa.Array) -> np.ndarray:
    """Return the indices of the keys whose bits are all set in this level."""
    depth, num_probes, words = level
    hashes = _hash_for_level(high, low, depth)
    remaining = np.arange(len(hashes))
    for probe in range(num_probes):
        word_index, bit_mask = _cell(hashes[remaining], probe, len(words))
        remaining = remaining[words[word_index] & bit_mask != 0]
    return remaining


def _hash_for_level(high: pa.Array, low: pa.Array, depth: int) -> np.ndarray:
    return mix64(high.to_numpy().view(np.uint64) + depth) ^ low.to_numpy().view(
        np.uint64
    )


def _cell(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix64(hashes + probe)
    return ((mixed >> 6) % num_words).astype(np.int64), np.uint64(1) << (mixed & 63)
