"""A blocked Bloom filter built and probed using only DataFrame functions.

Each key hashes to one block of 2**15 cells (the size of Spark's bitmaps) and to three cells in it.
The filter is a table with one bitmap per block. It has no false negatives, so it can be folded to
any size: capping it at ``max_bytes`` only adds false positives, which cost extra shuffle but do
not change results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    conv,
    explode_outer,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from rowferry.runtime.joins import will_be_broadcast
from rowferry.runtime.scratch import ScratchDir

MAX_FILTER_BYTES = 128 * 2**20

_CELL_BITS = 15
_CELLS_PER_BLOCK = 2**_CELL_BITS
_NUM_PROBES = 3
_CELLS_PER_KEY = 16

# The counting filter is sparse (only non-zero counters exist), so extra width costs nothing.
_COUNTERS_PER_KEY = 512


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as one ``_block``, ``_bitmap`` row per non-empty block.

    The total number of ``blocks`` is a power of two.
    """

    bitmaps: DataFrame
    blocks: int

    @classmethod
    def of_keys(
        cls,
        df: DataFrame,
        key: str,
        scratch: ScratchDir,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a filter containing every value of the key column."""
        num_blocks = _compute_block_count(df.count() * _CELLS_PER_KEY, max_bytes)
        return cls._packed(_hash_to_cells(df, key, num_blocks), num_blocks, scratch)

    @classmethod
    def of_repeats(
        cls,
        df: DataFrame,
        key: str,
        scratch: ScratchDir,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a filter containing every key value that appears in two or more rows.

        Inserts all rows into a counting Bloom filter and keeps the cells hit at least twice.
        """
        row_count = df.count()
        cells_df = _hash_to_cells(
            df, key, _compute_block_count(row_count * _COUNTERS_PER_KEY)
        )
        repeated_df = cells_df.groupBy("_block", "_cell").count().filter("count > 1")
        return cls._packed(
            repeated_df,
            _compute_block_count(row_count // 2 * _CELLS_PER_KEY, max_bytes),
            scratch,
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        hashed_df = df.withColumn("_block", _block(key, self.blocks))
        probed_df = hashed_df.join(broadcast(self.bitmaps), "_block", "left")
        is_hit = coalesce(forall(_cells(key), _is_bit_set), lit(False))
        hits_df = probed_df.filter(is_hit)
        misses_df = probed_df.filter(~is_hit)
        return hits_df.drop("_block", "_bitmap"), misses_df.drop("_block", "_bitmap")

    @classmethod
    def _packed(
        cls, cells_df: DataFrame, num_blocks: int, scratch: ScratchDir
    ) -> BloomFilter:
        # Repartition before aggregating, or every task would build a bitmap for every block.
        folded_df = cells_df.select(pmod("_block", num_blocks).alias("_block"), "_cell")
        by_block = folded_df.repartition("_block").groupBy("_block")
        bitmaps_df = by_block.agg(bitmap_construct_agg("_cell").alias("_bitmap"))
        return cls(scratch.pin(bitmaps_df), num_blocks)


def join_sparse(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    scratch: ScratchDir,
    *,
    order: Sequence[str] = (),
) -> DataFrame:
    """Join wide rows to a materialised lookup that matches few of them.

    Unless the lookup will be broadcast, a Bloom filter limits the shuffle to possible matches.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        order: Columns to sort the shuffled rows by, so their order is stable across task retries.
    """
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    hits_df, misses_df = BloomFilter.of_keys(lookup_df, key, scratch).split(df, key)
    joined_df = hits_df.join(lookup_df, key, how)
    if order:
        joined_df = joined_df.sortWithinPartitions(*order)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(misses_df, allowMissingColumns=True)


def _compute_block_count(num_cells: int, max_bytes: int = 2**60) -> int:
    required_log2 = (max(num_cells - 1, 0) // _CELLS_PER_BLOCK).bit_length()
    max_log2 = max(8 * max_bytes // _CELLS_PER_BLOCK, 1).bit_length() - 1
    return 2 ** min(required_log2, max_log2)


def _block(key: str, num_blocks: int) -> Column:
    return xxhash64(key).bitwiseAND(num_blocks - 1)


def _cells(key: str) -> Column:
    key_hash = xxhash64(lit("cells"), key)
    probe_hashes = (
        shiftrightunsigned(key_hash, _CELL_BITS * probe) for probe in range(_NUM_PROBES)
    )
    return array(
        *(probe_hash.bitwiseAND(_CELLS_PER_BLOCK - 1) for probe_hash in probe_hashes)
    )


def _hash_to_cells(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    hashed_df = df.select(
        _block(key, num_blocks).alias("_block"), _cells(key).alias("_cells")
    )
    return hashed_df.select("_block", explode_outer("_cells").alias("_cell"))


def _is_bit_set(cell: Column) -> Column:
    byte = substring("_bitmap", (shiftright(cell, 3) + 1).cast("int"), 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int")) == 1
