"""Prefilter that finds the hashed shingles or substrings that occur more than once in a corpus.

Most shingles and substrings are unique and cannot be part of any match. Dropping them early
leaves only a fraction of the corpus for exact matching.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.llm.support.arrays import split_batches, flatten_binary_array
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.shuffles import (
    DESTINATION_COLUMN,
    Records,
    packet_schema,
    build_packets_by_document,
    route_packets,
)
from rowferry.runtime.scratch import ScratchDir

KEYS_PER_FRAGMENT = 2**20

_BYTES_PER_BATCH = 4 * 2**20
_KNOWN_DUPLICATE = 0

Occurrences = tuple[np.ndarray, dict[str, np.ndarray]]


def exclude_duplicates(
    texts: DataFrame, duplicates: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Anti-join ``texts`` with the materialized ``duplicates`` table on ``doc_id``.

    The result has the deterministic row order that ``find_repeated_occurrences`` requires.
    """
    duplicate_ids = duplicates.select("doc_id")
    return join_sparse(
        texts, duplicate_ids, "doc_id", "left_anti", scratch, order=("doc_id", "text")
    )


def find_repeated_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    schema: pa.Schema,
    expected: int,
) -> DataFrame:
    """Return every occurrence of a repeated key, with a false positive rate of about 1 in 4,000.

    The key space is range-partitioned into fragments that each fit in one task, and only the low
    32 bits of a key are shuffled. Each batch sends a key to its fragment at most twice. Further
    occurrences are marked as known duplicates and spread evenly over all fragments, so hot keys
    do not cause skew.

    Args:
        texts: Materialized or sorted rows. Row order determines where known duplicates are sent,
            so a task that is retried after an executor loss must see the same order.
        extract_occurrences: Maps a batch of ``texts`` to a uniformly distributed 64-bit key and
            the ``schema`` fields for each occurrence.
        expected: Estimated total number of occurrences.
    """

    def filter_repeats(fragment: pa.Table) -> pa.Table:
        return pa.table(_find_fragment_repeats(fragment, schema))

    by_fragment = _group_by_fragment(
        texts, extract_occurrences, schema, _fragment_count(expected)
    )
    return by_fragment.applyInArrow(filter_repeats, from_arrow_schema(schema))


def group_repeats_by_document(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    schema: pa.Schema,
    expected: int,
) -> GroupedData:
    """Like ``find_repeated_occurrences``, but return packets grouped by a hash of ``doc_id``."""
    num_fragments = _fragment_count(expected)

    def pack_repeats(fragment: pa.Table) -> pa.Table:
        return build_packets_by_document(
            num_fragments, **_find_fragment_repeats(fragment, schema)
        )

    by_fragment = _group_by_fragment(texts, extract_occurrences, schema, num_fragments)
    return by_fragment.applyInArrow(pack_repeats, packet_schema(*schema.names)).groupBy(
        "address"
    )


def _fragment_count(expected: int) -> int:
    return max(math.ceil(expected / KEYS_PER_FRAGMENT), 64)


def _group_by_fragment(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    schema: pa.Schema,
    num_fragments: int,
) -> GroupedData:
    dtypes = {field.name: field.type.to_pandas_dtype() for field in schema}

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            keys, values = extract_occurrences(batch)
            addresses = ((keys >> 32) * num_fragments >> 32).astype(np.int64)
            low_bits = keys.astype(np.uint32)
            repeat_indices = np.flatnonzero(pd.Series(keys).duplicated())
            excess_indices = repeat_indices[
                pd.Series(keys[repeat_indices]).duplicated()
            ]
            addresses[excess_indices] = (
                addresses[excess_indices] + np.arange(len(excess_indices))
            ) % num_fragments
            low_bits[excess_indices] = _KNOWN_DUPLICATE
            yield {DESTINATION_COLUMN: addresses, "_key": low_bits, **values}

    return route_packets(
        texts, emit_records, {"_key": np.uint32, **dtypes}, num_fragments
    ).groupBy("address")


def _find_fragment_repeats(
    fragment: pa.Table, schema: pa.Schema
) -> dict[str, np.ndarray]:
    keys = flatten_binary_array(fragment["_key"], np.uint32)
    is_repeat = pd.Series(keys).duplicated(keep=False).to_numpy() | (
        keys == _KNOWN_DUPLICATE
    )
    repeat_indices = np.flatnonzero(is_repeat)
    return {
        field.name: flatten_binary_array(
            fragment[field.name], field.type.to_pandas_dtype()
        ).take(repeat_indices)
        for field in schema
    }
