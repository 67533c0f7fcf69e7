"""Shuffle helpers for jobs that emit one record per word or byte of the corpus.

The overhead of a Spark row far exceeds the size of such a record. Each task therefore packs the
records that share a destination address into a single row, called a *packet*, and the receiver
collects them with ``groupBy("address")``.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rowferry.llm.support.arrays import (
    to_binary_array,
    split_batches,
    flatten_binary_array,
    mix64,
    find_run_starts,
)
from rowferry.runtime.balance import get_shuffle_partitions
from rowferry.runtime.scratch import ScratchDir

DESTINATION_COLUMN = "destination"
FAN_OUT_BITS = 13

# Equal-length arrays keyed by field name. ``DESTINATION_COLUMN`` holds each record's address.
Records = Mapping[str, np.ndarray]
RecordSource = Callable[[Iterator[pa.RecordBatch]], Iterator[Records]]
FieldTypes = Mapping[str, np.typing.DTypeLike]

_ADDRESS_BYTES_PER_BATCH = 2**21
_RELAYS_PER_TASK = 4

_WORKSPACE_SETTINGS = {
    # Delete shuffle files as soon as a step finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default batch sizes assume small rows. With whole documents, batches would use hundreds
    # of megabytes of off-heap memory in the JVM and in every Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def packet_schema(*fields: str) -> str:
    """Return the DDL schema that ``build_packets`` produces for the given fields."""
    return ", ".join(["address bigint", *(f"{field} binary" for field in fields)])


def build_packets(addresses: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per address, preserving their order.

    Use ``arrays.flatten_binary_array`` to unpack a field.
    """
    # Downcast to the smallest dtype so that NumPy can use radix sort.
    sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    run_starts = find_run_starts(sort_keys[order])
    offsets = np.append(run_starts, len(order))
    packed = {
        name: to_binary_array(values.take(order), offsets)
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"address": sort_keys[order[run_starts]].astype(np.int64), **packed}
    )


def build_packets_by_document(addresses: int, **fields: np.ndarray) -> pa.Table:
    """Hash-partition records by ``doc_id`` into at most ``addresses`` packets."""
    return pa.table(
        build_packets(mix64(fields["doc_id"].view(np.uint64)) % addresses, **fields)
    )


def route_packets(
    rows: DataFrame, records_of: RecordSource, types: FieldTypes, addresses: int
) -> DataFrame:
    """Extract records from ``rows`` and pack them, keeping packets large for any address count.

    Splitting a batch across millions of addresses would produce one packet per record. Above
    ``2**FAN_OUT_BITS`` addresses, the shuffle therefore runs in multiple stages: records are sent
    to a relay chosen by the high bits of their address, which streams them into new packets keyed
    by the next bits. A relay may be split across several tasks.
    """
    relay_types = {**types, DESTINATION_COLUMN: np.min_scalar_type(addresses - 1)}
    num_salts = math.ceil(
        _RELAYS_PER_TASK * get_shuffle_partitions(rows) / 2**FAN_OUT_BITS
    )
    for shift in range((addresses - 1).bit_length() - FAN_OUT_BITS, 0, -FAN_OUT_BITS):
        packets = rows.mapInArrow(
            partial(_pack_records, records_of, relay_types, shift),
            packet_schema(*relay_types),
        )
        by_relay = packets.repartition("address", spark_partition_id() % num_salts)
        rows = by_relay.sortWithinPartitions("address")
        records_of = partial(_unpack_records, relay_types)
    return rows.mapInArrow(
        partial(_pack_records, records_of, types, 0), packet_schema(*types)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a temporary scratch directory for a multi-step job that materializes each step.

    While the context is active, the session is configured so that executors keep only one step's
    shuffle files on disk and use little memory. The previous settings are restored on exit.
    """
    previous_settings = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    try:
        for name, value in _WORKSPACE_SETTINGS.items():
            spark.conf.set(name, value)
        with ScratchDir.temporary(spark) as scratch:
            yield scratch
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def _pack_records(
    records_of: RecordSource,
    types: FieldTypes,
    shift: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records in records_of(batches):
        fields = {
            name: records[name].astype(dtype, copy=False)
            for name, dtype in types.items()
        }
        yield build_packets(records[DESTINATION_COLUMN] >> shift, **fields)


def _unpack_records(
    types: FieldTypes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for batch in split_batches(batches, DESTINATION_COLUMN, _ADDRESS_BYTES_PER_BATCH):
        yield {
            name: flatten_binary_array(batch[name], dtype)
            for name, dtype in types.items()
        }
