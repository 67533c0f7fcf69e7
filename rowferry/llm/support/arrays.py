"""Vectorised NumPy and Arrow helpers for processing a batch of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPAN_LIST_SCHEMA = "doc_id bigint, spans array<struct<start: int, stop: int>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a sliding-window view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each span."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(
            np.ones_like(extra_chunk_counts), extra_chunk_counts
        )
        span_indexes = np.repeat(long_spans, extra_chunk_counts)
        values = chunks[starts[span_indexes] + offsets]
        values &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indexes] - offsets, 8)]
        values += offsets.astype(np.uint64) * GOLDEN_RATIO_64
        hashes[long_spans] += np.add.reduceat(
            mix64(values), sizes_to_offsets(extra_chunk_counts)[:-1]
        )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes of the first row and of each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(stops[gaps], stops[-1:])


def merge_spans_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Apply ``merge_spans`` to many documents at once, returning a ``SPAN_LIST_SCHEMA`` table."""
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    starts = (encoded_ids.indices.to_numpy().astype(np.int64) << 32) + starts
    starts, stops = merge_spans(starts, starts + lengths)
    offsets = pa.array(
        np.append(find_run_starts(starts >> 32), len(starts)), pa.int32()
    )
    spans = pa.record_batch(
        {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
    )
    span_lists = pa.ListArray.from_arrays(offsets, spans.to_struct_array())
    return pa.table({"doc_id": encoded_ids.dictionary, "spans": span_lists})


def slice_by_size(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` over string or binary values. No value is split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` each, to bound a task's memory use."""
    for batch in batches:
        for row_slice in slice_by_size(batch[column], target_bytes):
            yield batch[row_slice]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of ``values[start:stop]`` for each pair of adjacent bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def flatten_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Concatenate the values of all rows into one array. The inverse of ``to_binary_array``."""
    buffers = []
    for chunk in filter(
        len, column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    ):
        _, offsets, data = chunk.buffers()
        offset_dtype = np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
        bounds = np.frombuffer(offsets, offset_dtype, chunk.offset + len(chunk) + 1)
        buffers.append(memoryview(data or b"")[bounds[chunk.offset] : bounds[-1]])
    return np.frombuffer(b"".join(buffers), dtype)
