"""Prefilter a corpus to passages that may contain a long duplicate, packed into blocks for sorting.

Every window of the minimum duplicate length has an *anchor*: among its substrings of three quarters
of that length, the one whose leading bytes have the lowest hash (winnowing; Schleimer et al., 2003).
Equal windows have equal anchors, so a window whose anchor is unique in the corpus is also unique and
can skip the sort. Adjacent windows usually share an anchor, so there are few anchors. The remaining
windows are merged into passages. This step only prunes candidates; it does not confirm duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.llm.suffix_sort import (
    BLOCK_SCHEMA,
    PASSAGE_DTYPE,
    min_block_bytes,
    get_alignment_period,
)
from rowferry.llm.support.arrays import (
    GOLDEN_RATIO_64,
    SPAN_LIST_SCHEMA,
    sizes_to_offsets,
    sliding_uint64_view,
    split_batches,
    flatten_binary_array,
    mix64,
    find_run_starts,
    slice_by_size,
    merge_spans_by_document,
)
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.sieve import Occurrences, group_repeats_by_document
from rowferry.runtime.balance import estimated_bytes
from rowferry.runtime.scratch import ScratchDir

BYTES_PER_BLOCK = 2**19

# A run of ``windows`` consecutive windows that begins at ``start`` and shares one anchor.
_WINDOW_RUN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "windows": pa.int16()}
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "text": pa.binary(),
        "landmark": pa.int64(),
        "landmark_at": pa.int32(),
    }
)
_WINDOWS_PER_CHUNK = 2**16
# Enough bits to address a full chunk of minimum-length passages, including their padding.
_POSITION_BITS = 20


def find_candidate_windows(texts: DataFrame, length: int, text_bytes: int) -> DataFrame:
    """Return the start offsets of possibly duplicated windows, as ``SPAN_LIST_SCHEMA`` rows."""
    expected_anchors = 2 * text_bytes // (length - _anchor_bytes(length) + 2)
    runs = group_repeats_by_document(
        texts, partial(_find_anchor_runs, length), _WINDOW_RUN_SCHEMA, expected_anchors
    )
    return runs.applyInArrow(_merge_window_runs, SPAN_LIST_SCHEMA)


def build_candidate_blocks(
    texts: DataFrame, windows: DataFrame, length: int, scratch: ScratchDir
) -> DataFrame:
    """Pack the text of the candidate windows into materialized ``BLOCK_SCHEMA`` blocks."""
    candidates = scratch.pin(windows)
    with_texts = join_sparse(texts, candidates, "doc_id", "inner", scratch)
    extracted = with_texts.mapInArrow(
        partial(_extract_passages, length), from_arrow_schema(_PASSAGE_SCHEMA)
    )
    passages = scratch.pin(extracted)

    # Duplicate passages share a landmark. Co-locating them in a block means they are sorted once.
    order = ["landmark", "doc_id", "start"]
    clustered = passages.repartitionByRange(*order).sortWithinPartitions(*order)
    block_bytes = max(BYTES_PER_BLOCK, min_block_bytes(estimated_bytes(passages)))
    pack_partition = partial(_pack_blocks, get_alignment_period(length), block_bytes)
    blocks = scratch.pin(clustered.mapInArrow(pack_partition, BLOCK_SCHEMA))
    scratch.release(candidates, passages)
    return blocks


def _anchor_bytes(length: int) -> int:
    return length - length // 4


def _iter_chunk_slices(first: int, end: int, length: int) -> Iterator[slice]:
    """Yield bounded-size byte slices covering the windows that start in ``[first, end)``."""
    for start in range(first, end, _WINDOWS_PER_CHUNK):
        yield slice(start, min(start + _WINDOWS_PER_CHUNK, end) + length - 1)


def _find_anchor_runs(length: int, batch: pa.RecordBatch) -> Occurrences:
    """Return the hash of each anchor in a batch of texts and the run of windows that share it."""
    doc_ids, starts, contents = [], [], []
    for doc_id, text in zip(
        batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        for chunk in _iter_chunk_slices(0, len(text) - length + 1, length):
            doc_ids.append(doc_id)
            starts.append(chunk.start)
            contents.append(text[chunk])

    results = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
    for rows in slice_by_size(pa.array(contents, pa.binary()), _WINDOWS_PER_CHUNK):
        hashes, chunk_indices, run_starts, run_lengths = _winnow(contents[rows], length)
        results.append((hashes, rows.start + chunk_indices, run_starts, run_lengths))
    hashes, chunk_indices, run_starts, run_lengths = map(
        np.concatenate, zip(*results, strict=True)
    )
    return hashes, {
        "doc_id": np.array(doc_ids, np.int64)[chunk_indices],
        "start": np.array(starts, np.int64)[chunk_indices] + run_starts,
        "windows": run_lengths,
    }


def _winnow(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Return the hash, text index, start and length of each run of windows sharing an anchor."""
    anchor_size = _anchor_bytes(length)
    offsets = sizes_to_offsets([len(text) for text in texts])
    words = sliding_uint64_view(b"".join(texts))
    prefixes = words << 8 * max(8 - anchor_size, 0)

    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
    minima = prefixes * GOLDEN_RATIO_64
    buffer = np.arange(len(prefixes), dtype=np.uint64)
    minima &= np.uint64(2**64 - 2**32)
    minima |= buffer
    width = 1
    num_candidates = length - anchor_size + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima, buffer = (
            np.minimum(minima[:-step], minima[step:], out=buffer[:-step]),
            minima[:-step],
        )
        width += step

    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[find_run_starts(minima)] = is_boundary[offsets] = is_boundary[
        offsets[1:] - length + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    valid_runs = np.flatnonzero(boundaries[:-1] + length <= offsets[1:][text_indices])
    run_starts = boundaries[valid_runs]
    text_indices = text_indices[valid_runs]

    anchors = minima[run_starts].astype(np.uint32).astype(np.intp)
    hashes = prefixes.take(anchors)
    for offset in range(8, anchor_size, 8):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + prefixes.take(
            anchors + min(offset, anchor_size - 8)
        )
    return (
        mix64(hashes),
        text_indices,
        run_starts - offsets[text_indices],
        boundaries[valid_runs + 1] - run_starts,
    )


def _merge_window_runs(runs: pa.Table) -> pa.Table:
    fields = (
        flatten_binary_array(runs[field.name], field.type.to_pandas_dtype())
        for field in _WINDOW_RUN_SCHEMA
    )
    return merge_spans_by_document(*fields)


def _extract_passages(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each document's candidate windows as passages and compute their landmarks."""
    for batch in split_batches(batches, "text", 2**20):
        documents = list(
            zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
        )
        spans = (
            batch["spans"].value_parent_indices(),
            *batch["spans"].flatten().flatten(),
        )
        passages = []
        for doc_index, start, end in zip(
            *(column.to_numpy().tolist() for column in spans), strict=True
        ):
            doc_id, text = documents[doc_index]
            for chunk in _iter_chunk_slices(
                start, min(end, len(text) - length + 1), length
            ):
                passages.append((doc_id, chunk.start, text[chunk]))
        if passages:
            doc_ids, starts, contents = map(list, zip(*passages, strict=True))
            texts = pa.array(contents, pa.binary())
            groups = slice_by_size(texts, _WINDOWS_PER_CHUNK)
            positions, landmarks = np.hstack(
                [_find_landmarks(contents[group], length) for group in groups]
            )
            columns = [doc_ids, starts, texts, landmarks, positions.astype(np.int32)]
            yield pa.record_batch(columns, schema=_PASSAGE_SCHEMA)


def _find_landmarks(texts: list[bytes], length: int) -> np.ndarray:
    """Return each passage's landmark position and hash: a minimizer its duplicates likely share."""
    # Skip both ends, where duplicates can differ by up to the window length minus the anchor size.
    margin = length // 4
    gap = min(16, length - 2 * margin - 1)
    # Padding prevents a passage's hashes from including bytes of the next passage.
    offsets = sizes_to_offsets([len(text) + 8 for text in texts])
    words = sliding_uint64_view(bytes(8).join(texts))
    hashes = (
        words[: len(words) - gap] * GOLDEN_RATIO_64 + words[gap:]
    ) * GOLDEN_RATIO_64

    # Pack the position into the low bits so the minimum of a range also gives the argmin.
    hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    search_ranges = np.column_stack(
        (offsets[:-1] + margin, offsets[1:] - 8 - margin - gap)
    )
    minima = np.minimum.reduceat(hashes, search_ranges.ravel())[::2]
    positions = (minima % 2**_POSITION_BITS).astype(np.int64) - offsets[:-1]
    return np.stack((positions, (minima >> _POSITION_BITS).astype(np.int64)))


def _pack_blocks(
    period: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate passages into blocks, aligning each landmark to a multiple of ``period``."""
    for block_index, batch in enumerate(split_batches(batches, "text", block_bytes)):
        text, entries = bytearray(), []
        for passage in batch.to_pylist():
            passage_key = (passage["doc_id"], passage["start"])
            if not entries or entries[-1][2:] != passage_key:
                text += bytes(period - (len(text) + passage["landmark_at"]) % period)
                entries.append(
                    (len(text), len(text) + len(passage["text"]), *passage_key)
                )
                text += passage["text"]

        yield pa.record_batch(
            {
                "block": [(TaskContext.get().partitionId() << 32) + block_index],
                "passages": [np.array(entries, PASSAGE_DTYPE).tobytes()],
                "text": [bytes(text)],
                "names": pa.array([[]], pa.list_(pa.binary())),
                "ranks": [b""],
                "contested": [b""],
            }
        )
