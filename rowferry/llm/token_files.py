"""Read and write a corpus as files of frequency-ranked, variable-byte-encoded token ids.

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent tokens take
one byte each. Ranks are encoded with Stream VByte. An output directory contains:

* ``part-*.tokens``: encoded blocks of whole documents. Reading the files in name order yields
  documents in ascending id order.
* ``ranking.bin``: the token id of each rank, as little-endian unsigned 32-bit integers.
* ``index/``: a Parquet table with one row per block: its ``file``, ``offset`` and ``length`` in
  bytes, its ``doc_ids`` and their token ``counts``, its ``n_tokens``, and ``start``, the number of
  preceding tokens. The index is written last, so its presence marks the output as complete.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.llm import stream_vbyte
from rowferry.llm.support.arrays import (
    to_binary_array,
    sizes_to_offsets,
    split_batches,
    flatten_binary_array,
    find_run_starts,
)
from rowferry.llm.support.columns import quoted_col, text_or_empty
from rowferry.llm.support.groups import with_running_total
from rowferry.llm.support.shuffles import workspace
from rowferry.llm.tokenizing import Vocabulary
from rowferry.runtime.balance import estimate_task_count
from rowferry.runtime.files import Location, HadoopPath, create_output_folder
from rowferry.runtime.task_files import create_file, open_file

_RANKING_FILE = "ranking.bin"
_INDEX_DIR = "index"
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
    }
)
_STORED_BYTES_PER_TASK = 128 * 2**20
_TEXT_BYTES_PER_BATCH = 2 * 2**20
_ID_BYTES_PER_BLOCK = 2**18
_BLOCKS_PER_TASK = 512


def write_token_files(
    docs: DataFrame,
    destination: Location,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids to a new directory.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, next
    to each other and ordered by a hash of their text. Rows with a null id come first. Other
    columns are ignored. Empty input produces a directory with an empty index.
    """
    output_dir = create_output_folder(docs.sparkSession, destination)
    vocab_size = max(vocabulary.size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    with workspace(docs.sparkSession) as scratch:
        tokenized = scratch.pin(_tokenize_in_order(texts, vocabulary, end_id, id_dtype))
        rank_to_id = _sort_ids_by_frequency(tokenized, vocab_size, id_dtype)
        with create_file(f"{output_dir.uri}/{_RANKING_FILE}") as file:
            file.write(rank_to_id.astype("<u4").tobytes())
        blocks = scratch.pin(
            _write_blocks(tokenized, np.argsort(rank_to_id), id_dtype, output_dir.uri)
        )
        index = with_running_total(
            blocks, "n_tokens", "start", order=["file", "offset"], scratch=scratch
        )
        index.write.parquet(str(output_dir / _INDEX_DIR))


def read_token_files(spark: SparkSession, location: Location) -> DataFrame:
    """Read token files into rows of ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` is the document's offset in the token stream. ``tokens`` holds the original
    tokenizer ids as little-endian unsigned 32-bit integers.
    """
    input_dir = HadoopPath.at(spark, location)
    uri = input_dir.uri

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(f"{uri}/{_RANKING_FILE}") as file:
            rank_to_id = np.frombuffer(file.read(), "<u4")
        for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
            filename, offset, length, doc_ids, counts, n_tokens, start = (
                block.as_py().values()
            )
            with open_file(f"{uri}/{filename}") as file:
                ranks = stream_vbyte.decode(file.read_at(length, offset), n_tokens)
            doc_offsets = sizes_to_offsets(counts)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": start + doc_offsets[:-1],
                    "n_tokens": counts,
                    "tokens": to_binary_array(rank_to_id.take(ranks), doc_offsets),
                }
            )

    index = spark.read.parquet((input_dir / _INDEX_DIR).pattern).select(
        *_BLOCK_SCHEMA.names, "start"
    )
    num_partitions = max(
        math.ceil(index.count() / _BLOCKS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return index.repartition(num_partitions).mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    )


def _tokenize_in_order(
    texts: DataFrame, vocabulary: Vocabulary, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort and tokenize the texts, returning ``doc_id``, ``place`` and ``ids``.

    ``place`` is a position that increases in sort order and is consecutive within each range
    partition.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder(batch["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            packed = to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield batch.drop_columns("text").append_column("ids", packed)

    sort_keys = ["doc_id", xxhash64("text")]
    return (
        texts.repartitionByRange(estimate_task_count(texts), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", monotonically_increasing_id())
        # Small partitions keep sort memory low. Coalesce them to amortize each task's word cache.
        .coalesce(estimate_task_count(texts, _STORED_BYTES_PER_TASK))
        .mapInArrow(tokenize_batches, "doc_id bigint, place bigint, ids binary")
    )


def _sort_ids_by_frequency(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency, breaking ties by id.

    The data collected to the driver is bounded by the vocabulary size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", 8 * _ID_BYTES_PER_BLOCK):
            counts += np.bincount(
                flatten_binary_array(batch["ids"], id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-frequencies, kind="stable")


def _write_blocks(
    tokenized: DataFrame, id_to_rank: np.ndarray, id_dtype: np.dtype, output_dir: str
) -> DataFrame:
    """Write one file per run of consecutive ``place`` values and return the block metadata.

    Each file is named after the first position in its run. This avoids a second shuffle and makes
    task retries idempotent.
    """
    id_to_rank = id_to_rank.astype(np.uint32)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_position, run in groupby(
            _iter_blocks_by_run(batches), lambda pair: pair[0]
        ):
            filename = f"part-{first_position:016x}.tokens"
            entries = []
            offset = 0
            with create_file(f"{output_dir}/{filename}") as file:
                for _, block in run:
                    ranks = id_to_rank.take(
                        flatten_binary_array(block["ids"], id_dtype)
                    )
                    length = file.write(stream_vbyte.encode(ranks))
                    counts = (
                        pc.binary_length(block["ids"]).to_numpy() // id_dtype.itemsize
                    )
                    entry = (
                        filename,
                        offset,
                        length,
                        block["doc_id"].to_pylist(),
                        counts,
                        len(ranks),
                    )
                    entries.append(dict(zip(_BLOCK_SCHEMA.names, entry, strict=True)))
                    offset += length
            yield pa.RecordBatch.from_pylist(entries, _BLOCK_SCHEMA)

    return tokenized.mapInArrow(write_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _iter_blocks_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield blocks of consecutive ``place`` values, each with the first position of its run."""
    first_position = next_position = None
    for batch in split_batches(batches, "ids", _ID_BYTES_PER_BLOCK):
        positions = batch["place"].to_numpy()
        run_starts = find_run_starts(positions - np.arange(len(positions))).tolist()
        for start, stop in zip(
            run_starts, [*run_starts[1:], len(positions)], strict=True
        ):
            if positions[start] != next_position:
                first_position = int(positions[start])
            next_position = positions[stop - 1] + 1
            yield first_position, batch[start:stop]
