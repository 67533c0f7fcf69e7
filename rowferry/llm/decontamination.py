"""Benchmark decontamination: find documents with exact or near-exact copies of evaluation items.

Items are bucketed by length. For each bucket, a window of that length slides over every document
one word at a time, and its SimHash is looked up in an index of the items' SimHashes. Windows
within the Hamming radius are candidates, which are verified by exact weighted shingle overlap.
The corpus is only scanned; the benchmark is broadcast to it in blocks of bounded size.

Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    expr,
    isnotnull,
    lit,
    log1p,
    min_by,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.llm.simhash import HammingIndex, SlidingSimHash
from rowferry.llm.support.arrays import split_batches, mix64, concat_ranges
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.columns import (
    PassthroughRows,
    quoted_col,
    text_or_empty,
    select_id_and_text,
)
from rowferry.llm.support.groups import with_running_total
from rowferry.llm.support.shuffles import workspace
from rowferry.llm.support.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    TokenizedWords,
    ngram_hashes,
)
from rowferry.runtime.frames import union_all
from rowferry.runtime.joins import join_aggregate
from rowferry.runtime.scratch import ScratchDir

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_BYTES_PER_BATCH = 2**20
_WINDOWS_PER_BATCH = 2**13


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document text against benchmark items.

    Attributes:
        threshold: Minimum fraction of an item's shingle weight that a span of the same length must
            contain. Shingles have the IDF weight ``ln(1 + items / items containing the shingle)``,
            so wording shared by many items contributes little.
        radius: Hamming distance (out of 64 bits) within which every window is verified. An exact
            copy always has distance 0, and changing one word in 50 adds about 6.
        reach: Maximum distance for verifying windows that the index returns from outside the
            radius. This catches most edited copies without additional lookups.
        size_slack: Fraction by which a window may be shorter than its item. At 0, each distinct
            item length gets its own window size, and runtime grows with the number of lengths.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    reach: int = 14
    size_slack: float = 0.25


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    words_per_block: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialized DataFrame with the best match for each matching (document, item) pair.

    The columns are ``doc_id``, ``item_id``, ``similarity``, and the match's byte offsets ``start``
    and ``stop``. Ties go to the earliest match. Texts are never truncated. A text or item that is
    null or has no words matches nothing, and an item shorter than a shingle must appear in full.
    Duplicate rows and items produce a single match. Null ids are reported as null. Other columns
    are ignored, and the result is empty if either input is empty.

    Args:
        items: Benchmark items, with ``item_id`` and ``text`` columns.
        words_per_block: Number of benchmark words to index and broadcast at a time. A block may
            exceed this by up to one item. The corpus is scanned once per block.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    results_dir = ScratchDir.lasting(spark)
    with workspace(spark) as scratch:
        weighted_items = scratch.pin(
            _compute_shingle_weights(items, config.shingle_words)
        )
        leaks = []
        for block in _split_into_blocks(weighted_items, words_per_block, scratch):
            scan = _BenchmarkIndex(block.toArrow(), config).scan
            leaks.append(
                results_dir.pin(
                    texts.mapInArrow(scan, from_arrow_schema(_LEAK_SCHEMA)).distinct()
                )
            )
    return union_all(leaks)


def mark_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``similarity``.

    Ties go to the smallest item id. Rows with the same id get the same result, and rows with a null
    id are treated as clean. Input columns with any of these four names are overwritten.
    """
    scratch = ScratchDir.lasting(docs.sparkSession)
    leak_stats = leaks.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    passthrough = PassthroughRows(docs, doc_id=quoted_col(id_column).cast("long"))
    marked = join_sparse(
        passthrough.rows, scratch.pin(leak_stats), "doc_id", "left", scratch
    )
    marked = marked.withColumn("contaminated", isnotnull("similarity")).fillna(
        {"n_items": 0}
    )
    return passthrough.restored(
        marked, "contaminated", "n_items", "item_id", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag and return the rest unchanged."""
    passthrough = PassthroughRows(docs, doc_id=quoted_col(id_column).cast("long"))
    scratch = ScratchDir.lasting(docs.sparkSession)
    return passthrough.restored(
        join_sparse(
            passthrough.rows, leaks.select("doc_id"), "doc_id", "left_anti", scratch
        )
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``item_id`` with its hashed ``words`` and its shingle ``weights`` in text order."""

    @arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = TokenizedWords.of(texts.to_pylist(), WHITE_SPACE_AND_PUNCTUATION)
        return pa.ListArray.from_arrays(words.bounds, words.hashes.view(np.int64))

    positions_sql = f"sequence(1, greatest(size(words) - {shingle_words - 1}, 1))"
    shingles = (
        items.select(
            col("item_id").cast("long"),
            text_or_empty("text").cast("binary").alias("text"),
        )
        .distinct()
        .select(
            "item_id",
            xxhash64("text").alias("version"),
            hash_words("text").alias("words"),
        )
        .selectExpr("*", f"explode_outer({positions_sql}) AS place")
        .selectExpr(
            "item_id",
            "version",
            "place",
            f"xxhash64(slice(words, place, {shingle_words})) AS shingle",
            "IF(place = 1, words, NULL) AS words",
        )
    )
    item_counts = shingles.groupBy("shingle").agg(
        count_distinct("version").alias("holders")
    )
    idf = log1p(lit(items.select("text").distinct().count()) / col("holders"))
    ordered_weights = sort_array(collect_list(struct("place", idf.alias("weight"))))
    return (
        join_aggregate(shingles, item_counts, ["shingle"], "inner")
        .groupBy("item_id", "version")
        .agg(
            any_value("words", True).alias("words"),
            ordered_weights["weight"].alias("weights"),
        )
        .withColumn("length", F.size("words"))
        .where("length > 0")
    )


def _split_into_blocks(
    items: DataFrame, words_per_block: int, scratch: ScratchDir
) -> list[DataFrame]:
    if (items.agg(F.sum("length")).first()[0] or 0) <= words_per_block:
        return [items]
    # Sort by length so that each block needs only a few window sizes.
    sort_columns = ["length", "item_id", "version"]
    with_offsets = with_running_total(
        items, "length", "start", order=sort_columns, scratch=scratch
    )
    block_col = expr(f"start DIV {words_per_block}")
    block_ids = with_offsets.select(block_col).distinct().collect()
    return [with_offsets.where(block_col == block_id) for (block_id,) in block_ids]


@dataclass(frozen=True)
class _WindowIndex:
    """SimHash index of all ``width``-word windows in a bucket, with each one's item and offset."""

    width: int
    items: np.ndarray
    offsets: np.ndarray
    index: HammingIndex


def _words_per_feature(width: int) -> int:
    """Use bigrams where possible, since frequent unigrams would make all fingerprints similar."""
    return min(width, 2)


def _build_sliding_simhash(
    words: np.ndarray, words_per_feature: int, max_width: int
) -> SlidingSimHash:
    return SlidingSimHash(mix64(ngram_hashes(words, words_per_feature)), max_width)


class _BenchmarkIndex:
    """Index over one block of benchmark items, used by the tasks that scan the corpus."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._words = [hashes.view(np.uint64) for hashes in items["words"].to_numpy()]
        self._weights = list(items["weights"].to_numpy())
        self._classes: list[_WindowIndex] = []
        lengths = items["length"].to_numpy().astype(np.int64)
        remaining = np.argsort(lengths)
        while len(remaining):
            width = int(lengths[remaining[0]])
            in_bucket = lengths[remaining] * (1 - config.size_slack) <= width
            members = remaining[in_bucket]
            remaining = remaining[~in_bucket]
            self._classes.append(
                self._size_class(width, members, lengths[members] - width + 1)
            )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            words = TokenizedWords.of(
                batch["text"].to_pylist(), WHITE_SPACE_AND_PUNCTUATION
            )
            best: dict[tuple[int, int], dict] = {}
            for row, item, start, end in sorted(set(self._candidates(words))):
                similarity = self._similarity(item, words.hashes[start:end].tolist())
                is_best = (row, item) not in best or similarity > best[row, item][
                    "similarity"
                ]
                if similarity >= self._matching.threshold and is_best:
                    best[row, item] = {
                        "doc_id": batch["doc_id"][row].as_py(),
                        "item_id": self._ids[item],
                        "similarity": similarity,
                        "start": words.starts[start],
                        "stop": words.starts[end - 1] + words.lengths[end - 1],
                    }
            yield pa.RecordBatch.from_pylist(list(best.values()), _LEAK_SCHEMA)

    def _size_class(
        self, width: int, items: np.ndarray, n_windows: np.ndarray
    ) -> _WindowIndex:
        ngram_size = _words_per_feature(width)
        hashers = (
            _build_sliding_simhash(self._words[item], ngram_size, width)
            for item in items
        )
        fingerprints = np.concatenate(
            [hasher.fingerprints(width - ngram_size + 1) for hasher in hashers]
        )
        index = HammingIndex(fingerprints, self._matching.radius, self._matching.reach)
        return _WindowIndex(
            width,
            np.repeat(items, n_windows),
            concat_ranges(0 * n_windows, n_windows),
            index,
        )

    def _candidates(self, words: TokenizedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, end)`` per index hit, with the word span aligned to the item."""
        for bucket, positions, entries in self._near_windows(words.hashes):
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            starts = positions - bucket.offsets[entries]
            for row, item, start in zip(
                rows, bucket.items[entries], starts, strict=True
            ):
                end = min(start + len(self._words[item]), words.bounds[row + 1])
                yield row, item, max(start, words.bounds[row]), end

    def _near_windows(
        self, words: np.ndarray
    ) -> Iterator[tuple[_WindowIndex, np.ndarray, np.ndarray]]:
        max_width = max((bucket.width for bucket in self._classes), default=1)
        ngram_sizes = {_words_per_feature(bucket.width) for bucket in self._classes}
        for start in range(0, len(words), _WINDOWS_PER_BATCH):
            chunk = words[start : start + _WINDOWS_PER_BATCH + max_width - 1]
            hashers = {
                size: _build_sliding_simhash(chunk, size, max_width)
                for size in ngram_sizes
            }
            for bucket in self._classes:
                ngram_size = _words_per_feature(bucket.width)
                fingerprints = hashers[ngram_size].fingerprints(
                    bucket.width - ngram_size + 1
                )
                positions, entries = bucket.index.near(
                    fingerprints[:_WINDOWS_PER_BATCH]
                )
                if len(positions):
                    yield bucket, start + positions, entries

    def _similarity(self, item: int, span: Sequence[int]) -> float:
        """Return the weighted fraction of the item's distinct shingles that occur in the span."""
        item_words = self._words[item].tolist()
        size = min(self._matching.shingle_words, len(item_words))
        weights = dict(
            zip(_shingles(item_words, size), self._weights[item].tolist(), strict=True)
        )
        span_shingles = set(_shingles(span, size))
        return sum(
            w for shingle, w in weights.items() if shingle in span_shingles
        ) / sum(weights.values())


def _shingles(words: Sequence[int], size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(size)), strict=False)
