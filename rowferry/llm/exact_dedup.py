"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass inserts each text's digest into a counting Bloom filter and keeps the cells that
were hit at least twice. The second pass probes that filter. Rows that miss are guaranteed unique
and go straight to the output, so only candidate duplicates are shuffled and grouped.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2

from rowferry.llm.support.bloom import MAX_FILTER_BYTES, BloomFilter
from rowferry.llm.support.columns import PassthroughRows, quoted_col, text_or_empty
from rowferry.llm.support.groups import with_group_aggregates
from rowferry.runtime.scratch import ScratchDir


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["largest", "smallest"] = "largest",
    normalize: Callable[[Column], Column] = lambda text: text,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Filter with ``where("kept")`` to get the deduplicated corpus. Texts of any length are compared
    by SHA-256, and null is treated as the empty string. Rows with the same id each count toward
    ``group_size`` and are kept or dropped together. A null id is kept only if its group has no
    non-null id. Input columns with any of these four names are overwritten. Empty input produces
    empty output.

    Args:
        keep: Which id to keep from each group of duplicates.
        normalize: Transformation applied to each text before hashing.
        max_filter_bytes: Maximum size of the broadcast filter. The false positive rate stays low up
            to about one duplicated text per byte; beyond that, more unique rows are also shuffled.
    """
    digest = sha2(normalize(text_or_empty(text_column)), 256)
    passthrough = PassthroughRows(
        docs, doc_id=quoted_col(id_column), text_sha256=coalesce(digest, lit(""))
    )
    scratch = ScratchDir.lasting(docs.sparkSession)

    duplicate_filter = BloomFilter.of_repeats(
        passthrough.rows, "text_sha256", scratch, max_filter_bytes
    )
    candidates, unique = duplicate_filter.split(passthrough.rows, "text_sha256")

    grouped = with_group_aggregates(
        candidates,
        "text_sha256",
        spread_by="doc_id",
        keep_id=({"largest": F.max, "smallest": F.min}[keep], "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    marked = singletons.unionByName(grouped).withColumn(
        "kept", expr("doc_id <=> keep_id")
    )
    return passthrough.restored(marked, "keep_id", "group_size", "kept", "text_sha256")
