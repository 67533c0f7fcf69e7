"""Remove long duplicate substrings from a corpus using a suffix array (Lee et al., 2022).

All occurrences of a string are adjacent in a suffix array, so a suffix with the same prefix as its
predecessor is a later occurrence and those bytes are removed. The array is built with the
distributed difference-cover algorithm in ``suffix_sort``.

Two exact prefilters run first. An exact duplicate of an earlier document is marked for removal in
full and skips the sort, and ``passages`` excludes text that is provably unique.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, isnotnull, when

from rowferry.llm.passages import build_candidate_blocks, find_candidate_windows
from rowferry.llm.suffix_sort import later_occurrences
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.columns import (
    PassthroughRows,
    quoted_col,
    text_or_empty,
    select_id_and_text,
)
from rowferry.llm.support.groups import with_group_aggregates
from rowferry.llm.support.shuffles import workspace
from rowferry.llm.support.sieve import exclude_duplicates
from rowferry.runtime.scratch import ScratchDir


def find_duplicate_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize the duplicate ``spans`` to remove for each ``doc_id`` that has any.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also starts earlier: in a
    document with a smaller id, or at a smaller offset in the same document (overlaps included).
    Substrings never cross document boundaries. Spans are maximal runs of duplicate bytes, given as
    ``start`` and ``stop`` offsets into the UTF-8 text.

    Texts of any length are searched in full; null, empty and too-short texts have no spans. Rows
    with the same id count as one document and share its spans. Rows with a null id are skipped.
    Other columns are ignored, and empty input produces empty output. The input should be
    materialized: it is scanned three times, and a retried task must read rows in the same order.
    """
    if not 0 < min_bytes < 2**15:
        raise ValueError("A repeat is from 1 to 32,767 bytes long")
    texts = select_id_and_text(docs, id_column, text_column)
    texts = texts.filter(f"doc_id IS NOT NULL AND length(text) >= {min_bytes}")
    with workspace(docs.sparkSession) as scratch:
        digests = scratch.pin(
            texts.selectExpr(
                "doc_id", "length(text) AS stop", "unhex(sha2(text, 256)) AS digest"
            )
        )
        grouped = with_group_aggregates(
            digests, "digest", spread_by="doc_id", first=(F.min, "doc_id")
        )
        full_span = expr("array(named_struct('start', 0, 'stop', max(stop))) AS spans")
        exact_duplicates = scratch.pin(
            grouped.filter("doc_id > first").groupBy("doc_id").agg(full_span)
        )
        unique_texts = exclude_duplicates(texts, exact_duplicates, scratch)

        text_bytes = digests.agg(F.sum("stop")).first()[0] or 0
        candidates = find_candidate_windows(unique_texts, min_bytes, text_bytes)
        blocks = build_candidate_blocks(texts, candidates, min_bytes, scratch)
        spans = later_occurrences(blocks, min_bytes, scratch).unionByName(
            exact_duplicates
        )
        return ScratchDir.lasting(docs.sparkSession).pin(spans)


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``spans`` (possibly empty) and ``kept_bytes``, its text with them removed.

    ``kept_bytes`` is binary because a span may end inside a multi-byte character, and is empty for
    null text. Existing columns with either name are replaced.
    """

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, span_lists, strict=True)
        )
        return pa.array(
            (
                text and b"".join(_iter_kept_segments(text, doc_spans))
                for text, doc_spans in pairs
            ),
            pa.binary(),
        )

    passthrough = PassthroughRows(
        docs,
        doc_id=quoted_col(id_column).cast("long"),
        text=text_or_empty(text_column).cast("binary"),
    )
    joined = join_sparse(
        passthrough.rows, spans, "doc_id", "left", ScratchDir.lasting(docs.sparkSession)
    )
    # Send only the texts that have spans to the Python worker.
    stripped_text = strip_spans(when(isnotnull("spans"), col("text")), "spans")
    deduplicated = joined.withColumns(
        {
            "kept_bytes": coalesce(stripped_text, "text"),
            "spans": coalesce("spans", array()),
        }
    )
    return passthrough.restored(deduplicated, "spans", "kept_bytes")


def _iter_kept_segments(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield text[position : span["start"]]
        position = span["stop"]
    yield text[position:]
