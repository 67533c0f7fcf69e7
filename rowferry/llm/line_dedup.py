"""Corpus-wide line deduplication, using only DataFrame functions.

Lines are shuffled as 128-bit hashes, which are range-partitioned and sorted by document and
position. A streaming filter keeps the first document's lines for each hash, and the result is
encoded as a compressed per-document bitmap of the lines to keep.

A *keep bitmap* is run-length encoded as an array of ``(first_word, words, bits)``. Each run covers
``words`` consecutive 64-bit words equal to ``bits``, with one bit set per kept line. Words with no
kept lines are omitted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    getbit,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rowferry.llm.support.columns import (
    PassthroughRows,
    ascii_lower,
    quoted_col,
    text_or_empty,
)
from rowferry.llm.support.words import WHITE_SPACE
from rowferry.runtime.balance import HotKeys
from rowferry.runtime.scratch import ScratchDir

_BITS_PER_WORD = 64


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build and apply keep bitmaps, adding ``kept_text``, ``n_lines`` and ``n_dropped`` to each row."""
    columns = {"id_column": id_column, "text_column": text_column}
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length=min_length, **columns), **columns
    )


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``keep`` bitmap for each document that keeps at least one line.

    Texts are split on LF, and a null or empty text counts as one empty line. Lines are compared
    after trimming whitespace and lowercasing A-Z. A line of at least ``min_length`` code points is
    kept only in the document with the smallest id that contains it, including any repeats within
    that document. Shorter lines are always kept.

    Rows with the same id are treated as one document and share a bitmap. Rows with a null id are
    skipped. Empty input produces empty output.
    """
    trimmed_line = btrim(col("line"), lit(WHITE_SPACE))
    hashed_lines = (
        docs.select(
            quoted_col(id_column).alias("doc_id"),
            text_or_empty(text_column).alias("text"),
        )
        .filter("doc_id IS NOT NULL")
        .select(
            "doc_id", posexplode_outer(split("text", "\n")).alias("position", "line")
        )
        .select("doc_id", "position", trimmed_line.alias("line"))
        .select("doc_id", "position", ascii_lower(col("line")).alias("key"))
        .selectExpr(
            "xxhash64(key) AS high",
            "xxhash64('low', key) AS low",
            f"char_length(left(key, {min_length})) < {min_length} AS is_short",
            "doc_id",
            "position",
        )
    )
    with ScratchDir.temporary(docs.sparkSession) as scratch:
        lines = scratch.pin(hashed_lines)
        first_doc_lines = _filter_first_document_lines(
            lines.filter("NOT is_short").drop("is_short")
        )
        short_lines = lines.filter("is_short")
        kept_lines = first_doc_lines.select("doc_id", "position").union(
            short_lines.select("doc_id", "position")
        )
        return ScratchDir.lasting(docs.sparkSession).pin(_encode_bitmaps(kept_lines))


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (the original line count) and ``n_dropped`` to every row.

    Runtime is linear in the text length. If every line is dropped, ``kept_text`` is empty. Rows
    with a null id keep all their lines. Input columns with any of these three names are overwritten.
    """
    passthrough = PassthroughRows(
        docs, doc_id=quoted_col(id_column), text=text_or_empty(text_column)
    )

    def select_kept_lines(run: Column) -> Column:
        lines = F.slice(
            "lines",
            run["first_word"] * _BITS_PER_WORD + 1,
            run["words"] * _BITS_PER_WORD,
        )
        return F.filter(
            lines, lambda _, index: getbit(run["bits"], index % _BITS_PER_WORD) == 1
        )

    kept_lines = coalesce(flatten(transform("keep", select_kept_lines)), array())
    result = (
        passthrough.rows.join(bitmaps.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn("kept", when(isnull("doc_id"), col("lines")).otherwise(kept_lines))
        .withColumns(
            {
                "kept_text": array_join("kept", "\n"),
                "n_lines": size("lines").cast("long"),
                "n_dropped": (size("lines") - size("kept")).cast("long"),
            }
        )
    )
    return passthrough.restored(result, "kept_text", "n_lines", "n_dropped")


def _filter_first_document_lines(lines: DataFrame) -> DataFrame:
    """For each hash, keep only the lines from the document with the smallest id.

    To handle skew, hot hashes are first salted by document, and only the first document in each
    salt bucket is passed to the final stage.
    """
    hot_keys = HotKeys.measure(lines, ["high"])
    if hot_keys.splits:
        is_hot = expr(hot_keys.is_split(["high"]))
        salted = lines.filter(is_hot).withColumn(
            "part", expr(hot_keys.salt(["high"], ["doc_id"]))
        )
        first_per_salt = _filter_first_per_key(salted, "high", "low", "part").drop(
            "part"
        )
        lines = lines.filter(~is_hot).unionByName(first_per_salt)
    return _filter_first_per_key(lines, "high", "low")


def _filter_first_per_key(lines: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the lines with the smallest ``doc_id`` for each key.

    Spark executes the rank filter as a streaming limit, so later lines are never buffered.
    """
    ordered = lines.repartitionByRange(*key_columns).sortWithinPartitions(
        *key_columns, "doc_id", "position"
    )
    rank = F.rank().over(Window.partitionBy(*key_columns).orderBy("doc_id"))
    return ordered.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _encode_bitmaps(kept_lines: DataFrame) -> DataFrame:
    """Pack line positions into 64-bit words, then run-length encode identical adjacent words."""

    def run_boundaries_sql(step: int) -> str:
        neighbor_sql = f"named_struct('word', each.word + {step}, 'bits', each.bits)"
        return f"filter(words, (each, place) -> NOT get(words, place + {step}) <=> {neighbor_sql})"

    run_sql = "named_struct('first_word', a.word, 'words', z.word - a.word + 1, 'bits', a.bits)"
    return (
        kept_lines.repartition("doc_id")
        .groupBy("doc_id", expr(f"int(position DIV {_BITS_PER_WORD}) AS word"))
        .agg(expr(f"bit_or(shiftleft(1L, position % {_BITS_PER_WORD})) AS bits"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("words"))
        .selectExpr(
            "doc_id",
            f"zip_with({run_boundaries_sql(-1)}, {run_boundaries_sql(1)}, (a, z) -> {run_sql}) AS keep",
        )
    )
