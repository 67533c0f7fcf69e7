from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, spark_partition_id

from rowferry.llm.exact_dedup import mark_exact_duplicates
from rowferry.llm.support.bloom import BloomFilter, join_sparse
from rowferry.llm.support.groups import with_group_aggregates
from rowferry.runtime.scratch import ScratchDir
from tests.llm.corpus import CLASHING_COLUMNS, documents
from tests.support import to_multiset, get_executed_plan

LONG_TEXT = "x" * 3_000_000


def test_edge_cases(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "a "),
        (4, None),
        (5, ""),
        (6, LONG_TEXT),
        (7, LONG_TEXT + "y"),
    ]
    rows += [(8, "twice"), (8, "twice"), (None, "a"), (None, "alone")]
    marked_df = mark_exact_duplicates(
        documents(spark, rows).withColumn("KEPT", lit("stale"))
    )

    assert to_multiset(
        marked_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(
        [
            *[(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True)],
            *[(4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (7, 7, 1, True)],
            *[(8, 8, 2, True), (8, 8, 2, True), (None, None, 1, True)],
        ]
    )
    row = marked_df.where("doc_id = 4").first()
    assert (row.text, row.text_sha256) == (None, sha256(b"").hexdigest())
    assert {row[name] for name in CLASHING_COLUMNS} == {"mine"}


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0


def test_keeps_smallest_id_per_normalized_text(spark):
    docs_df = documents(spark, [(1, "Same"), (2, "sAME"), (3, "other")])
    deduped_df = mark_exact_duplicates(docs_df, keep="smallest", normalize=lower).where(
        "kept"
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "Same"), (3, "other")]
    )


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id", "string(id % 70000) AS text"
    )
    counts_df = (
        mark_exact_duplicates(docs_df, max_filter_bytes=1)
        .where("kept")
        .groupBy("group_size")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset([(1, 20_000), (2, 50_000)])
    assert not any(
        keyword in get_executed_plan(counts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_bloom_filter_separates_unique_rows_without_shuffle(spark):
    keys_df = spark.range(20_000).selectExpr("id % 19000 AS key")
    bloom_filter = BloomFilter.of_repeats(keys_df, "key", ScratchDir.lasting(spark))
    candidates_df, unique_df = bloom_filter.split(keys_df, "key")
    assert candidates_df.where("key < 1000").count() == 2000
    assert unique_df.count() > 17_900
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    counted_df = with_group_aggregates(df, "key", spread_by="id", size=(F.sum, lit(1)))
    partition_stats = (
        counted_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert max(size for _, _, size in partition_stats) == 15_000
    assert max(count for _, count, _ in partition_stats) < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, as_if_huge, how):
    df = spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    lookup_df = spark.range(0, 2500, 7).selectExpr("id AS key", "-id AS value")
    joined_df = join_sparse(df, lookup_df, "key", how, ScratchDir.lasting(spark))
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_preserves_columns_differing_only_in_case(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "'a' AS text", "1 AS note", "2 AS NOTE"
    )
    assert tuple(mark_exact_duplicates(docs_df).first())[:4] == (0, "a", 1, 2)
