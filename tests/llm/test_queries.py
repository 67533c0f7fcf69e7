"""Tests for the queries and the pipeline, run against the corpus tables."""

from collections import Counter

import pytest

import corpus_pipeline
from rowferry.llm import queries, queries_sql
from rowferry.runtime.scratch import ScratchDir
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_substring_dedup import (
    brute_force_substring_dedup as cut_by_brute_force,
)
from tests.support import assert_same_rows, to_multiset, create_df, run_duckdb_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def quoting(spark, folder, texts):
    benchmark_items = [
        row.text for row in queries.read_table(spark, folder, "benchmark").collect()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DEDUP_SQL),
        (queries.archive_round_trip, queries_sql.ARCHIVE_ROUND_TRIP_SQL),
        (queries.repeated_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.url_verdicts, queries_sql.URL_FILTER_SQL),
        (queries.near_copies, queries_sql.NEAR_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, folder).toArrow(), run_duckdb_sql(sql, folder))


def test_substring_dedup_matches_brute_force(spark, folder, texts):
    expected = [
        (doc_id, len(texts[doc_id].encode()) - len(kept_bytes), len(spans))
        for doc_id, spans, kept_bytes in cut_by_brute_force(list(texts.items()), 100)
    ]
    actual_df = queries.repeated_substrings(spark, folder).select(
        "doc_id", "n_removed", "n_spans"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_contamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, folder, texts, quoting
):
    actual_df = queries.benchmark_contamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert dict(actual_df.collect()) == {doc_id: doc_id in quoting for doc_id in texts}


def test_quality_filter_is_accurate_on_held_out_labels(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = (
        queries.quality_scores(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95


def test_each_stage_processes_previous_stage_output(spark, folder, texts, quoting):
    docs_df = queries.read_table(spark, folder, "documents")
    edge_case_rows = [(None, texts[1], None, None, None), (-1, None, None, None, None)]
    edge_case_rows += [(-2, texts[2], "en", "src0", 0)] * 2
    docs_df = with_clashing_columns(
        docs_df.union(create_df(spark, docs_df.schema.toDDL(), edge_case_rows))
    )
    scratch = ScratchDir.lasting(spark)
    columns = docs_df.columns
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = scratch.pin(stage(spark, docs_df, folder))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    filtered, deduplicated, decontaminated, mixed, written = ids_by_stage
    assert 0.8 < len(filtered) / len(texts) < 0.95
    assert deduplicated < filtered and deduplicated[-2] <= 1 and not deduplicated[2]
    assert set(decontaminated) == set(deduplicated) - quoting
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert written == mixed


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_table(spark, folder, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
