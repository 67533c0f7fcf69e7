"""Tests that operators that sort, number rows or write files are unaffected by shuffle data loss."""

import pytest

from rowferry.llm import queries
from tests.lost_workers import assert_survives_worker_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.repeated_lines,
        queries.token_round_trip,
        queries.source_mix,
        queries.repeated_substrings,
        queries.near_copies,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, as_if_huge, data_root, query
):
    assert_survives_worker_loss(spark, query, str(data_root / "sf0.01"))
