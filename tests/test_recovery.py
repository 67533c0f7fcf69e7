"""Tests that jobs which salt keys, assign IDs or write files give the same rows after shuffle data loss."""

import pytest

from rowferry.plans import exports, keys, restores, syncing
from tests.lost_workers import assert_survives_worker_loss


@pytest.mark.parametrize(
    "plan",
    [
        syncing.sync_by_row,
        keys.assign_ids,
        exports.ordered_export,
        exports.csv_export_resume,
        restores.csv_restore_multiline,
    ],
    ids=lambda plan: plan.__name__,
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, as_if_huge, data_root, plan
):
    assert_survives_worker_loss(spark, plan, str(data_root / "sf0.001"))
