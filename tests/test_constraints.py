"""Tests for foreign keys, computed defaults and initial loads on every endpoint type."""

from datetime import datetime

import pytest

from rowferry import (
    ForeignKey,
    TableRules,
    copy_structure,
    errors,
    sync_table,
    sync_tables,
)
from rowferry.operators.constraints import copy_structures, load_with_constraints
from rowferry.plans.rehearsal import stopping_at
from tests.support import to_multiset, create_df, stored

POSTS_SCHEMA = "author int, at timestamp_ntz"
AUTHOR_FOREIGN_KEY = ForeignKey(("author",), "users", ("id",))
POST_RULES = TableRules(foreign_keys=(AUTHOR_FOREIGN_KEY,), time_defaults=("at",))
NOON = datetime(2026, 1, 1, 12)


@pytest.fixture
def posts(source):
    stored(source, "users", "id int", [(1,)], TableRules(primary_key=("id",)))
    return stored(source, "posts", POSTS_SCHEMA, [(1, NOON)], POST_RULES)


def test_orphan_rows_are_quarantined_without_applying_defaults(
    spark, source, posts, target
):
    target_users, target_posts = copy_structures(source, target, ["posts", "users"])
    target_users.append(source.read("users"))
    target.clock = lambda: NOON
    incoming_df = create_df(
        spark, POSTS_SCHEMA, [(1, None), (None, None), (2, None), (2, None)]
    )
    report = load_with_constraints(
        incoming_df, target_posts, "orphans", default_if_null=["at"]
    )

    assert (report.copied_rows, report.orphan_rows) == (2, 2)
    assert to_multiset(target_posts) == to_multiset([(1, NOON), (None, NOON)])
    assert to_multiset(target.read("orphans")) == to_multiset(
        [(2, None, str(AUTHOR_FOREIGN_KEY))] * 2
    )


def test_supports_self_referencing_foreign_key(spark, target):
    rules = TableRules(foreign_keys=(ForeignKey(("boss",), "staff", ("id",)),))
    staff = stored(target, "staff", "id int, boss int", [(1, None), (2, 1)], rules)
    assert copy_structure(staff, target, "copy").rules.foreign_keys[0].parent == "copy"
    with pytest.raises(errors.ForeignKeyViolation):
        staff.append(create_df(spark, "id int, boss int", [(3, 2), (4, 5)]))


def test_interrupted_initial_sync_resumes_from_last_commit(source, target):
    rows = [(k % 20 or None, str(k % 40)) for k in range(120)]
    source_table = stored(
        source, "pairs", "k int, v string", rows, TableRules(primary_key=("k",))
    )
    with stopping_at(step=1) as interrupt:
        sync_table(source_table, target, commits=3, after_commit=interrupt)
    committed_count = target.table("pairs").count()

    assert (
        0 < committed_count < 120 and target.table("pairs").rules == source_table.rules
    )
    assert [sync_table(source_table, target).synced_rows for _ in range(2)] == [
        120 - committed_count,
        0,
    ]
    assert to_multiset(target.read("pairs")) == to_multiset(rows)
