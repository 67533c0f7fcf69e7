"""Tests for the copy operations against missing, empty and populated target tables."""

import pytest

from rowferry import TableRules, errors
from rowferry.operators import copying
from tests.support import to_multiset, create_df, stored

KEY_VALUE_SCHEMA = "k int, v string"
ROWS = [(3, "c"), (1, None), (2, "")]
PRIMARY_KEY_RULES = TableRules(primary_key=("k",), not_null=("k",), auto_id="k")


@pytest.fixture
def pairs(source):
    return stored(source, "pairs", KEY_VALUE_SCHEMA, ROWS, PRIMARY_KEY_RULES)


@pytest.mark.parametrize("copy", [copying.copy_structure, copying.copy_table])
def test_raises_if_target_table_exists(pairs, target, copy):
    existing_table = stored(target, "CLONE", KEY_VALUE_SCHEMA)
    with pytest.raises(errors.TableExists):
        copy(pairs, target, "clone")
    assert not to_multiset(existing_table)


def test_copy_data_only_loads_empty_target(pairs, target):
    empty_table = stored(target, "empty", KEY_VALUE_SCHEMA)
    populated_table = stored(target, "used", KEY_VALUE_SCHEMA, [(9, "z")])
    assert copying.copy_data(pairs, empty_table) == copying.CopyReport("empty", 3)
    assert copying.copy_data(pairs, populated_table) == copying.CopyReport(
        "used", 0, skipped_rows=1
    )
    assert (to_multiset(empty_table), to_multiset(populated_table)) == (
        to_multiset(ROWS),
        to_multiset([(9, "z")]),
    )


@pytest.mark.parametrize(
    ("limit", "keys"),
    [(2, [1, 2]), (9, [1, 2, 3]), (0, [1, 2, 3]), (-1, [1, 2, 3]), ("2", [1, 2, 3])],
)
def test_limit_copies_rows_with_lowest_primary_keys(pairs, target, limit, keys):
    assert copying.copy_table(pairs, target, "trial", limit).copied_rows == len(keys)
    assert sorted(k for k, _ in to_multiset(target.read("trial"))) == keys


def test_empty_source_creates_empty_target(source, target):
    copying.copy_table(stored(source, "pairs", KEY_VALUE_SCHEMA), target, "copy")
    assert not to_multiset(target.read("copy"))


def test_copies_only_child_rows_with_matching_parent(spark, target):
    parents_df = create_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    children_df = create_df(
        spark, "parent int, n int", [(1, 0), (1, 0), (3, 1), (None, 2)]
    )
    copying.copy_related_rows(
        parents_df,
        children_df,
        target,
        parent_name="p",
        child_name="c",
        parent_key="id",
        child_key="parent",
    )
    assert to_multiset(target.read("c")) == to_multiset([(1, 0), (1, 0)])
