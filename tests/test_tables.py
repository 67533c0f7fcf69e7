"""Contract tests for the table behavior shared by all endpoints."""

from datetime import date, datetime

import pytest

from rowferry import FolderEndpoint, TableRules, errors
from rowferry.runtime.files import HadoopPath
from tests.support import to_multiset, read_data_files, create_df, stored

KEY_VALUE_SCHEMA = "k int, v string"
EVENTS_SCHEMA = "k int, at timestamp_ntz"
MONDAY = datetime(2025, 3, 3, 8)
TUESDAY = datetime(2025, 3, 4, 23, 59, 59, 999999)


def test_rejects_invalid_table_rules_and_names(target):
    with pytest.raises(errors.ColumnMismatch):
        stored(target, "pairs", KEY_VALUE_SCHEMA, rules=TableRules(primary_key=("id",)))
    with pytest.raises(errors.ConfigurationError):
        stored(target, "../outside", KEY_VALUE_SCHEMA)
    assert target.table_names() == []


def test_replace_matching_rewrites_only_files_with_matching_keys(
    spark, target, tmp_path
):
    table = stored(target, "pairs", KEY_VALUE_SCHEMA)
    table.append(spark.range(40, numPartitions=4).selectExpr("id AS k", "'old' AS v"))
    files_before = read_data_files(tmp_path)
    table.replace_matching(create_df(spark, KEY_VALUE_SCHEMA, [(11, "new")]), ["k"])
    assert len(files_before.keys() & read_data_files(tmp_path).keys()) == 3
    assert to_multiset(table) == to_multiset(
        (k, "new" if k == 11 else "old") for k in range(40)
    )
    table.replace_all(create_df(spark, KEY_VALUE_SCHEMA))
    assert not to_multiset(table)


def test_highest_returns_max_id_across_appends(spark, target):
    table = stored(target, "pairs", KEY_VALUE_SCHEMA)
    max_ids = []
    for k in (None, -3, 9, 4, None):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [(k, "a")]))
        max_ids.append(table.highest("k"))
    assert max_ids == [0, -3, 9, 9, 9]


@pytest.mark.parametrize("survived_moves", range(6))
def test_replace_all_is_atomic_on_crash(spark, target, monkeypatch, survived_moves):
    table = stored(target, "pairs", KEY_VALUE_SCHEMA, [(1, "old")])
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(2, "old")]))
    original_move_to = HadoopPath.move_to
    remaining_moves = iter(range(survived_moves))

    def move_or_crash(path, destination):
        if next(remaining_moves, None) is None:
            raise OSError("crash")
        original_move_to(path, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(HadoopPath, "move_to", move_or_crash)
        table.replace_all(create_df(spark, KEY_VALUE_SCHEMA, [(3, "new")]))
    assert to_multiset(target.table("pairs")) in (
        to_multiset([(1, "old"), (2, "old")]),
        to_multiset([(3, "new")]),
    )


def test_folder_table_is_readable_as_plain_parquet(spark, target, tmp_path):
    table = stored(target, "pairs", KEY_VALUE_SCHEMA, [(1, "old")])
    table.replace_all(create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    parquet_df = spark.read.parquet(str(tmp_path / "target" / "pairs"))
    assert to_multiset(parquet_df.select("k", "v")) == to_multiset([(2, "new")])


def test_read_only_endpoints_and_plain_parquet_reject_writes(spark, source, tmp_path):
    df = stored(source, "pairs", KEY_VALUE_SCHEMA, [(1, "a")]).read()
    df.write.parquet(str(tmp_path / "source" / "plain.parquet"))
    files_before = read_data_files(tmp_path)
    read_only_endpoint = FolderEndpoint(spark, tmp_path / "source", read_only=True)
    for write_operation in (
        lambda: read_only_endpoint.table("pairs").append(df),
        lambda: read_only_endpoint.table("pairs").replace_all(df),
        lambda: read_only_endpoint.create("new", df.schema),
        lambda: source.table("plain").append(df),
    ):
        with pytest.raises(errors.NotWritable):
            write_operation()
    assert read_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "text",
    [
        "DELETE FROM pairs",
        "",
        "selection",
        "WITH x AS (SELECT 1) INSERT INTO pairs TABLE x",
    ],
)
def test_query_rejects_non_select_statements(target, text):
    with pytest.raises(errors.InvalidQuery):
        target.query(text)


@pytest.mark.parametrize(
    "text",
    [
        "SELECT TRANSFORM(k) USING 'touch {mark}' AS k FROM pairs",
        "SELECT * FROM pairs WHERE k IN (SELECT TRANSFORM(k) USING 'touch {mark}' AS k FROM pairs)",
        "SELECT reflect('java.lang.System', 'nanoTime')",
        "SELECT (SELECT try_reflect('java.lang.System', 'getenv', v) FROM pairs)",
        "SELECT * FROM (WITH x AS (SELECT java_method('java.lang.Math', 'random')) TABLE x)",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime') FROM pairs",
    ],
)
def test_query_rejects_script_transforms_and_java_reflection(source, tmp_path, text):
    stored(source, "pairs", KEY_VALUE_SCHEMA, [(1, "a")])
    with pytest.raises(errors.InvalidQuery):
        source.query(text.format(mark=tmp_path / "ran")).collect()
    assert not (tmp_path / "ran").exists()


def test_query_allows_safe_sql_resembling_blocked_expressions(source):
    query = (
        """SELECT transform(array(1), x -> x)[0], '"class":"a.TryReflect"' AS reflect"""
    )
    assert source.query(query).count() == 1


def test_queries_are_scoped_to_endpoint_and_leave_no_temp_views(spark, source, target):
    stored(source, "pairs", KEY_VALUE_SCHEMA, [(1, "{a}")])
    stored(target, "pairs", KEY_VALUE_SCHEMA, [(2, "{a}")])
    results = [
        endpoint.query("SELECT k FROM Pairs WHERE v = '{a}'")
        for endpoint in (source, target)
    ]
    assert [to_multiset(result) for result in results] == [
        to_multiset([(1,)]),
        to_multiset([(2,)]),
    ]
    assert not spark.catalog.tableExists("pairs")
    with pytest.raises(errors.InvalidQuery):
        source.query("SELECT k, v AS K FROM pairs")
