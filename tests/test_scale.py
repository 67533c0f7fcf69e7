"""Scalability tests: data skew, shuffle counts, scan pruning and scratch directory safety."""

import logging
import re
import time

import pytest
from py4j.clientserver import JavaClient
from pyspark.sql.functions import udf

from rowferry import TableRules, errors, export_rows, restore_csv, scratch_space
from rowferry.operators.cleaning import count_unrecognised_dates
from rowferry.operators.snapshot import MasterData, get_pallet_setups
from rowferry.operators.sync import (
    CASE_ACCENT_INSENSITIVE_COLLATION,
    missing_rows,
    sync_table,
)
from rowferry.plans import cleaning, extracts, restores, stock, syncing
from rowferry.plans.warehouse import (
    STOCK_SCOPE,
    build_posts_authors_join_clause,
    warehouse,
)
from rowferry.runtime import balance, joins, scratch
from rowferry.runtime.numbering import add_row_numbers
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.folder import PlainParquetTable
from tests.support import to_multiset, get_executed_plan, settings, stored

ROW_COUNT = 48_000


@pytest.fixture
def skewed(spark):
    """A DataFrame with many input partitions in which a third of the rows are identical."""
    return spark.range(ROW_COUNT, numPartitions=48).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", "'é' AS v"
    )


def max_partition_fraction(df, partition_expr="spark_partition_id()"):
    partition_sizes = to_multiset(df.selectExpr(partition_expr)).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_without_skew(spark, as_if_huge, skewed, how):
    keys_df = (
        spark.range(0, ROW_COUNT, 2)
        if how == "left_anti"
        else spark.range(1, ROW_COUNT, 2)
    )
    lookup_df = keys_df.union(keys_df.filter("id < 9")).selectExpr(
        "id AS k", "id * 2 AS doubled"
    )
    salted_df = joins.join_lookup(skewed, lookup_df, ["k"], how)
    unsalted_df = skewed.join(lookup_df, "k", how)
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert max_partition_fraction(salted_df) < 0.3 < max_partition_fraction(unsalted_df)


@pytest.mark.parametrize("key", [["k"], []], ids=["key", "row"])
def test_missing_rows_spreads_hot_key_across_partitions(as_if_huge, skewed, key):
    missing_df = missing_rows(skewed, skewed.filter("k = 8"), key)
    assert missing_df.columns == ["k", "v"] and missing_df.count() == ROW_COUNT - 1
    assert max_partition_fraction(missing_df) < 0.25


def test_id_range_prefilter_keeps_only_rows_near_lookup_ids(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "ID_RANGES", 100)
    ids_df = spark.range(-250, -50).union(spark.range(30_000, 30_500))
    filtered_df = joins.prefilter_by_id_ranges(
        spark.range(-ROW_COUNT, ROW_COUNT), ids_df, "id"
    )
    assert ids_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 1500
    assert joins.prefilter_by_id_ranges(ids_df, ids_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("key", [["k", "v"], ["v", "k"]])
def test_large_keyed_sync_inserts_only_missing_rows(as_if_huge, source, target, key):
    missing = [(-(2**63), "a"), (2**63 - 1, "a"), (1, "b"), (1, "b")]
    source_table = stored(
        source, "pairs", "k bigint, v string", [*missing, (1, "a"), (None, "a")]
    )
    target_table = stored(target, "pairs", "K bigint, V string", [(1, "a"), (2, None)])
    assert [
        sync_table(source_table, target, key=key).synced_rows for _ in range(2)
    ] == [4, 0]
    assert to_multiset(target_table) == to_multiset([*missing, (1, "a"), (2, None)])


def test_large_keyed_sync_scans_source_twice(spark, as_if_huge, skewed, source, target):
    scanned_rows = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        scanned_rows.add(1)
        return True

    df = skewed.selectExpr("IF(k < 3, NULL, k) AS k", "v").filter(
        count_row.asNondeterministic()()
    )
    target_table = stored(target, "pairs", "k bigint, v string", [(8, "old")])
    source_table = PlainParquetTable(
        source, df, "pairs", TableRules(primary_key=("k",))
    )
    report = sync_table(source_table, target)
    assert (report.synced_rows, report.rejected_rows) == (ROW_COUNT - 3, 2)
    assert scanned_rows.value == 2 * ROW_COUNT
    assert max_partition_fraction(target_table.read(), "input_file_name()") < 0.25


def test_hot_key_detection_skips_strings_if_numeric_keys_have_no_skew(
    spark, as_if_huge, skewed
):
    unreadable_df = spark.range(ROW_COUNT).selectExpr(
        "id AS k", "string(raise_error('read')) AS v"
    )
    assert not balance.HotKeys.measure(unreadable_df, ["k", "v"]).splits
    assert balance.HotKeys.measure(skewed, ["k", "v"]).splits
    assert not balance.HotKeys.measure(
        spark.range(ROW_COUNT), ["7", "string(id)"]
    ).splits


def test_salting_matches_equal_values_with_different_hashes(as_if_huge, skewed):
    int_key_df = skewed.selectExpr("int(k) AS k", "v")
    unaccented_upper_df = skewed.selectExpr("k", "'E' AS v")
    assert missing_rows(skewed, int_key_df).isEmpty()
    assert missing_rows(
        skewed, unaccented_upper_df, collation=CASE_ACCENT_INSENSITIVE_COLLATION
    ).isEmpty()


def test_aqe_skew_join_applies_to_unsalted_sync(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    source_df = skewed.selectExpr(
        "k", "md5(string(monotonically_increasing_id())) AS v"
    )
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            missing_rows(source_df, skewed.filter("k > 9"), ["k"])
        )


def test_row_numbering_and_salted_repartition_avoid_skew(as_if_huge, skewed):
    assert (
        max_partition_fraction(add_row_numbers(skewed, "n", ["k"]), "input_file_name()")
        < 0.2
    )
    assert max_partition_fraction(balance.repartition_with_salt(skewed, "k")) < 0.25


@pytest.mark.parametrize(("rows", "is_broadcast"), [(100, True), (101, False)])
def test_lookup_is_broadcast_only_within_threshold(spark, rows, is_broadcast):
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": 1600,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf):
        lookup_df = joins.broadcast_if_small(
            spark.range(ROW_COUNT).filter(f"id < {rows}")
        )
        plan = get_executed_plan(
            joins.join_lookup(spark.range(ROW_COUNT), lookup_df, ["id"])
        )
    assert ("Broadcast" in plan) == is_broadcast


def test_large_backups_are_parsed_once_and_not_shuffled(spark, data_root, monkeypatch):
    monkeypatch.setattr(balance, "FULL_TASK_BYTES", 0)
    restored_df = restores.coerce_to_target(spark, str(data_root / "sf0.001"))
    plan = get_executed_plan(restored_df.filter("qty > 1"))
    assert plan.count("regexp_extract_all") == 1
    assert "ShuffleQueryStage" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    accounts_plan = get_executed_plan(extracts.filter_project(spark, data_dir))
    assert "EqualTo(active,1)" in accounts_plan and "last_login" not in accounts_plan
    setups_df = get_pallet_setups(
        MasterData.read_from(warehouse(spark, data_dir)), STOCK_SCOPE
    )
    plans = get_executed_plan(setups_df) + get_executed_plan(
        stock.stock_projection(spark, data_dir)
    )
    scans = re.findall(r"FileScan .*sf0\.001.*", plans)
    assert len(scans) == 4
    for scan in scans:
        assert "EqualTo(organization_id,ORG1)" in scan and "note_text" not in scan


def test_temporary_scratch_dir_deletes_only_its_own_data(spark):
    persistent_df = ScratchDir.lasting(spark).pin(spark.range(3))
    with ScratchDir.temporary(spark) as temp_dir:
        assert temp_dir.pin(spark.range(5)).count() == 5
        assert spark.conf.get("spark.checkpoint.dir") in str(temp_dir.folder)
    assert not temp_dir.folder.exists() and persistent_df.count() == 3


def test_scratch_dir_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "runs_in_one_process", lambda _: False)
    with pytest.raises(errors.ConfigurationError):
        ScratchDir.lasting(spark)


def test_scratch_space_cleans_up_only_its_own_results(spark):
    outer_df = add_row_numbers(spark.range(3), "n")
    with scratch_space(spark):
        inner_dir = ScratchDir.lasting(spark)
        assert inner_dir.pin(spark.range(5)).count() == 5
    assert not inner_dir.folder.exists() and outer_df.count() == 3


def test_posts_join_spreads_hot_author_across_partitions(
    spark, as_if_huge, skewed, source, tmp_path
):
    created_at = "TIMESTAMP_NTZ '2025-11-01 00:00:00' AS created_at"
    tables = {
        "posts": skewed.selectExpr("k AS user_id", "v AS title", created_at),
        "app_users": spark.range(ROW_COUNT).selectExpr(
            "id", "'n' AS name", "'e' AS email", created_at
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / "source" / name))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        join_clause = build_posts_authors_join_clause(
            source, "created_at > '2025-10-01'"
        )
        for joined_df in (
            extracts.join_extract(spark, str(source)),
            source.query(f"SELECT u.name, p.title FROM {join_clause}"),
        ):
            assert (
                joined_df.count() == ROW_COUNT
                and max_partition_fraction(joined_df) < 0.3
            )


def test_salted_stock_joins_push_down_filters_and_shuffle_once(
    spark, as_if_huge, data_root
):
    plan = get_executed_plan(stock.stock_scope_filter(spark, str(data_root / "sf0.01")))
    (pushed_filters,) = re.findall(r"inbound_lines.* PushedFilters: (.*)", plan)
    assert "_salt" in plan and "EqualTo(organization_id,ORG1)" in pushed_filters
    assert "In(warehouse_id" in pushed_filters
    assert plan.partition("inbound_lines")[0].count("Exchange hashpartitioning") == 1


def test_py4j_traffic_does_not_grow_with_file_count(
    spark, target, tmp_path, monkeypatch
):
    """Measure the characters Python sends to the JVM during an upsert, an export and a restore."""
    chars_sent = []
    original_send = JavaClient.send_command

    def counting_send(client, command, *args, **kwargs):
        chars_sent[-1] += len(command) * command.startswith("c")
        return original_send(client, command, *args, **kwargs)

    for num_files in (20, 2000):
        df = spark.range(num_files, numPartitions=10).selectExpr("id AS k", "'v' AS v")
        table = target.create(f"pairs_{num_files}", df.schema)
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
            table.append(df)
        assert len(table.read().inputFiles()) == num_files
        chars_sent.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(JavaClient, "send_command", counting_send)
            assert table.replace_matching(df.coalesce(1), ["k"]) == num_files
            export_report = export_rows(
                df.coalesce(4), tmp_path / table.name, rows_per_file=1
            )
            restore_report = restore_csv(
                export_report.output, target, table.name, rejects=f"bad_{num_files}"
            )
        assert export_report.files == restore_report.inserted_rows == num_files
    assert chars_sent[1] < 1.05 * chars_sent[0]


def test_filter_is_pushed_down_through_column_based_salt(spark, as_if_huge):
    skewed_df = spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", "id AS n"
    )
    df = ScratchDir.lasting(spark).pin(skewed_df)
    lookup_df = spark.range(ROW_COUNT).toDF("k")
    plan = get_executed_plan(
        joins.join_lookup(df, lookup_df, ["k"], spread_by=["n"]).filter("n < 9")
    )
    assert "_salt" in plan and "LessThan(n,9)" in plan


def test_sync_report_scans_each_table_once(spark, data_root):
    report_df = syncing.sync_report(spark, str(data_root / "sf0.001"))
    assert get_executed_plan(report_df).count("FileScan") == 6


def test_unrecognised_dates_are_counted_without_extra_scan(spark, data_root, caplog):
    caplog.set_level(logging.INFO, "rowferry")
    data_dir = str(data_root / "sf0.001")
    lines_df = warehouse(spark, data_dir).read("inbound_lines")
    message = (
        f"{count_unrecognised_dates(lines_df, 'expiry_text')} dates not recognised"
    )
    cleaned_df = cleaning.normalize_dates(spark, data_dir)
    assert message not in caplog.messages

    assert get_executed_plan(cleaned_df).count("FileScan") == 1
    deadline = time.monotonic() + 20
    while message not in caplog.messages and time.monotonic() < deadline:
        time.sleep(0.05)
    assert message in caplog.messages
