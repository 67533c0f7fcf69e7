"""Test each plan against its DuckDB reference query, or against invariants if results can vary."""

import inspect
import pkgutil
import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from importlib import import_module

import duckdb
import pytest

from rowferry import plans
from rowferry.plans import (
    cleaning,
    exports,
    profiles,
    replicas,
    stock,
    stock_sql,
    syncing,
)
from rowferry.plans.text_sql import COLUMNS, record
from tests.support import assert_same_rows, run_duckdb_sql


def find_plans_with_sql():
    """Yield a test case for each plan with a same-named query in its sibling ``_sql`` module."""
    modules = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for module in sorted(name for name in modules if f"{name}_sql" in modules):
        statements = vars(import_module(f"rowferry.plans.{module}_sql"))
        for name, plan in vars(import_module(f"rowferry.plans.{module}")).items():
            if (
                inspect.isfunction(plan)
                and name[0] != "_"
                and name.upper() in statements
            ):
                yield pytest.param(plan, statements[name.upper()], id=name)


PLANS_WITH_SQL = list(find_plans_with_sql())
JOIN_PLAN_PATTERN = re.compile(
    "sync_(composite_key|by_row_collated|report)|stock_(lines|projection|snapshot_excl)|"
    "copy_related|csv_restore_multiline|backup_coverage|page_rows"
)

# SET clauses applied to a third of each table's rows to introduce skew.
HOT_VALUES = {
    "inbound_lines": "sortir_id = 77, sortir_line_id = 1, organization_id = 'ORG1', "
    "warehouse_id = 'W0', customer_id = 'C1', sku = 'SK00000000', add_time = '2025-11-01'",
    "inbound_replica": "sortir_id = NULL",
    "posts": "user_id = 2, title = 'hot', created_at = NULL",
    "posts_replica": "user_id = NULL, title = NULL, created_at = NULL",
    "stock_history": "stock_date = '2025-10-10 02:00:00', pallet_id = 'hot', sku = 'hot'",
    "app_users": "email = ''",
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Copy the warehouse, adding hot keys, plus duplicates and an all-null row where keys allow."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    with duckdb.connect() as connection:
        for path in (data_root / "sf0.01").glob("*.parquet"):
            connection.execute(
                "CREATE OR REPLACE TABLE t AS FROM read_parquet(?)", [str(path)]
            )
            if path.stem in HOT_VALUES:
                connection.execute(
                    f"UPDATE t SET {HOT_VALUES[path.stem]} WHERE rowid % 3 = 0"
                )
            if path.stem.startswith(("inbound", "posts", "sku", "pack")):
                connection.execute("INSERT INTO t FROM t WHERE rowid % 20 = 1")
                connection.execute("INSERT INTO t DEFAULT VALUES")
            connection.table("t").write_parquet(
                str(warehouse_dir / path.name), row_group_size=2048
            )
    return str(warehouse_dir)


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize(("plan", "statement"), PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, folder, plan, statement):
    expected = run_duckdb_sql(statement, folder)
    assert expected.num_rows > 0
    assert_same_rows(plan(spark, folder).toArrow(), expected)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [case for case in PLANS_WITH_SQL if JOIN_PLAN_PATTERN.match(case.id)],
)
def test_large_table_strategies_match_reference_sql(
    spark, folder, as_if_huge, plan, statement
):
    assert_same_rows(plan(spark, folder).toArrow(), run_duckdb_sql(statement, folder))


def test_snapshot_matches_projection_and_assigns_new_ids(spark, folder):
    inserted = stock.stock_snapshot(spark, folder).toArrow()
    assert_same_rows(
        inserted.drop_columns("id"), run_duckdb_sql(stock_sql.STOCK_PROJECTION, folder)
    )
    ((max_existing_id,),) = to_tuples(
        run_duckdb_sql("SELECT max(id) FROM stock_history", folder)
    )
    ids = inserted["id"].to_pylist()
    assert len(set(ids)) == len(ids) and min(ids) > max_existing_id


def test_chunked_export_writes_all_rows_and_respects_chunk_size(spark, folder):
    written = exports.csv_export_chunked(spark, folder, chunk_rows=1000).toArrow()
    statement = (
        f"SELECT {record(COLUMNS['inbound_lines'])} AS record FROM inbound_lines"
    )
    assert_same_rows(
        written.drop_columns("file_name"), run_duckdb_sql(statement, folder)
    )
    assert max(Counter(written["file_name"].to_pylist()).values()) == 1000


def test_streaming_sync_inserts_one_source_row_per_missing_key(spark, folder):
    inserted = to_tuples(syncing.sync_stream_by_key(spark, folder).toArrow())
    statement = """
        SELECT sortir_id, sortir_line_id, sku, qty, add_time
        FROM inbound_lines ANTI JOIN inbound_replica USING (sortir_id, sortir_line_id)
        WHERE sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL
    """
    candidates = set(to_tuples(run_duckdb_sql(statement, folder)))
    assert set(inserted) <= candidates
    assert sorted(row[:2] for row in inserted) == sorted(
        {row[:2] for row in candidates}
    )


def test_sync_gap_estimate_is_within_tolerance(spark, folder):
    statement = """
        SELECT count(*) FILTER (s), count(*) FILTER (t), count(*) FILTER (NOT t)
        FROM (SELECT bool_or(side) AS s, bool_or(NOT side) AS t
              FROM (SELECT *, true AS side FROM inbound_lines
                    UNION ALL SELECT *, false FROM inbound_replica)
              WHERE sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL
              GROUP BY sortir_id, sortir_line_id)
    """
    (exact_counts,) = to_tuples(run_duckdb_sql(statement, folder))
    assert replicas.sync_gap_approx(spark, folder).first()[2:] == pytest.approx(
        exact_counts, rel=0.02
    )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    estimates = profiles.key_candidates_approx(spark, folder).collect()
    assert len(estimates) == len(COLUMNS["inbound_lines"] + COLUMNS["posts"])
    for table, column, row_count, null_count, distinct_count in estimates:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        statement = f"SELECT {count_exprs} FROM {table}"
        (exact_counts,) = to_tuples(run_duckdb_sql(statement, folder))
        assert (row_count, null_count, distinct_count) == (
            *exact_counts[:2],
            pytest.approx(exact_counts[2], rel=0.03),
        )


def test_split_points_are_evenly_spaced_quantiles(spark, folder):
    timestamps = to_tuples(
        run_duckdb_sql(
            "SELECT add_time FROM inbound_lines WHERE add_time NOTNULL", folder
        )
    )
    split_points = profiles.export_split_points(spark, folder).collect()
    assert len(split_points) == 15
    for split_no, split_point in split_points:
        lower_rank = sum(ts < split_point for (ts,) in timestamps) / len(timestamps)
        upper_rank = sum(ts <= split_point for (ts,) in timestamps) / len(timestamps)
        assert (
            lower_rank < upper_rank
            and lower_rank - 0.005 <= split_no / 16 <= upper_rank + 0.005
        )


def test_fallback_parsed_expiry_dates_match_strptime(spark, folder):
    date_formats = (
        "%a, %d %b %Y %H:%M:%S GMT",
        "%d %b %Y",
        "%Y%m%d",
        "%m/%d/%y",
        " %Y-%m-%d",
    )

    def parse_date(text):
        for date_format in date_formats:
            with suppress(ValueError):
                return str(datetime.strptime(text, date_format))
        return None

    dates_df = cleaning.normalize_free_form_dates(spark, folder)
    fallback_rows = dates_df.filter(
        "date_outcome IN ('rescued', 'unreadable')"
    ).collect()
    assert {row.date_outcome for row in fallback_rows} == {"rescued", "unreadable"}
    assert [row.cleaned_utc for row in fallback_rows] == [
        parse_date(row.expiry_text) for row in fallback_rows
    ]
