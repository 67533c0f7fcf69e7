"""Daily stock snapshot: convert inbound lines from pallets to units and append them to the history.

String keys match exactly, null keys never match, and duplicate master rows fan out a line. The
master tables are pre-aggregated to row counts per key and joined to each other first. As a result,
the lines (by far the largest table) are shuffled at most once, in a join that splits skewed article
keys, and duplicates are expanded only for matching lines.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from rowferry.functions.sql_text import all_of, is_in, literal
from rowferry.runtime.balance import get_shuffle_partitions
from rowferry.runtime.frames import RowCountObserver, exprs, map_concurrently
from rowferry.runtime.joins import join_lookup, salt_join_inputs
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.rules import Index, TableRules
from rowferry.sources.table import Table

log = logging.getLogger(__name__)

ARTICLE_KEY = ["organization_id", "customer_id", "sku"]
STOCK_KEY = [*ARTICLE_KEY, "warehouse_id"]
PACK_KEY = ["organization_id", "pack_id"]

# Warehouse system codes: pallet unit of measure, active flag, and defaults for new history rows.
PALLET_UOM = "PL"
ACTIVE_FLAG = "Y"
OPEN_STATUS = "00"
FIRST_VERSION = 100
OPERATION_SEQUENCE_FLAG = 2016
RECORDED_BY = "UDFTIMER"

# Snapshots run early in the morning and record the previous day's stock.
STOCK_DATE_LAG = timedelta(days=1)

# Lines are exploded in two stages to keep arrays small, even with billions of copies.
_MAX_COPIES_PER_CHUNK = 2**16

HISTORY_RULES = TableRules(
    primary_key=("id",),
    indexes=(Index("by_stock_day", ("stock_date", "warehouse_id")),),
    not_null=("id",),
    auto_id="id",
)


@dataclass(frozen=True)
class MasterData:
    """Master tables for articles, their pack assignments per warehouse, and units per pack."""

    sku_master: DataFrame
    sku_warehouse: DataFrame
    pack_details: DataFrame

    @classmethod
    def read_from(cls, endpoint: Endpoint) -> "MasterData":
        """Read the master tables from the endpoint, using the field names as table names."""
        table_names = [field.name for field in fields(cls)]
        return cls(*map_concurrently(endpoint.spark, endpoint.read, table_names))


@dataclass(frozen=True)
class StockScope:
    """Filters that select the stock included in a snapshot.

    Attributes:
        organization: Organization to include, or None for all.
        warehouses: Warehouses to include, or None for all.
        pack_owner: Use only this customer's packs, regardless of who owns the goods. If None, each
            customer's lines use that customer's own packs.
        active_only: Exclude article rows that are not flagged as active.
    """

    organization: str | None = None
    warehouses: Sequence[str] | None = None
    pack_owner: str | None = None
    active_only: bool = False

    @property
    def owner_value(self) -> str:
        """The SQL expression that ``pack_owner`` must equal for a pack to be in scope."""
        return "customer_id" if self.pack_owner is None else literal(self.pack_owner)


def filter_by_scope(df: DataFrame, scope: StockScope) -> DataFrame:
    """Apply each scope filter whose column is present in the DataFrame."""
    conditions = {"pack_owner": f"pack_owner = {scope.owner_value}"}
    if scope.organization is not None:
        conditions["organization_id"] = (
            f"organization_id = {literal(scope.organization)}"
        )
    if scope.warehouses is not None:
        conditions["warehouse_id"] = is_in("warehouse_id", scope.warehouses)
    if scope.active_only:
        conditions["active_flag"] = f"active_flag = '{ACTIVE_FLAG}'"
    return df.filter(
        all_of(
            condition
            for column, condition in conditions.items()
            if column in df.columns
        )
    )


def join_articles(df: DataFrame, master_data: MasterData) -> DataFrame:
    """Add ``active_flag``, dropping rows with no matching article."""
    articles = _counted(master_data.sku_master, "articles", *ARTICLE_KEY, "active_flag")
    return _explode_by_counts(join_lookup(df, articles, ARTICLE_KEY), "articles")


def join_warehouse_packs(df: DataFrame, master_data: MasterData) -> DataFrame:
    """Add ``pack_id``, which is null where the article is not set up in the warehouse."""
    return _explode_by_counts(
        join_lookup(df, _count_warehouse_packs(master_data), STOCK_KEY, "left"), "packs"
    )


def join_pallet_sizes(df: DataFrame, master_data: MasterData) -> DataFrame:
    """Add ``pack_owner`` and ``units_per_pallet``, null where the pack has no pallet size."""
    return _explode_by_counts(
        join_lookup(df, _count_pallet_sizes(master_data), PACK_KEY, "left"), "sizes"
    )


def get_pallet_sizes(master_data: MasterData) -> DataFrame:
    """Return the owner and units per pallet from each pack's pallet rows."""
    return master_data.pack_details.filter(f"pack_uom = '{PALLET_UOM}'").selectExpr(
        *PACK_KEY, "customer_id AS pack_owner", "qty AS units_per_pallet"
    )


def join_lines_with_packs(lines: DataFrame, master_data: MasterData) -> DataFrame:
    """Inner join lines to articles, then left join packs to keep lines with no pack setup.

    Both joins use the same article key and salt, so the lines are shuffled at most once.
    """
    articles = _counted(master_data.sku_master, "articles", *ARTICLE_KEY, "active_flag")
    packs = _join_pack_sizes(_count_warehouse_packs(master_data), master_data, "left")
    lines, (articles, packs), salt_columns = salt_join_inputs(
        lines, [articles, packs], ARTICLE_KEY
    )
    join_key = [*ARTICLE_KEY, *salt_columns]
    aliases = {name: f"_pack_{name}" for name in (*join_key, "warehouse_id")}
    # An equality predicate would add warehouse_id to the join key and trigger another shuffle.
    same_warehouse = (
        "warehouse_id <= _pack_warehouse_id AND warehouse_id >= _pack_warehouse_id"
    )
    join_condition = all_of(
        [*(f"{name} = {aliases[name]}" for name in join_key), same_warehouse]
    )
    joined = lines.join(articles, join_key).join(
        packs.withColumnsRenamed(aliases), *exprs(join_condition), "left"
    )
    return _explode_by_counts(
        joined.drop(*salt_columns, *aliases.values()), "articles", "packs", "sizes"
    )


def get_pallet_setups(master_data: MasterData, scope: StockScope) -> DataFrame:
    """Return the packs and pallet sizes per article and warehouse, with fan-out as ``copies``."""
    articles = _counted(
        filter_by_scope(master_data.sku_master, scope), "articles", *ARTICLE_KEY
    )
    packs = filter_by_scope(_count_warehouse_packs(master_data), scope).join(
        articles, ARTICLE_KEY
    )
    return filter_by_scope(
        _join_pack_sizes(packs, master_data, "inner"), scope
    ).selectExpr(
        *STOCK_KEY, "pack_id", "units_per_pallet", "articles * packs * sizes AS copies"
    )


def snapshot_rows(
    lines: DataFrame,
    master_data: MasterData,
    scope: StockScope,
    run_time: datetime,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Build the history rows for a snapshot taken at ``run_time``, without assigning ids."""
    stock = _build_scoped_stock(
        lines, master_data, scope, scratch or ScratchDir.lasting(lines.sparkSession)
    )
    return _to_history_rows(stock.selectExpr("*", f"{literal(run_time)} AS run_time"))


def take_snapshot(
    lines: DataFrame,
    master_data: MasterData,
    history: Table,
    scope: StockScope,
    run_time: datetime,
    *,
    replace_day: bool = False,
) -> int:
    """Atomically write a snapshot to the history table and return the number of rows written.

    Args:
        replace_day: Overwrite the day's existing rows, even if the snapshot is empty, so that
            reruns are idempotent. Partition the history by ``stock_date`` to keep this cheap.
    """
    stock_date = (run_time - STOCK_DATE_LAG).date()
    with ScratchDir.temporary(lines.sparkSession) as scratch:
        snapshot_df = snapshot_rows(lines, master_data, scope, run_time, scratch)
        if replace_day:
            written_count = history.replace_days(
                snapshot_df, "stock_date", [stock_date]
            )
        else:
            written_count = history.append(snapshot_df)
    log.info(
        "Recorded %d rows of stock for %s in %s",
        written_count,
        stock_date,
        history.name,
    )
    return written_count


def find_missed_days(history: Table, first_day: date, last_day: date) -> list[date]:
    """Return the dates in the inclusive range that have no rows in the history table."""
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    recorded_days = (
        history.read_days("stock_date", days).selectExpr("date(stock_date)").distinct()
    )
    return sorted(set(days) - {day for (day,) in recorded_days.collect()})


def backfill(
    lines: DataFrame,
    master_data: MasterData,
    history: Table,
    scope: StockScope,
    *,
    first_day: date,
    last_day: date,
    run_at: time,
) -> int:
    """Backfill each missed day from the lines scanned by its run time; return the row count.

    The joins run once for all days, and all days are written in a single commit.
    """
    missed_days = find_missed_days(history, first_day, last_day)
    if not missed_days:
        return 0
    run_times = [
        literal(datetime.combine(day, run_at) + STOCK_DATE_LAG) for day in missed_days
    ]
    with ScratchDir.temporary(lines.sparkSession) as scratch:
        stock = (
            _build_scoped_stock(
                lines.filter(f"add_time <= {run_times[-1]}"),
                master_data,
                scope,
                scratch,
            )
            .selectExpr("*", f"explode(array({', '.join(run_times)})) AS run_time")
            .filter("add_time <= run_time")
        )
        written_count = history.append(_to_history_rows(stock))
    log.info(
        "Recorded %d rows of stock for %d missed days in %s",
        written_count,
        len(missed_days),
        history.name,
    )
    return written_count


def _build_scoped_stock(
    lines: DataFrame, master_data: MasterData, scope: StockScope, scratch: ScratchDir
) -> DataFrame:
    """Join in-scope lines to their packs, emitting one row per matching master row combination."""
    # Materialize the setups so that Spark knows their size before planning a shuffle of the lines.
    observer = RowCountObserver(
        get_pallet_setups(master_data, scope), huge=f"copies > {_MAX_COPIES_PER_CHUNK}"
    )
    joined = join_lookup(
        filter_by_scope(lines, scope), scratch.pin(observer.rows), STOCK_KEY
    )
    return _explode_by_counts(joined, "copies", spread=observer["huge"] > 0)


def _join_pack_sizes(packs: DataFrame, master_data: MasterData, how: str) -> DataFrame:
    sizes = _count_pallet_sizes(master_data)
    return join_lookup(
        packs, sizes, PACK_KEY, how, keyed_like=master_data.sku_warehouse
    )


def _count_warehouse_packs(master_data: MasterData) -> DataFrame:
    return _counted(master_data.sku_warehouse, "packs", *STOCK_KEY, "pack_id")


def _count_pallet_sizes(master_data: MasterData) -> DataFrame:
    return _counted(
        get_pallet_sizes(master_data),
        "sizes",
        *PACK_KEY,
        "pack_owner",
        "units_per_pallet",
    )


def _counted(df: DataFrame, count_column: str, *columns: str) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``count_column``."""
    return df.groupBy(*exprs(*columns)).agg(*exprs(f"count(*) AS {count_column}"))


def _explode_by_counts(
    df: DataFrame, *count_columns: str, spread: bool = False
) -> DataFrame:
    """Repeat each joined row by the product of its ``_counted`` counts; unmatched (null) means 1.

    Args:
        spread: Distribute the copies of a row across tasks, at the cost of a shuffle.
    """
    multiplier = " * ".join(f"coalesce({column}, 1)" for column in count_columns)
    chunks = df.selectExpr(
        "*",
        f"explode(sequence({multiplier}, 1, -{_MAX_COPIES_PER_CHUNK})) AS _remaining",
    )
    if spread:
        chunks = chunks.repartition(get_shuffle_partitions(df))
    explode_expr = (
        f"explode(sequence(1, least(_remaining, {_MAX_COPIES_PER_CHUNK}))) AS _copy"
    )
    return chunks.selectExpr("*", explode_expr).drop(
        *count_columns, "_remaining", "_copy"
    )


def _to_history_rows(stock: DataFrame) -> DataFrame:
    return stock.selectExpr(
        "organization_id",
        "warehouse_id",
        "sortir_id",
        "sortir_line_id",
        "customer_id",
        "pallet_id",
        "ean",
        "qty AS qty_pallet",
        "CAST(qty * units_per_pallet AS DECIMAL(28, 3)) AS qty_each",
        "pack_id AS packey",
        "sku",
        f"run_time - INTERVAL {STOCK_DATE_LAG.days} DAY AS stock_date",
        f"'{OPEN_STATUS}' AS status",
        "CAST(NULL AS TIMESTAMP_NTZ) AS stop_calculate_date",
        "string(NULL) AS note_text",
        *(f"string(NULL) AS udf{number:02}" for number in range(1, 6)),
        f"{FIRST_VERSION} AS current_version",
        f"{OPERATION_SEQUENCE_FLAG} AS opr_seq_flag",
        f"'{RECORDED_BY}' AS add_who",
        "run_time AS add_time",
        "string(NULL) AS edit_who",
        "CAST(NULL AS TIMESTAMP_NTZ) AS edit_time",
    )
