"""Stock balance updated incrementally from inbound lines, without waiting for the nightly snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from rowferry.operators.snapshot import (
    STOCK_KEY,
    MasterData,
    StockScope,
    filter_by_scope,
    get_pallet_setups,
)
from rowferry.runtime.files import Location
from rowferry.runtime.frames import exprs
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.table import Table
from rowferry.streaming.runner import StreamReport, run_available_now

BALANCE_SCHEMA = """organization_id string, warehouse_id string, customer_id string, sku string,
    row_count bigint, qty_pallet decimal(28,3), qty_each decimal(38,3),
    last_add_time timestamp_ntz, version bigint"""

# Compact the table once it has grown by this factor. This limits the stale totals that readers
# scan, while all compactions combined write at most 1.5 rows per updated total.
_COMPACTION_GROWTH_FACTOR = 3


def get_current_balance(balance_table: Table) -> DataFrame:
    """Return the latest totals per SKU and warehouse from a ``maintain_live_balance`` table."""
    latest = max_by(
        struct("row_count", "qty_pallet", "qty_each", "last_add_time"), "version"
    )
    key_columns = [name for name in balance_table.schema.names if name in STOCK_KEY]
    return (
        balance_table.read()
        .groupBy(*key_columns)
        .agg(latest.alias("latest"))
        .select(*key_columns, "latest.*")
    )


def maintain_live_balance(
    lines_df: DataFrame,
    master_data: MasterData,
    scope: StockScope,
    target: Endpoint,
    table_name: str,
    checkpoint: Location,
    *,
    every: str | None = None,
) -> StreamReport:
    """Update ``table_name`` after each batch so ``get_current_balance`` reflects all lines so far.

    Lines are aggregated before the join with master data. This keeps the state to one row per SKU
    and warehouse, partially aggregates hot SKUs in each task, and avoids join skew. Each batch
    appends only the totals it changed, as a new ``version``; a replay appends the same totals again.
    """
    balance_table = target.table_or_create(
        table_name, StructType.fromDDL(BALANCE_SCHEMA)
    )
    counts_by_version = dict(balance_table.read().groupBy("version").count().collect())
    totals_df = (
        filter_by_scope(lines_df, scope)
        .groupBy(*STOCK_KEY)
        .agg(
            *exprs(
                "count(*) AS lines",
                "sum(qty) AS pallets",
                "max(add_time) AS last_add_time",
            )
        )
    )
    with ScratchDir.temporary(target.spark) as scratch:
        setups_df = scratch.pin(
            get_pallet_setups(master_data, scope)
            .groupBy(*STOCK_KEY)
            .agg(
                *exprs(
                    "sum(copies) AS copies", "sum(copies * units_per_pallet) AS units"
                )
            )
        )

        def write_batch(batch_df: DataFrame, load_id: str) -> int:
            version = max(counts_by_version, default=0) + 1
            updates_df = batch_df.join(setups_df, STOCK_KEY).selectExpr(
                *STOCK_KEY,
                "lines * copies AS row_count",
                "pallets * copies AS qty_pallet",
                "pallets * units AS qty_each",
                "last_add_time",
                f"{version}L AS version",
            )
            written_count = counts_by_version[version] = balance_table.append(
                updates_df
            )
            baseline_count = counts_by_version[min(counts_by_version)]
            if (
                sum(counts_by_version.values())
                > _COMPACTION_GROWTH_FACTOR * baseline_count
            ):
                compacted_df = get_current_balance(balance_table).withColumn(
                    "version", lit(version)
                )
                counts_by_version.clear()
                counts_by_version[version] = balance_table.replace_all(compacted_df)
            return written_count

        return run_available_now(
            totals_df, checkpoint, write_batch, every=every, output_mode="update"
        )
