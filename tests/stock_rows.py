"""Small warehouse test dataset in which each SKU is named for the master data case it covers."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rowferry import MasterData, StockScope, TableRules
from rowferry.operators.snapshot import HISTORY_RULES, snapshot_rows
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.table import Table
from tests.support import create_df

LINES_SCHEMA = """organization_id string, warehouse_id string, sortir_id bigint, sortir_line_id int,
    customer_id string, pallet_id string, ean string, sku string, qty decimal(18,3),
    add_time timestamp_ntz"""


def line(
    sku: str | None,
    qty: int | None = 1,
    *,
    customer: str = "C1",
    warehouse: str = "W0",
    at: datetime | None = None,
) -> tuple:
    return (
        "ORG1",
        warehouse,
        1,
        1,
        customer,
        "T1",
        "01",
        sku,
        qty and Decimal(qty),
        at,
    )


def make_master_data(spark: SparkSession) -> MasterData:
    skus = [
        ("C1", sku, "Y") for sku in ("A", "TWICE", "NOWHERE", "CASES", "NO_PACK", None)
    ]
    skus += [("C1", "TWICE", "N"), ("C2", "BORROWS", "y"), ("C2", "OWN_PACK", "Y")]
    pack_assignments = [
        ("C1", "A", "W0", "P10"),
        ("C1", "A", "W9", "P10"),
        ("C1", "TWICE", "W0", "P10"),
        ("C1", "UNKNOWN", "W0", "P10"),
        ("C1", "CASES", "W0", "CASE"),
        ("C1", "NO_PACK", "W0", None),
        ("C1", None, "W0", "P10"),
        ("C2", "BORROWS", "W0", "P10"),
        ("C2", "OWN_PACK", "W0", "P7"),
    ]
    packs = [("C1", "P10", "PL", 10), ("C1", "CASE", "CS", 6), ("C2", "P7", "PL", 7)]
    packs += [("C1", "P10", "pl", 99), ("C1", None, "PL", 99)]

    def create_master_df(schema_ddl: str, rows: list[tuple]) -> DataFrame:
        owner_ddl = "organization_id string, customer_id string"
        return create_df(
            spark, f"{owner_ddl}, {schema_ddl}", [("ORG1", *row) for row in rows]
        )

    return MasterData(
        create_master_df("sku string, active_flag string", skus),
        create_master_df(
            "sku string, warehouse_id string, pack_id string", pack_assignments
        ),
        create_master_df("pack_id string, pack_uom string, qty int", packs),
    )


def create_history_table(
    endpoint: Endpoint,
    lines_df: DataFrame,
    master_data: MasterData,
    rules: TableRules = HISTORY_RULES,
) -> Table:
    """Create an empty history table for snapshots of the given stock lines."""
    snapshot_df = snapshot_rows(
        lines_df, master_data, StockScope(), datetime(2025, 1, 1)
    )
    snapshot_df = snapshot_df.selectExpr("0L AS id", "*")
    return endpoint.create(
        "stock_history", snapshot_df.schema, endpoint.fitted(rules, snapshot_df)
    )
