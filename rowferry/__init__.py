"""Copy, sync, back up, restore and snapshot tables with Spark."""

import sys

from pyspark import cloudpickle

from rowferry.errors import RowferryError
from rowferry.functions.coercion import DateReading
from rowferry.operators.archiving import archive_months
from rowferry.operators.copying import (
    copy_data,
    copy_structure,
    copy_table,
    query_to_table,
)
from rowferry.operators.estimate import estimate_export
from rowferry.operators.export import backup_tables, export_query, export_rows
from rowferry.operators.restore import restore_csv, restore_in_batches
from rowferry.operators.snapshot import MasterData, StockScope, take_snapshot
from rowferry.operators.sync import sync_table, sync_tables
from rowferry.operators.verification import verify_backup
from rowferry.runtime.scratch import scratch_space
from rowferry.sources.folder import FolderEndpoint
from rowferry.sources.jdbc import JdbcEndpoint
from rowferry.sources.rules import ForeignKey, Index, TableRules

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DateReading",
    "FolderEndpoint",
    "ForeignKey",
    "Index",
    "JdbcEndpoint",
    "MasterData",
    "RowferryError",
    "StockScope",
    "TableRules",
    "archive_months",
    "backup_tables",
    "copy_data",
    "copy_structure",
    "copy_table",
    "estimate_export",
    "export_query",
    "export_rows",
    "query_to_table",
    "restore_csv",
    "restore_in_batches",
    "scratch_space",
    "sync_table",
    "sync_tables",
    "take_snapshot",
    "verify_backup",
]
