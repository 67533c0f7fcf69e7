"""Sandbox for running jobs end to end on scratch copies without modifying the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.restore import REJECTS_SCHEMA
from rowferry.plans.warehouse import REPLICAS, warehouse
from rowferry.runtime.files import is_hidden
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.folder import FolderEndpoint, FolderTable
from rowferry.sources.rules import TableRules
from rowferry.streaming.runner import read_parquet_stream

_INITIAL_COPY_LOAD = "copy"


class Sandbox:
    """Job environment with the warehouse as ``source`` and an empty ``target``.

    The target is stored in a new, shared scratch folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.source = warehouse(spark, folder)
        self.folder = ScratchDir.lasting(spark).folder
        self.target = FolderEndpoint(spark, self.folder / "tables")

    def copy_of(
        self, table_name: str, name: str | None = None, rules: TableRules | None = None
    ) -> FolderTable:
        """Copy a source table to the target, inheriting its name and rules unless overridden."""
        source_table = self.source.table(table_name)
        target_table = self.target.create(
            name or table_name, source_table.schema, rules or source_table.rules
        )
        target_table.append(
            target_table.arranged(source_table.read()), load=_INITIAL_COPY_LOAD
        )
        return target_table

    def replica_of(self, table_name: str) -> FolderTable:
        """Copy a source table's replica to the target, under the source table's name."""
        return self.copy_of(REPLICAS[table_name], name=table_name)

    def empty_like(self, table_name: str) -> FolderTable:
        """Create an empty target table with a source table's schema but none of its rules."""
        return self.target.create(table_name, self.source.table(table_name).schema)

    def rejects(self) -> FolderTable:
        """Create an empty target table for records rejected during a restore."""
        return self.target.create("rejects", REJECTS_SCHEMA)

    def arrivals(self, table_name: str) -> Iterator[DataFrame]:
        """Replay a table as a stream, yielding it once for each of two runs to simulate a restart.

        Rows are hash-partitioned into three batches, regardless of their order or keys. Two
        batches land before the first run, and the third before the second run.
        """
        source_df = self.source.read(table_name)
        staging_dir = self.folder / "deliveries"
        landing_dir = self.folder / "landing"
        batched_df = source_df.selectExpr(
            "*", "pmod(xxhash64(monotonically_increasing_id()), 3) AS delivery"
        )
        batched_df.write.parquet(str(staging_dir), partitionBy="delivery")
        landing_dir.make_folder()
        for batch_ids in ((0, 1), (2,)):
            files_per_batch = 1
            for batch_id in batch_ids:
                batch_dir = staging_dir / f"delivery={batch_id}"
                if files := [
                    name for name in batch_dir.listing() if not is_hidden(name)
                ]:
                    batch_dir.move_to(landing_dir / f"delivery-{batch_id}")
                    files_per_batch = max(files_per_batch, len(files))
            yield read_parquet_stream(
                self.spark, landing_dir, source_df.schema, files_per_batch
            )


def read_added_rows(table: FolderTable) -> DataFrame:
    """Return the rows added to a table since ``Sandbox.copy_of`` created it."""
    return table.read_except([_INITIAL_COPY_LOAD])


class _SimulatedCrash(Exception):
    """Raised to abort a job mid-run and simulate a crash."""


@contextmanager
def stopping_at(step: int) -> Iterator[Callable[[object], None]]:
    """Yield a progress callback that aborts the enclosed job on call number ``step`` (1-based)."""
    call_counter = count(1)

    def crash_hook(_progress: object) -> None:
        if next(call_counter) == step:
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        yield crash_hook
