"""Materialize intermediate results in shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import ConfigurationError
from rowferry.runtime.files import TempFolder, HadoopPath
from rowferry.runtime.session import runs_in_one_process

_SCRATCH_OWNER: ContextVar[HadoopPath | None] = ContextVar(
    "scratch_owner", default=None
)


class ScratchDir:
    """A private folder under ``spark.checkpoint.dir``."""

    def __init__(self, parent: HadoopPath):
        self.folder = TempFolder(parent, "rowferry")
        self._tables: dict[DataFrame, TempFolder] = {}

    @classmethod
    def lasting(cls, spark: SparkSession) -> ScratchDir:
        """Return a directory for results that the caller will read later; see ``scratch_space``."""
        return cls(_SCRATCH_OWNER.get() or _get_scratch_root(spark))

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[ScratchDir]:
        """Yield a directory that is deleted when the context exits."""
        scratch = cls(_get_scratch_root(spark))
        try:
            yield scratch
        finally:
            scratch.folder.remove()

    def pin(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize the rows as Parquet and read them back, truncating their lineage."""
        path = TempFolder(self.folder, "table")
        rows.write.parquet(str(path), partitionBy=partition_by)
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
            path.pattern
        )
        self._tables[materialized_df] = path
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames returned by ``pin``. They must not be read again."""
        for df in dfs:
            self._tables.pop(df).remove()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Manage the scratch files backing the DataFrames that jobs return within this context.

    The files are deleted on exit, so write or collect the results before then. Files created
    outside any such context remain in ``spark.checkpoint.dir``.
    """
    with ScratchDir.temporary(spark) as scratch:
        token = _SCRATCH_OWNER.set(scratch.folder)
        try:
            yield
        finally:
            _SCRATCH_OWNER.reset(token)


def _get_scratch_root(spark: SparkSession) -> HadoopPath:
    location = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not location and not runs_in_one_process(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder shared by all executors"
        )
    return HadoopPath.at(spark, location or _create_local_scratch_root())


@cache
def _create_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="rowferry-")
