"""Helpers for building DataFrames, observing row counts and running Spark jobs concurrently."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from functools import reduce
from threading import Thread
from typing import Any, TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from rowferry.functions.sql_text import literal

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept SQL."""
    return [expr(expression) for expression in expressions]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side job metadata without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports that share a schema, prepending a ``table_name`` column."""
    return union_all(
        report.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, report in reports.items()
    )


class RowCountObserver:
    """Count the rows that match each condition while ``rows`` is written.

    Do not shuffle between the observation and the write. Spark counts a final-stage task once,
    but counts an upstream task again if it is recomputed after an executor is lost.
    """

    def __init__(self, rows: DataFrame, **conditions: str):
        self._observation = Observation()
        count_exprs = (
            f"count_if({condition}) AS {name}" for name, condition in conditions.items()
        )
        self.rows = rows.observe(self._observation, *exprs(*count_exprs))

    def __getitem__(self, name: str) -> int:
        """Return the named count, blocking until the rows have been written."""
        return self._observation.get[name]

    def when_counted(self, callback: Callable[[], None]) -> None:
        """Invoke ``callback`` in the background if and when the caller runs an action on ``rows``."""

        def wait_for_metrics() -> None:
            with suppress(Py4JError):
                if self._observation.get:
                    callback()

        Thread(target=wait_for_metrics, daemon=True).start()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a job for each item concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
