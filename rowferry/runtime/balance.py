"""Partition sizing and key salting to balance work across tasks, even with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

SALT_COLUMN = "_salt"
KEY_ROW_COUNT_COLUMN = "_rows_of_key"

# Each task produces a sketch. Pre-aggregating by this group avoids merging them all in one task.
TASK_GROUP_EXPR = "spark_partition_id() % 256"

# Compressed input sizes: a trivial workload for one task, and Spark's minimum split size.
SMALL_INPUT_BYTES = 2 * 2**20
FULL_TASK_BYTES = 4 * 2**20

_MAX_SALT_BUCKETS = 4096
_NARROW_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (very large if unknown) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(rows: DataFrame, bytes_per_task: int | None = None) -> int:
    """Return the session's shuffle partition count, or fewer if the input is too small for it."""
    tasks_by_size = math.ceil(
        estimated_bytes(rows) / (bytes_per_task or SMALL_INPUT_BYTES)
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(max(tasks_by_size, cores), get_shuffle_partitions(rows))


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = estimated_bytes(rows) > cores * FULL_TASK_BYTES
    return rows if is_large else rows.repartition(cores, *keys)


def repartition_with_salt(rows: DataFrame, key_expr: str) -> DataFrame:
    """Repartition by ``key_expr``, salting hot keys to spread them across tasks."""
    salt_expr = HotKeys.measure(rows, [key_expr]).salt([key_expr])
    salted_df = rows.selectExpr("*", f"{salt_expr} AS {SALT_COLUMN}")
    return salted_df.repartition(
        estimate_task_count(rows), F.expr(key_expr), SALT_COLUMN
    ).drop(SALT_COLUMN)


@dataclass(frozen=True)
class HotKeys:
    """The number of salt values for each key that would overload a task.

    Adaptive query execution detects skew by compressed size, so it misses millions of
    near-identical rows. This class uses row counts instead. Keys are counted by hash bucket, which
    bounds the data collected and shuffled regardless of key size or cardinality.
    """

    buckets: int
    splits: Mapping[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, key: Sequence[str]) -> HotKeys:
        """Count rows per hash bucket in a column-pruned scan, unless the input is known to be small.

        A composite key can only be hot if its numeric and temporal columns alone are, so string
        columns are read only in that case. Input that is already aggregated by key can supply its
        row counts in ``KEY_ROW_COUNT_COLUMN``.
        """
        num_partitions = min(get_shuffle_partitions(rows), _MAX_SALT_BUCKETS)
        no_hot_keys = cls(max(1024, 16 * num_partitions), {})
        if not key or estimated_bytes(rows) <= SMALL_INPUT_BYTES:
            return no_hot_keys
        key_fields = zip(key, rows.selectExpr(*key).schema, strict=True)
        narrow_key = [
            expr
            for expr, field in key_fields
            if isinstance(field.dataType, _NARROW_TYPES)
        ]
        if 0 < len(narrow_key) < len(key) and not cls.measure(rows, narrow_key).splits:
            return no_hot_keys
        count_expr = (
            F.sum(KEY_ROW_COUNT_COLUMN)
            if KEY_ROW_COUNT_COLUMN in rows.columns
            else count("*")
        )
        bucket_sizes = dict(
            rows.groupBy(F.expr(no_hot_keys._bucket(key))).agg(count_expr).collect()
        )
        avg_partition_rows = sum(bucket_sizes.values()) / num_partitions
        hot_buckets = {
            bucket: size
            for bucket, size in bucket_sizes.items()
            if size > avg_partition_rows / 2
        }
        # Splits of a quarter of the average partition keep tasks balanced despite hash collisions.
        return cls(
            no_hot_keys.buckets,
            {
                b: math.ceil(4 * size / avg_partition_rows)
                for b, size in hot_buckets.items()
            },
        )

    def salt(self, key: Sequence[str], spread_by: Sequence[str] = ()) -> str:
        """Return a SQL expression for a row's salt that is stable across task retries.

        By default the salt derives from the input partition ID. That spreads even identical rows,
        but blocks predicate pushdown. Hashing the ``spread_by`` values instead allows pushdown.
        """
        salt_source = (
            f"xxhash64({', '.join(spread_by)})" if spread_by else "spark_partition_id()"
        )
        return f"pmod({salt_source}, {self._parts(key)})" if self.splits else "0"

    def is_split(self, key: Sequence[str]) -> str:
        """Return a SQL predicate for whether a row's key has more than one salt value."""
        return f"{self._parts(key)} > 1" if self.splits else "false"

    def every_salt(self, key: Sequence[str]) -> str:
        """Return a generator expression that replicates a lookup row for each salt of its key."""
        return f"explode(sequence(0, {self._parts(key)} - 1))"

    def _bucket(self, key: Sequence[str]) -> str:
        return f"pmod(xxhash64({', '.join(key)}), {self.buckets})"

    def _parts(self, key: Sequence[str]) -> str:
        entries = ", ".join(
            f"{bucket}L, {num_salts}" for bucket, num_salts in self.splits.items()
        )
        return f"coalesce(try_element_at(map({entries}), {self._bucket(key)}), 1)"


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
