"""Prefilter rows by key before a shuffle, using the Bloom filter from Spark's runtime join filters.

Spark caps the filter at 8 MiB regardless of the key count. The false positive rate is low up to
4 million keys and grows beyond that. To support more keys, raise both ``maxNumBits`` and
``maxNumItems`` under ``spark.sql.optimizer.runtime.bloomFilter``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from rowferry.functions.rows import hash_columns
from rowferry.functions.sql_text import quoted
from rowferry.runtime.frames import exprs
from rowferry.runtime.scratch import ScratchDir

BITS_PER_KEY = 16
KEYS_PER_TASK = 2**20

# With fewer bits per key, the false positive rate is too high for the filter to be worth building.
MIN_BITS_PER_KEY = 2


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep every row whose key is in ``keys_df``, plus some false positives. Null keys match.

    Key column types must match on both sides. ``keys_df`` is evaluated eagerly, and only once.
    """
    spark = df.sparkSession
    key_schema = df.selectExpr(*map(quoted, key_columns)).schema
    key_hash = expr(hash_columns(filter(_is_hashable, key_schema)))
    hashes_df = ScratchDir.lasting(spark).pin(
        keys_df.select(key_hash.alias("key_hash"))
    )
    key_count = hashes_df.count()
    if key_count == 0:
        return df.limit(0)
    max_bits = int(spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.maxNumBits"))
    if key_count * MIN_BITS_PER_KEY > max_bits:
        return df

    # A single task merges all partial filters, so use only as many partitions as the keys need.
    partitioned_df = hashes_df.repartition(
        math.ceil(key_count / KEYS_PER_TASK), "key_hash"
    )
    agg_args = exprs(
        "key_hash", f"{key_count}L", f"{min(key_count * BITS_PER_KEY, max_bits)}L"
    )
    bloom_df = partitioned_df.select(
        _call_internal_function(spark, "aggregate.BloomFilterAggregate", *agg_args)
    )
    return df.filter(
        _call_internal_function(
            spark, "BloomFilterMightContain", bloom_df.scalar(), key_hash
        )
    )


def _is_hashable(column: StructField) -> bool:
    """Exclude maps, which Spark cannot hash, and collated strings, whose hashes may differ when equal."""
    type_name = column.dataType.simpleString()
    return "map<" not in type_name and " collate " not in type_name


def _call_internal_function(spark: SparkSession, name: str, *args: Column) -> Column:
    """Build a column from a Catalyst expression that neither SQL nor PySpark exposes."""
    expr_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{name}"
    )
    expr_utils = getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils")
    return Column(
        expr_utils.column(expr_class(*(expr_utils.expression(arg._jc) for arg in args)))
    )
