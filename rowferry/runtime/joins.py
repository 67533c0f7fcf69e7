"""Skew-resistant joins between a large table and a lookup table.

Hot keys are salted (see ``balance.HotKeys``), and adaptive query execution (AQE) handles any
remaining skew. Inner, left, semi and anti joins are supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from rowferry.functions.sql_text import all_of, any_of, quoted
from rowferry.runtime.balance import SALT_COLUMN, HotKeys, estimated_bytes

ID_RANGES = 2**18
ID_RANGE_COUNT = 16


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure a lookup with a flat schema and broadcast it if it is within the session's threshold.

    Use this for a small result derived from large tables, whose size Spark does not know until it
    has also shuffled the other side. Above the threshold, the joins below shuffle and salt as usual.
    """
    threshold = _get_broadcast_threshold(lookup)
    if threshold < 0 or will_be_broadcast(lookup):
        return lookup
    varlen_cols = (
        quoted(name)
        for name, type_name in lookup.dtypes
        if type_name in ("string", "binary")
    )
    size_exprs = [
        str(16 * len(lookup.columns)),
        *(f"coalesce(octet_length({c}), 0)" for c in varlen_cols),
    ]
    size_bytes = lookup.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()[0]
    return broadcast(lookup) if size_bytes <= threshold else lookup


def will_be_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup has a broadcast hint or is small enough to be auto-broadcast."""
    has_hint = lookup._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
    return has_hint or estimated_bytes(lookup) <= _get_broadcast_threshold(lookup)


def prefilter_by_id_ranges(
    rows: DataFrame, ids_df: DataFrame, id_column: str
) -> DataFrame:
    """Before a join, drop the rows whose ID falls in a range that has no IDs in ``ids_df``.

    New IDs tend to be consecutive, so this prunes most of a large table's scan and shuffle. Up to
    ``ID_RANGE_COUNT`` coarse ranges are pushed down to the scan, so an old outlier ID barely widens
    it, and at most ``ID_RANGES`` finer ranges are broadcast. ``rows`` is returned unchanged if it
    is small enough to broadcast or the ID is not an integer.
    """
    id_expr = quoted(id_column)
    id_types = (df.selectExpr(id_expr).schema[0].dataType for df in (rows, ids_df))
    if will_be_broadcast(rows) or not all(
        isinstance(id_type, IntegralType) for id_type in id_types
    ):
        return rows
    min_id, max_id = ids_df.selectExpr(f"min({id_expr})", f"max({id_expr})").first()
    if min_id is None:
        return rows.limit(0)
    by_range = ids_df.groupBy(
        expr(f"{id_expr} DIV {(max_id - min_id) // ID_RANGE_COUNT + 1}")
    )
    bounds = by_range.agg(
        F.min(id_expr).alias("low"), F.max(id_expr).alias("high")
    ).collect()
    pruned_df = rows.filter(
        any_of(
            f"{id_expr} >= {low} AND {id_expr} <= {high}"
            for _, low, high in bounds
            if low is not None
        )
    )
    range_expr = f"{id_expr} DIV {(max_id - min_id) // ID_RANGES + 1}"
    ranges_df = ids_df.selectExpr(f"{range_expr} AS _id_range").distinct()
    return pruned_df.join(
        broadcast(ranges_df), expr(f"{range_expr} = _id_range"), "left_semi"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keyed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join on columns of the same name, salting hot keys. Null keys never match.

    Args:
        keyed_like: A DataFrame with the same hot keys as ``rows`` that is cheaper to measure.
        spread_by: Columns that vary within a hot key. Set this if the result may be filtered,
            since Spark only then pushes a filter below the salt; see ``HotKeys.salt``.
    """
    rows, (lookup,), salt_cols = salt_join_inputs(
        rows, [lookup], keys, keyed_like, spread_by
    )
    return rows.join(lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def salt_join_inputs(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str] | Mapping[str, str],
    keyed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, Sequence[DataFrame], list[str]]:
    """Add a salt column to every join input, and return the inputs and the extra join keys.

    The inputs are returned unchanged if no key is hot or every lookup will be broadcast.
    """
    if all(map(will_be_broadcast, lookups)):
        return rows, lookups, []
    key_exprs = (
        keys if isinstance(keys, Mapping) else {key: quoted(key) for key in keys}
    )
    # Equal values only have equal hashes if they have the same type and no collation.
    hash_keys = {
        quoted(key): key_expr
        for (key, key_expr), field in zip(
            key_exprs.items(), rows.selectExpr(*key_exprs.values()).schema
        )
        if all(field.dataType == lookup.schema[key].dataType for lookup in lookups)
        and " collate " not in field.dataType.simpleString()
    }
    hot_keys = HotKeys.measure(
        rows if keyed_like is None else keyed_like, list(hash_keys.values())
    )
    if not hot_keys.splits:
        return rows, lookups, []
    salt_expr = hot_keys.salt(list(hash_keys.values()), list(map(quoted, spread_by)))
    return (
        rows.selectExpr("*", f"{salt_expr} AS {SALT_COLUMN}"),
        [
            df.selectExpr(
                "*", f"{hot_keys.every_salt(list(hash_keys))} AS {SALT_COLUMN}"
            )
            for df in lookups
        ],
        [SALT_COLUMN],
    )


def build_salted_join_clause(
    rows: DataFrame, left: tuple[str, str, str], lookup: tuple[str, str, str]
) -> str:
    """Build an inner join for a SQL FROM clause, salting the left table's hot keys.

    Args:
        rows: The left table, used to detect hot keys.
        left, lookup: Each side's table or subquery, alias and join key. The keys must have the same
            type. Filter the left side in a subquery, since filters are not pushed below the salt.
    """
    (table, alias, key), (lookup_table, lookup_alias, lookup_key) = left, lookup
    condition = f"{lookup_alias}.{lookup_key} = {alias}.{key}"
    hot_keys = HotKeys.measure(rows, [key])
    if hot_keys.splits:
        table = f"(SELECT *, {hot_keys.salt([key])} AS {SALT_COLUMN} FROM {table})"
        lookup_table = f"(SELECT *, {hot_keys.every_salt([lookup_key])} AS {SALT_COLUMN} FROM {lookup_table})"
        condition += f" AND {lookup_alias}.{SALT_COLUMN} = {alias}.{SALT_COLUMN}"
    return f"{table} {alias} JOIN {lookup_table} {lookup_alias} ON {condition}"


def join_aggregate(
    rows: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    how: str,
) -> DataFrame:
    """Join rows to an aggregate that has one row per key, using null-safe equality.

    AQE only splits a skewed partition when both sides come directly from a shuffle, and a plain
    equi-join would reuse the aggregate's partitioning instead. The null-safe comparison requires a
    different partitioning, so the aggregate is reshuffled and the skew join optimization applies.

    Args:
        keys: Columns present on both sides, or a mapping from each key column of ``agg_df`` to a
            SQL expression over ``rows``.
    """
    key_exprs = (
        keys if isinstance(keys, Mapping) else {key: quoted(key) for key in keys}
    )
    rows, (agg_df,), salt_cols = salt_join_inputs(rows, [agg_df], key_exprs)
    key_exprs = {**key_exprs, **{name: name for name in salt_cols}}
    aliases = {key: f"_summary_key_{index}" for index, key in enumerate(key_exprs)}
    condition = all_of(
        f"{key_exprs[key]} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = rows.join(agg_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values(), *salt_cols)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
