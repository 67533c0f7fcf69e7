"""Incremental sync of a replica table from a stream of source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowferry.functions.sql_text import quoted
from rowferry.runtime.files import Location
from rowferry.runtime.joins import prefilter_by_id_ranges
from rowferry.sources.table import Table
from rowferry.streaming.runner import StreamReport, run_available_now


def sync_stream(
    rows: DataFrame,
    table: Table,
    key: Sequence[str],
    checkpoint: Location,
    *,
    every: str | None = None,
) -> StreamReport:
    """Insert exactly one row per new key, even if it arrives late or repeatedly.

    Rows with a null in any key column are skipped. Deduplicating against the target table avoids
    both unbounded streaming state and a watermark that would drop late rows. Both sides are
    deduplicated by key before the shuffle, so a frequently resent key causes no skew.
    """
    key = list(key)

    def write_batch(batch_df: DataFrame, load_id: str) -> int:
        deduped_df = batch_df.dropna(subset=key).dropDuplicates(key)
        existing_keys_df = prefilter_by_id_ranges(
            table.read(), batch_df, key[0]
        ).select(*map(quoted, key))
        # Both sides are already partitioned by key. Without the hint, Spark may join before deduplicating.
        new_df = deduped_df.join(
            existing_keys_df.distinct().hint("merge"), key, "left_anti"
        )
        return table.append(new_df, load=load_id)

    return run_available_now(rows, checkpoint, write_batch, every=every)
