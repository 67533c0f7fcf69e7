"""Plans that apply backup formatting and restore cleaning to the warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import cleaning
from rowferry.plans.warehouse import LINE_KEY, read_table
from rowferry.runtime.frames import RowCountObserver

log = logging.getLogger(__name__)


def csv_encode_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each stock history row as a backup CSV record."""
    return cleaning.encode_rows(read_table(spark, folder, "stock_history"))


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts with their timestamps formatted as backup strings."""
    return cleaning.format_timestamps(read_table(spark, folder, "app_users"))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace empty strings in the inbound lines with null, as a restore would."""
    return cleaning.empty_to_null(read_table(spark, folder, "inbound_lines"))


def normalize_dates(
    spark: SparkSession, folder: str, time_zone: str = "+07:00"
) -> DataFrame:
    """Normalize each line's expiry date string to both UTC and a local time zone.

    Unrecognised dates are counted during execution and logged once the result is evaluated.
    """
    utc_df = cleaning.normalize_dates(
        _read_expiry_dates(spark, folder), "expiry_text", "cleaned_utc"
    )
    cleaned_df = cleaning.normalize_dates(
        utc_df, "expiry_text", "cleaned_local", time_zone
    )
    observer = RowCountObserver(
        cleaned_df, unread=cleaning.is_unrecognised_date("expiry_text", "cleaned_utc")
    )
    observer.when_counted(
        lambda: log.info("%d dates not recognised", observer["unread"])
    )
    return observer.rows


def normalize_free_form_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's expiry as a UTC timestamp where possible, and report the parsing method."""
    return cleaning.parse_dates_with_fallback(
        _read_expiry_dates(spark, folder), "expiry_text", "cleaned_utc"
    )


def _read_expiry_dates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbound_lines").select(*LINE_KEY, "expiry_text")
