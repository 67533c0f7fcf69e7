"""Helpers for using caller-supplied columns with arbitrary names in an operator."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

from rowferry.functions.sql_text import quoted


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, so dots are not parsed as nested field access."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII text, ``lower`` gives the same result many times faster.
    return when(octet_length(text) == char_length(text), lower(text)).otherwise(
        translated
    )


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text as non-null UTF-8 bytes."""
    return docs_df.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )


class PassthroughRows:
    """Passes the caller's columns through an operator, aliased to avoid name collisions.

    ``rows`` holds the operator's own ``inputs`` followed by the caller's aliased columns.
    """

    def __init__(self, rows: DataFrame, **inputs: Column):
        self._aliases = [
            (name, f"_carried_{index}") for index, name in enumerate(rows.columns)
        ]
        aliases = (alias for _, alias in self._aliases)
        self.rows = rows.select(*inputs.values(), "*").toDF(*inputs, *aliases)

    def restored(self, rows: DataFrame, *outputs: str) -> DataFrame:
        """Restore the caller's columns and append ``outputs``, replacing any of the same name."""
        output_names = {name.lower() for name in outputs}
        passthrough = [
            (name, alias)
            for name, alias in self._aliases
            if name.lower() not in output_names
        ]
        return rows.select(
            *(col(alias).alias(name) for name, alias in passthrough), *outputs
        )
