"""Exceptions that callers can handle. Each leaves the target unchanged."""


class RowferryError(Exception):
    """Base class for all errors that the library raises explicitly."""


class ConfigurationError(RowferryError):
    """A setting or an argument is missing or out of range."""


class ConnectionFailed(RowferryError):
    """An endpoint cannot be reached."""


class TableNotFound(RowferryError):
    """The endpoint has no table with the given name (case-insensitive)."""


class TableExists(RowferryError):
    """A table with the given name already exists (case-insensitive)."""


class NotWritable(RowferryError):
    """The table is read-only, or its storage does not safely support the operation."""


class InvalidQuery(RowferryError):
    """The query is not a single SELECT statement with distinct column names."""


class ColumnMismatch(RowferryError):
    """A column name is duplicated or missing from the table schema."""


class NotNullViolation(RowferryError):
    """The input rows contain a null in a NOT NULL column."""

    def __init__(self, table: str, offered_rows: int, violating_rows: int):
        super().__init__(
            f"{violating_rows} of {offered_rows} rows break the NOT NULL columns of {table}"
        )
        self.offered_rows = offered_rows
        self.violating_rows = violating_rows


class EmptyResult(RowferryError):
    """There are no rows to export or restore."""


class OutputExists(RowferryError):
    """The export output already exists and overwriting was not requested."""


class BackupNotFound(RowferryError):
    """The file or folder to restore from does not exist."""


class BackupMismatch(RowferryError):
    """A backup does not match the expected data, or was modified during a restore."""


class RecordTooLarge(RowferryError):
    """A CSV record exceeds Spark's maximum value size, most likely due to an unbalanced quote."""


class ForeignKeyViolation(RowferryError):
    """An input row references a parent row that does not exist."""
