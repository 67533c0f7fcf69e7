"""Table metadata beyond the schema: keys, indexes, constraints, defaults and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql.types import StructType

from rowferry.errors import ColumnMismatch


@dataclass(frozen=True)
class Index:
    """A named index on an ordered list of columns."""

    name: str
    columns: tuple[str, ...]
    unique: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. Values must match a parent row unless any key column is null."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def __str__(self) -> str:
        columns_sql = ", ".join(self.columns)
        parent_columns_sql = ", ".join(self.parent_columns)
        return f"FOREIGN KEY ({columns_sql}) REFERENCES {self.parent} ({parent_columns_sql})"


@dataclass(frozen=True)
class TableRules:
    """Keys, constraints and storage layout, copied between endpoints along with the schema.

    Every endpoint enforces ``not_null`` and ``foreign_keys`` on incoming rows. Only SQL databases
    enforce uniqueness; on other endpoints, keys determine how a sync compares rows, and
    ``operators.keys`` validates them on demand.

    Attributes:
        defaults: Constant default values for columns omitted from a load.
        time_defaults: Columns that default to the load timestamp when omitted.
        auto_id: Auto-increment column, populated when omitted from a load.
        day_column: Time column whose date is used to partition a folder table.
        text_widths: Declared maximum lengths of string columns in a SQL database.
    """

    primary_key: tuple[str, ...] = ()
    indexes: tuple[Index, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: Mapping[str, str | int | float | bool] = field(default_factory=dict)
    auto_id: str | None = None
    day_column: str | None = None
    text_widths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    time_defaults: tuple[str, ...] = ()

    def check_against(self, schema: StructType) -> None:
        """Raise ``ColumnMismatch`` if a rule references a column that is not in the schema."""
        referenced_columns = {
            *self.primary_key,
            *self.not_null,
            *self.defaults,
            *self.text_widths,
        }
        referenced_columns.update(
            *(rule.columns for rule in (*self.indexes, *self.foreign_keys))
        )
        referenced_columns.update(
            self.time_defaults, filter(None, (self.auto_id, self.day_column))
        )
        if unknown_columns := sorted(referenced_columns - set(schema.names)):
            raise ColumnMismatch(
                f"Table rules name unknown columns: {', '.join(unknown_columns)}"
            )

    def indexed_columns(self) -> set[str]:
        """Return all columns used in the primary key, indexes or foreign keys."""
        column_groups = (rule.columns for rule in (*self.indexes, *self.foreign_keys))
        return set(self.primary_key).union(*column_groups)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableRules:
        """Deserialize rules from a JSON object. Missing fields use their defaults."""
        column_list_fields = ("primary_key", "not_null", "time_defaults")
        tuple_fields = {name: tuple(data.get(name, ())) for name in column_list_fields}
        tuple_fields["foreign_keys"] = tuple(
            ForeignKey(
                tuple(key["columns"]), key["parent"], tuple(key["parent_columns"])
            )
            for key in data.get("foreign_keys", ())
        )
        indexes = tuple(
            Index(index["name"], tuple(index["columns"]), index.get("unique", False))
            for index in data.get("indexes", ())
        )
        return cls(**{**data, **tuple_fields, "indexes": indexes})


NO_RULES = TableRules()
