"""Parquet tables stored in a folder on shared storage.

Tables created by this module are standard partitioned Parquet datasets::

    <table>/_table.json                            schema and rules
    <table>/_load=<name>/[_day=<date>/]*.parquet   one partition per committed load
    <table>/_retired/                              replaced data, retained until the owner expires it

Each load is written to a hidden staging folder and committed with an atomic rename.
Any other Parquet file or folder is exposed as a read-only table.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from rowferry.errors import NotWritable
from rowferry.functions.sql_text import is_in, quoted
from rowferry.runtime.files import Location, HadoopPath, is_hidden
from rowferry.runtime.task_files import move_files
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.rules import NO_RULES, TableRules
from rowferry.sources.table import Table

_TABLE_DEFINITION_FILE = "_table.json"
_PENDING_SWAP_FILE = "_swap.json"
_RETIRED_DIR = "_retired"
_LOAD_COLUMN = "_load"
_DAY_COLUMN = "_day"
_PARQUET_SUFFIX = ".parquet"


class FolderEndpoint(Endpoint):
    """An endpoint for the tables in one folder, each stored as ``<name>`` or ``<name>.parquet``.

    Plain Parquet has no key metadata, so ``rules`` supplies it for those tables by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        *,
        read_only: bool = False,
        rules: Mapping[str, TableRules] | None = None,
    ):
        super().__init__(spark, read_only)
        self._root = HadoopPath.at(spark, location)
        self._declared = {
            name.lower(): table_rules for name, table_rules in (rules or {}).items()
        }

    def __str__(self) -> str:
        return str(self._root)

    def table_names(self) -> list[str]:
        names = {entry.removesuffix(_PARQUET_SUFFIX) for entry in self._root.listing()}
        return sorted(name for name in names if not is_hidden(name) and "." not in name)

    def _open(self, stored_name: str) -> Table:
        folder = self._root / stored_name
        if (folder / _TABLE_DEFINITION_FILE).exists():
            definition = json.loads((folder / _TABLE_DEFINITION_FILE).read_text())
            schema = StructType.fromJson(definition["schema"])
            rules = TableRules.from_dict(definition["rules"])
            return FolderTable(self, folder, stored_name, schema, rules)
        path = (
            folder
            if folder.exists()
            else self._root / f"{stored_name}{_PARQUET_SUFFIX}"
        )
        rules = self._declared.get(stored_name.lower(), NO_RULES)
        return PlainParquetTable(
            self, self.spark.read.parquet(path.pattern), stored_name, rules
        )

    @contextmanager
    def _building(
        self, name: str, schema: StructType, rules: TableRules
    ) -> Iterator[Table]:
        definition = {"schema": schema.jsonValue(), "rules": rules.to_dict()}
        with self._root.temporary_child() as staging_dir:
            (staging_dir / _TABLE_DEFINITION_FILE).write_text(
                json.dumps(definition, indent=1)
            )
            yield FolderTable(self, staging_dir, name, schema, rules)
            staging_dir.move_to(self._root / name)


class PlainParquetTable(Table):
    """A read-only table backed by externally written Parquet."""

    def __init__(
        self, endpoint: Endpoint, rows: DataFrame, name: str, rules: TableRules
    ):
        rules.check_against(rows.schema)
        super().__init__(endpoint, name, rows.schema, rules)
        self.writable = False
        self._rows = rows

    def read(self) -> DataFrame:
        return self._rows

    def append(self, rows: DataFrame, *, load: str | None = None) -> int:
        raise NotWritable(f"{self.name} is plain Parquet; write to a copy of it")


class FolderTable(Table):
    """A Parquet table partitioned by load name."""

    def __init__(
        self,
        endpoint: Endpoint,
        folder: HadoopPath,
        name: str,
        schema: StructType,
        rules: TableRules,
    ):
        super().__init__(endpoint, name, schema, rules)
        self._folder = folder

    def loads(self) -> list[str]:
        """Return the sorted names of the table's active loads."""
        self._finish_swap()
        prefix = f"{_LOAD_COLUMN}="
        entries = self._folder.listing()
        return sorted(
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        )

    def read(self) -> DataFrame:
        return self._scan("true")

    def read_except(self, excluded_loads: Collection[str]) -> DataFrame:
        """Read all but the given loads, e.g. to get rows added since an earlier ``loads`` call."""
        return self._scan(f"NOT {is_in(_LOAD_COLUMN, excluded_loads)}")

    def read_days(self, column: str, days: Collection[date]) -> DataFrame:
        if column != self.rules.day_column:
            return super().read_days(column, days)
        return self._scan(is_in(_DAY_COLUMN, days))

    def highest(self, column: str) -> int:
        """Return the column's maximum value.

        The latest load almost always contains it, so filtering on that load's maximum lets Parquet
        statistics skip the earlier loads.
        """
        earlier_loads = self.loads()[:-1]
        quoted_column = quoted(column)
        (latest_max,) = (
            self.read_except(earlier_loads).selectExpr(f"max({quoted_column})").first()
        )
        if not earlier_loads:
            return latest_max or 0
        if latest_max is None:
            return super().highest(column)
        return (
            self.read()
            .filter(f"{quoted_column} >= {latest_max}")
            .selectExpr(f"max({quoted_column})")
            .first()[0]
        )

    def append(self, rows: DataFrame, *, load: str | None = None) -> int:
        if load is not None and self.has_taken(load):
            return 0
        return self._commit(rows, load=load)

    def replace_all(self, rows: DataFrame) -> int:
        return self._commit(
            rows, retire=[f"{_LOAD_COLUMN}={load}" for load in self.loads()]
        )

    def replace_days(self, rows: DataFrame, column: str, days: Collection[date]) -> int:
        """Overwrite the given days. If partitioned by ``column``, other partitions are untouched."""
        if column != self.rules.day_column:
            return super().replace_days(rows, column, days)
        partitions = (
            f"{_LOAD_COLUMN}={load}/{_DAY_COLUMN}={day}"
            for load in self.loads()
            for day in days
        )
        existing_partitions = [
            name for name in partitions if (self._folder / name).exists()
        ]
        return self._commit(rows, retire=existing_partitions)

    def replace_matching(self, rows: DataFrame, key_columns: Sequence[str]) -> int:
        """Upsert rows by key, rewriting only the files that contain a matching key."""
        with self._fixed(rows) as new_df:
            self._exchange(new_df.select(*map(quoted, key_columns)), new_df)
            return new_df.count()

    def delete_matching(self, keys_df: DataFrame) -> None:
        """Delete rows that match a row of ``keys_df``, using all of its columns as the join key."""
        self._exchange(keys_df, self.read().limit(0))

    def has_taken(self, load: str) -> bool:
        partition = f"{_LOAD_COLUMN}={load}"
        return (self._folder / partition).exists() or (
            self._folder / _RETIRED_DIR / partition
        ).exists()

    def _exchange(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` and insert ``new_df``, using copy-on-write.

        The files to retire are listed in a Parquet manifest that is never collected to the driver.
        """
        self._require_writable()
        path_expr = rf"regexp_extract(_metadata.file_path, '.*/({_LOAD_COLUMN}=.*)')"
        existing_df = self.read().selectExpr(
            "*", f"url_decode(replace({path_expr}, '+', '%2B')) AS _file"
        )
        manifest_path = f"{_RETIRED_DIR}/files-{uuid.uuid4().hex}"
        matched_df = existing_df.join(keys_df, keys_df.columns, "left_semi")
        matched_df.selectExpr("_file AS name").distinct().write.parquet(
            str(self._folder / manifest_path)
        )
        affected_files_df = self._listed_files(manifest_path).toDF("_file")
        retained_df = existing_df.join(affected_files_df, "_file", "left_semi").join(
            keys_df, keys_df.columns, "left_anti"
        )
        if affected_files_df.isEmpty():
            self._commit(new_df)
        else:
            self._commit(
                new_df.unionByName(retained_df.drop("_file")),
                retire_listed=manifest_path,
            )

    def _listed_files(self, manifest_path: str) -> DataFrame:
        reader = self._folder.spark.read.schema("name string")
        return reader.parquet((self._folder / manifest_path).pattern)

    def _scan(self, partition_filter: str) -> DataFrame:
        self._finish_swap()
        partition_fields = [
            StructField(_LOAD_COLUMN, StringType()),
            StructField(_DAY_COLUMN, DateType()),
        ]
        reader = self._folder.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        )
        return (
            reader.parquet(self._folder.pattern)
            .filter(partition_filter)
            .drop(_LOAD_COLUMN, _DAY_COLUMN)
        )

    def _commit(
        self,
        rows: DataFrame,
        load: str | None = None,
        retire: Sequence[str] = (),
        retire_listed: str | None = None,
    ) -> int:
        self._finish_swap()
        load_partition = f"{_LOAD_COLUMN}={load or _generate_load_name()}"
        with self._completed(
            rows
        ) as prepared_df, self._folder.temporary_child() as staging_dir:
            row_counter = self._tally(prepared_df)
            self._write(row_counter.rows, staging_dir)
            rows_written = self._accepted_rows(row_counter)
            if retire or retire_listed:
                self._swap(staging_dir, load_partition, retire, retire_listed)
            elif rows_written:
                staging_dir.move_to(self._folder / load_partition)
        return rows_written

    def _write(self, rows: DataFrame, folder: HadoopPath) -> None:
        day_column = self.rules.day_column
        if day_column:
            rows = rows.selectExpr("*", f"date({quoted(day_column)}) AS {_DAY_COLUMN}")
        rows.write.parquet(str(folder), partitionBy=_DAY_COLUMN if day_column else None)

    def _swap(
        self,
        staging_dir: HadoopPath,
        load_partition: str,
        retire: Sequence[str],
        manifest_path: str | None,
    ) -> None:
        """Swap in the staged load. Renames are logged first so a later run can complete them."""
        ready_name = f"_ready-{uuid.uuid4().hex}"
        staging_dir.move_to(self._folder / ready_name)
        moves = [
            *((name, f"{_RETIRED_DIR}/{name}") for name in retire),
            (ready_name, load_partition),
        ]
        (self._folder / _PENDING_SWAP_FILE).write_text(
            json.dumps({"files": manifest_path, "moves": moves})
        )
        self._finish_swap()

    def _finish_swap(self) -> None:
        swap_file = self._folder / _PENDING_SWAP_FILE
        if not swap_file.exists():
            return
        if not self.writable:
            raise NotWritable(
                f"{self.name} has an unfinished change; open it as a target first"
            )
        pending_swap = json.loads(swap_file.read_text())
        if pending_swap["files"]:
            move_files(
                self._listed_files(pending_swap["files"]),
                self._folder,
                self._folder / _RETIRED_DIR,
            )
        for old_name, new_name in pending_swap["moves"]:
            source = self._folder / old_name
            destination = self._folder / new_name
            if source.exists():
                # The destination may exist if some of the load's day partitions were retired earlier.
                source.move_to(
                    destination / "rest" if destination.exists() else destination
                )
        swap_file.move_to(self._folder / _RETIRED_DIR / f"swap-{uuid.uuid4().hex}.json")


def _generate_load_name() -> str:
    """Generate a unique load name that sorts chronologically."""
    return f"load-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
