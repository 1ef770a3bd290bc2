"""Create, read and atomically replace warehouse tables.

Overwriting a Parquet table deletes its data first, so a failed write loses it. This module writes to a new
folder instead and commits it with a single ``ALTER TABLE ... SET LOCATION``. Readers see either the old or the
new version, and in-flight reads continue on their original folder. Each table supports one writer at a time.
"""

import atexit
import dataclasses
import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loadwarden.errors import DefinitionError
from loadwarden.folders import NewFolder, list_subfolders, generate_unique_token
from loadwarden.functions.names import (
    MAX_NAME_CHARS,
    backticked,
    column,
    normalize_name_argument,
)
from loadwarden.operators.layout import cluster_by_key
from loadwarden.scratch import scratch_folder
from loadwarden.warehouse.definitions import TableName, TableSpec
from loadwarden.warehouse.properties import (
    TABLE_ID_PROPERTY,
    from_properties,
    to_properties,
)
from loadwarden.warehouse.versions import VersionRetentionPolicy

log = logging.getLogger(__name__)

Partition = tuple[str, ...]

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<version>v[0-9a-f]+)(?:-(?P<label>[\w.-]+))?", re.ASCII
)
_INITIAL_VERSION_LABEL = "as-created"


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A point-in-time snapshot of a table's catalog metadata.

    ``version`` changes with every replacement. ``label`` is the tag supplied with that replacement;
    it is part of the location, so it is committed atomically with the data.
    """

    name: TableName
    spec: TableSpec
    location: str
    version: str | None
    label: str | None

    @property
    def was_loaded(self) -> bool:
        """Whether the table has been replaced since it was created."""
        return self.label != _INITIAL_VERSION_LABEL


class Warehouse:
    """Manages tables stored under ``root``. Schema ``gl`` of warehouse ``dw`` maps to the database ``dw__gl``.

    For each table or partition, the latest ``keep_replaced`` superseded versions written by this instance are
    retained for in-flight reads, and older ones are deleted. Files from other writers are never deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str = "dw", keep_replaced: int = 2
    ):
        if not re.fullmatch(r"[a-z0-9]+(_[a-z0-9]+)*", name):
            raise ValueError(
                "a warehouse is named with lower-case letters, digits and single underscores"
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.name = name
        self._versions = VersionRetentionPolicy(keep_replaced)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, isolated warehouse in the cluster's shared folder, removed on application exit."""
        warehouse = cls(
            spark,
            scratch_folder(spark, "warehouse").path,
            f"scratch_{generate_unique_token()}",
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._leave_metastore)
        return warehouse

    def _leave_metastore(self) -> None:
        if self.spark.sparkContext._jsc:
            for (database,) in self.spark.sql(
                f"SHOW DATABASES LIKE '{self.name}_*'"
            ).collect():
                self.spark.sql(f"DROP DATABASE {database} CASCADE")

    def identifier(self, table: TableName) -> str:
        """Return the table's qualified Spark SQL identifier."""
        return f"{self._database(table.schema)}.{backticked(_sanitize_identifier(table.table))}"

    def exists(self, table: TableName) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier(table))

    def ensure_table(self, table: TableName, spec: TableSpec) -> bool:
        """Create an empty table and return True. An existing table is left unchanged, even if its schema differs."""
        if self.exists(table):
            log.info("%s exists and is left as it is", table)
            return False
        if spec.key and not spec.key_name:
            spec = dataclasses.replace(spec, key_name=table.key_name())
        folder = self._new_version(table, _INITIAL_VERSION_LABEL)
        schema_folder = folder.path.rsplit("/", 2)[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(table.schema)} LOCATION {_quote_sql_string(schema_folder)}"
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(backticked, spec.partition_by))})"
        )
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} ({spec.schema.toDDL()}) USING parquet "
            f"{partition_clause if spec.partition_by else ''} LOCATION {_quote_sql_string(folder.path)} "
            f"TBLPROPERTIES {_format_sql_key_values(to_properties(table, spec) | {TABLE_ID_PROPERTY: generate_unique_token()})}"
        )
        return True

    def record_rules(self, table: TableName, spec: TableSpec) -> None:
        """Store updated rules in the table properties without changing or validating the schema or data."""
        properties = _format_sql_key_values(to_properties(table, spec))
        self.spark.sql(
            f"ALTER TABLE {self.identifier(table)} SET TBLPROPERTIES {properties}"
        )

    def read(self, table: TableName) -> DataFrame:
        """Refresh and read the table, picking up any replacement committed by another session."""
        self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(self.identifier(table))

    def describe(self, table: TableName) -> StoredTable:
        """Read a table's columns, rules and location from the catalog."""
        details = self._details(table)
        column_names = [field["name"] for field in details["columns"]]
        name, spec = from_properties(
            details["table_properties"], column_names, lambda: self.read(table).schema
        )
        version_match = _VERSION_FOLDER_PATTERN.fullmatch(
            details["location"].rsplit("/", 1)[-1]
        )
        version, label = version_match.groups() if version_match else (None, None)
        return StoredTable(name or table, spec, details["location"], version, label)

    def databases(self) -> list[str]:
        """List the Spark catalog databases that back the warehouse's schemas."""
        return [
            database
            for (database,) in self.spark.sql(
                f"SHOW DATABASES LIKE '{self.name}__*'"
            ).collect()
        ]

    def tables(self) -> list[StoredTable]:
        """List all tables in the warehouse."""
        return [
            self.describe(
                TableName(database.removeprefix(f"{self.name}__"), row.tableName)
            )
            for database in self.databases()
            for row in self.spark.sql(f"SHOW TABLES IN {database}").collect()
            if not row.isTemporary
        ]

    def replace(
        self,
        table: TableName,
        df: DataFrame,
        *,
        label: str | None = None,
        arranged: bool = False,
        approve: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``. Rules are not validated here; ``full_load`` does that.

        Rows are clustered by the table's sort order unless ``arranged`` is set. The ``approve`` callback
        receives the staged data before the commit and can reject it by raising.
        """
        spec = self.describe(table).spec
        if spec.partition_by:
            raise DefinitionError(
                f"{table} is partitioned, so it is replaced partition by partition"
            )
        folder = self._write(table, spec, df, label, arranged, approve)
        self.spark.sql(
            f"ALTER TABLE {self.identifier(table)} SET LOCATION {_quote_sql_string(folder.path)}"
        )
        self._versions.published(self.identifier(table), folder)

    def partitions(self, table: TableName) -> list[Partition]:
        """Return each partition's column values as strings."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier(table)}"
        ).collect()
        return [_parse_partition_path(path) for (path,) in partition_rows]

    def next_partition(self, table: TableName) -> int:
        """Return the next partition number, starting at 1, for a table with one numbered partition per run."""
        return 1 + max((int(number) for (number,) in self.partitions(table)), default=0)

    def replace_partitions(
        self,
        table: TableName,
        df: DataFrame,
        *,
        covering: Iterable[Sequence] = (),
        arranged: bool = False,
    ) -> None:
        """Overwrite only the partitions present in ``df``. The overwrite is atomic per partition.

        A partition listed in ``covering`` is dropped if it gets no rows. Partition values must not be null.
        """
        spec = self.describe(table).spec
        folder = self._write(table, spec, df, arranged=arranged)
        paths = [""]
        for _ in spec.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_subfolders(self.spark, folder.path + path)
            ]
        staged = {
            _parse_partition_path(path): _quote_sql_string(folder.path + path)
            for path in paths
        }
        existing = set(self.partitions(table))
        to_drop = (
            existing & {tuple(map(str, values)) for values in covering}
        ) - staged.keys()

        def format_partition(values: Partition) -> str:
            return f"PARTITION {_format_sql_key_values(dict(zip(spec.partition_by, values)))}"

        alter_sql = f"ALTER TABLE {self.identifier(table)}"
        to_add = [
            f"{format_partition(values)} LOCATION {staged[values]}"
            for values in sorted(staged.keys() - existing)
        ]
        if to_add:
            self.spark.sql(f"{alter_sql} ADD {' '.join(to_add)}")
        for values in sorted(staged.keys() & existing):
            self.spark.sql(
                f"{alter_sql} {format_partition(values)} SET LOCATION {staged[values]}"
            )
        if to_drop:
            self.spark.sql(
                f"{alter_sql} DROP {', '.join(map(format_partition, sorted(to_drop)))}"
            )
        self._versions.published(self.identifier(table), folder, paths)

    def progress_folder(self, table: TableName) -> str:
        """Return the checkpoint location for the stream writing to a table. A recreated table gets a new one."""
        return f"{self._folder(table)}/progress-{self._details(table)['table_properties'][TABLE_ID_PROPERTY]}"

    def unused_folders(self, table: TableName) -> list[str]:
        """List the folders left by superseded versions and killed loads, for a retention job to delete.

        They are not deleted here because another run may have created them or a reader may still be using them.
        Call this only while no load is running.
        """
        metadata = self.describe(table)
        active_paths = [
            metadata.location,
            *(self.read(table).inputFiles() if metadata.spec.partition_by else []),
        ]
        active_names = {name for path in active_paths for name in path.split("/")}
        return [
            f"{self._folder(table)}/{name}"
            for name in list_subfolders(self.spark, self._folder(table))
            if _VERSION_FOLDER_PATTERN.fullmatch(name) and name not in active_names
        ]

    def _details(self, table: TableName) -> dict:
        [(details_json,)] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(table)} AS JSON"
        ).collect()
        return {"table_properties": {}} | json.loads(details_json)

    def _database(self, schema: str) -> str:
        return f"{self.name}__{_sanitize_identifier(schema, MAX_NAME_CHARS - len(self.name) - 2)}"

    def _folder(self, table: TableName) -> str:
        return f"{self.root}/{self._database(table.schema)}/{_sanitize_identifier(table.table)}"

    def _new_version(self, table: TableName, label: str | None) -> NewFolder:
        name = (
            f"v{generate_unique_token()}-{label}"
            if label
            else f"v{generate_unique_token()}"
        )
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, dots and dashes, unlike {label!r}"
            )
        return NewFolder(self.spark, f"{self._folder(table)}/{name}")

    def _write(
        self,
        table: TableName,
        spec: TableSpec,
        df: DataFrame,
        label: str | None = None,
        arranged: bool = False,
        approve: Callable[[DataFrame], None] | None = None,
    ) -> NewFolder:
        """Stage ``df`` in a new, uncommitted version folder. The folder is deleted on failure."""
        df = df.select(
            *(
                column(field.name).cast(field.data_type).alias(field.name)
                for field in spec.columns
            )
        )
        folder = self._new_version(table, label)
        try:
            writer = (df if arranged else _rebalance_by_partition(df, spec)).write
            writer.parquet(
                folder.path, mode="append", partitionBy=list(spec.partition_by) or None
            )
            if approve:
                approve(self.spark.read.schema(spec.schema).parquet(folder.path))
        except Exception:
            folder.remove()
            raise
        return folder


def _rebalance_by_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    sort_columns = spec.key or spec.order_by
    if sort_columns:
        return cluster_by_key(
            df, list(dict.fromkeys([*spec.partition_by, *sort_columns]))
        )
    return (
        df.hint("rebalance", *map(column, spec.partition_by))
        if spec.partition_by
        else df
    )


def _sanitize_identifier(name: str, max_length: int = MAX_NAME_CHARS) -> str:
    """Return a valid Spark catalog identifier. A hash suffix avoids collisions when sanitizing is lossy."""
    normalized = normalize_name_argument(name)
    sanitized = re.sub(r"[^a-z0-9_]", "_", normalized)
    if sanitized == normalized and 0 < len(sanitized) <= max_length:
        return sanitized
    digest = hashlib.sha256(normalized.encode()).hexdigest()[:16]
    return f"{sanitized[: max_length - len(digest) - 1]}_{digest}"


def _parse_partition_path(path: str) -> Partition:
    return tuple(
        unquote(segment.split("=", 1)[1]) for segment in path.strip("/").split("/")
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_sql_key_values(values: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{backticked(name)} = {_quote_sql_string(value)}"
            for name, value in values.items()
        )
        + ")"
    )
