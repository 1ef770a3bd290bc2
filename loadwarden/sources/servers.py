"""Server name resolution for stored loaders. Addresses and credentials are configured per server, never per table."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadwarden.errors import SourceNotFound
from loadwarden.functions.names import backticked, normalize_name_argument
from loadwarden.sources.remote import RemoteDatabase
from loadwarden.warehouse.definitions import Address


class Server(Protocol):
    """A provider of source tables. If ``live`` is true, the tables may change at any time."""

    live: bool

    def read(
        self,
        spark: SparkSession,
        address: Address,
        columns: Sequence[str],
        key: Sequence[str],
    ) -> DataFrame:
        """Read at least the given columns, or all if none are listed. ``key`` may be used to partition the read."""


@dataclass(frozen=True)
class FolderServer:
    """Parquet tables at a ``path`` with placeholders, such as ``/lake/{database}/{schema}/{table}``."""

    path: str
    live: bool = False

    @classmethod
    def of_data_folder(cls, data_dir: str) -> "FolderServer":
        """Create a server that reads tables from ``data_dir``, ignoring the requested database and schema."""
        return cls(data_dir.replace("{", "{{").replace("}", "}}") + "/{table}.parquet")

    def read(
        self,
        spark: SparkSession,
        address: Address,
        columns: Sequence[str],
        key: Sequence[str],
    ) -> DataFrame:
        """Read the table's Parquet files, relying on Spark to prune unused columns."""
        try:
            return spark.read.parquet(self.path.format(**address._asdict()))
        except AnalysisException as error:
            raise SourceNotFound(f"there are no files for {address}") from error


@dataclass(frozen=True)
class RemoteServer:
    """A relational database server. The ``remote`` URL contains a ``{database}`` placeholder."""

    remote: RemoteDatabase
    live: bool = True

    def read(
        self,
        spark: SparkSession,
        address: Address,
        columns: Sequence[str],
        key: Sequence[str],
    ) -> DataFrame:
        """Read the given columns over parallel connections."""
        database = replace(
            self.remote,
            url=self.remote.url.replace("{database}", address.database or ""),
        )
        return database.read(spark, address.schema, address.table, columns, key)


class SparkCatalog:
    """A source of Spark tables that maps each database to a catalog. The default for addresses without a server."""

    live = False

    def read(
        self,
        spark: SparkSession,
        address: Address,
        columns: Sequence[str],
        key: Sequence[str],
    ) -> DataFrame:
        """Refresh and read the table."""
        return read_fresh_table(
            spark,
            ".".join(backticked(part) for part in address[1:] if part is not None),
        )


Servers = Mapping[str | None, Server]


def read_fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a Spark table or view, so recent changes from other sessions are visible."""
    try:
        spark.catalog.refreshTable(name)
        return spark.table(name)
    except AnalysisException as error:
        raise SourceNotFound(f"Spark knows no table {name}") from error


def find_server(name: str | None, servers: Servers | None) -> Server:
    """Look up a server by name, ignoring case and trailing spaces. ``None`` selects the local server."""
    servers_by_name = {None: SparkCatalog()} | {
        server_name and normalize_name_argument(server_name): server
        for server_name, server in (servers or {}).items()
    }
    if (name and normalize_name_argument(name)) not in servers_by_name:
        raise SourceNotFound(f"no server is configured under the name {name}")
    return servers_by_name[name and normalize_name_argument(name)]


def build_servers_from_config(settings: Mapping[str, Mapping]) -> dict[str, Server]:
    """Build servers from JSON-style settings. Each entry holds a ``path`` or the arguments of ``RemoteDatabase``.

    ``$NAME`` in an option is expanded from the environment, which keeps passwords off the command line.
    """

    def build_server(config: Mapping) -> Server:
        if "path" in config:
            return FolderServer(**config)
        options = {
            name: os.path.expandvars(value)
            for name, value in config.get("options", {}).items()
        }
        return RemoteServer(RemoteDatabase(**{**config, "options": options}))

    return {name: build_server(config) for name, config in settings.items()}
