"""Read a catalog snapshot from the system views of a live server."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim
from pyspark.sql.types import StructType

from loadwarden.catalog.snapshot import CatalogSnapshot, is_online
from loadwarden.operators.joins import union_sources
from loadwarden.scratch import materialize
from loadwarden.sources import RemoteDatabase
from loadwarden.sources.schemas import SCHEMAS

SYSTEM_SCHEMA = "sys"
ROWS_PER_RANGE = 50_000


def read_server_snapshot(
    spark: SparkSession,
    server: RemoteDatabase,
    connect: Callable[[str], RemoteDatabase],
    rows_per_range: int = ROWS_PER_RANGE,
) -> CatalogSnapshot:
    """Read the catalogs of a server's online databases. ``connect`` maps a database name to its connection details.

    ``cat_objects`` is the union of every database's ``sys.objects``, and likewise for the other tables. Each table is
    fetched once, on first use. Reads from a large database are range-partitioned on each view's leading id column, with
    at least ``rows_per_range`` rows per range. Only the list of databases is collected to the driver.
    """

    def cast_and_materialize(name: str, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(SCHEMAS[name])
            )
        )
        # The server pads one-letter type codes with a space.
        return materialize(
            typed_df.withColumn("type", rtrim("type"))
            if "type" in typed_df.columns
            else typed_df
        )

    raw_databases = server.read(
        spark, SYSTEM_SCHEMA, "databases", ["database_id", "name", "state"]
    )
    databases = cast_and_materialize("cat_databases", raw_databases)
    online_databases = {
        row.database_id: connect(row.name)
        for row in databases.filter(is_online(user_only=False)).collect()
    }

    def load_table(name: str) -> DataFrame:
        if name == "cat_databases":
            return databases
        view = name.removeprefix("cat_")
        columns = [
            column
            for column in StructType.fromDDL(SCHEMAS[name]).names
            if column != "database_id"
        ]
        dfs_by_database = {
            database_id: remote.read(
                spark, SYSTEM_SCHEMA, view, columns, columns[:1], rows_per_range
            )
            for database_id, remote in online_databases.items()
        }
        return cast_and_materialize(name, union_sources(dfs_by_database, "database_id"))

    return CatalogSnapshot(load_table)
