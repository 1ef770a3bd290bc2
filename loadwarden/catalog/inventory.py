"""Table inventory across all databases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadwarden.catalog.snapshot import (
    OBJECT_KEY_COLUMNS,
    TABLE,
    CatalogSnapshot,
    is_online,
)
from loadwarden.functions.names import fold
from loadwarden.sources import summary_table
from loadwarden.sources.schemas import SCHEMAS
from loadwarden.warehouse import TableName, TableSpec, Warehouse

OBJECT_INVENTORY_TABLE = TableName("catalog", "objects")


def list_tables(
    snapshot: CatalogSnapshot, user_only: bool = True, databases: str | None = None
) -> DataFrame:
    """List the tables in online databases, sorted by name.

    ``databases`` is a comma-separated list of names to include. ``None`` matches every database; an empty
    string matches none.
    """
    tables = snapshot.located_objects(TABLE).filter(is_online(user_only))
    if databases is not None:
        names = databases.split(",") if databases else []
        tables = tables.filter(
            fold("DbName").isin([fold(lit(name.lstrip(" "))) for name in names])
        )
    return tables.select(
        "DbName", "SchemaName", col("ObjectName").alias("TableName")
    ).orderBy("DbName", "SchemaName", "TableName")


def get_export_path(exports_root: str, database_id: int) -> str:
    """Return the partition path of a database's object export, stored as Parquet without a ``database_id`` column."""
    return f"{exports_root}/database_id={database_id}"


def load_exported_objects(
    warehouse: Warehouse,
    databases: DataFrame,
    exports_root: str,
    table: TableName = OBJECT_INVENTORY_TABLE,
) -> None:
    """Overwrite ``table`` with the exported objects of all online databases, each tagged with its database.

    All exports are read in one parallel scan; only the list of paths is collected. An empty directory is
    treated as an empty database, but a missing one raises an error so that failed exports are detected.
    """
    spark = warehouse.spark
    online_databases = databases.filter(is_online(user_only=False)).select(
        "database_id", "DbName"
    )
    paths = [
        get_export_path(exports_root, row.database_id)
        for row in online_databases.select("database_id").collect()
    ]
    if paths:
        objects = (
            spark.read.schema(SCHEMAS["cat_objects"])
            .option("basePath", exports_root)
            .parquet(*paths)
        )
    else:
        objects = summary_table(spark, [], SCHEMAS["cat_objects"])
    inventory = online_databases.join(objects, "database_id")
    warehouse.ensure_table(
        table, TableSpec.of(inventory.schema, order_by=OBJECT_KEY_COLUMNS)
    )
    warehouse.replace(table, inventory)
