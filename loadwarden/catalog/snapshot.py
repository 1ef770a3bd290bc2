"""Catalog metadata from multiple databases, unioned into seven tables.

Ids are unique only within a ``database_id``, so that column is part of every join key. Snapshots are not
atomic, so a row may reference a missing row.
"""

from collections.abc import Callable
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
)

from loadwarden.functions.names import fold
from loadwarden.operators.joins import flag_matches, lookup, semi_join
from loadwarden.sources import read_table

# Catalog object type codes.
TABLE = "U"
VIEW = "V"
PRIMARY_KEY = "PK"
PROCEDURE = "P"

# The state code of an online database, and the highest system database id.
ONLINE = 0
MAX_SYSTEM_DATABASE_ID = 4

OBJECT_KEY_COLUMNS = ["database_id", "object_id"]
MAX_LISTED_IDS = 1000


def is_online(user_only: bool = True) -> Column:
    """Return a predicate for online databases, excluding system databases if ``user_only`` is set."""
    online = col("state") == ONLINE
    return (
        online & (col("database_id") > MAX_SYSTEM_DATABASE_ID) if user_only else online
    )


def address(database: Column | str, schema: Column | str, name: Column | str) -> Column:
    """Build the struct of normalized names used as the join key between requests and catalog objects."""
    return struct(
        fold(database).alias("database_name"),
        fold(schema).alias("schema_name"),
        fold(name).alias("object_name"),
    )


class CatalogSnapshot:
    """Access to the catalog tables and their common joins.

    ``load_table`` returns a table by name, such as ``cat_objects``. It is called lazily, only for the tables
    that a job needs.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the snapshot stored in ``data_dir``."""
        return cls(lambda name: read_table(spark, data_dir, name))

    def narrowed(self, **ids: int | list[int]) -> Self:
        """Return a snapshot with each id filter applied to every table that has that column."""

        def load_filtered(name: str) -> DataFrame:
            df = self.table(name)
            for id_column in ids.keys() & df.columns:
                df = df.filter(col(id_column).isin(ids[id_column]))
            return df

        return type(self)(load_filtered)

    def narrowed_to(self, ids: DataFrame) -> Self:
        """Apply ``narrowed`` with the values in ``ids``. Skip filtering if it has more than ``MAX_LISTED_IDS`` rows."""
        id_rows = ids.head(MAX_LISTED_IDS + 1)
        if len(id_rows) > MAX_LISTED_IDS:
            return self
        return self.narrowed(
            **{name: sorted({row[name] for row in id_rows}) for name in ids.columns}
        )

    def databases(self) -> DataFrame:
        """Return each database's ``database_id``, ``DbName`` and ``state``."""
        return self.table("cat_databases").withColumnRenamed("name", "DbName")

    def objects(self, *types: str) -> DataFrame:
        """Return objects of the given types (all by default), with ``name`` renamed to ``ObjectName``."""
        objects = self.table("cat_objects").withColumnRenamed("name", "ObjectName")
        return objects.filter(col("type").isin(*types)) if types else objects

    def objects_in_schemas(self, *types: str) -> DataFrame:
        """Inner join objects to their schema, adding ``SchemaName``."""
        schemas = self.table("cat_schemas").withColumnRenamed("name", "SchemaName")
        return self.objects(*types).join(schemas, ["database_id", "schema_id"])

    def located_objects(self, *types: str) -> DataFrame:
        """Inner join objects to their schema and database, adding the qualified name as ``address``."""
        joined = self.objects_in_schemas(*types).join(self.databases(), "database_id")
        return joined.withColumn(
            "address", address("DbName", "SchemaName", "ObjectName")
        )

    def resolve(self, *types: str) -> DataFrame:
        """Resolve each ``address`` to one object, breaking ties by the lowest ids."""
        min_key = F.min(struct(*OBJECT_KEY_COLUMNS)).alias("lowest")
        return (
            self.located_objects(*types)
            .groupBy("address")
            .agg(min_key)
            .select("address", "lowest.*")
        )

    def columns(self) -> DataFrame:
        """Return all columns, with ``name`` renamed to ``ColumnName``."""
        return self.table("cat_columns").withColumnRenamed("name", "ColumnName")

    def typed_columns(self) -> DataFrame:
        """Return all columns with their ``type_name``, which is null if the type is unknown."""
        return self._with_type_names(self.columns())

    def _with_type_names(self, columns: DataFrame) -> DataFrame:
        types = self.table("cat_types").withColumnRenamed("name", "type_name")
        return columns.join(types, ["database_id", "user_type_id"], "left")

    def columns_at(self, addresses: DataFrame) -> DataFrame:
        """Return the typed columns of the tables and views listed in the single-column ``addresses`` DataFrame.

        Each row includes the object's ``address`` and the normalized ``column_name``.
        """
        matched_objects = semi_join(
            self.located_objects(TABLE, VIEW), addresses.toDF("address"), "address"
        )
        columns = matched_objects.select(*OBJECT_KEY_COLUMNS, "address").join(
            self.columns(), OBJECT_KEY_COLUMNS
        )
        return self._with_type_names(columns).withColumn(
            "column_name", fold("ColumnName")
        )

    def primary_indexes(self) -> DataFrame:
        """Return the primary key indexes. An object may have more than one."""
        return self.table("cat_indexes").filter("is_primary_key")

    def primary_keys(self) -> DataFrame:
        """Return each object that has a primary key, with an ``ordinals`` map from column id to key ordinal.

        Uses the primary index with the lowest id. The source system limits columns per index, so the map is small.
        """
        key_entries = F.filter(
            "entries",
            lambda entry: (entry["index_id"] == col("lowest"))
            & entry["pair"]["column_id"].isNotNull(),
        )
        entry = struct("index_id", struct("column_id", "key_ordinal").alias("pair"))
        return (
            self.primary_indexes()
            .join(
                self.table("cat_index_columns"),
                [*OBJECT_KEY_COLUMNS, "index_id"],
                "left",
            )
            .groupBy(*OBJECT_KEY_COLUMNS)
            .agg(
                F.min("index_id").alias("lowest"), collect_list(entry).alias("entries")
            )
            .select(
                *OBJECT_KEY_COLUMNS,
                map_from_entries(key_entries["pair"]).alias("ordinals")
            )
        )

    def columns_of(self, objects: DataFrame) -> DataFrame:
        """Join distinct objects to their typed columns, each with its ``key_ordinal`` in the primary index.

        Primary keys are joined to the objects first, so the columns table, by far the largest, is shuffled
        only once. A shuffle hash join also avoids sorting it: each task builds a hash table from its partition
        of the objects, one row per object, and streams the columns as the probe side.
        """
        objects_with_keys = objects.join(
            self.primary_keys(), OBJECT_KEY_COLUMNS, "left"
        )
        columns = lookup(
            self.columns(),
            objects_with_keys.hint("shuffle_hash"),
            OBJECT_KEY_COLUMNS,
            "inner",
        )
        with_ordinals = columns.withColumn(
            "key_ordinal", try_element_at("ordinals", "column_id")
        ).drop("ordinals")
        return self._with_type_names(with_ordinals)

    def with_key_flag(self, objects: DataFrame) -> DataFrame:
        """Add a ``has_key`` flag indicating whether the object has a primary index."""
        return flag_matches(
            objects, self.primary_indexes(), OBJECT_KEY_COLUMNS, "has_key"
        )
