"""Idempotent micro-batch writes to warehouse tables."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loadwarden.functions.names import column
from loadwarden.operators.joins import anti_join, lookup
from loadwarden.scratch import temporary_copy
from loadwarden.session import shuffle_partitions, temporary_settings
from loadwarden.warehouse import TableName, TableSpec, Warehouse

BATCH_ID = "batch_id"
DAY = "day"

_BUCKET_PREFIX = "bucket_of_"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# RocksDB keeps state on disk, and changelog checkpointing uploads only the changes on each commit.
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stream_writer(
    stream: DataFrame, warehouse: Warehouse, table: TableName, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that uses the checkpoint location of ``table``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all available
    data and then stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.progress_folder(table)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def make_batch_handler(
    warehouse: Warehouse, process_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``process_batch`` to receive each micro-batch materialized once, in the warehouse's AQE-enabled session."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(batch_df, warehouse.spark) as materialized_df:
            process_batch(materialized_df, batch_id)

    return handle_batch


def state_store_settings(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager:
    """Return a context manager that applies the Spark configuration for starting a stateful query.

    Uses RocksDB unless the session already sets a state store provider. ``num_partitions`` defaults to the
    session's shuffle partition count and cannot be changed after the query first starts.
    """
    state_store_conf = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_CONF
    )
    num_partitions = num_partitions or shuffle_partitions(spark)
    return temporary_settings(
        spark, state_store_conf | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def bucketed_table_spec(
    schema: StructType, key_columns: Sequence[str], buckets: int
) -> TableSpec:
    """Build a table spec for ``upsert``. The bucket count is fixed and encoded in the partition column's name."""
    bucket_column = f"{_BUCKET_PREFIX}{buckets}"
    return TableSpec.of(
        StructType([*schema]).add(bucket_column, "integer"),
        key=key_columns,
        partition_by=[bucket_column],
    )


def upsert(warehouse: Warehouse, table: TableName, updates: DataFrame) -> None:
    """Upsert rows by key into a table defined by ``bucketed_table_spec``. ``updates`` must have one row per key.

    Only the affected buckets are rewritten, each one atomically.
    """
    spec = warehouse.describe(table).spec
    [bucket_column], key_columns = spec.partition_by, list(map(column, spec.key))
    updates = updates.withColumn(
        bucket_column,
        pmod(
            F.hash(*key_columns), lit(int(bucket_column.removeprefix(_BUCKET_PREFIX)))
        ),
    )
    if affected_buckets := [
        bucket_id for (bucket_id,) in updates.select(bucket_column).distinct().collect()
    ]:
        unchanged_rows = lookup(
            warehouse.read(table).filter(col(bucket_column).isin(affected_buckets)),
            updates,
            spec.key,
            "left_anti",
        )
        warehouse.replace_partitions(
            table,
            unchanged_rows.unionByName(updates).hint("rebalance", bucket_column),
            arranged=True,
        )


def batch_table_spec(schema: StructType) -> TableSpec:
    """Build a table spec for ``append_batch_idempotent``, partitioned by batch ID."""
    return TableSpec.of(
        StructType([*schema]).add(BATCH_ID, "long"), partition_by=[BATCH_ID]
    )


def append_batch_idempotent(
    warehouse: Warehouse, table: TableName, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to a table defined by ``batch_table_spec``, unless an earlier attempt already wrote it."""
    if (str(batch_id),) not in warehouse.partitions(table):
        warehouse.replace_partitions(
            table, batch_df.withColumn(BATCH_ID, lit(batch_id))
        )


def get_distinct_days(df: DataFrame) -> list:
    """Return the distinct values of the ``day`` column."""
    return [day for (day,) in df.select(DAY).distinct().collect()]


def merge_partial_aggregates(
    warehouse: Warehouse,
    table: TableName,
    partial_aggregates: DataFrame,
    batch_id: int,
    **agg_funcs: Callable[[str], Column],
) -> None:
    """Merge a micro-batch's partial aggregates into a table partitioned by ``day``, rewriting only affected days.

    ``agg_funcs`` maps each measure to the aggregate function that combines it; the other columns form the
    grouping key. The table is the only state, so no watermark is needed. Each partition is committed together
    with the batch ID, so a replay skips the days that already include the batch.
    """
    existing_aggregates = warehouse.read(table).filter(
        col(DAY).isin(get_distinct_days(partial_aggregates))
    )
    new_aggregates = anti_join(
        partial_aggregates, existing_aggregates.filter(col(BATCH_ID) >= batch_id), DAY
    )
    merged_aggregates = (
        existing_aggregates.unionByName(
            new_aggregates.withColumn(BATCH_ID, lit(batch_id))
        )
        .groupBy(
            *(name for name in partial_aggregates.columns if name not in agg_funcs)
        )
        .agg(
            F.max(BATCH_ID).alias(BATCH_ID),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        )
    )
    warehouse.replace_partitions(table, merged_aggregates)
