"""Refresh a target table from the latest valid extract in a stream of extract rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loadwarden.errors import RowsRejected
from loadwarden.functions.audit import add_audit_columns_from_date
from loadwarden.loading.extracts import EXTRACT_DATE
from loadwarden.loading.full_loads import full_load
from loadwarden.streaming.sinks import BATCH_ID, create_stream_writer
from loadwarden.warehouse import TableName, TableSpec, Warehouse

log = logging.getLogger(__name__)

_NO_VALID_EXTRACT = "none"


def maintain_from_extracts(
    warehouse: Warehouse,
    extracts: DataFrame,
    target: TableName,
    every: str | None = None,
) -> StreamingQuery:
    """Stage incoming rows and refresh the existing ``target`` table from the latest extract that meets its constraints.

    An extract consists of all staged rows with the same ``extract_date``. If a late-arriving row invalidates
    the loaded extract, the target falls back to an older one. The staging table is partitioned by extract
    date and batch ID, so a replayed micro-batch overwrites its own rows.
    """

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(BATCH_ID, lit(batch_id).cast("long"))

    staging_spec = TableSpec.of(
        add_batch_id(extracts, 0).schema, partition_by=[EXTRACT_DATE, BATCH_ID]
    )
    warehouse.ensure_table(target.stage, staging_spec)
    rejected_dates: set[date] = set()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            target.stage, add_batch_id(batch_df, batch_id), arranged=True
        )
        _load_latest_valid_extract(warehouse, target, rejected_dates)

    return (
        create_stream_writer(extracts, warehouse, target.stage, every)
        .foreachBatch(process_batch)
        .start()
    )


def _load_latest_valid_extract(
    warehouse: Warehouse, target: TableName, rejected_dates: set[date]
) -> None:
    """Load the latest valid extract into ``target``, or truncate it if there is none.

    Extracts in ``rejected_dates`` are skipped, since additional rows cannot make an invalid extract valid.
    """
    staged_partitions = sorted(
        (date.fromisoformat(extract_date), int(batch_id))
        for extract_date, batch_id in warehouse.partitions(target.stage)
    )
    latest_batch_by_date = dict(staged_partitions)
    current_label = warehouse.describe(target).label
    for extract_date in sorted(
        latest_batch_by_date.keys() - rejected_dates, reverse=True
    ):
        label = f"{extract_date}.{latest_batch_by_date[extract_date]}"
        if label == current_label:
            return
        extract_df = warehouse.read(target.stage).filter(
            col(EXTRACT_DATE) == extract_date
        )
        try:
            full_load(
                warehouse,
                target,
                add_audit_columns_from_date(extract_df, EXTRACT_DATE),
                label=label,
            )
            return
        except RowsRejected as exc:
            log.warning("the extract of %s was rejected: %s", extract_date, exc)
            rejected_dates.add(extract_date)
    if current_label != _NO_VALID_EXTRACT:
        warehouse.replace(
            target, warehouse.read(target).filter(lit(False)), label=_NO_VALID_EXTRACT
        )
