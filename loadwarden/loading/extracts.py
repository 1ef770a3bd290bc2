"""Synchronize a target table with a series of dated full extracts."""

import logging
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, coalesce, col, count, lit, struct, when
from pyspark.sql.types import DateType, LongType

from loadwarden.errors import DefinitionError, RowsRejected
from loadwarden.functions.audit import LOAD_KEY, date_key, add_audit_columns_from_date
from loadwarden.functions.names import column
from loadwarden.loading.full_loads import full_load
from loadwarden.operators.joins import lookup
from loadwarden.operators.layout import align_by_key
from loadwarden.quality.constraints import any_null
from loadwarden.quality.inspection import Inspection, inspect_per_load
from loadwarden.scratch import temporary_copy
from loadwarden.warehouse import ColumnSpec, TableName, TableSpec, Warehouse

log = logging.getLogger(__name__)

EXTRACT_DATE = "extract_date"
CHANGED_ON = "changed_on"


class LoadAttempt(NamedTuple):
    """The result of attempting a full load from one extract."""

    extract_date: date
    inspection: Inspection
    committed: bool


def reload_extracts(
    warehouse: Warehouse, table: TableName, extracts_df: DataFrame
) -> Iterator[LoadAttempt]:
    """Attempt a full load from each extract in date order, yielding the result of each attempt.

    Audit timestamps are set to midnight on the extract date. Rejected extracts are skipped and leave the
    target unchanged. All extracts are validated in one pass, then only the valid ones are staged and
    partitioned by date, so that each load reads only its own partition.
    """
    date_column = col(EXTRACT_DATE)
    inspections = inspect_per_load(
        add_audit_columns_from_date(extracts_df, EXTRACT_DATE),
        warehouse.describe(table).spec,
        EXTRACT_DATE,
    )
    valid_dates = [
        extract_date
        for extract_date, inspection in inspections.items()
        if not inspection.problems
    ]
    with temporary_copy(
        extracts_df.filter(date_column.isin(valid_dates)), partition_by=EXTRACT_DATE
    ) as staged_df:
        with_audit_df = add_audit_columns_from_date(staged_df, EXTRACT_DATE)
        for extract_date in sorted(inspections):
            extract_df, inspection = (
                with_audit_df.filter(date_column == extract_date),
                inspections[extract_date],
            )
            try:
                full_load(
                    warehouse,
                    table,
                    extract_df,
                    inspection=inspection,
                    label=extract_date.isoformat(),
                )
            except RowsRejected as error:
                log.warning("the extract of %s was rejected: %s", extract_date, error)
                yield LoadAttempt(extract_date, inspection, False)
            else:
                yield LoadAttempt(extract_date, inspection, True)


def merge_extracts(
    warehouse: Warehouse,
    table: TableName,
    quarantine_table: TableName,
    extracts_df: DataFrame,
    key: list[str],
) -> None:
    """Merge each extract newer than the last load into the target by ``key``, in date order.

    Rows are inserted, updated or deleted so that the target matches the extract. Rows with a null or
    duplicate key go to ``quarantine_table`` instead, leaving the target unchanged for that key. The target
    tracks the date key of each row's insertion and, in ``changed_on``, the date of its last change.

    Each merge is committed together with its extract date, so a rerun resumes after the last completed merge.
    """
    source_spec = TableSpec.of(extracts_df.drop(EXTRACT_DATE).schema, key=key)
    if not source_spec.key:
        raise DefinitionError("a merge needs a key")
    audit_columns = [
        ColumnSpec(LOAD_KEY, LongType()),
        ColumnSpec(CHANGED_ON, DateType()),
    ]
    warehouse.ensure_table(
        table, replace(source_spec, columns=[*source_spec.columns, *audit_columns])
    )
    warehouse.ensure_table(
        quarantine_table, TableSpec.of(extracts_df.schema, partition_by=[EXTRACT_DATE])
    )
    table_info = warehouse.describe(table)
    if table_info.was_loaded and table_info.label:
        extracts_df = extracts_df.filter(
            col(EXTRACT_DATE) > date.fromisoformat(table_info.label)
        )

    value_columns = [name for name in source_spec.names if name not in source_spec.key]
    grouping_columns = [EXTRACT_DATE, *source_spec.key]
    deduplicated_df = extracts_df.groupBy(*map(column, grouping_columns)).agg(
        ((count("*") > 1) | any_null(map(column, source_spec.key))).alias("_set_aside"),
        *(any_value(column(name)).alias(name) for name in value_columns),
    )
    with temporary_copy(deduplicated_df, partition_by=EXTRACT_DATE) as staged_df:
        invalid_keys_df = staged_df.filter("_set_aside").select(
            *map(column, grouping_columns)
        )
        warehouse.replace_partitions(
            quarantine_table,
            lookup(extracts_df, invalid_keys_df, grouping_columns, "left_semi"),
        )
        for (extract_date,) in sorted(
            staged_df.select(EXTRACT_DATE).distinct().collect()
        ):
            extract_df = staged_df.filter(col(EXTRACT_DATE) == extract_date)
            merged_df = _merge_extract(
                warehouse.read(table),
                extract_df,
                list(source_spec.key),
                value_columns,
                extract_date,
            )
            warehouse.replace(
                table, merged_df, label=extract_date.isoformat(), arranged=True
            )


def _merge_extract(
    target_df: DataFrame,
    extract_df: DataFrame,
    key: list[str],
    value_columns: list[str],
    extract_date: date,
) -> DataFrame:
    """Return the target merged with a deduplicated extract, in key order. Keys not in the extract are deleted."""
    content = struct(*map(column, value_columns)).alias("content")
    aligned_df = align_by_key(
        key,
        _old=target_df.select(*map(column, key), content, LOAD_KEY, CHANGED_ON),
        _new=extract_df.select(*map(column, key), content, "_set_aside"),
    )
    old, new = col("_old"), col("_new")
    upserted_row = struct(
        new["content"].alias("content"),
        coalesce(old[LOAD_KEY], date_key(lit(extract_date))).alias(LOAD_KEY),
        lit(extract_date).alias(CHANGED_ON),
    )
    merged_row = when(
        new["_set_aside"] | old["content"].eqNullSafe(new["content"]), old
    ).otherwise(upserted_row)
    return (
        aligned_df.filter(new.isNotNull() & (old.isNotNull() | ~new["_set_aside"]))
        .withColumn("_after", merged_row)
        .select(
            *map(column, key),
            "_after.content.*",
            f"_after.{LOAD_KEY}",
            f"_after.{CHANGED_ON}",
        )
    )
