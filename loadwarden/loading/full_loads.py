"""Overwrite all rows of a table while enforcing its constraints."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadwarden.errors import DefinitionError, RowsRejected, SourceChanged
from loadwarden.functions.names import normalize_name_argument
from loadwarden.functions.text import clean_list_argument, parse_list_argument
from loadwarden.operators.layout import cluster_by_key
from loadwarden.quality.conversion import convert
from loadwarden.quality.inspection import (
    Inspection,
    matches_control_totals,
    inspect_rows,
)
from loadwarden.warehouse import TableName, Warehouse
from loadwarden.warehouse.definitions import resolve_column_names

log = logging.getLogger(__name__)


def full_load(
    warehouse: Warehouse,
    table: TableName,
    source_df: DataFrame,
    *,
    inspection: Inspection | None = None,
    label: str | None = None,
    arranged: bool = False,
    approve: Callable[[DataFrame], None] | None = None,
) -> Inspection:
    """Overwrite the table, matching source columns by name. On failure, raise and leave the table unchanged.

    Constraints are validated first, so an invalid source costs a narrow scan rather than a full write, and
    duplicate keys cannot skew the sort by key. Pass an existing ``inspection`` of the same rows and constraints
    to skip that scan. The written files are then reconciled against the validated rows' control totals to
    detect a source that changed in between. Other keyword arguments are forwarded to ``Warehouse.replace``.
    """
    spec = warehouse.describe(table).spec
    inspection = inspection or inspect_rows(source_df, spec)
    _raise_on_violations(table, inspection)

    def verify_write(written_df: DataFrame) -> None:
        if not matches_control_totals(inspection, written_df, spec):
            raise SourceChanged(
                f"{table} keeps its rows: the source changed while it was being loaded"
            )
        if approve:
            approve(written_df)

    warehouse.replace(
        table,
        convert(source_df, spec),
        label=label,
        arranged=arranged,
        approve=verify_write,
    )
    log.info("%s now holds %d rows", table, inspection.rows)
    return inspection


def load_by_position(
    warehouse: Warehouse,
    table: TableName,
    source_df: DataFrame,
    expressions: str | Sequence[str | Column],
    target_columns: str | Sequence[str],
) -> Inspection:
    """Run a ``full_load``, mapping expressions to target columns by position. Unlisted columns are set to null.

    Either list may be a comma-separated string, with optional surrounding whitespace and one trailing comma.
    """
    column_names = warehouse.describe(table).spec.names
    return full_load(
        warehouse,
        table,
        map_columns_by_position(
            source_df, expressions, target_columns, table, column_names
        ),
    )


def map_columns_by_position(
    source_df: DataFrame,
    expressions: str | Sequence[str | Column],
    target_columns: str | Sequence[str],
    table: TableName,
    column_names: Sequence[str],
) -> DataFrame:
    """Map expressions to target columns by position, filling the table's other ``column_names`` with null."""
    if isinstance(expressions, str):
        projected_df = source_df.select(
            F.expr(f"struct({clean_list_argument(expressions)})").alias("row")
        ).select("row.*")
    else:
        projected_df = source_df.select(
            *(F.expr(expr) if isinstance(expr, str) else expr for expr in expressions)
        )
    target_names = resolve_column_names(
        parse_list_argument(target_columns), column_names, str(table)
    )
    if not target_names or len(target_names) != len(projected_df.columns):
        raise DefinitionError(
            f"{len(projected_df.columns)} expressions cannot fill {len(target_names)} columns of {table}"
        )
    null_columns = (
        lit(None).alias(name) for name in column_names if name not in target_names
    )
    return projected_df.toDF(*target_names).select("*", *null_columns)


def add_primary_key(
    warehouse: Warehouse,
    table: TableName,
    key: str | Sequence[str],
    key_name: str | None = None,
) -> bool:
    """Validate a primary key, rewrite the table clustered by it, record the constraint and return True.

    If a primary key with that name already exists, log a message and return False.
    """
    table_info = warehouse.describe(table)
    key_name = key_name or table.key_name()
    if table_info.spec.key:
        if normalize_name_argument(table_info.spec.key_name) != normalize_name_argument(
            key_name
        ):
            raise DefinitionError(
                f"{table} already has the primary key {table_info.spec.key_name}"
            )
        log.info("%s exists and is left as it is", key_name)
        return False
    spec = replace(table_info.spec, key=parse_list_argument(key), key_name=key_name)
    if not spec.key:
        raise DefinitionError("a primary key needs at least one column")
    df = warehouse.read(table)
    _raise_on_violations(table, inspect_rows(df, spec))
    warehouse.replace(
        table, cluster_by_key(df, spec.key), label=table_info.label, arranged=True
    )
    warehouse.record_rules(table, spec)
    return True


def _raise_on_violations(table: TableName, inspection: Inspection) -> None:
    if inspection.problems:
        raise RowsRejected(table, inspection)
