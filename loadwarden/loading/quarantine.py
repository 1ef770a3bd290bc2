"""Load in report mode: quarantine invalid rows instead of failing the load."""

from dataclasses import replace

from pyspark.sql import DataFrame

from loadwarden.quality.conversion import bad_columns, convert
from loadwarden.warehouse import TableName, TableSpec, Warehouse


def load_with_quarantine(
    warehouse: Warehouse,
    table: TableName,
    quarantine: TableName,
    df: DataFrame,
    spec: TableSpec,
) -> None:
    """Overwrite ``table`` with the valid rows cast to ``spec``, and ``quarantine`` with the raw invalid rows.

    Each row is validated independently against the columns of ``spec``, so there is no shuffle or uniqueness check.
    The quarantine table commits first, so an interruption between the two writes never hides rejected rows.
    """
    invalid_cols = bad_columns(df, spec)
    rejected_df = df.filter(invalid_cols != "").select("*", invalid_cols)
    warehouse.ensure_table(table, replace(spec, key=()))
    warehouse.ensure_table(quarantine, TableSpec.of(rejected_df.schema))
    warehouse.replace(quarantine, rejected_df)
    warehouse.replace(table, convert(df.filter(invalid_cols == ""), spec))
