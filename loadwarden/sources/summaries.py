"""Build DataFrames from summary rows collected on the driver, such as one result per table."""

import json
from collections.abc import Iterable, Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows of strings, numbers, booleans, dates and timezone-naive timestamps.

    The rows are embedded in the query plan as a literal, because ``createDataFrame`` would start a Python
    worker on every core of the cluster to read them.
    """
    row_schema = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_schema.names, row, strict=True)) for row in rows],
        default=methodcaller("isoformat"),
    )
    return spark.tvf.inline(
        from_json(lit(rows_json), ArrayType(row_schema), {"mode": "FAILFAST"})
    )
