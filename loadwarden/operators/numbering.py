"""Integer surrogate ids that replace long names in repeated joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from loadwarden.operators.joins import lookup
from loadwarden.scratch import materialize

# The ids of ``monotonically_increasing_id`` start at a multiple of this in every partition.
_IDS_PER_PARTITION = 1 << 33


class IdMapping:
    """Map each distinct value of a single-column DataFrame, including null, to an id in ``[0, limit)``.

    The ids are materialized once. They are nearly contiguous and are not comparable across mappings.
    """

    def __init__(self, values_df: DataFrame):
        position_cols = {
            "part": spark_partition_id().cast("long"),
            "row": monotonically_increasing_id() % _IDS_PER_PARTITION,
        }
        indexed = materialize(
            values_df.toDF("value").distinct().withColumns(position_cols)
        )
        num_partitions, max_partition_rows = indexed.agg(
            *(zeroifnull(F.max(name)) + 1 for name in position_cols)
        ).first()
        self.limit = num_partitions * max_partition_rows
        self._numbers = indexed.select(
            "value", (col("part") * max_partition_rows + col("row")).alias("number")
        )

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the values in ``columns`` with their ids."""
        return _replace_values(df, self._numbers, columns)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their original values."""
        return _replace_values(df, self._numbers.select("number", "value"), columns)


def _replace_values(
    df: DataFrame, mapping_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    for name in columns:
        df = (
            lookup(df, mapping_df.toDF(name, "_new"), name)
            .withColumn(name, col("_new"))
            .drop("_new")
        )
    return df
