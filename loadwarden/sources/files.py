"""Readers for input tables in a data folder. Table ``name`` is the Parquet file or folder ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loadwarden.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each new file once. Fails if the table does not exist."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
