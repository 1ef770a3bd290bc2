"""Parse the comma-separated column lists in load requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from loadwarden.functions.text import clean_list, split_list
from loadwarden.plans.requests import LOAD, deduplicate_requests


def normalize_column_lists(requests: DataFrame) -> DataFrame:
    """Return each request's source, target and key column lists, trimmed and without a trailing comma."""
    list_cols = ("source_columns", "target_columns", "key_columns")
    return deduplicate_requests(requests).select(
        "request_id", *(clean_list(name).alias(name) for name in list_cols)
    )


def pair_columns_by_position(requests: DataFrame) -> DataFrame:
    """Explode each load request into one row per ``item_no``, pairing ``source_column`` with ``target_column``.

    The shorter list is padded with nulls.
    """
    column_pairs = arrays_zip(
        split_list("source_columns").alias("source_column"),
        split_list("target_columns").alias("target_column"),
    )
    return (
        deduplicate_requests(requests, LOAD)
        .select("*", posexplode(column_pairs).alias("place", "pair"))
        .select(*requests.columns, (col("place") + 1).alias("item_no"), "pair.*")
    )
