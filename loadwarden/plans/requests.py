"""Load requests: manually entered arguments, one row per requested full load.

A *mirror* copies a source to a target of the same name through a stage table. A *load* populates a target using
explicit column lists. A resubmitted request appears as an exact duplicate row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from loadwarden.catalog.snapshot import address
from loadwarden.functions.names import key_name, loader_name, qualified_name, stage_name

MIRROR = "mirror"
LOAD = "load"


def deduplicate_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """Deduplicate requests by ``request_id``, optionally filtering by ``kind``."""
    return (requests.filter(col("kind") == kind) if kind else requests).dropDuplicates(
        ["request_id"]
    )


def declared_source_address() -> Column:
    """Return the request's source address as entered. Without a database, it matches no object."""
    return address("source_database", "source_schema", "source_object")


def resolved_source_address() -> Column:
    """Return the request's source address, defaulting to the target database if none is specified."""
    return address(
        coalesce("source_database", "target_database"), "source_schema", "source_object"
    )


def target_address() -> Column:
    """Return the request's target address."""
    return address("target_database", "target_schema", "target_object")


def has_server_without_database() -> Column:
    """Check whether the source has a server but no database, so the server would be parsed as a database name."""
    return col("source_server").isNotNull() & col("source_database").isNull()


def request_order() -> Column:
    """Return the sort key for execution order: request time (nulls last), then request ID."""
    return struct(
        col("requested_at").isNull().alias("is_undated"), "requested_at", "request_id"
    ).alias("order")


def requested_stage_name() -> Column:
    """Return the stage table name for the request's source."""
    return stage_name("source_schema", "source_object")


def requested_key_name() -> Column:
    """Return the primary key name for the request's target."""
    return key_name("target_schema", "target_object", "key_prefix", "key_suffix")


def build_quoted_names(requests: DataFrame) -> DataFrame:
    """Build each request's quoted, qualified source and target names. The source name is null if ``refused``."""
    is_refused = has_server_without_database()
    source_name = qualified_name(
        "source_server", "source_database", "source_schema", "source_object"
    )
    return deduplicate_requests(requests).select(
        "request_id",
        when(~is_refused, source_name).alias("source_name"),
        qualified_name("target_database", "target_schema", "target_object").alias(
            "target_name"
        ),
        is_refused.alias("refused"),
    )


def derive_object_names(requests: DataFrame) -> DataFrame:
    """Derive the stage table, loader and primary key names for each request."""
    return deduplicate_requests(requests).select(
        "request_id",
        requested_stage_name().alias("stage_name"),
        loader_name("target_object").alias("loader_name"),
        requested_key_name().alias("key_name"),
    )
