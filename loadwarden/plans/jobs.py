"""Planning jobs that read load requests and the catalog snapshot from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadwarden.catalog import CatalogSnapshot
from loadwarden.defaults import REFERENCE_TIME
from loadwarden.plans import (
    column_lists,
    lineage,
    preflight,
    provisioning,
    requests,
    schedule,
    upkeep,
)
from loadwarden.plans.estate import Estate
from loadwarden.sources import read_table
from loadwarden.warehouse import Warehouse


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_requests")


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quoted, qualified source and target names for each request."""
    return requests.build_quoted_names(_read_requests(spark, data_dir))


def derived_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stage table, loader and primary key names for each request."""
    return requests.derive_object_names(_read_requests(spark, data_dir))


def clean_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each request's column lists and remove any trailing comma."""
    return column_lists.normalize_column_lists(_read_requests(spark, data_dir))


def pair_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-target column mapping for each load."""
    pairs = column_lists.pair_columns_by_position(_read_requests(spark, data_dir))
    return pairs.select("request_id", "item_no", "source_column", "target_column")


def load_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each load's column lists against each other and the catalog."""
    return preflight.check_lists(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def key_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key columns that would prevent a load's primary key from being created or populated."""
    return preflight.check_keys(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def load_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column mappings whose declared types risk load failures or precision loss."""
    return preflight.check_types(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables, keys and loaders that are required by loads but missing from the catalog."""
    return provisioning.find_missing_load_objects(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def mirror_dry_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provisioning plan for each requested mirror without applying it."""
    return provisioning.process_mirror_requests(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def register_mirror_objects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the requested mirrors' missing tables and loaders, and return the new registry entries."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshot = CatalogSnapshot.read(spark, data_dir)
    return provisioning.process_mirror_requests(
        _read_requests(spark, data_dir), snapshot, warehouse, execute=True
    )


def execute_mirror_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    execute: bool = True,
) -> DataFrame:
    """Create and list the stage tables, target tables, keys and loaders for all mirror requests."""
    estate = Estate(warehouse or Warehouse.scratch(spark))
    return estate.set_up_mirrors(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir), execute
    )


def mirror_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column definitions for each requested mirror's stage and target tables."""
    return provisioning.build_mirror_columns(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def mirror_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between a mirror and its source."""
    return upkeep.detect_schema_drift(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def stage_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage name collisions that would make mirrors of different sources overwrite each other."""
    return upkeep.find_stage_collisions(_read_requests(spark, data_dir))


def loader_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that would never take effect because their target's loader reads a different source."""
    return upkeep.find_shadowed_requests(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def mirror_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tables per database with no primary key, with a requested mirror and with an existing mirror."""
    return upkeep.compute_mirror_coverage(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def orphan_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage tables that no mirror request uses."""
    return upkeep.find_orphan_stages(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def load_order_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table a load wave so that it is reloaded after all of its sources."""
    return lineage.compute_load_waves(_read_requests(spark, data_dir))


def _read_schedule_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("load_tasks", "executions", "event_messages")
    ]


def load_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest outcome, last success and failure count for each requested load."""
    return schedule.load_status(
        _read_requests(spark, data_dir), *_read_schedule_tables(spark, data_dir)
    )


def load_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's critical path from typical load durations."""
    return schedule.critical_paths(
        _read_requests(spark, data_dir),
        schedule.compute_typical_durations(*_read_schedule_tables(spark, data_dir)),
    )


def load_lineage_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loaded table back to its root source tables."""
    return lineage.find_table_origins(_read_requests(spark, data_dir))


def column_lineage_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loaded column back to its root source columns."""
    return lineage.column_origins(
        _read_requests(spark, data_dir), CatalogSnapshot.read(spark, data_dir)
    )


def tables_behind_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are stale because one of their sources was reloaded more recently."""
    return lineage.find_stale_targets(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "event_messages")
    )


def failure_downstream_impact(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Find tables that may be stale because they, or an upstream table, were named in an error this week."""
    messages = read_table(spark, data_dir, "event_messages")
    return lineage.find_tables_downstream_of_errors(
        _read_requests(spark, data_dir), messages, now
    )
