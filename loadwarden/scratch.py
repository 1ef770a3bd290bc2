"""Materialization of intermediate results in the cluster's shared checkpoint folder.

Results are written as Parquet. This truncates the lineage, survives executor loss, and gives the
optimizer accurate size statistics, so it only broadcasts results that are actually small.
"""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from loadwarden.folders import NewFolder, list_subfolders, generate_unique_token

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ACTIVE_WRITERS: Counter[SparkSession] = Counter()
_SESSION_LOCK = threading.Lock()
_INTERMEDIATE_FOLDERS: ContextVar[list[NewFolder]] = ContextVar("steps")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = NewFolder(
        spark,
        Path(tempfile.gettempdir(), f"loadwarden-{generate_unique_token()}").as_uri(),
    )
    temp_folder.remove_at_exit()
    context.setCheckpointDir(temp_folder.path)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{shared_root(spark)}/loadwarden-{purpose}-{generate_unique_token()}"


def scratch_folder(spark: SparkSession, purpose: str) -> NewFolder:
    """Return a new checkpoint subfolder that is removed when the application exits."""
    folder = NewFolder(spark, scratch_path(spark, purpose))
    folder.remove_at_exit()
    return folder


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the session configures it explicitly.

    The files are never reused and would otherwise fill executor disks until garbage collection runs.
    """
    with _SESSION_LOCK:
        owns_setting = (
            spark in _ACTIVE_WRITERS
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_setting:
            _ACTIVE_WRITERS[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _SESSION_LOCK:
            if owns_setting:
                _ACTIVE_WRITERS[spark] -= 1
                if not _ACTIVE_WRITERS[spark]:
                    del _ACTIVE_WRITERS[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _store(
    rows: DataFrame, reader: SparkSession, partition_by: str | None = None
) -> tuple[DataFrame, NewFolder]:
    folder = scratch_folder(reader, "step")
    _INTERMEDIATE_FOLDERS.get([]).append(folder)
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder.path, mode="append", partitionBy=partition_by)
    return reader.read.schema(rows.schema).parquet(folder.path), folder


def materialize(rows: DataFrame, name: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so it can be reused without recomputation.

    The files are kept until the application exits or the enclosing ``condensed`` operator finishes. If
    ``name`` is given, also create or replace a temporary view with that name.
    """
    materialized_df, _ = _store(rows, rows.sparkSession)
    if name:
        materialized_df.createOrReplaceTempView(name)
    return materialized_df


def condensed(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then clean up its intermediate results."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediate_folders: list[NewFolder] = []
        token = _INTERMEDIATE_FOLDERS.set(intermediate_folders)
        try:
            try:
                result = operator(*args, **kwargs)
            finally:
                _INTERMEDIATE_FOLDERS.reset(token)
            return materialize(result)
        finally:
            for folder in intermediate_folders:
                folder.remove()

    return wrapper


@contextmanager
def temporary_copy(
    rows: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, reading it back in the ``reader`` session if given."""
    materialized_df, folder = _store(rows, reader or rows.sparkSession, partition_by)
    try:
        yield materialized_df
    finally:
        folder.remove()


def iterate(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_pending: Column,
    until_stuck: bool = False,
) -> DataFrame:
    """Apply ``step`` at least once and until no row matches ``is_pending``, keeping only the latest state on disk.

    With ``until_stuck``, also stop when the pending count is unchanged from the previous iteration. Pending
    rows are counted during the write, so the convergence check needs no extra Spark job.
    """
    state_df = start
    previous_folder = None
    previous_pending_count = None
    while True:
        observation = Observation()
        state_df, folder = _store(
            step(state_df).observe(observation, count_if(is_pending).alias("open")),
            start.sparkSession,
        )
        if previous_folder:
            previous_folder.remove()
        pending_count = observation.get["open"]
        if not pending_count or (
            until_stuck and pending_count == previous_pending_count
        ):
            return state_df
        previous_folder = folder
        previous_pending_count = pending_count


def retire(
    start: DataFrame, step: Callable[[DataFrame], DataFrame], is_final: Column
) -> DataFrame:
    """Apply ``step`` to pending rows until no more become final, and return all final rows.

    Final rows are written once and excluded from later iterations. Only the latest pending rows are kept on disk.
    """
    spark = start.sparkSession
    pending_df = start
    folders = []
    while True:
        observation = Observation()
        step_df = step(pending_df)
        observed_df = step_df.observe(
            observation, count_if(is_final).alias("final"), count("*").alias("all")
        )
        materialized_df, folder = _store(
            observed_df.withColumn("_final", is_final), spark, "_final"
        )
        if folders:
            folders[-1].remove_part("_final=false")
        folders.append(folder)
        if observation.get["final"] in (0, observation.get["all"]):
            final_paths = [
                f"{step_folder.path}/_final=true"
                for step_folder in folders
                if "_final=true" in list_subfolders(spark, step_folder.path)
            ]
            return spark.read.schema(step_df.schema).parquet(*final_paths)
        pending_df = materialized_df.filter(~col("_final")).drop("_final")


def gather(
    first: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Union ``first`` with each ``step(latest_df, accumulated_df)`` result until one is empty. Rows are written once."""
    spark = first.sparkSession
    next_df = first
    paths = []
    while True:
        observation = Observation()
        latest_df, folder = _store(
            next_df.observe(observation, count("*").alias("rows")), spark
        )
        paths.append(folder.path)
        accumulated_df = spark.read.schema(first.schema).parquet(*paths)
        if not observation.get["rows"]:
            return accumulated_df
        next_df = step(latest_df, accumulated_df)
