"""Tests for Spark sessions and the storage and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loadwarden.folders import NewFolder
from loadwarden.scratch import condensed, materialize, shared_root, temporary_copy
from loadwarden.session import (
    build_session,
    shuffle_partitions,
    clone_session,
    temporary_settings,
)


def make_fake_cluster_session(conf: dict):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_cluster_session({}))


def test_materialize_writes_under_shared_root(spark):
    root = urlparse(shared_root(spark)).path
    assert all(
        urlparse(file_uri).path.startswith(root)
        for file_uri in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with temporary_copy(spark.range(3)) as df:
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 3 and file_path.exists()
    assert not file_path.parent.exists()


def test_condensed_deletes_intermediate_files_and_keeps_input_and_result(spark):
    intermediate_dfs = []

    @condensed
    def double_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("2 * id AS id")))
        return intermediate_dfs[0]

    input_df = materialize(spark.range(3))
    result_df = double_ids(input_df)
    file_paths = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (input_df, *intermediate_dfs, result_df)
    ]
    assert [file_path.exists() for file_path in file_paths] == [True, False, True]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )


def test_new_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    build_session(settings={"spark.task.maxFailures": "7"})
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        cloned_session = clone_session(spark, {"spark.sql.files.openCostInBytes": "5"})
    assert shuffle_partitions(cloned_session) == 3
    assert [
        session.conf.get("spark.sql.files.openCostInBytes", None)
        for session in (spark, cloned_session)
    ] == [None, "5"]
