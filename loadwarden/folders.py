"""Folder operations on any file system Spark is configured for: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


def generate_unique_token() -> str:
    """Return a short random token to avoid name collisions between runs."""
    return uuid.uuid4().hex[:16]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders directly under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


class NewFolder:
    """A folder newly created by this process. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._hadoop_path):
            raise FileExistsError(path)
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {path}")
        self.path: str = self._file_system.makeQualified(self._hadoop_path).toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

    def remove_part(self, name: str) -> None:
        """Delete the named subfolder if it exists."""
        self._file_system.delete(self._hadoop_path.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
