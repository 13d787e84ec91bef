"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = resolve_hadoop_path(spark, path)

    def names(self) -> list[str]:
        """List the names of files and subdirectories (non-recursive), in sorted order."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically via a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{uuid4().hex}.draft"
        stream = self._files.create(self._path.suffix(f"/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, target_name: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the target exists or the rename fails."""
        target_path = self._path.suffix(f"/{target_name}")
        if self._files.exists(target_path) or not self._files.rename(
            self._path.suffix(f"/{source_name}"), target_path
        ):
            raise FileExistsError(target_path.toString())
