"""Small-file I/O and directory metadata on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def is_folder(self) -> bool:
        """Return whether the path is a directory rather than a single file."""
        return self._system.getFileStatus(self._path).isDirectory()

    def version(self) -> tuple[int, int]:
        """Return the path's modification time and length."""
        status = self._system.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the named file exists in the directory."""
        return self._system.exists(self._hadoop_path(self._path, name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f"_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")
