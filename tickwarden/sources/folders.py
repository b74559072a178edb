"""Directory access through the Hadoop FileSystem API, supporting any path Spark can read: local, HDFS or S3."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. Paths passed to its methods are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._at(""))

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith("."))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, if any. Only that name is fetched from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str = "") -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        self._files.mkdirs(self._at(new_name).getParent())
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass paths they created during this run."""
        self._files.delete(self._entry(name), True)
        self._files.cancelDeleteOnExit(self._entry(name))

    def remove_at_exit(self, name: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        if not name:
            raise ValueError(
                "only an entry of the folder can be removed, not the folder itself"
            )
        return self._at(name)

    def _at(self, name: str):
        return self._hadoop_path(self / name if name else self.path)
