"""File utilities that work on any file system supported by Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._to_hadoop(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._hadoop_path)

    def holds(self, name: str) -> bool:
        """Return whether this is a directory containing an entry with the given name."""
        return self._files.exists(self._hadoop_path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path or glob pattern."""
        matches = self._files.globStatus(self._hadoop_path) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``. Raise FileExistsError if the target exists."""
        target = self._to_hadoop(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._hadoop_path, target
        ):
            raise FileExistsError(path)

    def uri(self) -> str:
        """Return the fully qualified URI, as required by a catalog."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._hadoop_path.suffix(f".{uuid4().hex}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_exists = self._files.exists(self._hadoop_path)
        if target_exists or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)


class UniqueDirectory(SharedPath):
    """A directory with a generated unique name. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, kind: str):
        self.name = f"{kind}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)


class TempDirectory(UniqueDirectory):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch")
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)
