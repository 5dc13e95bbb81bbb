"""File utilities for any file system that Spark is configured to use."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Tables consist mostly of IDs, which Spark's default codec cannot compress because it only finds repeated sequences.
PARQUET_CODEC = "zstd"


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has_content(self) -> bool:
        """Return whether the path is a file or a non-empty directory."""
        return self.exists() and self._system.listStatusIterator(self._path).hasNext()

    def has_matches(self) -> bool:
        """Return whether the path matches anything as a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> datetime:
        """Return the modification time. For a directory, this is when an entry was last added or removed."""
        return datetime.fromtimestamp(
            self._system.getFileStatus(self._path).getModificationTime() / 1000, UTC
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(SharedPath):
    """A newly created directory that is deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(
                f"{path} already exists, so it cannot serve as a temporary folder"
            )
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def release(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
