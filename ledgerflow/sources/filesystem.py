"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage the session can read.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the names of the directory's direct children, or ``[]`` if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file with ``content``."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file with ``text``."""
        self.write_bytes(text.encode())

    def read_text(self) -> str | None:
        """Read a small text file, or return None if it doesn't exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(Location):
    """A directory created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._path)
