"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        )

    def create_marker(self) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._system.create(self._path, False).close()

    def remove(self) -> None:
        """Delete a file or directory recursively. Use only on paths that the caller has just created."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_class(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_path, False)
        stream.write(text.encode())
        stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self.qualified()}.")

    def create_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Does nothing if it already exists."""
        if not self.exists():
            self.create_folder()
            self._system.deleteOnExit(self._path)
