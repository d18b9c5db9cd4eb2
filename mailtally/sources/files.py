"""File utilities for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def last_match(self, pattern: str) -> str | None:
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def data_file_sizes(self, directory: str) -> list[int]:
        """Return the size in bytes of each file that Spark would read in a directory."""
        statuses = self._hadoop.globStatus(self._path(f"{directory}/[!_.]*"))
        return [status.getLen() for status in statuses]

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a working directory created by this run. Never pass any other path."""
        self._hadoop.delete(self._path(path), True)

    def move(self, path: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
        if self._hadoop.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(path), self._path(target)):
            raise OSError(f"Cannot rename {path} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
