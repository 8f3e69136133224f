"""Basic file operations on the cluster's configured file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# Spark's directory name placeholder for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system at `location`, for listings and small text files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI, matching how Spark reports paths."""
        return self._path(self.qualified(path)).toUri().toString()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def make_temporary_folder(self, directory: str) -> Callable[[], None]:
        """Create a directory deleted on application exit; return a callback to delete it sooner."""
        if self.exists(directory):
            raise FileExistsError(directory)
        temp_path = self._path(directory)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)

        def remove_dir() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return remove_dir

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if `path` already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
