"""File operations that Spark's readers lack, for any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API with Spark's configuration."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def last_name(self, pattern: str, default: str) -> str:
        """Return the last of :meth:`names`, or ``default``, fetching only that one from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else default

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.location)

    def rename(self, name: str) -> None:
        """Rename the file within its parent directory."""
        fs, path = self._resolve()
        if not fs.rename(path, path.getParent().suffix(f"/{name}")):
            raise OSError(f"{self.location} could not be renamed to {name}.")

    def _matches(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or ()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
