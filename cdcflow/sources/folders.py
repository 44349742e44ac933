"""Small-file I/O and folder listings on any Hadoop file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Entries can be added but are never overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(location)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _entry(self, name: str):
        return self._path_class(self.path(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, name: str = ".") -> list[str]:
        """List the non-hidden entries of this folder, or of the subfolder ``name``."""
        if not self.has(name):
            return []
        entries = [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        ]
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def make(self) -> str:
        """Create the folder if it is missing, and return its location."""
        self._files.mkdirs(self._path_class(self.location))
        return self.location

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for entries the caller created in the current run."""
        self._files.delete(self._entry(name), True)

    def reveal(self, temp_name: str, name: str) -> None:
        """Atomically rename a fully written file or subfolder to its final name. Fails if the target exists."""
        target = self._entry(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(temp_name), target
        ):
            raise FileExistsError(f"{self.path(name)} was made by another run")
