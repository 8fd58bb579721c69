"""File operations that complement Spark's readers and writers on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


class Folder:
    """A folder on shared storage that is accessible to the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._matching("*")]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        matches = self._matching(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def signature(self) -> str:
        """Return a fingerprint that changes whenever a data file is added, removed or rewritten.

        The fingerprint is empty if there are no data files. Hidden files, such as `_SUCCESS`, are ignored.
        Spark aggregates the folder listing without opening the files.
        """
        matches = self._fs.globStatus(self._path) or []
        if not len(matches):
            return ""
        if len(matches) == 1 and matches[0].isFile():
            return f"{matches[0].getModificationTime()}:{matches[0].getLen()}:1"
        files_df = self._spark.read.load(
            self.uri, "binaryFile", recursiveFileLookup=True
        )
        metadata_hash = xxhash64("path", "length", "modificationTime").cast(
            "decimal(28,0)"
        )
        hash_sum, file_count = files_df.agg(F.sum(metadata_hash), count("*")).first()
        return f"{hash_sum}:{file_count}" if file_count else ""

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.tmp")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def _matching(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named folder under `parent`. Only managed folders ever have their contents deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} in {self.uri}")
