"""Small-file I/O and renames on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Requires atomic renames, as streaming checkpoints do."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self.has("."):
            self._files.mkdirs(self._at("."))

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def last_number(self, name_fn: Callable[[int], str]) -> int:
        """Count entries numbered consecutively from 1, using exponential search to avoid listing."""
        upper = 1
        while self.has(name_fn(upper)):
            upper *= 2
        numbers = range(1, upper)
        return bisect_left(
            numbers, True, lo=upper // 2, key=lambda n: not self.has(name_fn(n))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @staticmethod
    def draft_name() -> str:
        """Generate a unique staging name that Spark's readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def release(self, staging_name: str, name: str) -> None:
        """Commit a staged file or subfolder by atomically renaming it to ``name``."""
        if self.has(name) or not self._files.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(
                f"could not create {self / name}; is another writer running?"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Callers must only delete subfolders they created."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_type(self / name)
