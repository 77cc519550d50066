"""Helpers for any file system accessible to Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (this folder by default) exists."""
        return self._system.exists(self._resolve(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under ``name`` (this folder by default)."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create the folder ``name`` and its parents if they do not exist."""
        self._system.mkdirs(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in the folder ``name``."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._resolve(name))
        ]

    def partition_values(self, name: str, column: str) -> list[str]:
        """List the values of the partition column ``column`` in the table ``name``."""
        prefix = f"{column}="
        return [
            entry.removeprefix(prefix)
            for entry in self.names(name)
            if entry.startswith(prefix)
        ]

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target) or not self._system.rename(
            self._resolve(source), self._resolve(target)
        ):
            raise FileExistsError(
                f"cannot move {self.path(source)} to {self.path(target)}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete the file or folder ``name``."""
        self._system.delete(self._resolve(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist."""
        stream = self._system.create(self._resolve(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _resolve(self, name: str):
        return self._path_class(self.path(name))
