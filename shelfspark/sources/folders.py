"""Directory operations on any file system that Spark can write to. No operation deletes data."""

import copy
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the operations needed to publish a completed write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._location.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self) -> list[str]:
        """Return the names of the Hive-style partition directories (``column=value``)."""
        return [name for name in self.names() if "=" in name]

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self) -> list[str]:
        """Return the lines of a small text file, or an empty list if it does not exist."""
        if not self.exists():
            return []
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent must."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_into(self, target: "Folder") -> None:
        """Recursively move this directory's data into ``target``, which may or may not exist."""
        if not target.exists():
            self.move_to(target)
            return
        for name in self.names():
            if not name.startswith(("_", ".")):
                (self / name).move_into(target / name)
