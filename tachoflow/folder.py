"""File operations used by tables, supported on any file system that Spark is configured for."""

import uuid
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Tables rely on renames being atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self.path}/{name}")

    def fresh(self, prefix: str) -> "OwnFolder":
        """Return a unique child path made of the prefix and a random suffix."""
        return OwnFolder(self._spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching the glob pattern. Unlike `names`, this fetches only one name from the JVM."""
        statuses = self._files.globStatus(self._to_path(self._location, pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths under the directory that match the glob pattern."""
        statuses = self._files.globStatus(self._to_path(self._location, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values found in `column=value` subdirectory names."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, creating any missing parents. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file in the directory."""
        stream = self._files.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> "OwnFolder":
        """Atomically write a small text file and return its path. The file must not already exist."""
        temp_file = self.fresh("_draft-")
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
        return OwnFolder(self._spark, f"{self.path}/{name}")


class OwnFolder(Folder):
    """A path created by this run through `fresh` or `publish_text`. Only these paths can be deleted."""

    def discard(self) -> None:
        """Recursively delete this path."""
        self._files.delete(self._location, True)


class PersistentOffset:
    """An offset persisted across sessions. It is stored in an empty file's name, so an update is a single rename."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> int:
        """Return the current offset, or 0 if it has never been advanced."""
        return max(map(int, self._folder.partition_values("at")), default=0)

    def move_to(self, offset: int) -> None:
        """Advance to `offset`. This is a no-op unless it exceeds the current offset."""
        if offset <= (current_offset := self.read()):
            return
        if current_offset:
            (self._folder / f"at={current_offset}").move_to(
                self._folder / f"at={offset}"
            )
        else:
            self._folder.publish_text(f"at={offset}", "")
