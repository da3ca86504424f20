"""File system operations missing from Spark's reader and writer APIs, for any storage Spark can access."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists in this directory."""
        return self._file_system.exists(self._hadoop_path(self.child(name)))

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this directory."""
        matches = (
            self._file_system.globStatus(self._hadoop_path(self.child(pattern))) or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._root).getLength()

    def peek(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of any one file Spark would read at this path; empty if there is no data."""
        if not self._file_system.exists(self._root):
            return b""
        entries = self._file_system.listStatusIterator(self._root)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                head = Folder(self._spark, self.child(name)).peek(num_bytes)
            else:
                with closing(self._file_system.open(entry.getPath())) as stream:
                    head = bytes(stream.readNBytes(num_bytes))
            if head:
                return head
        return b""

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising OSError if the target exists or the rename fails."""
        source = self._hadoop_path(self.child(name))
        target = self._hadoop_path(self.child(new_name))
        if self.holds(new_name) or not self._file_system.rename(source, target):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._file_system.createNewFile(self._hadoop_path(self.child(name)))

    def set_modified(self, name: str, epoch_s: float) -> None:
        """Set a file's modification time. Object stores ignore this."""
        self._file_system.setTimes(
            self._hadoop_path(self.child(name)), round(epoch_s * 1_000), -1
        )

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they wrote themselves."""
        self._file_system.delete(self._hadoop_path(self.child(name)), True)

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        temp_dir = self._hadoop_path(self.child(name))
        self._file_system.mkdirs(temp_dir)
        self._file_system.deleteOnExit(temp_dir)
        return self.child(name)
