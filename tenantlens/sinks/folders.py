"""Directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

GLOB_CHAR_PATTERN = r"[\[\]{}*?\\]"

_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*")


def hadoop_location(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(GLOB_CHAR_PATTERN, r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system, self._root = hadoop_location(spark, path)

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._root.toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._root)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob `pattern`."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        statuses = self._system.listStatus(self._root, glob_filter)
        return sorted(status.getPath().getName() for status in statuses)

    def contains(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path`."""
        return self._system.exists(self._below(relative_path))

    def make_child(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._system.mkdirs(self._below(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the direct subdirectories, excluding hidden ones."""
        return sorted(name for name, status in self._visible() if status.isDirectory())

    def first_file(self) -> str | None:
        """Return the relative path of any non-empty data file, without a full listing."""
        for name, status in self._visible():
            if not status.isDirectory():
                if status.getLen():
                    return name
            elif nested_path := Folder(
                self._spark, status.getPath().toString()
            ).first_file():
                return f"{name}/{nested_path}"
        return None

    def read_bytes(self, relative_path: str, offset: int, length: int) -> bytes:
        """Read up to `length` bytes of a file. A negative `offset` is relative to its end."""
        path = self._below(relative_path)
        if offset < 0:
            offset = max(0, self._system.getFileStatus(path).getLen() + offset)
        stream = self._system.open(path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        source = self._below(name)
        target = self._below(new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self.full_path()}."
            )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._root).getLength()

    def _below(self, relative_path: str) -> JavaObject:
        return self._as_path(self._root, f"./{relative_path}")

    def _visible(self) -> Iterator[tuple[str, JavaObject]]:
        if not self.exists():
            return
        statuses = self._system.listStatusIterator(self._root)
        while statuses.hasNext():
            status = statuses.next()
            if not _HIDDEN_NAME_PATTERN.fullmatch(name := status.getPath().getName()):
                yield name, status
