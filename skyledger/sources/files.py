"""File utilities for the Hadoop-compatible file system configured in the Spark session."""

import re
import uuid
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def find_last_file_number(exists: Callable[[int], bool]) -> int:
    """Find the highest file number by exponential search. Numbers must be consecutive from 1."""
    number, step = 0, 1
    while step:
        if exists(number + step):
            number, step = number + step, step * 2
        else:
            step //= 2
    return number


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(self._visible_names())

    def has_names(self) -> bool:
        """Return whether the folder has a visible entry, without fetching every name."""
        return any(self._visible_names())

    def walk(self, closed: Collection[str] = ()) -> Iterator[tuple[str, int | None]]:
        """Recursively yield the URI and size in bytes of every file.

        Folders named in `closed` are not traversed, and are yielded with a size of None.
        """
        pending_dirs = [self._path] if self.exists() else []
        while pending_dirs:
            for entry in self._system.listStatus(pending_dirs.pop()):
                path = entry.getPath()
                if entry.isFile():
                    yield path.toString(), entry.getLen()
                elif path.getName() in closed:
                    yield path.toString(), None
                else:
                    pending_dirs.append(path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(self._child(temp_name), self._child(name))

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must be a new path on the same file system."""
        self._system.mkdirs(target._path.getParent())
        self._rename(self._path, target._path)

    def _rename(self, src, dst) -> None:
        """Rename `src` to `dst`, raising `FileExistsError` rather than overwriting."""
        if self._system.exists(dst):
            raise FileExistsError(dst.toString())
        if not self._system.rename(src, dst):
            raise OSError(f"could not rename {src.toString()} to {dst.toString()}")

    def _visible_names(self) -> Iterator[str]:
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def _child(self, name: str):
        return self._new_path(self._path, name)
