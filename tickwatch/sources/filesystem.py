"""File operations for committing output on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Entry names are relative to it.

    Each instance tracks the entries it creates and can delete only those.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.path: str = self._fs.makeQualified(self._new_path(path)).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _names(self, statuses) -> list[str]:
        # Fetch all paths as one string, because every JVM call is a round trip.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def has(self, name: str = "") -> bool:
        """Check whether the entry exists, or the folder itself if no name is given."""
        return self._fs.exists(self._at(name))

    def entries(self, name: str = "") -> list[str]:
        """List the names in a subfolder, excluding hidden entries that start with '.' or '_'."""
        names = (
            path.rpartition("/")[2]
            for path in self._names(self._fs.listStatus(self._at(name)))
        )
        return [name for name in names if not name.startswith((".", "_"))]

    def matching(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern, including hidden ones."""
        return self._names(
            self._fs.globStatus(self._new_path(f"{escape_glob(self.path)}/{pattern}"))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_millis(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def set_modified_millis(self, name: str, millis: int) -> None:
        """Set a file's modification time in epoch milliseconds."""
        self._fs.setTimes(self._at(name), millis, -1)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        target_path = self._at(target)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._at(source), target_path):
            raise OSError(f"could not move {source} to {target} in {self.path}")
        if source in self._made:
            self._made.remove(source)
            self._made.add(target)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = self.fresh_name("_draft-")
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique name for a new entry and register it so `discard` can delete it."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it or one of its parent folders."""
        if self._made.intersection([name, *map(str, PurePosixPath(name).parents)]):
            self._fs.delete(self._at(name), True)
            self._made.discard(name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path and delete the subfolder when the `with` block exits."""
        name = self.fresh_name("temporary-")
        try:
            yield f"{self.path}/{name}"
        finally:
            self.discard(name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
