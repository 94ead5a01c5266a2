"""File operations missing from the DataFrame API, for any file system Spark supports."""

import os
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._handle).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last glob match in sort order, or None. Cheap even with many matches."""
        entries = self._system.globStatus((self / pattern)._handle)
        return self / entries[-1].getPath().getName() if entries else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create the file with ``text``. The file must not already exist.

        If two writers race, one fails on local disks and HDFS. Both may succeed on an object
        store whose rename overwrites the destination.
        """
        temp_file = Location(self.spark, self.path.rpartition("/")[0]).new_child(
            "_draft"
        )
        stream = self._system.create(temp_file._handle, False)
        try:
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            if self._system.getUri().getScheme() == "file":
                os.link(
                    temp_file._handle.toUri().getPath(), self._handle.toUri().getPath()
                )
            else:
                temp_file.move_to(self)
        finally:
            temp_file.remove()

    def set_time(self, mtime_ms: int) -> None:
        """Set the modification time, which streaming sources use to order files."""
        self._system.setTimes(self._handle, mtime_ms, -1)

    def move_to(self, target: "Location") -> None:
        """Rename within the same file system, failing if ``target`` exists."""
        if self._system.exists(target._handle):
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def replace_by(self, replacement: "Location", aside: "Location") -> None:
        """Move this path into ``aside``, then move ``replacement`` here. Either may be missing."""
        backup = aside.new_child(self.name) if self.exists() else None
        if backup:
            aside.make_folder()
            self.move_to(backup)
        try:
            if replacement.exists():
                self._system.mkdirs(self._handle.getParent())
                replacement.move_to(self)
        except OSError:
            if backup:
                backup.move_to(self)
            raise

    def sidecar(self) -> "Location":
        """Return a hidden sibling folder for internal files that readers must not see."""
        parent, _, name = self.absolute().rpartition("/")
        return Location(self.spark, f"{parent}/_{name}.candlemill")

    def new_child(self, prefix: str) -> "OwnPath":
        """Return a uniquely named path inside this folder."""
        return OwnPath(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")


class OwnPath(Location):
    """A file or folder created by this run. These are the only paths the library deletes."""

    def remove(self) -> None:
        self._system.delete(self._handle, True)
