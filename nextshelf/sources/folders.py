"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on a Hadoop file system: HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        fs, path = _get_fs_and_path(self)
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = _get_fs_and_path(self)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        fs, path = _get_fs_and_path(self / name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising `FileExistsError` if it already exists."""
        fs, temp_path = _get_fs_and_path(self / f".{name}.{uuid.uuid4().hex}")
        _, path = _get_fs_and_path(self / name)
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}")

    def stamp(self, name: str) -> list[int]:
        """Return a file's size and modification time, for detecting rewrites."""
        fs, path = _get_fs_and_path(self / name)
        status = fs.getFileStatus(path)
        return [status.getLen(), status.getModificationTime()]

    def move_to(self, target: "Folder") -> None:
        """Rename the folder, raising `FileExistsError` if `target` already exists."""
        (fs, path), (_, target_path) = _get_fs_and_path(self), _get_fs_and_path(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(target.path)

    def uri(self) -> str:
        """Return the fully qualified URI, valid from any process and working directory."""
        fs, path = _get_fs_and_path(self)
        return fs.makeQualified(path).toString()


class TemporaryFolder:
    """A new, uniquely named subfolder of `parent`, deleted when Spark exits unless removed earlier."""

    def __init__(self, parent: Folder):
        self.folder = parent / f"nextshelf-{uuid.uuid4().hex}"
        self._files, self._path = _get_fs_and_path(self.folder)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON records from which a new process can resume."""

    folder: Folder

    def add(self, record: dict) -> None:
        """Append a record atomically."""
        self.folder.create_text(
            f"{len(self._names()) + 1:010d}.json", json.dumps(record)
        )

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        names = self._names()
        return json.loads(self.folder.read_text(names[-1])) if names else None

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [json.loads(self.folder.read_text(name)) for name in self._names()]

    def _names(self) -> list[str]:
        return [name for name in self.folder.names() if name.endswith(".json")]


def _get_fs_and_path(folder: Folder):
    """Return a folder's Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no Python API for them."""
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path
