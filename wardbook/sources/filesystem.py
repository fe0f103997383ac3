"""Utilities for small-file I/O and directory listings on Spark's configured file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Directories owned by this process. Paths outside them are never deleted.
_claimed_paths: set[str] = set()


class FilePath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> FilePath:
        return FilePath(self._spark, f"{self}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted directory entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create the file with the given text. The file must not already exist."""
        tmp_path = FilePath(
            self._spark, f"{self._text.rpartition('/')[0]}/_{uuid4().hex}"
        )._path
        with closing(self._fs.create(tmp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(tmp_path, self._path):
            raise FileExistsError(self._text)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def rename(self, name: str) -> None:
        """Rename the file within its directory. The new name must not already exist."""
        self.move(FilePath(self._spark, f"{self._text.rpartition('/')[0]}/{name}"))

    def move(self, target: FilePath) -> None:
        """Move the file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def claim(self) -> FilePath:
        """Register ownership of the directory before creating it, so it can be deleted later."""
        if self.exists():
            raise FileExistsError(self._text)
        _claimed_paths.add(self._text)
        return self

    @property
    def is_own(self) -> bool:
        """Whether this process owns the path or its immediate parent."""
        return bool(_claimed_paths & {self._text, self._text.rpartition("/")[0]})

    def free(self) -> None:
        """Delete the directory. Raise ``PermissionError`` if this process does not own it."""
        if not self.is_own:
            raise PermissionError(f"{self} was not made by this process")
        self._fs.delete(self._path, True)
        _claimed_paths.discard(self._text)

    def make_temporary_folder(self) -> None:
        """Create the directory and delete it on process exit. No-op if it already exists."""
        if not self.exists():
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)

    @contextmanager
    def borrowed_folder(self) -> Iterator[FilePath]:
        """Create the directory, which must not already exist, and delete it on context exit."""
        self.claim().make_folder()
        try:
            yield self
        finally:
            self.free()
