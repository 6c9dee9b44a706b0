"""Hadoop FileSystem helpers for listing and moving files and for managing small marker files."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark treats names that begin with an underscore or a dot as hidden.
_VISIBLE_GLOB = "[^_.]*"
_HIDDEN_GLOB = "[_.]*"

# Object stores implement moves as copies, which are slow but use few client resources.
_MAX_IO_WORKERS = 32


def new_run_id() -> str:
    """Generate a unique file or folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@dataclass(frozen=True)
class Folder:
    """A folder identified by a path or by a URI with any scheme the session supports."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def sidecar(self, suffix: str) -> "Folder":
        """Return the sibling folder ``<path>.<suffix>``, for data that must survive an overwrite of this folder."""
        return Folder(self.spark, f"{self.absolute}.{suffix}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._qualified().toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, in the form Spark uses to report input files."""
        return self._qualified().toUri().toString().rstrip("/")

    @property
    def literal(self) -> str:
        """The path with glob metacharacters escaped, so that readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return (self / name).exists()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the visible subfolders."""
        return sorted(
            status.getPath().getName()
            for status in self._glob(_VISIBLE_GLOB)
            if status.isDirectory()
        )

    def names(self, pattern: str = _VISIBLE_GLOB) -> list[str]:
        """Return the sorted base names of the files and folders that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def count(self, pattern: str = _VISIBLE_GLOB) -> int:
        """Count the files and folders that match a glob pattern."""
        return len(self._glob(pattern))

    def hidden_files(self) -> list[tuple[str, int, int]]:
        """Recursively list the files Spark ignores as (relative path, modification time in ms, size) tuples."""
        files = {}
        glob_prefix = ""
        root_length = len(self.absolute.rstrip("/")) + 1
        while self.count(f"{glob_prefix}*"):
            pending = list(self._glob(glob_prefix + _HIDDEN_GLOB))
            while pending:
                status = pending.pop()
                rel_path = status.getPath().toString()[root_length:]
                if status.isDirectory():
                    pending.extend((self / rel_path)._glob("*"))
                else:
                    files[rel_path] = (
                        rel_path,
                        status.getModificationTime(),
                        status.getLen(),
                    )
            glob_prefix += f"{_VISIBLE_GLOB}/"
        return sorted(files.values())

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file, creating the folder if needed."""
        fs, path = (self / name)._locate()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        (fs, src_path), (_, dst_path) = self._locate(), target._locate()
        fs.mkdirs(dst_path.getParent())
        if not fs.rename(src_path, dst_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_files_to(self, target: "Folder") -> None:
        """Move the visible files into ``target`` in parallel."""
        _run_in_parallel(
            lambda name: (self / name).move_to(target / name), self.names()
        )

    def copy_files_to(self, target: "Folder", new_names: Mapping[str, str]) -> None:
        """Copy the given files into ``target`` under their new names in parallel, preserving modification times."""

        def copy_file(name: str) -> None:
            (src_fs, src_path), (dst_fs, dst_path) = (self / name)._locate(), (
                target / new_names[name]
            )._locate()
            file_util = self.spark._jvm.org.apache.hadoop.fs.FileUtil
            file_util.copy(src_fs, src_path, dst_fs, dst_path, False, dst_fs.getConf())
            (target / new_names[name]).set_modified(
                src_fs.getFileStatus(src_path).getModificationTime()
            )

        _run_in_parallel(copy_file, new_names)

    def set_modified(self, mtime_ms: int) -> None:
        """Set the modification time of this file or folder."""
        fs, path = self._locate()
        fs.setTimes(path, mtime_ms, -1)

    def new_subfolder(self, prefix: str = "") -> "OwnFolder":
        """Return a uniquely named subfolder."""
        return OwnFolder(self.spark, (self / f"{prefix}{new_run_id()}").path)

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _qualified(self):
        fs, path = self._locate()
        return fs.makeQualified(path)

    def _glob(self, pattern: str):
        fs, path = (Folder(self.spark, self.literal) / pattern)._locate()
        return fs.globStatus(path) or []


def _run_in_parallel(func: Callable[[str], None], names: Iterable[str]) -> None:
    with ThreadPoolExecutor(_MAX_IO_WORKERS) as pool:
        list(pool.map(func, names))


class OwnFolder(Folder):
    """A folder owned by the current run, obtained from ``new_subfolder``. Only these folders may be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._locate()
        fs.delete(path, True)
