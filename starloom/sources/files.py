"""File access through the Hadoop FileSystem API, supporting any path Spark can write to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from starloom.operators.lineage import get_checkpoint_dir

_OWNED_FOLDERS: set[str] = set()


def unique_folder(prefix: str) -> str:
    """Generate a unique folder path and register it as owned by this application."""
    folder = f"{prefix}-{uuid.uuid4().hex[:8]}"
    _OWNED_FOLDERS.add(folder)
    return folder


class FileSystemClient:
    """File system operations that the warehouse needs beyond reading and writing tables."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to `target`, which must not already exist."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise FileExistsError(f"cannot move {source} to {target}")

    def delete_if_own(self, folder: str) -> bool:
        """Delete a folder only if `unique_folder` registered it; return whether it was deleted."""
        if folder not in _OWNED_FOLDERS:
            return False
        fs, hadoop_path = self._locate(folder)
        return fs.delete(hadoop_path, True)

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class VersionedState:
    """A small, crash-safe JSON document that stores each version as a new numbered file."""

    def __init__(self, fs: FileSystemClient, folder: str):
        self._files = fs
        self._folder = folder

    def _version(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _latest(self) -> int:
        """Find the latest version. Numbers are contiguous, so exponential search avoids a listing."""
        upper_bound = 1
        while self._files.exists(self._version(upper_bound)):
            upper_bound *= 2
        lower_bound = upper_bound // 2
        while upper_bound - lower_bound > 1:
            midpoint = (lower_bound + upper_bound) // 2
            if self._files.exists(self._version(midpoint)):
                lower_bound = midpoint
            else:
                upper_bound = midpoint
        return lower_bound

    def read(self) -> dict[str, Any]:
        """Read the latest version, or return an empty dict if none exists."""
        latest_version = self._latest()
        return (
            self._files.read_json(self._version(latest_version))
            if latest_version
            else {}
        )

    def write(self, content: dict[str, Any]) -> None:
        """Write `content` as the next version."""
        self._files.create_json(self._version(self._latest() + 1), content)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the checkpoint directory shared by all executors."""
    return f"{get_checkpoint_dir(spark)}/starloom-{purpose}-{uuid.uuid4().hex[:12]}"
