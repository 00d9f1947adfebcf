"""Utilities for directories and small JSON files on any file system configured for Spark."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_HADOOP = "org.apache.hadoop.fs"


class Folder:
    """A directory accessed through the session's Hadoop configuration. Supports any URI that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, f"{_HADOOP}.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = self._files.getUri().getScheme() == "file"
        if self._is_local:
            # Bypass checksums: a file and its checksum sidecar cannot be replaced together atomically.
            self._files = self._files.getRawFileSystem()

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._inside(name))

    def names(self, pattern: str, depth: int = 1) -> list[str]:
        """Return the last ``depth`` path components of each glob match, sorted. Empty if the directory is missing."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._inside(pattern)) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def modification_times(self) -> dict[str, int]:
        """Return each file's modification time in milliseconds, according to the file system's clock."""
        return {
            entry.getPath().getName(): entry.getModificationTime()
            for entry in self._files.listStatus(self._path)
        }

    def touch(self, name: str) -> None:
        """Create an empty file, overwriting any existing one to update its modification time."""
        self._files.create(self._inside(name), True).close()

    def remove(self, name: str) -> None:
        """Recursively delete a child path. Use only for randomly named paths that the caller created."""
        self._files.delete(self._inside(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a child file or directory. The target must not exist."""
        target = self._inside(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._inside(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")

    def read_json(self, name: str) -> dict[str, Any]:
        """Read a JSON object from a file, or return an empty dict if the file does not exist."""
        if not self.has(name):
            return {}
        stream = self._files.open(self._inside(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        """Atomically create or replace a JSON file, so that readers never see a partial write."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._inside(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        can_rename = self._is_local or not self.has(name)
        if not (
            can_rename
            and self._files.rename(self._inside(temp_name), self._inside(name))
        ):
            self._move_over(temp_name, name)

    def _move_over(self, name: str, new_name: str) -> None:
        """Rename with overwrite. On non-local file systems, only Hadoop's FileContext API supports this."""
        context, option = (
            getattr(self._spark._jvm, f"{_HADOOP}.{cls}")
            for cls in ("FileContext", "Options$Rename")
        )
        options = self._spark.sparkContext._gateway.new_array(option, 1)
        options[0] = option.OVERWRITE
        file_context = context.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._inside(name), self._inside(new_name), options)

    def _inside(self, name: str):
        return self._new_path(self._path, name)
