"""Access to small metadata files through the cluster's configured Hadoop file system."""

from __future__ import annotations

import json
from contextlib import ExitStack
from copy import copy
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from branchcast.errors import WriteError


class SharedPath:
    """A path on shared storage that is accessible from every cluster node."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = str(location).rstrip("/")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._location = f"{self._location}/{name}"
        return child

    @property
    def _path(self) -> Any:
        return self._to_path(self._location)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted non-hidden entry names, or an empty list if it is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def new_temporary_folder(
        self, prefix: str, scope: ExitStack | None = None
    ) -> SharedPath:
        """Create a unique subfolder, deleted when ``scope`` (by default the application) exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        hadoop_path = folder._path
        self._fs.mkdirs(hadoop_path)
        if scope is None:
            self._fs.deleteOnExit(hadoop_path)
        else:
            scope.callback(self._fs.delete, hadoop_path, True)
        return folder

    def rename_to(self, target: SharedPath) -> None:
        """Atomically rename this file or folder; an existing target is never overwritten."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise WriteError(
                f"cannot create {target}; another writer may have been first"
            )

    def read_json(self) -> Any:
        """Read and parse this JSON file."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a JSON file to this folder."""
        self.publish(name, json.dumps(content, indent=1).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically write a small file to this folder, so readers never see a partial write."""
        temp_file = self / f"_{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self / name)
