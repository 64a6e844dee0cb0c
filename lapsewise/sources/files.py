"""Directory operations and small-file I/O using the Hadoop FileSystem API.

Existing data is never deleted. Replaced output is moved to a sibling `_replaced` directory, which Spark
readers ignore and from which it can be restored.
"""

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file. The parent is checked first because HDFS raises if it is a file."""
        hadoop_path = self._path(path)
        return self._system.isDirectory(
            hadoop_path.getParent()
        ) and self._system.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if `target` already exists."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}")

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a new file. Fails if `path` already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def set_aside(self, path: str) -> None:
        """Move stale output, if any, to a timestamped backup under `_replaced`, hiding it from readers."""
        if self.exists(path):
            parent, name = self._split(path)
            timestamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
            self.move(path, f"{parent}/_replaced/{timestamp}/{name}")

    def put_in_place(self, source: str, target: str) -> None:
        """Commit staged output to `target`, backing up any existing output first."""
        self.set_aside(target)
        self.move(source, target)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield the path of a hidden staging directory under `parent` and delete it on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a write location for overwriting `path`. Existing data is replaced only if the block succeeds."""
        if not self.exists(path):
            yield path
            return
        parent, name = self._split(path)
        with self.staging(parent) as staging_dir:
            yield f"{staging_dir}/{name}"
            self.put_in_place(f"{staging_dir}/{name}", path)

    def _split(self, path: str) -> tuple[str, str]:
        qualified_path = self._system.makeQualified(self._path(path))
        return qualified_path.getParent().toString(), qualified_path.getName()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write `document` to a single JSON file, serializing dates as ISO strings."""
    fs = FileSystem(spark, path)
    with fs.replacing(path) as target:
        fs.create(target, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    return json.loads(FileSystem(spark, path).read(path))
