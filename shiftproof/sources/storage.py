"""Store small JSON documents (reports, manifests and state) on any Hadoop file system."""

import json
from collections.abc import Iterable, Mapping
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """List the non-hidden names in this directory. The list is empty if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def files(self) -> dict[str, int]:
        """Map full path to size in bytes for this file, or each file directly in this directory."""
        files = (entry for entry in self._entries() if entry.isFile())
        return {entry.getPath().toString(): entry.getLen() for entry in files}

    def as_folder(self) -> dict[str, int]:
        """Map this directory's full path, with a trailing slash, to its total size in bytes."""
        path = self._file_system.makeQualified(self._path).toString()
        return {f"{path}/": self._file_system.getContentSummary(self._path).getLength()}

    def read_json(self) -> Any:
        """Read this file as a single JSON document."""
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, documents: Iterable[Mapping[str, Any]]) -> None:
        """Atomically create a JSON Lines file in this directory."""
        temp_file = self / f"_draft-{uuid4().hex}"
        lines = "".join(
            json.dumps(document, default=str) + "\n" for document in documents
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(lines.encode())
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def publish_as(self, destination: "Location") -> None:
        """Rename this staged path to `destination`, which must not already exist."""
        self._file_system.mkdirs(destination._path.getParent())
        if destination.exists() or not self._file_system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"Another writer has created {destination.path}")

    def _entries(self) -> list[JavaObject]:
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [
            entry
            for entry in entries
            if not entry.getPath().getName().startswith(("_", "."))
        ]


class Journal:
    """An append-only log of versioned JSON files. The latest entry is the current state."""

    def __init__(self, directory: Location):
        self._folder = directory
        self._number, self._entry = 0, None

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its entry, or `(0, None)` if the journal is empty."""
        version = self._number or self._last_listed()
        while (self._folder / self._name(version + 1)).exists():
            version += 1
        if version > self._number:
            self._number, self._entry = (
                version,
                (self._folder / self._name(version)).read_json(),
            )
        return self._number, self._entry

    def append(self, entry: Mapping[str, Any], after: int) -> None:
        """Write `entry` as version `after + 1`, failing if another writer has already done so."""
        self._folder.create_json(self._name(after + 1), [entry])

    def _last_listed(self) -> int:
        return max(
            (int(name.removesuffix(".json")) for name in self._folder.names()),
            default=0,
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"
