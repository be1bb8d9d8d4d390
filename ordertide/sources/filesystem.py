"""Utilities for small control files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Raise if the file system is unreachable."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def list_visible_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """List entry names in ``folder``, if it exists, excluding those Spark treats as hidden."""
    filesystem, path = resolve_path(spark, folder)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else ()
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith(("_", ".")))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists and contains a non-hidden entry."""
    return any(list_visible_entries(spark, folder))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, including subdirectories."""
    filesystem, path = resolve_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (filesystem, src_path), (_, dst_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    filesystem.mkdirs(dst_path.getParent())
    if filesystem.exists(dst_path) or not filesystem.rename(src_path, dst_path):
        raise FileExistsError(
            f"{source} could not become {target}; was another job first?"
        )


@dataclass(frozen=True)
class RecordLog:
    """An append-only log of versioned JSON records, where the latest version is current.

    Records are committed by renaming a fully written file, so readers never see a partial record
    and a crash mid-write leaves the previous version current. Older records are history only. A
    hint file stores a recent version so the latest can be found without listing the directory.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the log is empty."""
        version = self._last_number()
        return (
            json.loads(read_text(self.spark, self._file(version))) if version else None
        )

    def append(self, record: dict[str, Any]) -> None:
        """Commit ``record``, serializing non-JSON values such as timestamps as strings."""
        version = self._last_number() + 1
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        self._write(temp_path, json.dumps(record, default=str))
        move(self.spark, temp_path, self._file(version))
        self._write(self._hint, str(version))

    @property
    def _hint(self) -> str:
        return f"{self.folder}/_hint"

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _last_number(self) -> int:
        if not exists(self.spark, self.folder):
            return 0
        try:
            version = int(read_text(self.spark, self._hint))
        except (Py4JJavaError, ValueError):
            names = list_visible_entries(self.spark, self.folder)
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while exists(self.spark, self._file(version + 1)):
            version += 1
        return version

    def _write(self, location: str, text: str) -> None:
        filesystem, path = resolve_path(self.spark, location)
        stream = filesystem.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
