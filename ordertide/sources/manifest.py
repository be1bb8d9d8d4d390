"""Atomic Parquet table writes: stage new files, then commit a manifest of active directories.

::

    <table>/commit=<id>/[<partition>=<value>/]part-*.parquet
    <table>/_manifest/0000000042.json

Files are never modified or deleted, so readers get snapshot isolation and a failed write leaves
the table unchanged. Only one writer per table is supported at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.session import empty_dataframe
from ordertide.sources.filesystem import RecordLog, list_visible_entries


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: schema, active directories (relative to the table) and writer metadata."""

    schema: StructType
    folders: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Manifest:
    """Tracks the committed versions of the table at ``path``."""

    spark: SparkSession
    path: str

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        record = self._records.latest()
        return record and TableVersion(
            StructType.fromJson(record.pop("schema")), **record
        )

    def required(self) -> TableVersion:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(f"No table was ever committed at {self.path}")

    def stage(self, df: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write ``df`` as uncommitted files, invisible to readers, and return their directories."""
        commit_dir = f"commit=c{uuid.uuid4().hex[:16]}"
        df.write.parquet(f"{self.path}/{commit_dir}", partitionBy=partition_by)
        return self._partitions(commit_dir) if partition_by else [commit_dir]

    def commit(self, version: TableVersion) -> None:
        """Atomically commit ``version`` as the current table version."""
        self._records.append(
            vars(version) | {"schema": version.schema.toNullable().jsonValue()}
        )

    def read(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read the given table directories into a DataFrame."""
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def unused(self) -> list[str]:
        """List superseded or uncommitted directories not referenced by the current version."""
        active_dirs = set(self.required().folders)
        active_commits, unused_dirs = {
            folder.partition("/")[0] for folder in active_dirs
        }, []
        for commit_dir in (
            set(list_visible_entries(self.spark, self.path)) - active_dirs
        ):
            unused_dirs += (
                set(self._partitions(commit_dir)) - active_dirs
                if commit_dir in active_commits
                else [commit_dir]
            )
        return sorted(f"{self.path}/{folder}" for folder in unused_dirs)

    @property
    def _records(self) -> RecordLog:
        return RecordLog(self.spark, f"{self.path}/_manifest")

    def _partitions(self, commit_dir: str) -> list[str]:
        return [
            f"{commit_dir}/{name}"
            for name in list_visible_entries(self.spark, f"{self.path}/{commit_dir}")
        ]
