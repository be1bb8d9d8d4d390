"""Parquet tables with atomic overwrite, append and partition overwrite."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.session import empty_dataframe
from ordertide.sources.manifest import Manifest, TableVersion

Partition = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ParquetTable:
    """A table of Parquet files, optionally partitioned by one date or integer column.

    Every write stages new files and then commits them through the table's manifest, so a write can
    safely read from its own target table. Partitioned writes are rebalanced, which produces one
    file for a small partition and splits a large one across many tasks.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed. Raises if the file system is unreachable."""
        return self._manifest.current() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._manifest.required()
        return self._manifest.read(version.schema, version.folders)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with ``schema`` if none exists."""
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {value for (value,) in df.select(self.partition_by).distinct().collect()}

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a filter on the given partitions that enables partition pruning."""
        column = F.col(self.partition_by)
        non_null_filter = column.isin(
            [value for value in partitions if value is not None]
        )
        return (
            non_null_filter | column.isNull() if None in partitions else non_null_filter
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, keep=lambda old_folders, new_folders: [])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self._write(df, keep=lambda old_folders, new_folders: old_folders)

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and drop any others in ``partitions_to_clear``."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")

        def get_unaffected_folders(
            old_folders: list[str], new_folders: list[str]
        ) -> list[str]:
            replaced = {folder.rpartition("=")[2] for folder in new_folders}
            replaced |= {
                _NULL_PARTITION if value is None else str(value)
                for value in partitions_to_clear
            }
            return [
                folder
                for folder in old_folders
                if folder.rpartition("=")[2] not in replaced
            ]

        self._write(df, keep=get_unaffected_folders)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)

    def _write(
        self, df: DataFrame, keep: Callable[[list[str], list[str]], list[str]]
    ) -> None:
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by)
        new_folders = self._manifest.stage(df, self.partition_by)
        current_version = self._manifest.current()
        retained_folders = keep(
            current_version.folders if current_version else [], new_folders
        )
        new_version = TableVersion(
            df.schema.toNullable(), [*retained_folders, *new_folders]
        )
        if new_version != current_version:
            self._manifest.commit(new_version)
