"""The raw zone: extracted batches of unmodified source data, stored as JSON Lines.

::

    <root>/<generation>/date=2025-04-16/batch=batch_20250416T000500Z/part-*.json
    <root>/<generation>/full_load/batch=full_20250416T000500Z/part-*.json

Readers see only the current generation. A full load writes a new generation and then switches to
it, so earlier batches are replaced atomically, and only after the new data is fully written. Old
generations are then moved from the root to ``<root>_archive``.
"""

import re
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from ordertide.functions.times import (
    COMPACT_FORMAT,
    format_compact_timestamp,
    day_of,
    from_instant,
)
from ordertide.schemas import ORDER, ORDER_COLUMNS, build_schema
from ordertide.session import empty_dataframe
from ordertide.sources.filesystem import RecordLog, list_visible_entries, has_data, move

_INITIAL_GENERATION = "initial"
_GENERATION_PATTERN = re.compile(
    rf"{_INITIAL_GENERATION}|\d{{8}}T\d{{6}}Z-[0-9a-f]{{8}}"
)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"

# Reading as TimestampType uses Spark's fast ISO-8601 parser and needs no format pattern.
_TIMESTAMP_TYPES = {"created_at": TimestampType(), "updated_at": TimestampType()}
_RAW_SCHEMA = build_schema(ORDER, **_TIMESTAMP_TYPES)
_SCHEMA_WITH_LOCATION = build_schema(
    ORDER, folder=StringType(), batch_name=StringType()
)


@dataclass(frozen=True)
class RawZone:
    """Reads and writes the raw batches stored under ``root``."""

    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        """The directory of the current generation."""
        current = self._generations.latest()
        return (
            f"{self.root}/{current['generation'] if current else _INITIAL_GENERATION}"
        )

    def land_incremental(self, orders_df: DataFrame, batch_ts: datetime) -> str:
        """Write a batch to its date partition, preserving other batches, and return its path."""
        batch_path = f"{self.path}/date={batch_ts.date()}/batch=batch_{batch_ts:{COMPACT_FORMAT}}"
        _create_writer(orders_df.select(*ORDER_COLUMNS)).json(batch_path)
        return batch_path

    def land_full(self, orders_df: DataFrame, batch_ts: datetime) -> str:
        """Replace all batches with a full extract and return its path."""
        generation = _new_generation_id(batch_ts)
        batch_path = (
            f"{self.root}/{generation}/full_load/batch=full_{batch_ts:{COMPACT_FORMAT}}"
        )
        _create_writer(orders_df.select(*ORDER_COLUMNS)).json(batch_path)
        self._switch_to(generation)
        return batch_path

    def clear(self, batch_ts: datetime) -> None:
        """Clear all batches from the zone, equivalent to an empty full extract."""
        if has_data(self.spark, self.root):
            self._switch_to(_new_generation_id(batch_ts))

    def land_batches(self, changes: DataFrame) -> None:
        """Write one batch per ``batch_ts`` in a single job, overwriting it if it already exists."""
        partitioned_df = changes.select(
            *ORDER_COLUMNS,
            day_of("batch_ts").alias("date"),
            F.concat(F.lit("batch_"), format_compact_timestamp("batch_ts")).alias(
                "batch"
            ),
        )
        writer = _create_writer(
            partitioned_df.hint("rebalance", "date", "batch")
        ).partitionBy("date", "batch")
        writer.option("partitionOverwriteMode", "dynamic").json(self.path)

    def read(self) -> DataFrame:
        """Read all batches, with each row's ``folder`` and ``batch_name``."""
        if not has_data(self.spark, self.path):
            return empty_dataframe(self.spark, _SCHEMA_WITH_LOCATION)
        path_suffix = F.substring_index("_metadata.file_path", "/", -3)
        location_columns = {
            "folder": F.substring_index(path_suffix, "/", 1),
            "batch_name": F.substring_index(
                F.substring_index(path_suffix, "/", 2), "=", -1
            ),
        }
        raw_df = self._reader(_RAW_SCHEMA).json(self.path, mode="FAILFAST")
        return _convert_timestamps_to_utc(raw_df.withColumns(location_columns))

    def read_for_curation(self, batch_path: str) -> DataFrame:
        """Read one batch, capturing malformed lines in ``corrupt_line`` instead of failing."""
        reader = self._reader(build_schema(_RAW_SCHEMA, corrupt_line=StringType()))
        return _convert_timestamps_to_utc(
            reader.json(batch_path, columnNameOfCorruptRecord="corrupt_line")
        )

    @property
    def _generations(self) -> RecordLog:
        return RecordLog(self.spark, f"{self.root}/_generations")

    def _switch_to(self, generation: str) -> None:
        self._generations.append({"generation": generation})
        for name in list_visible_entries(self.spark, self.root):
            if name != generation and _GENERATION_PATTERN.fullmatch(name):
                move(self.spark, f"{self.root}/{name}", f"{self.root}_archive/{name}")

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.schema(schema).options(
            recursiveFileLookup=True, timeZone="UTC"
        )


def _new_generation_id(batch_ts: datetime) -> str:
    return f"{batch_ts:{COMPACT_FORMAT}}-{uuid.uuid4().hex[:8]}"


def _convert_timestamps_to_utc(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: from_instant(F.col(name)) for name in _TIMESTAMP_TYPES}
    )


def _create_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("overwrite")
    return writer.options(ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT)
