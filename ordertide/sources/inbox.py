"""Landing directories for incoming files, read in batch or streaming mode."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.times import EPOCH, from_instant, to_instant

# Maximum bytes per micro-batch. A file above this limit is processed in its own micro-batch.
BATCH_BYTES = 16 << 30

_BATCH_FOLDER = re.compile(r"/(batch_micros=(-?\d+))/[^/]+$")


@dataclass(frozen=True)
class ParquetInbox:
    """A landing directory of Parquet files with a fixed schema, read recursively."""

    spark: SparkSession
    folder: str
    schema: StructType

    def deliver(self, df: DataFrame, *partition_cols: str) -> None:
        """Append ``df`` as new files, partitioned by the given extra columns."""
        df.write.mode("append").partitionBy(*partition_cols).parquet(self.folder)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream all files, in micro-batches of at most ``batch_bytes``."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return reader.schema(self.schema).parquet(self.folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class LineInbox:
    """A landing directory of JSON Lines files, partitioned by batch time in Unix microseconds."""

    spark: SparkSession
    folder: str

    def deliver(self, lines: DataFrame) -> None:
        """Append each ``line_text`` to the partition for its ``batch_ts``."""
        batch_micros = F.unix_micros(to_instant(F.col("batch_ts"))).alias(
            "batch_micros"
        )
        writer = lines.select("line_text", batch_micros).write.mode("append")
        writer.partitionBy("batch_micros").text(self.folder)

    def batches(self) -> dict[datetime, str]:
        """Return the path of each batch, keyed by batch time in ascending order."""
        files = self.spark.read.text(self.folder, recursiveFileLookup=True).inputFiles()
        partitions = {_BATCH_FOLDER.search(path).groups() for path in files}
        dirs_by_ts = {
            EPOCH + timedelta(microseconds=int(micros)): name
            for name, micros in partitions
        }
        return {
            batch_ts: f"{self.folder}/{dirs_by_ts[batch_ts]}"
            for batch_ts in sorted(dirs_by_ts)
        }

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream ``batch_ts`` and ``line_text``, in micro-batches of at most ``batch_bytes``.

        For files outside a batch partition, ``batch_ts`` falls back to the file modification time.
        """
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        micros = F.regexp_extract(
            "_metadata.file_path", _BATCH_FOLDER.pattern, 2
        ).try_cast("long")
        batch_time = F.coalesce(
            F.timestamp_micros(micros), "_metadata.file_modification_time"
        )
        return reader.text(self.folder, lineSep="\n", recursiveFileLookup=True).select(
            from_instant(batch_time).alias("batch_ts"),
            F.col("value").alias("line_text"),
        )
