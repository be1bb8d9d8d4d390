"""Run streaming queries with durable checkpoints so they can resume after a stop or failure."""

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.session import default_settings
from ordertide.sources.filesystem import RecordLog, exists, read_text, resolve_path

# Backpressure limit: pause the stream when the journal is this many micro-batches ahead.
MAX_LEAD = 8

_POLL_INTERVAL = timedelta(seconds=0.2)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Without compaction, each entry in a file sink's commit log lists the files of one micro-batch.
_NO_LOG_COMPACTION_CONF = {
    "spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)
}
# A query copies the session config on start, so starts that change the config must not overlap.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint, state and tables under ``folder``.

    By default a run processes all available files and returns, which suits scheduled execution.
    With an ``interval`` it polls for new files until its query is stopped.
    """

    spark: SparkSession
    folder: str
    interval: timedelta | None = None

    def append(
        self, stream_df: DataFrame, *partition_by: str, large_state: bool = False
    ) -> DataFrame:
        """Append each row of ``stream_df`` exactly once to the output table and return that table.

        ``large_state`` keeps state in RocksDB instead of on the heap, unless the session already
        configures a state store. Reads use the sink's commit log and skip files of failed attempts.
        """
        conf = _ROCKSDB_STATE_CONF if large_state else {}
        self._start(stream_df, "output", conf, *partition_by).awaitTermination()
        output_df = self.spark.read.schema(stream_df.schema).parquet(
            f"{self.folder}/output"
        )
        return output_df.select(*stream_df.columns)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` for each micro-batch, in batch ID order.

        The file sink commits each micro-batch exactly once to a journal. ``process_batch`` can read
        it repeatedly without rescanning the source, and without the callback port that
        ``foreachBatch`` opens. A batch is complete once ``process_batch`` returns. After a failure
        it is replayed with the same rows and ID, so ``process_batch`` must be idempotent.

        Each poll checks only for the next commit log entry. Journal files written by this call are
        deleted as soon as they are processed.
        """
        progress_log = RecordLog(self.spark, f"{self.folder}/applied")
        batch_id = first_new_batch_id = (progress_log.latest() or {"next": 0})["next"]
        while self._is_journaled(first_new_batch_id):
            first_new_batch_id += 1

        def process_pending_batches(query: StreamingQuery) -> bool:
            nonlocal batch_id
            is_paused = False
            while self._is_journaled(batch_id):
                if query.isActive and self._is_journaled(batch_id + MAX_LEAD):
                    query.stop()
                    is_paused = True
                files = self._files_of(batch_id)
                if files:
                    process_batch(
                        self.spark.read.schema(stream_df.schema).parquet(*files),
                        batch_id,
                    )
                progress_log.append({"next": batch_id + 1})
                for file in files if batch_id >= first_new_batch_id else ():
                    filesystem, path = resolve_path(self.spark, file)
                    filesystem.delete(path, False)
                batch_id += 1
            return is_paused

        is_terminated = False
        while not is_terminated:
            query = self._start(stream_df, "journal", _NO_LOG_COMPACTION_CONF)
            try:
                while not process_pending_batches(query) and not is_terminated:
                    is_terminated = query.awaitTermination(
                        (self.interval or _POLL_INTERVAL).total_seconds()
                    )
            finally:
                query.stop()

    def _start(
        self,
        stream_df: DataFrame,
        sink_name: str,
        conf: Mapping[str, str],
        *partition_by: str,
    ) -> StreamingQuery:
        writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        if self.interval:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        with _START_LOCK, default_settings(self.spark, conf):
            return writer.start(f"{self.folder}/{sink_name}")

    def _entry(self, batch_id: int) -> str:
        return f"{self.folder}/journal/_spark_metadata/{batch_id}"

    def _is_journaled(self, batch_id: int) -> bool:
        if exists(self.spark, f"{self._entry(batch_id)}.compact"):
            raise RuntimeError(
                f"This job cannot run with {', '.join(_NO_LOG_COMPACTION_CONF)} set"
            )
        return exists(self.spark, self._entry(batch_id))

    def _files_of(self, batch_id: int) -> list[str]:
        _version, *entries = read_text(self.spark, self._entry(batch_id)).splitlines()
        file_names = (json.loads(entry)["path"].rpartition("/")[2] for entry in entries)
        return [f"{self.folder}/journal/{name}" for name in file_names]
