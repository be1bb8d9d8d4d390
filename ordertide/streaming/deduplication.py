"""Streaming deduplication backed by Spark's state store."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.times import from_instant, to_instant
from ordertide.schemas import ORDER_COLUMNS
from ordertide.streaming.job import StreamJob

# Spark's watermark starts at the Unix epoch and would drop rows up to it even from the first batch.
_EVENT_TIME_ORIGIN = datetime.min


def first_arrivals(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Append the first occurrence of each row image, dropping duplicates however late they arrive.

    State is never evicted, so it grows without bound.
    """
    row_images_df = _deduplicate_within_batches(changes.select(*ORDER_COLUMNS))
    return job.append(row_images_df.dropDuplicates(), large_state=True)


def hourly_version_counts(
    job: StreamJob, changes: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    """Append the number of distinct order versions in each hourly window once it closes.

    A window closes when event time is ``watermark_delay`` past its end. Its state is then evicted
    and late rows are dropped, so state covers only the last few hours however long the stream runs.
    """
    event_time = to_instant(F.col("updated_at"), _EVENT_TIME_ORIGIN)
    versions_df = changes.select("order_id", "updated_at").dropna()
    return job.append(
        _deduplicate_within_batches(versions_df)
        .select("order_id", event_time.alias("event_time"))
        .withWatermark("event_time", f"{watermark_delay.total_seconds()} seconds")
        .dropDuplicates()
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("version_count"))
        .select(
            from_instant(F.col("window.start"), _EVENT_TIME_ORIGIN).alias(
                "window_start"
            ),
            "version_count",
        )
    )


def _deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step of its own, so a row that is redelivered millions
    of times would otherwise cause skew by sending all its duplicates to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate, stream_df.schema)
