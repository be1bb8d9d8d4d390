"""Helpers for measuring the shuffle writes of a Spark job's stages."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_max_shuffle_bytes[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job`` and return its result and the maximum shuffle bytes written by any stage."""
    result, stages = _run_with_stage_metrics(spark, job)
    return result, max(stage.shuffleWriteBytes() for stage in stages)


def measure_max_shuffle_rows[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job`` and return its result and the maximum shuffle rows written by any stage."""
    result, stages = _run_with_stage_metrics(spark, job)
    return result, max(stage.shuffleWriteRecords() for stage in stages)


def measure_total_shuffle_rows[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job`` and return its result and the total shuffle rows written by all stages."""
    result, stages = _run_with_stage_metrics(spark, job)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def _run_with_stage_metrics[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, list]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return result, [
        status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids
    ]
