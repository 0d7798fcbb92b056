"""Helpers for measuring the cost of an action using Spark task metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_JOB_GROUP = "spark.jobGroup.id"


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty(_JOB_GROUP, group_id)
    try:
        action()
    finally:
        sc.setLocalProperty(_JOB_GROUP, None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return list(attempts)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records its jobs write."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows read from tables, excluding checkpoints."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))
