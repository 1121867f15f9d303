"""Capture Spark stage metrics for a block of code."""

from __future__ import annotations

import uuid
from contextlib import contextmanager


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated with the block's stage metrics when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))
