"""Helpers for measuring job cost from Spark task metrics."""

import uuid
from collections.abc import Callable


def count_shuffled_rows(spark, job: Callable[[], object]) -> int:
    """Run the job and return the total number of shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, "measured")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in status_tracker.getJobIdsForGroup(job_group_id)
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
