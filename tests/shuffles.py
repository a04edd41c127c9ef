"""Capture shuffle write metrics for Spark jobs."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def shuffled(spark):
    """Yield per-stage shuffle write metrics; `rows` and `bytes` are set when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    tracked_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(status_store.lastStageAttempt, tracked_ids))
    metrics.rows = [stage.shuffleWriteRecords() for stage in stages]
    metrics.bytes = [stage.shuffleWriteBytes() for stage in stages]
