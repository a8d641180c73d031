"""Collect input and shuffle metrics for a Spark action, summed over all its stages."""

from collections import Counter
from collections.abc import Callable
from uuid import uuid4


def measure_task_metrics(spark, action: Callable[[], object]) -> Counter:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    metrics = Counter()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    for stage in map(scala_sc.statusStore().lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
    return metrics
