"""Measure the shuffle and write costs of Spark jobs from the session's in-memory stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from dishledger.session import configure


@dataclass
class CostMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    written_bytes: int = 0


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return configure(session)


@contextmanager
def measured(spark: SparkSession) -> Iterator[CostMetrics]:
    """Collect metrics for the jobs run inside the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    metrics = CostMetrics()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.written_rows += stage.outputRecords()
            metrics.written_bytes += stage.outputBytes()
