"""Fault injection helpers that simulate worker failures by repeatedly invalidating shuffle files."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StatusTracker
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_multiset, settings

# Use more tasks than cores so that some read the shuffle output before it is lost and others after.
_MULTI_WAVE_CONF = {
    "spark.sql.shuffle.partitions": 19,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
_SECONDS_BETWEEN_LOSSES = 1


def assert_survives_worker_loss(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the query returns the same rows with and without simulated worker loss."""
    expected = to_multiset(query(spark, data_dir))
    with settings(spark, _MULTI_WAVE_CONF), _simulate_worker_loss(
        spark
    ) as affected_job_ids:
        actual = to_multiset(query(spark, data_dir))
    assert affected_job_ids, "no job was disturbed"
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"


@contextmanager
def _simulate_worker_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly report the worker holding all shuffle files as lost, at most once per job.

    Yields the IDs of the affected jobs.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids.isdisjoint(affected_job_ids) and _has_shuffle_read(
                tracker, active_job_ids
            ):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )
                affected_job_ids.update(active_job_ids)
                stop_event.wait(_SECONDS_BETWEEN_LOSSES)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def _has_shuffle_read(tracker: StatusTracker, job_ids: set[int]) -> bool:
    return any(
        job and len(job.stageIds) > 1 for job in map(tracker.getJobInfo, job_ids)
    )
