"""Simulate the shuffle file loss caused by a cluster worker failure in a local Spark session."""

import contextlib
import threading
from concurrent.futures import ThreadPoolExecutor


@contextlib.contextmanager
def losing_shuffle_files(spark):
    """Report the worker as lost once per job that reads a shuffle. Yield the set of affected job IDs."""
    jvm_sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_sc.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss():
        while not stop_event.wait(0.01):
            for job_id in set(tracker.getActiveJobsIds()) - affected_job_ids:
                if len(tracker.getJobInfo(job_id).stageIds) > 1:
                    jvm_sc.dagScheduler().workerRemoved(
                        "worker", host, "lost for a test"
                    )
                    affected_job_ids.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
