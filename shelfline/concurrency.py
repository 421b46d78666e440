"""Run independent Spark jobs side by side from driver threads.

Spark schedules jobs from several threads of one application concurrently,
so writes that do not depend on each other share the cluster instead of
queueing one after another.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import Any

from pyspark import SparkContext

LOOK_EVERY = 0.5


class OutOfTime(RuntimeError):
    """The work was ended at its time limit."""


def run_concurrently(*jobs: Callable[[], Any]) -> list[Any]:
    """Run each callable in its own thread; return results in order, re-raising errors."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def _is_running(context: SparkContext, group: str) -> bool:
    """Whether the group's jobs have running tasks. Work between jobs, such as planning, counts as well."""
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    stages = [tracker.getStageInfo(stage) for job in jobs if job and job.status == "RUNNING" for stage in job.stageIds]
    return not stages or any(stage and stage.numActiveTasks for stage in stages)


def run_limited(context: SparkContext, job: Callable[[], Any], seconds: float) -> Any:
    """Run ``job`` and return its result, or end its Spark jobs after ``seconds`` and raise :class:`OutOfTime`.

    Only running time counts. Jobs that wait for others to free the cores keep
    theirs, so one that takes the whole cluster doesn't use up the time of the rest.
    """
    group = f"limited-{uuid.uuid4().hex}"

    def work():
        context.setJobGroup(group, f"at most {seconds:g} s", interruptOnCancel=True)
        return job()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(work)
        used, looked = 0.0, time.monotonic()
        while not wait([future], LOOK_EVERY).done:
            now = time.monotonic()
            used += (now - looked) * _is_running(context, group)
            looked = now
            if used >= seconds:  # again at each look, as the work may start further jobs
                context.cancelJobGroup(group)
    if used >= seconds and future.exception():
        raise OutOfTime(f"Ended after {seconds:g} seconds.") from future.exception()
    return future.result()
