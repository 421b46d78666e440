"""Statements that run too long end alone."""

import time

import pytest

from shelfline.concurrency import OutOfTime, run_concurrently, run_limited
from shelfline.operators.sql_page import readonly_sql

ENDLESS = "SELECT count(*) FROM {0} a, {0} b, {0} c, {0} d WHERE a.id + b.id + c.id + d.id < 0"


@pytest.fixture()
def numbers(spark, database):
    spark.range(0, 40_000, 1, 8).write.saveAsTable(f"{database}.numbers")
    return f"{database}.numbers"


def running_tasks(spark):
    """Threads that work on a task, whether or not its job was cancelled. Idle ones keep the name of their last."""
    threads = spark._jvm.java.lang.Thread.getAllStackTraces().keySet().toArray()
    return [t.getName() for t in threads if "TID" in t.getName() and t.getState().toString() == "RUNNABLE"]


def test_stopped_tasks_free_their_cores(spark, numbers):
    def endless():
        return readonly_sql(spark, ENDLESS.format(numbers), stoppable=True).collect()

    with pytest.raises(OutOfTime):
        run_limited(spark.sparkContext, endless, 2)
    deadline = time.monotonic() + 20
    while running_tasks(spark) and time.monotonic() < deadline:
        time.sleep(0.5)
    assert not running_tasks(spark)


def test_waiting_for_cores_costs_no_time(spark, numbers):
    def limited(text, seconds):
        try:
            return run_limited(spark.sparkContext, lambda: readonly_sql(spark, text, stoppable=True).collect(), seconds)
        except OutOfTime:
            return "stopped"

    def later():
        time.sleep(2)
        return limited(f"SELECT count(*) AS n FROM {numbers}", 5)

    stopped, counted = run_concurrently(lambda: limited(ENDLESS.format(numbers), 10), later)
    assert stopped == "stopped" and counted[0].n == 40_000


def test_errors_of_the_work_itself_pass_through(spark):
    with pytest.raises(ZeroDivisionError):
        run_limited(spark.sparkContext, lambda: 1 // 0, 5)
    assert run_limited(spark.sparkContext, lambda: "result", 5) == "result"
