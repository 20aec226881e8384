"""Tests for running independent Spark jobs concurrently."""

import threading
import time

import pytest

from tillroll.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def get_description() -> str:
        start_barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, get_description, get_description) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setJobDescription(None)


def test_failure_is_raised_only_after_all_jobs_finish(spark):
    finished = []

    def fail() -> None:
        raise OSError("disk full")

    def finish_after_delay() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail, finish_after_delay)
    assert finished
