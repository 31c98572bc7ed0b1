"""Tests for running jobs concurrently."""

from functools import partial
from threading import Barrier

from caseweave.concurrency import run_concurrently


def test_each_job_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def job(name: str) -> tuple[str, str]:
        sc.setLocalProperty("test.job", name)
        barrier.wait()
        return sc.getLocalProperty("test.caller"), sc.getLocalProperty("test.job")

    sc.setLocalProperty("test.caller", "study")
    results = run_concurrently({name: partial(job, name) for name in "abc"})
    sc.setLocalProperty("test.caller", None)
    assert results == {name: ("study", name) for name in "abc"}
