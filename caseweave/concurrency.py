"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(jobs: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run jobs concurrently in the caller's job group, so that straggler tasks don't leave the cluster idle.

    If a job fails, its exception is raised after the other jobs have finished.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        # Give each thread its own copy of the caller's local properties, since queries store their settings there.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
